"""The order workload: Silver validation, Gold tables, customers, reports and profiling."""
