"""Reading and writing: source tables, dated snapshots, manifests, CSV, JDBC."""
