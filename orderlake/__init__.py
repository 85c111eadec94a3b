"""orderlake: a Spark-native analytics library for restaurant order data.

The library turns three raw source tables (order lines, line options and a
calendar) into validated Silver tables with explainable quarantine codes,
five reconciled Gold tables (line fact, order fact, customer daily value,
customer profile, daily sales) and the business reports built on them.
Every operator is a function from DataFrames to a DataFrame built on
Spark's public API, so Catalyst plans and distributes all of the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
