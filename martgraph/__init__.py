"""martgraph: a PySpark library for a sales data mart and the catalog graph that describes it.

The library loads and checks a typed sales mart from raw feeds, derives relationship tables and
analytic reports from it, generates synthetic demonstration data, and turns any table catalog into
a graph of tables, columns and inferred foreign keys held as vertex and edge DataFrames.
Every job is a plan of built-in DataFrame operations that Spark distributes.
"""

__version__ = "0.1.0"
