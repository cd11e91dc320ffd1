"""A sales data warehouse on Spark: CSV exports to raw tables, a star schema and reports."""

__version__ = "0.1.0"
