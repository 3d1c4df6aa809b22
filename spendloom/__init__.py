"""Marketing warehouse and reporting jobs for Google, Meta, LinkedIn and GA4 data, on PySpark."""

__version__ = "0.1.0"
