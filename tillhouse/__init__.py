"""Bronze, silver and gold tables for a retailer's order feeds, built with PySpark."""

__version__ = "0.1.0"
