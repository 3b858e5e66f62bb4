"""Marketplace order analytics on Spark: from raw extracts to a star schema and its reports."""

__version__ = "0.1.0"
