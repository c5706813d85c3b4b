"""Spend analysis on Spark for tenders from multiple publishers and in multiple currencies."""

__version__ = "0.1.0"
