"""Queries that report data quality issues in the tenders and what can be recovered."""
