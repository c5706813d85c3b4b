"""Queries that clean, filter and convert the unioned tenders."""
