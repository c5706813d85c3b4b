"""Queries that describe how tender values are distributed."""
