"""Queries that build rate tables and resolve rate requests."""
