"""Spend analysis queries by buyer, period and category."""
