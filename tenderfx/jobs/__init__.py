"""Batch jobs: entry points that take inputs and an output location, and write their results."""
