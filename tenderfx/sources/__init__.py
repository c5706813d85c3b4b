"""Readers and writers for publisher exports, rate files, Parquet tables and job outputs."""
