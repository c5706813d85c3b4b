"""Named queries over a directory of Parquet tables, grouped by subject.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. In every subpackage,
``queries`` contains the end-to-end analyses and ``steps`` exposes individual stages for inspection.
A ``.sql`` file named after a query contains the equivalent DuckDB SQL.
"""
