"""Spark config fixtures that make small tables behave like large ones."""

import pytest

from tests.helpers import settings


@pytest.fixture
def many_borders(spark):
    """Use many partitions and tiny Arrow batches, so that groups span their boundaries."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield
