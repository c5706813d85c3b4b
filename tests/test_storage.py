"""Tests for scratch storage, atomic writes, batch tables and rate files."""

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tenderfx.jobs.parallel import run_concurrently
from tenderfx.sources import rate_files, storage
from tenderfx.sources.batch_tables import BatchTable, UpsertTable
from tenderfx.sources.monthly_table import MonthlyTable
from tenderfx.sources.tables import write_table
from tests.helpers import assert_rows_equal, read_csv_rows, rows, settings

RATE_SCHEMA = "currency string, month date, rate_units_per_usd double"
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_dirs_created_in_scope(spark):
    def create_dir() -> Path:
        return Path(storage.create_scratch_dir(spark, "test").removeprefix("file:"))

    existing_dir = create_dir()
    with storage.scratch_scope():
        scoped_dirs = [create_dir(), *run_concurrently(spark, create_dir, create_dir)]
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert existing_dir.exists() and create_dir().exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=mock_context), "test"
        )


def test_overwrite_replaces_output_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    (tmp_path / "table/_notes.txt").write_text("mine")
    write_table(spark.range(5, 6), path)

    assert_rows_equal(spark.read.parquet(path), [(5,)])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert (backup_dir / "_notes.txt").read_text() == "mine"


def test_write_table_does_not_overwrite_unrelated_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_table(spark.range(100).where(assert_true(col("id") < 99).isNull()), path)
    assert storage.is_published(spark, path)
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])


def test_batch_table_ignores_uncommitted_batches_and_merges_schemas(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(9, spark.range(1))
    table.write(10, spark.range(1, 2).withColumn("note", lit("new")))
    spark.range(7, 8).write.parquet(str(tmp_path / "batch=11"))

    assert table.batch_ids() == [9, 10]
    assert_rows_equal(table.read(), [(0, None), (1, "new")])


def test_upsert_table_writes_small_merges_as_deltas_and_compacts_them(spark, tmp_path):
    def create_batch(start: int, end: int, version: int):
        return spark.range(start, end, numPartitions=1).withColumn(
            "version", lit(version)
        )

    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.merge(0, create_batch(0, 5000, 0))
    table.merge(1, create_batch(4999, 5001, 9))
    table.merge(1, create_batch(4999, 5001, 1))
    table.merge(2, create_batch(1000, 5000, 2))
    assert (table.snapshots.batch_ids(), table.changes.batch_ids()) == ([0], [1, 2])
    table.merge(3, create_batch(0, 1, 3))

    assert table.snapshots.batch_ids() == [0, 3]
    assert_rows_equal(
        table.read().groupBy("version").count(), [(0, 999), (1, 1), (2, 4000), (3, 1)]
    )
    assert_rows_equal(
        table.read(before=2).groupBy("version").count(), [(0, 4999), (1, 2)]
    )


def test_upsert_table_compacts_after_max_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tenderfx.sources.batch_tables.MAX_CHANGES", 2)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for batch_id, n_rows in enumerate([5000, 1, 1, 1]):
        table.merge(batch_id, spark.range(n_rows, numPartitions=1))
    assert table.snapshots.batch_ids() == [0, 3]


def test_monthly_table_rewrites_and_expires_only_updated_partition(spark, tmp_path):
    schema = "id long, day date, version long"
    table = MonthlyTable(spark, str(tmp_path), schema, ["id"], "day")
    table.merge(0, spark.createDataFrame([(1, JANUARY, 0), (2, FEBRUARY, 0)], schema))
    for batch_id in (1, 2, 2, 3):
        table.merge(batch_id, spark.createDataFrame([(3, FEBRUARY, batch_id)], schema))

    assert_rows_equal(
        table.read(), [(1, JANUARY, 0), (2, FEBRUARY, 0), (3, FEBRUARY, 3)]
    )
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("batch=*/month=*")
    ) == [
        "batch=0/month=202101",
        "batch=2/month=202102",
        "batch=3/month=202102",
    ]


def test_monthly_table_merge_writes_full_partitions_as_plain_parquet(spark, tmp_path):
    schema = "id long, day date, version long"
    table = MonthlyTable(spark, str(tmp_path), schema, ["id"], "day")
    table.merge(0, spark.createDataFrame([(1, JANUARY, 5), (2, JANUARY, 5)], schema))
    table.merge(1, spark.createDataFrame([(2, JANUARY, None)], schema))
    published_df = spark.read.parquet(f"{tmp_path}/batch=1").select("id", "version")
    assert_rows_equal(published_df, [(1, 5), (2, None)])


def test_monthly_table_rejects_dir_with_change_log(spark, tmp_path):
    (tmp_path / "batch=0/part=202101_changes").mkdir(parents=True)
    with pytest.raises(ValueError, match="change log"):
        MonthlyTable(spark, str(tmp_path), "id long, day date", ["id"], "day")


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = storage.materialize(spark.range(3))
    output_df = write_table(spark.range(3), f"{tmp_path}/output")
    scratch_files = [
        Path(file.removeprefix("file:")) for file in scratch_df.inputFiles()
    ]
    storage.release_materialized(scratch_df, output_df)
    assert scratch_files and not any(file.exists() for file in scratch_files)
    assert output_df.count() == 3


def test_rate_files_are_sorted_and_round_trip(spark, tmp_path):
    rates = [
        ("USD", FEBRUARY, 1.0),
        ("EUR", JANUARY, 0.1 + 0.2),
        ("ZMW", FEBRUARY, math.inf),
        ("GHS", FEBRUARY, 1e7),
        ("GHS", JANUARY, None),
    ]
    long_path = str(tmp_path / "rates_long")
    wide_path = str(tmp_path / "rates_wide")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rate_files.write_long_rates(
            spark.createDataFrame(rates, RATE_SCHEMA), long_path
        )
        rate_files.write_wide_rates(
            spark.createDataFrame(rates, RATE_SCHEMA), wide_path
        )

    header, *records = read_csv_rows(long_path)
    assert header == ["date", "currency", "rate_units_per_usd"]
    assert [currency for _, currency, _ in records] == [
        "EUR",
        "GHS",
        "GHS",
        "USD",
        "ZMW",
    ]
    assert records[1] == ["2021-01-01", "GHS", ""]
    loaded_df = rate_files.read_long_rates(spark, long_path)
    assert set(rows(loaded_df, "currency", "month", "rate_units_per_usd")) == set(rates)

    assert read_csv_rows(wide_path)[:2] == [
        ["date", "GHS", "ZMW", "USD", "EUR"],
        ["2021-01-01", "", "", "", "0.30000000000000004"],
    ]
    assert_rows_equal(
        rate_files.read_wide_rates(spark, wide_path),
        [(JANUARY, None, None, None, 0.1 + 0.2), (FEBRUARY, 1e7, math.inf, 1.0, None)],
    )


def test_request_file_preserves_malformed_currency_codes(spark, tmp_path):
    requests = [
        (code, JANUARY) for code in ["", " ", "NGN ", "ngn", "NA", 'a,"b"\r\nc\\', "#"]
    ]
    path = str(tmp_path / "requests")
    rate_files.write_requests(
        spark.createDataFrame(requests, "currency string, month date"), path
    )
    assert read_csv_rows(path)[0] == ["tender_value_currency", "month"]
    assert_rows_equal(rate_files.read_requests(spark, path), requests)


@pytest.mark.parametrize(
    "text",
    [
        "date,code,rate\n2021-01-01,NGN,1\n",
        "date,currency,rate_units_per_usd\n2021-01-01,NGN,x\n",
    ],
)
def test_read_long_rates_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rates.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        rate_files.read_long_rates(spark, str(tmp_path / "rates.csv")).collect()


@pytest.mark.parametrize(
    ("path", "uri"),
    [
        # The bucket and host names are placeholders.
        ("s3a://bucket/a b", "s3://bucket/a%20b"),
        ("hdfs://host:8020/s3a:/100%", "hdfs://host:8020/s3a:/100%25"),
    ],
)
def test_converts_hadoop_paths_to_pyarrow_uris(path, uri):
    assert storage.arrow_uri(path) == uri
