"""Test that streaming matches batch results for any input order, batch boundaries and restarts."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit

from tenderfx import cli
from tenderfx.catalog import STREAM_JOBS
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.tables import SCHEMAS, stream_table
from tenderfx.streaming import tenders
from tenderfx.streaming.state import SHUFFLE_PARTITIONS_CONF, STATE_STORE_PROVIDER_CONF
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    rows,
    run_sql,
    settings,
    utc,
)

STREAMED_TABLES = ("tenders", "tender_files", "fx_quotes")
N_PARTS = 3


@pytest.fixture
def inbox(tmp_path, awkward_dir) -> Path:
    """Return an input directory with the lookup tables; tests add the streamed tables later."""
    ignore_streamed = shutil.ignore_patterns(
        *(f"{name}.parquet" for name in STREAMED_TABLES)
    )
    return shutil.copytree(awkward_dir, tmp_path / "inbox", ignore=ignore_streamed)


def write_input_batch(batch_index: int, source_dir: str, input_dir: Path) -> None:
    """Write a random third of each streamed table's rows as a new Parquet file."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        indices = np.random.default_rng(0).permutation(table.num_rows)
        (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table.take(indices[batch_index::N_PARTS]),
            input_dir / f"{name}.parquet/{batch_index}.parquet",
        )


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between sink write and commit."""
    last_commit = max(
        (job_dir / "checkpoint/commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_batch_with_out_of_order_rows_restarts_and_replay(
    spark, awkward_dir, inbox, tmp_path, name
):
    job_dir = tmp_path / "job"
    for batch_index in range(N_PARTS):
        write_input_batch(batch_index, awkward_dir, inbox)
        result = STREAM_JOBS[name](
            Inputs(spark, str(inbox)), folder=str(job_dir)
        ).result()
        if batch_index == 1:
            delete_last_commit(job_dir)

    if name == "tender_files":
        assert result.where(col("outcome") == "quarantined").count() == 2
        result = result.where(col("outcome") == "accepted")
    expected = run_sql(f"stream_{name}", awkward_dir)
    assert_tables_equal(result.select(*expected.column_names), expected)


def test_running_job_processes_new_files_with_lookups_too_large_to_broadcast(
    spark, awkward_dir, inbox, tmp_path, no_broadcast
):
    write_input_batch(0, awkward_dir, inbox)
    inputs = Inputs(spark, awkward_dir)
    stream_df = stream_table(spark, str(inbox), "tenders", 1)
    for batch_index in range(1, N_PARTS):
        write_input_batch(batch_index, awkward_dir, inbox)
    job = tenders.maintain_country_value_stats(
        stream_df,
        inputs.legend,
        inputs.rates,
        str(tmp_path / "job"),
        every="100 milliseconds",
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive and job.query.lastProgress.batchId >= N_PARTS - 1
        assert_tables_equal(job.read(), run_sql("stream_value_by_country", awkward_dir))
    finally:
        job.query.stop()


def test_state_partition_count_is_capped_for_small_state(spark, awkward_dir, tmp_path):
    with settings(spark, {SHUFFLE_PARTITIONS_CONF: "4000"}):
        job = STREAM_JOBS["latest_rates"](
            Inputs(spark, awkward_dir), folder=str(tmp_path)
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "4000"
    job.result()
    n_state_partitions = job.query.lastProgress.stateOperators[0].numShufflePartitions
    assert n_state_partitions == max(spark.sparkContext.defaultParallelism, 8)


def test_bulk_duplicates_are_dropped_before_state_store(spark, awkward_dir, tmp_path):
    releases = pq.read_table(f"{awkward_dir}/tenders.parquet")
    pq.write_table(releases.take([0] * 25_000), tmp_path / "tenders.parquet")
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_CONF)
    job = tenders.deduplicate_releases(
        stream_table(spark, str(tmp_path), "tenders"), f"{tmp_path}/j"
    )

    assert_tables_equal(job.result(), releases.slice(0, 1))
    metrics = job.query.lastProgress.stateOperators[0].customMetrics
    assert metrics["numDroppedDuplicateRows"] < 5
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(STATE_STORE_PROVIDER_CONF) == original_provider


def test_cli_stream_rerun_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        cli.main(
            ["stream", "rate_requests", "--data", awkward_dir, "--out", str(tmp_path)]
        )
    requests_df = spark.read.parquet(f"{tmp_path}/table")
    assert_tables_equal(requests_df, run_sql("stream_rate_requests", awkward_dir))


def test_columns_added_in_later_batch_are_captured_in_other_cells(
    spark, inbox, tmp_path
):
    for n, csv_text in enumerate(
        ["ocid\np0\n", 'Lot,ocid,a,a,a_4\n"7 ""b""",p1,NA,2,3\n']
    ):
        file_df = spark.createDataFrame(
            [(n, "main.csv", None, csv_text)], SCHEMAS["tender_files"]
        )
        file_df.write.mode("append").parquet(f"{inbox}/tender_files.parquet")
        job = STREAM_JOBS["tender_files"](
            Inputs(spark, str(inbox)), folder=f"{tmp_path}/job"
        )
        actual = {
            ocid: dict(cells)
            for ocid, cells in rows(job.result(), "ocid", "other_cells")
        }
    assert actual == {
        "p0": {},
        "p1": {"lot": '7 "b"', "a": None, "a_4": "2", "a_4_5": "3"},
    }


def test_revised_quote_reads_and_rewrites_only_its_month_partition(
    spark, awkward_dir, inbox, tmp_path
):
    def ingest_quote(fetch_day: int, close: float):
        quote_row = (
            "KES=X",
            date(2021, 3, 2),
            utc(2021, 3, fetch_day),
            None,
            None,
            None,
            close,
        )
        quote_df = spark.createDataFrame([quote_row], SCHEMAS["fx_quotes"])
        quote_df.write.mode("append").parquet(f"{inbox}/fx_quotes.parquet")
        job = STREAM_JOBS["live_conversion"](
            Inputs(spark, str(inbox)), folder=f"{tmp_path}/job"
        )
        job.query.awaitTermination()
        return job

    Inputs(spark, awkward_dir).tenders.where("row_id IN (1, 2, 3)").withColumns(
        {
            "release_date": format_string("2021-%02d-02T10:00:00Z", "row_id"),
            "tender_value_amount": lit("1000"),
            "tender_value_currency": lit("KES"),
        }
    ).write.parquet(f"{inbox}/tenders.parquet")
    ingest_quote(2, 100.0)

    # Corrupt the other month partitions so that any attempt to read them fails.
    backups = {
        p: p.read_bytes()
        for p in tmp_path.glob("job/table/*/month=20210[12]/*.parquet")
    }
    assert len(backups) == 2
    for path in backups:
        path.write_bytes(b"spoiled")
    job = ingest_quote(3, 125.0)
    for path, content in backups.items():
        path.write_bytes(content)

    assert [p.name for p in tmp_path.glob("job/table/batch=1/month=*")] == [
        "month=202103"
    ]
    assert_rows_equal(
        rows(job.read(), "row_id", "value_usd"), [(1, None), (2, None), (3, 8.0)]
    )
