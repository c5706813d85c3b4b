"""Tests for reading and unioning CSV exports. All files, including malformed ones, are synthetic."""

import csv
import io
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tenderfx.jobs.awards import LINKED_SUFFIXES, link_awards
from tenderfx.jobs.ingest import ingest_exports, filter_by_file_ids, write_records
from tenderfx.operators import stacking
from tenderfx.operators.joins import MAX_BROADCAST_ROWS_CONF
from tenderfx.plans.exports import steps
from tenderfx.plans.inputs import Inputs
from tenderfx.sources import exports, large_csv
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    rows,
    settings,
)


def write_files(folder, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def export_folder(tmp_path) -> str:
    return write_files(
        tmp_path / "exports",
        {
            "1_main.csv": '_link,a,b,source\n7,007,"two\nlines ""x""",portal\n8,NA\n9,1,2,3,\n',
            "2 +%_main.csv": '\ufeffB,A,lots.count,Tender_Value_Amount\r\nb2,"",3,"NGN 5,000"\r\n',
            "3_main.csv": "only in header,,a,A\n",
            "4_main.csv": "",
            "2_awards.csv": "a\nignored\n",
            "1_main.csv.bak": "a\nignored\n",
        },
    )


def test_files_are_unioned_by_header_name(spark, export_folder, tmp_path):
    ingested_df = ingest_exports(spark, export_folder, str(tmp_path / "out"))

    columns = [
        "source_file",
        "x_link",
        "a",
        "b",
        "export_source",
        "lots.count",
        "tender_value_amount",
    ]
    assert_rows_equal(
        rows(ingested_df, *columns),
        [
            ("1_main.csv", 7.0, "007", 'two\nlines "x"', "portal", None, None),
            ("1_main.csv", 8.0, None, "", "", None, None),
            ("2 +%_main.csv", None, "", "b2", None, "3", 5000.0),
        ],
    )
    assert {"only in header", "_2", "a_4"} < set(ingested_df.columns)
    numeric_columns = {name for name, dtype in ingested_df.dtypes if dtype != "string"}
    assert numeric_columns == {"file_id", "x_link", "tender_value_amount"}
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows_equal(
        stacking.quarantined(quarantine_df), [(None, "1_main.csv", "9,1,2,3,")]
    )
    assert quarantine_df.count() == 1


def test_subfolders_are_read_only_with_recursive_glob(spark, export_folder, tmp_path):
    write_files(tmp_path / "exports/old", {"9_main.csv": "a\n1\n"})
    for folder, is_read in [(export_folder, False), (f"{export_folder}/**", True)]:
        file_names = rows(exports.read_export_folder(spark, folder), "source_file")
        assert (("9_main.csv",) in file_names) == is_read


def test_small_files_are_read_in_single_scan_without_shuffle(spark, export_folder):
    plan = get_physical_plan(
        stacking.parse_csv_columns(
            exports.read_export_folder(spark, export_folder), ["a"]
        )
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_parsed_deliveries_match_stdlib_csv_reader(spark, sample_dir):
    columns = ["ocid", "tender_title", "tender_description", "tender_minvalue_currency"]
    expected = []
    for delivery in pq.read_table(f"{sample_dir}/tender_files.parquet").to_pylist():
        lines = io.StringIO(delivery["csv_text"].removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        for record in records:
            if delivery["file_name"].endswith("main.csv") and len(record) <= len(
                header
            ):
                fields = zip(map(str.lower, header), record + [""] * len(header))
                non_null_fields = {
                    name: value for name, value in fields if value != "NA"
                }
                expected.append(
                    (delivery["file_id"], *map(non_null_fields.get, columns))
                )

    chunks_df = exports.read_deliveries(
        spark.read.parquet(f"{sample_dir}/tender_files.parquet")
    )
    assert_rows_equal(
        stacking.accepted(stacking.parse_csv_columns(chunks_df, columns)).drop(
            "source_file"
        ),
        expected,
    )


def test_large_files_split_across_tasks_match_whole_file_read(
    spark, tmp_path, monkeypatch
):
    rng = Random(1)
    field_values = [
        "plain",
        "",
        '"a,b"',
        '"x\ny"',
        '"""\n"",\r\n\n"',
        '"' + "long\n" * 400 + '"',
        '5" pipe',
    ]
    records = [
        ",".join(rng.choices(field_values, [9, 9, 9, 9, 9, 1, 3], k=3))
        for _ in range(400)
    ]
    folder = write_files(
        tmp_path / "exports",
        {
            "1_main.csv": '\ufeff\n\na,"b\nb",c\n' + "\n".join(records),
            "2_main.csv": "\r\n" * 900
            + "c,a\r\n"
            + "\r\n\r\n".join(records)
            + "\r\n1,2\r\n",
            "3_main.csv": "a,c\n"
            + "".join(rng.choices('x,"\n\r\ufeff', k=9000))
            + 'x"\n',
            "4_main.csv": "\n" * 2000,
            "5_main.csv": "a\nsmall\n",
        },
    )
    columns = ["a", "b\nb", "c"]
    expected = stacking.parse_csv_columns(
        exports.read_export_folder(spark, folder), columns
    ).toArrow()

    monkeypatch.setattr(large_csv, "LINES_PER_PIECE", 20)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        chunks_df = exports.read_export_folder(spark, folder, max_whole_file_bytes=1000)
        assert max(len(records) for (records,) in rows(chunks_df, "records")) <= 20
        assert_tables_equal(stacking.parse_csv_columns(chunks_df, columns), expected)
    assert expected.num_rows > 1500


def test_unclosed_quote_in_large_file_raises(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path / "exports", {"1_main.csv": 'a\n"open\n' + "line\n" * 2000}
    )
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 3000)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf), pytest.raises(
        Exception, match="not closed in .*1_main.csv"
    ):
        exports.read_export_folder(spark, folder, max_whole_file_bytes=1000).collect()


def test_unpack_prevents_path_traversal(spark, tmp_path):
    deliveries_df = spark.createDataFrame(
        [(1, "../../1_main.csv", "a\nx\n"), (2, "../../1_main.csv", "a\ny\n")],
        "file_id long, file_name string, csv_text string",
    )
    folder = exports.unpack_deliveries(deliveries_df, str(tmp_path / "deep/with space"))

    assert {path.parent for path in tmp_path.rglob("*.csv")} == {
        tmp_path / "deep/with space/0"
    }
    records_df = stacking.parse_csv_columns(
        exports.read_export_folder(spark, folder), ["a"]
    )
    assert_rows_equal(
        records_df,
        [(1, "../../1_main.csv", None, "x"), (2, "../../1_main.csv", None, "y")],
    )


def test_empty_fields_can_be_read_as_null(spark, export_folder):
    records_df = stacking.parse_csv_columns(
        exports.read_export_folder(spark, export_folder), ["a"], ["NA", ""]
    )
    assert_rows_equal(
        rows(stacking.accepted(records_df), "a"), [("007",), (None,), (None,)]
    )


def test_unpack_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        for n, batch in enumerate(batches):
            if n == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield batch

    deliveries_df = spark.range(40, numPartitions=2).selectExpr(
        "id AS file_id", "'1_main.csv' AS file_name", "concat('a\\n', id) AS csv_text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        flaky_df = deliveries_df.mapInArrow(fail_first_attempt, deliveries_df.schema)
        folder = exports.unpack_deliveries(flaky_df, str(tmp_path))
    records_df = stacking.parse_csv_columns(
        exports.read_export_folder(spark, folder), ["a"]
    )
    assert_rows_equal(
        rows(records_df, "file_id", "a"), [(n, str(n)) for n in range(40)]
    )


def test_ingest_from_table_matches_ingest_from_folder(spark, awkward_dir, tmp_path):
    assert exports.can_unpack_to(tmp_path.as_uri())
    assert not exports.can_unpack_to("viewfs://cluster/scratch")
    inputs = Inputs(spark, awkward_dir)
    assert_tables_equal(
        ingest_exports(spark, inputs.deliveries, f"{tmp_path}/from_table"),
        ingest_exports(spark, inputs.restored_exports(), f"{tmp_path}/from_folder"),
    )


def test_many_small_files_are_coalesced_without_shuffle(spark, tmp_path):
    folder = write_files(
        tmp_path / "many", {f"{n}_main.csv": f"a\n{n}\n" for n in range(5000)}
    )
    records_df = stacking.parse_csv_columns(
        exports.read_export_folder(spark, folder), ["a"]
    )
    assert "Exchange" not in get_physical_plan(records_df)
    assert records_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert records_df.count() == 5000


def test_reads_and_preserves_file_names_with_underscores_and_tildes(spark, tmp_path):
    file_names = ["_7 +%_main.csv", "2024~85_main.csv"]
    folder = write_files(tmp_path / "exports", {name: "a\n1\n" for name in file_names})
    write_files(tmp_path / "exports/old", {"_8_main.csv": "a\n1\n"})
    write_files(tmp_path / "exports/_temporary", {"_9_main.csv": "a\n1\n"})
    for path, expected in [
        (folder, file_names),
        (f"{folder}/**", [*file_names, "_8_main.csv"]),
    ]:
        records_df = stacking.parse_csv_columns(
            exports.read_export_folder(spark, path), ["a"]
        )
        assert_rows_equal(records_df, [(None, name, None, "1") for name in expected])


def test_accepted_and_rejected_records_are_written_in_single_pass(
    spark, export_folder, tmp_path
):
    n_parsed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    records_df = stacking.parse_csv_columns(
        exports.read_export_folder(spark, export_folder), ["a"]
    )
    instrumented_df = records_df.mapInArrow(count_rows, records_df.schema)
    assert (
        write_records(
            instrumented_df, f"{tmp_path}/table", f"{tmp_path}/quarantine"
        ).count()
        == 3
    )
    assert n_parsed.value == 4


def test_file_id_filter_above_broadcast_limit_does_not_shuffle_csv_text(
    spark, sample_dir, no_broadcast
):
    deliveries_df = Inputs(spark, sample_dir).deliveries
    file_ids_df = deliveries_df.select("file_id").where("file_id % 20 > 0")
    with settings(spark, {MAX_BROADCAST_ROWS_CONF: "20"}):
        filtered_df = filter_by_file_ids(deliveries_df, file_ids_df)
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert_rows_equal(rows(filtered_df, "file_id"), rows(file_ids_df))


def test_scan_and_union_preserve_all_values(spark, sample_dir):
    column_mapping, expected = (
        stacking.RENAMED_HEADERS | {"source": "export_source"},
        [],
    )
    for delivery in pq.read_table(f"{sample_dir}/tender_files.parquet").to_pylist():
        lines = io.StringIO(delivery["csv_text"].removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        columns = [
            column_mapping.get(name.lower(), name.lower().replace(".", "_"))
            for name in header
        ]
        file_metadata = {
            "file_id": delivery["file_id"],
            "source_file": delivery["file_name"],
        }
        expected += [
            file_metadata
            | {
                name: value
                for name, value in zip(columns, record + [""] * len(columns))
                if value != "NA"
            }
            for record in records
            if delivery["file_name"].endswith("main.csv") and len(record) <= len(header)
        ]

    scanned_df = steps.scan_tender_files(spark, sample_dir)
    assert set(scanned_df.columns) == set().union(*expected)
    assert_rows_equal(
        scanned_df, [tuple(map(row.get, scanned_df.columns)) for row in expected]
    )
    union_df = steps.union_by_name(spark, sample_dir)
    tenders_df = Inputs(spark, sample_dir).tenders
    assert_tables_equal(
        union_df.where("row_id IS NULL").select(*scanned_df.columns), scanned_df
    )
    assert_tables_equal(
        union_df.where("file_id IS NULL").select(*tenders_df.columns), tenders_df
    )


def test_link_awards_from_unpacked_files_matches_table_input(
    spark, sample_dir, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    folder = exports.unpack_deliveries(
        inputs.deliveries, f"{tmp_path}/files", LINKED_SUFFIXES
    )
    lookups = inputs.legend, inputs.rates
    file_metadata_df = inputs.deliveries.drop("csv_text")
    from_files_df = link_awards(
        file_metadata_df, *lookups, f"{tmp_path}/from_files", files=folder
    )
    from_table_df = link_awards(inputs.deliveries, *lookups, f"{tmp_path}/from_table")
    assert not from_files_df.where("n_matches = 1").isEmpty()
    assert_tables_equal(from_files_df, from_table_df.toArrow())
