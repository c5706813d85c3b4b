"""Tests for batch job outputs, failure recovery, idempotent reruns and parameter handling."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tenderfx import cli
from tenderfx.catalog import get_named_queries
from tenderfx.jobs import country_values, rates
from tenderfx.jobs.current_tenders import CurrentTenders
from tenderfx.jobs.ingest import ExportLoader
from tenderfx.jobs.loads import split_by_arrival
from tenderfx.plans.inputs import Inputs
from tenderfx.sources import storage
from tenderfx.sources.rate_files import read_long_rates
from tenderfx.sources.standard_lookups import build_default_legend
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    read_csv_rows,
    rows,
    run_sql,
    utc,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def data(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def stop_at(monkeypatch):
    """Fail a job once, after the n-th output with a matching path is moved but not yet committed."""

    def inject_failure(path_substring: str, n: int = 1) -> None:
        original_move, matched_paths = storage._move, []

        def move_and_fail(spark, source: str, target: str) -> None:
            original_move(spark, source, target)
            if path_substring in target:
                matched_paths.append(target)
                if len(matched_paths) == n:
                    raise SimulatedJobFailure

        monkeypatch.setattr(storage, "_move", move_and_fail)

    return inject_failure


def test_analyse_exports_applies_keywords_and_value_bounds(spark, tmp_path):
    files = {
        "1_main.csv": "date,tender_title,tender_value_amount,tender_value_currency\n"
        "2021-03-01T01:00:00+03:00,Oak DESKS,3000,KES\n"
        "2021-03-02T01:00:00Z,desks,8000,KES\n"
        "2021-03-02T01:00:00Z,desks,10000,KES\n"
        "2021-03-02T01:00:00Z,furniture,8000,KES\n"
        "2021-03-02T01:00:00Z,desks,8000,KES,surplus\n",
        "2_main.csv": "tender_minValue_currency,tender_value_amount,tender_description,date\n"
        'KES,"4,000",a chair,2021-03-09 10:00:00\n',
        "rates.csv": "date,currency,rate_units_per_usd\r\n"
        "2021-02-01,KES,100\r\n2021-03-01,KES,200\r\n",
        "legend.csv": "source_file,country\n1_main.csv,Kenya\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    arguments = f"--exports {tmp_path} --rates {tmp_path}/rates.csv --legend {tmp_path}/legend.csv"
    options = f"--out {tmp_path}/out --keywords desks? chair --min-usd 10 --max-usd 50"
    cli.main(["analyse-exports", *arguments.split(), *options.split()])

    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    assert_rows_equal(
        read_output("means"), [("Kenya", 2, 35.0), ("2_main.csv", 1, 20.0)]
    )
    assert_rows_equal(
        read_output("currency_fills"),
        [("1_main.csv", 4, 0, 0, 0, 0), ("2_main.csv", 1, 1, 1, 0, 0)],
    )
    assert read_output("quarantine").count() == 1


def test_value_report_accepts_unioned_exports_and_unpivoted_rates(spark, tmp_path):
    header = "date,tender_title,tender_value_amount,tender_value_currency"
    (tmp_path / "130_main.csv").write_text(
        f"{header}\n2021-03-02 10:00:00,furniture,2e7,UGX\n"
    )
    (tmp_path / "sheet.csv").write_text("date,KES,UGX\n2021-03-01,,4000\n")
    cli.main(["stack-exports", "--exports", str(tmp_path), "--out", str(tmp_path)])
    cli.main(
        ["sheet-to-long", "--sheet", f"{tmp_path}/sheet.csv", "--out", f"{tmp_path}/fx"]
    )

    means_df = country_values.write_value_report(
        spark.read.parquet(f"{tmp_path}/tenders"),
        build_default_legend(spark),
        read_long_rates(spark, f"{tmp_path}/fx_long"),
        f"{tmp_path}/report",
    )
    assert_rows_equal(means_df, [("Uganda", 1, 1, 5000.0)])


def test_monthly_rates_rerun_overwrites_wide_and_long_outputs(
    spark, awkward_dir, tmp_path
):
    command = ["monthly-rates", "--data", awkward_dir, "--out", f"{tmp_path}/fx"]
    cli.main(command)
    assert read_csv_rows(tmp_path / "fx_wide")[0] == [
        "date",
        "KES",
        "NGN",
        "ZMW",
        "USD",
        "XOF",
    ]
    assert len(read_csv_rows(tmp_path / "fx_wide")) > 70

    cli.main([*command, "--start", "2021-03-01", "--end", "2021-06-01"])
    months = ["2021-03-01", "2021-04-01", "2021-05-01"]
    assert [record[0] for record in read_csv_rows(tmp_path / "fx_wide")[1:]] == months
    assert [
        record[0] for record in read_csv_rows(tmp_path / "fx_long")[1:]
    ] == months * 5


@pytest.mark.parametrize(
    ("tables", "currencies"),
    [("sample_dir", "GHS KES NGN RWF UGX ZAR ZMW"), ("awkward_dir", "KES NGN ZMW XOF")],
)
def test_no_usd_flag_excludes_usd(request, spark, tmp_path, tables, currencies):
    data_dir = request.getfixturevalue(tables)
    cli.main(
        f"monthly-rates --data {data_dir} --out {tmp_path}/fx --no-usd --from-downloads".split()
    )
    assert read_csv_rows(tmp_path / "fx_wide")[0][1:] == currencies.split()
    assert "USD" not in {
        currency for _, currency, _ in read_csv_rows(tmp_path / "fx_long")
    }


@pytest.mark.parametrize("name", ["extract_close_nested", "extract_close_flat"])
def test_extract_close_logs_downloads_without_close_column(
    spark, awkward_dir, caplog, name
):
    get_named_queries()[name](spark, awkward_dir)
    assert "no close column" in caplog.text


def test_wide_to_long_preserves_unknown_currency(spark, awkward_dir):
    assert ("XOF",) in rows(
        get_named_queries()["rates_wide_to_long"](spark, awkward_dir), "currency"
    )


def test_non_empty_downloads_without_close_column_are_reported(
    spark, data, tmp_path, caplog
):
    daily_rows = [(date(2021, 1, 4), [1.0])]
    fetched_at = utc(2021, 1, 5)
    downloads = [
        (1, fetched_at, ["Adj Close"], ["NGN=X"], daily_rows),
        (2, fetched_at, ["Close"], None, daily_rows),
        (3, fetched_at, ["Open"], ["NGN=X"], []),
        (4, fetched_at, ["NGN=X Close"], None, daily_rows),
    ]
    downloads_df = spark.createDataFrame(downloads, data.downloads.schema)
    closes_df = rates.extract_close_prices(downloads_df, f"{tmp_path}/errors")

    assert rows(closes_df, "download_id", "ticker") == [(4, "NGN=X")]
    assert_rows_equal(
        rows(spark.read.parquet(f"{tmp_path}/errors"), "download_id"), [(1,), (2,)]
    )
    assert "2 downloads" in caplog.text


def test_request_rates_logs_counts_and_writes_results(
    spark, awkward_dir, tmp_path, caplog
):
    cli.main(["request-rates", "--data", awkward_dir, "--out", str(tmp_path)])
    results_df = spark.read.parquet(f"{tmp_path}/answers")
    assert_rows_equal(results_df, rows(run_sql("tender_rates_to_eur", awkward_dir)))
    n_tenders, n_requests = rows(run_sql("row_count", awkward_dir))[0]
    assert f"{n_tenders} tenders need {n_requests} different rates" in caplog.text
    assert len(read_csv_rows(tmp_path / "requests")) == n_requests + 1


def test_restart_rebuilds_uncommitted_rates_and_reuses_committed_rates(
    data, awkward_dir, tmp_path, stop_at
):
    def run_job(quotes):
        return country_values.quotes_to_values(
            data.tenders, data.legend, quotes, data.ticker_map, str(tmp_path)
        )

    stop_at("_long")
    with pytest.raises(SimulatedJobFailure):
        run_job(data.quotes.limit(5))
    stop_at("/means")
    with pytest.raises(SimulatedJobFailure):
        run_job(data.quotes)
    assert_tables_equal(
        run_job(quotes=None), run_sql("quotes_to_country_values", awkward_dir)
    )


def test_rate_refresh_is_atomic_and_idempotent(
    spark, data, awkward_dir, tmp_path, stop_at
):
    columns = ["currency", "month", "rate_units_per_usd"]
    updates_df = storage.materialize(data.fresh_rates())
    history = rates.RateHistory(spark, str(tmp_path))
    history.start_from(data.rates)
    stop_at("batch=1")
    with pytest.raises(SimulatedJobFailure):
        history.refresh(updates_df)
    assert_rows_equal(rows(history.read(), *columns), rows(data.rates, *columns))

    expected = rows(run_sql("monthly_rates_upsert", awkward_dir))
    assert_rows_equal(history.refresh(updates_df), expected)
    history.start_from(data.rates)
    assert_rows_equal(
        rows(history.refresh(updates_df), *columns), [row[:3] for row in expected]
    )
    with pytest.raises(ValueError, match="several rates"):
        history.refresh(updates_df.union(updates_df))


def test_export_loader_handles_failures_reruns_and_schema_evolution(
    spark, data, awkward_dir, tmp_path, stop_at
):
    loader = ExportLoader(spark, str(tmp_path))
    loader.load(data.deliveries.where(col("delivered_at") <= utc(2021, 1, 1)))
    initial_records = loader.tenders().toArrow()
    stop_at("ledger/batch=1")
    with pytest.raises(SimulatedJobFailure):
        loader.load(data.deliveries.where(col("delivered_at") <= utc(2021, 1, 4)))
    assert_tables_equal(loader.tenders(), initial_records)

    for _ in range(2):
        cli.main(["load-deliveries", "--data", awkward_dir, "--out", str(tmp_path)])
    expected_ledger = run_sql("tender_files_incremental_load", awkward_dir)
    assert_tables_equal(
        loader.ledger().select(*expected_ledger.column_names), expected_ledger
    )
    assert loader.tenders().count() == sum(expected_ledger["n_added"].to_pylist())
    assert "x.y" in set(loader.tenders().columns) - set(initial_records.column_names)
    assert loader.quarantine().count() == 2


def test_current_tenders_resume_after_failure_and_ignore_replayed_batch(
    spark, data, awkward_dir, tmp_path, stop_at
):
    expected = run_sql("current_tenders_upsert", awkward_dir)
    current = CurrentTenders(spark, str(tmp_path))
    stop_at("/current/", n=2)
    with pytest.raises(SimulatedJobFailure):
        current.catch_up(data.tenders, n_loads=5)
    assert 0 < current.read().count() < expected.num_rows

    current.catch_up(data.tenders, n_loads=2)
    cli.main(["update-current", "--data", awkward_dir, "--out", str(tmp_path)])
    assert_tables_equal(current.read().select(*expected.column_names), expected)
    assert_tables_equal(
        current.quarantine(), data.tenders.where("ocid IS NULL OR ocid = ''")
    )

    current.apply(2**60, data.tenders.where(col("loaded_at") < utc(2021, 3, 1)))
    assert_tables_equal(current.read().select(*expected.column_names), expected)


def test_split_by_arrival_assigns_each_row_to_exactly_one_batch(data):
    batches = list(split_by_arrival(data.deliveries, "delivered_at", 4))
    assert len(batches) == 4
    assert_rows_equal(
        [row for batch in batches for row in rows(batch, "file_id")],
        rows(data.deliveries, "file_id"),
    )


def test_cli_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "count_by_source: Bar chart" in capsys.readouterr().out
    cli.main(
        ["query", "count_by_source", "--data", awkward_dir, "--out", str(tmp_path)]
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/count_by_source"),
        run_sql("count_by_source", awkward_dir),
    )


def test_late_arriving_rows_are_merged_regardless_of_load_time(
    spark, data, awkward_dir, tmp_path
):
    current = CurrentTenders(spark, str(tmp_path))
    is_on_time = (col("row_id") % 2 == 0) & (col("loaded_at") > utc(2021, 3, 1))
    current.catch_up(data.tenders.where(is_on_time))
    current.catch_up(data.tenders)

    expected = run_sql("current_tenders_upsert", awkward_dir)
    assert_tables_equal(current.read().select(*expected.column_names), expected)
    assert_tables_equal(
        current.quarantine(), data.tenders.where("ocid IS NULL OR ocid = ''")
    )
    current.catch_up(data.tenders)
    assert len(list(tmp_path.glob("ledger/batch=*"))) == 2


@pytest.mark.parametrize(
    ("switch", "values"), [("", [200]), ("--lenient-dates", [200, 400, 900])]
)
def test_report_exports_writes_all_five_tables(spark, tmp_path, switch, values):
    (tmp_path / "130_main.csv").write_text(
        "date,tender_title,tender_value_amount,tender_value_currency\n"
        "2021-03-02 10:00:00,furniture,2000,UGX\n"
        "2021/03/02 10.00.00,furniture,4000,UGX\n"
        "20210401T010000+0300,furniture,9000,UGX\n"
        "2021-03-02,furniture,5000,UGX\n"
        "2021-03-02 10:00:00,rice,5000,NA\n"
    )
    (tmp_path / "rates.csv").write_text(
        "date,currency,rate_units_per_usd\n2021-03-01,UGX,10\n"
    )
    path_args = (
        f"--exports {tmp_path} --rates {tmp_path}/rates.csv --out {tmp_path}/out"
    )
    cli.main(f"report-exports {path_args} {switch}".split())

    def read_output(name: str, *columns: str):
        return rows(spark.read.parquet(f"{tmp_path}/out/{name}"), *columns)

    assert read_output("means") == [
        ("Uganda", 5, len(values), sum(values) / len(values))
    ]
    assert read_output("tender_counts") == [("Uganda", 5)]
    assert read_output("currency_fills") == [("130_main.csv", 5, 1, 0, 0, 1)]
    assert read_output("summary", "min_value", "max_value") == [(values[0], values[-1])]
    assert sum(n for (n,) in read_output("histogram", "n_values")) == len(values)


def test_answer_requests_looks_up_rate_for_each_input_record(
    spark, awkward_dir, tmp_path
):
    cross_rates = run_sql("cross_rates_daily", awkward_dir).to_pylist()
    ngn_usd = next(
        r
        for r in cross_rates
        if (r["base_currency"], r["dest_currency"]) == ("NGN", "USD")
    )
    day = str(ngn_usd["quote_date"])
    rate = ngn_usd["rate"]
    content = f'month,a.b,tender_value_currency\n{day} noon,"x, y",NGN\n1999-02,007,NGN\nsoon,,ngn\n'
    (tmp_path / "mine.csv").write_text(content)
    command = (
        f"answer-requests --data {awkward_dir} --out {tmp_path} --dest USD --requests"
    )
    cli.main([*command.split(), f"{tmp_path}/mine.csv"])

    header, first_row, *other_rows = read_csv_rows(tmp_path / "answers")
    assert header == ["month", "a.b", "tender_value_currency", "rate_date", "rate"]
    assert [*first_row[:-1], float(first_row[-1])] == [
        f"{day} noon",
        "x, y",
        "NGN",
        day,
        rate,
    ]
    assert other_rows == [
        ["1999-02", "007", "NGN", "1999-02-01", ""],
        ["soon", "", "ngn", "", ""],
    ]
    assert (tmp_path / "mine.csv").read_text() == content

    (tmp_path / "other.csv").write_text("month,currency\n2021-01,NGN\n")
    with pytest.raises(ValueError, match="tender_value_currency"):
        cli.main([*command.split(), f"{tmp_path}/other.csv"])
