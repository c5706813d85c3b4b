"""Tests for date and amount repair. The unusual and malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import lit

from tenderfx.operators.amount_repair import repair_amounts
from tenderfx.operators.cleaning import CURRENCY_COLUMNS, parse_tenders
from tenderfx.operators.conversion import convert_to_usd, parse_and_convert_tenders
from tenderfx.operators.date_repair import repair_release_timestamps
from tenderfx.operators.recovery import compare_with_repairs
from tenderfx.plans.quality import queries
from tests.helpers import assert_rows_equal, rows, run_sql

RATE_SCHEMA = "currency string, month date, rate_units_per_usd double"


def collect_recovered_times(spark, texts) -> list[tuple]:
    df = spark.createDataFrame([(text,) for text in texts], "release_date string")
    return rows(repair_release_timestamps(df), "released_at", "status")


def test_recovers_timestamps_in_non_iso_formats(spark):
    formats = [
        "%Y/%m/%d %H:%M:%S",
        "%Y%m%d%H%M%S",
        "%Y.%m.%d %H.%M.%S",
        " %Y%m%dT%H%M%SZ\n",
    ]
    times = [datetime(2016, 1, 1) + timedelta(seconds=7_654_321 * n) for n in range(40)]
    texts = [time.strftime(fmt) for time in times for fmt in formats]
    assert collect_recovered_times(spark, texts) == [
        (time, "recovered") for time in times for _ in formats
    ]


def test_lenient_date_parsing_applies_offsets_and_rejects_ambiguous_or_invalid_input(
    spark,
):
    cases = {
        "2021-03-01T01:30:00+03:00": (datetime(2021, 2, 28, 22, 30), "iso"),
        "2021/3/1 1:30 +03": (datetime(2021, 2, 28, 22, 30), "recovered"),
        "2021-03-01T10:00Z": (datetime(2021, 3, 1, 10), "recovered"),
        "2021-03-01 10:00:00,25 GMT-02:30": (
            datetime(2021, 3, 1, 12, 30, 0, 250_000),
            "recovered",
        ),
        "2021-03-01": (datetime(2021, 3, 1), "date_only"),
        "": (None, "missing"),
        None: (None, "missing"),
    }
    unparseable = [
        "06/04/2016 01:00",
        "2021",
        "2021/02/30 10:00",
        "2021-03-01T25:00:00Z",
        "soon|$1",
    ]
    cases |= dict.fromkeys(unparseable, (None, "unreadable"))
    assert dict(zip(cases, collect_recovered_times(spark, cases))) == cases


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_lenient_date_parsing_is_superset_of_strict_parsing(request, spark, data):
    data_dir = request.getfixturevalue(data)
    strict = dict(rows(run_sql("tenders_clean", data_dir), "row_id", "released_at"))
    lenient = dict(
        rows(queries.release_dates_lenient(spark, data_dir), "row_id", "released_at")
    )
    assert lenient.keys() == strict.keys() and lenient != strict
    assert all(
        time is None or lenient[row_id] == time for row_id, time in strict.items()
    )


def repair(spark, amounts_by_publisher: dict[str, list]) -> dict:
    """Repair USD amounts and return {(publisher, raw text): (repaired amount, repair type)}."""
    pairs = [
        (publisher, text)
        for publisher, texts in amounts_by_publisher.items()
        for text in texts
    ]
    tenders = spark.createDataFrame(
        [(row_id, *pair, "2021-03-05T00:00:00Z") for row_id, pair in enumerate(pairs)],
        "row_id long, source_file string, tender_value_amount string, release_date string",
    ).withColumns(dict.fromkeys(CURRENCY_COLUMNS, lit("USD")))
    rates = spark.createDataFrame([("USD", date(2021, 3, 1), 1.0)], RATE_SCHEMA)
    repaired_df = repair_amounts(convert_to_usd(parse_tenders(tenders), rates))
    column_names = ["source_file", "tender_value_amount", "repaired_amount", "repair"]
    return {row[:2]: row[2:] for row in rows(repaired_df, *column_names)}


def test_repairs_and_classifies_unambiguous_amounts(spark):
    cases = {
        "12,500.00": (12_500, "none"),
        "8\xa0900\xa0000": (8_900_000, "none"),
        "12,34,567": (1_234_567, "none"),
        "170,000/=": (170_000, "none"),
        "1.36e+07": (13_600_000, "none"),
        "-212": (-212, "none"),
        "KES 1,000.50": (1000.5, "surrounding_text"),
        "900 EUR": (900, "surrounding_text"),
        "Ksh.500": (500, "surrounding_text"),
        "2.864.277,54": (2_864_277.54, "separators"),
        "1.200.000": (1_200_000, "separators"),
        "790,00": (790, "separators"),
        "(500)": (-500, "sign"),
        "3,000 - 5,000": (4000, "range"),
        "1m to 2m": (1_500_000, "range"),
        ".25m": (250_000, "unit"),
        "1.2.3": (None, "unreadable"),
        "lot 2: 500": (None, "unreadable"),
        "see annex": (None, "unreadable"),
        "1e999": (None, "unreadable"),
        "": (None, "missing"),
        None: (None, "missing"),
    }
    assert repair(spark, {"a": list(cases)}) == {
        ("a", text): expected for text, expected in cases.items()
    }


def test_resolves_ambiguous_amounts_from_publisher_conventions(spark):
    plain_amounts = [str(n * 1000) for n in range(2, 30)]
    repaired = repair(
        spark,
        {
            "points": [f"{n}.50" for n in range(100, 400, 10)] + ["6,750", "6.750"],
            "commas": [f"{n},50" for n in range(100, 400, 10)] + ["6,750", "6.750"],
            "large": [*plain_amounts, "6,750", "6.750", "2m"],
            "big lots": [
                *map(str, range(100, 90_000, 900)),
                *(f"1.{n}m" for n in range(30)),
            ],
            "own words": plain_amounts
            + [f"{n}{unit}" for n in range(5, 25) for unit in ("M", " elfu")],
        },
    )
    expected = {
        ("points", "6,750"): 6750,
        ("points", "6.750"): 6.75,
        ("commas", "6,750"): 6.75,
        ("commas", "6.750"): 6750,
        ("large", "6,750"): 6750,
        ("large", "6.750"): 6750,
        ("large", "2m"): 2_000_000,
        ("big lots", "1.5m"): 1_500_000,
        ("own words", "12M"): 12_000,
        ("own words", "12 elfu"): 12_000,
    }
    assert {key: repaired[key][0] for key in expected} == expected


def test_amounts_round_trip_through_publisher_number_formats(spark):
    separator_swap = str.maketrans(",.", ".,")
    formatters = {
        "english": lambda value: f"KES {value:,}",
        "german": lambda value: f"{value:,} €".translate(separator_swap),
        "french": lambda value: f"{value:,}".replace(",", " ").replace(".", ","),
        "terse": lambda value: f"{value / 1000}k",
    }
    rng = Random(5)
    values = [
        int(rng.lognormvariate(10, 1.5)) + rng.choice([0, 0.25]) for _ in range(200)
    ]
    repaired = repair(
        spark,
        {name: list(map(formatter, values)) for name, formatter in formatters.items()},
    )
    for name, formatter in formatters.items():
        assert [
            repaired[name, formatter(value)][0] for value in values
        ] == pytest.approx(values)


def test_combined_repairs_recover_malformed_tenders(spark):
    raw_records = [
        ("2021-01-05T00:00:00Z", "3000", "KES"),
        ("2021/01/05 00:00", "3000", "KES"),
        ("2021-01-05T00:00:00Z", "KES 3,000.00", "KES"),
        ("2021-01-05T00:00:00Z", "3000", " kes"),
        ("2021-02-05T00:00:00Z", "3000", "KES"),
        ("20210205", "3.000,00", ""),
        ("soon", "3000", "KES"),
    ]
    column_names = ["release_date", "tender_value_amount", "tender_value_currency"]
    common_fields = {
        "source_file": "a",
        "tender_title": "furniture",
        "tender_description": "",
    }
    common_fields |= dict.fromkeys(CURRENCY_COLUMNS[1:], "KES")
    tenders = spark.createDataFrame(
        [(*record, *common_fields.values()) for record in raw_records],
        [*column_names, *common_fields],
    )
    rates = spark.createDataFrame(
        [("KES", date(2021, month, 1), 10.0) for month in (1, 3)], RATE_SCHEMA
    )
    legend = spark.createDataFrame([("a", "Kenya")], ["source_file", "country"])

    comparison = compare_with_repairs(
        parse_and_convert_tenders(tenders, legend, rates), rates
    )
    assert rows(comparison) == [("Kenya", 7, 1, 300.0, 6, 300.0)]


def test_strict_comparison_metrics_match_main_report(spark, sample_dir):
    comparison = (
        queries.repaired_value_by_country(spark, sample_dir)
        .where("n_strict > 0")
        .toArrow()
    )
    report = run_sql("furniture_value_report", sample_dir)
    strict_rows = rows(comparison, "source", "n_strict", "mean_strict_usd")
    assert_rows_equal(
        strict_rows, rows(report, "source", "n_tenders", "mean_value_usd")
    )
    assert sum(comparison["n_repaired"].to_pylist()) > sum(
        comparison["n_strict"].to_pylist()
    )
