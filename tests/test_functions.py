"""Tests for column expressions. The malformed amounts, dates and CSV inputs are synthetic."""

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lower, transform

from tenderfx.functions import csv_text, dates, numbers, text
from tests.helpers import rows


def apply(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        result for (result,) in rows(df.select(function(col("value")).alias("result")))
    ]


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_clean_number_keeps_only_numeric_characters(spark):
    valid = {
        "1,234.50": 1234.5,
        "NGN 5,000": 5000,
        "1e+05": 1e5,
        "-7": -7,
        ".5": 0.5,
        "7.": 7,
    }
    misparsed = {"1.234,56": 1.23456, "(500)": 500, "1e-999": 0, "0x10": 10}
    invalid = [
        "KES 1,000",
        "100 KES",
        "10-20",
        "1.2.3",
        "3+",
        "n/a",
        "NaN",
        "1e999",
        "",
        None,
    ]
    assert_function_outputs(
        spark, numbers.clean_number, valid | misparsed | dict.fromkeys(invalid)
    )


def test_finite_replaces_only_nan_and_infinity_with_null(spark):
    finite_values = [0.1, -3.0, 0.0, 1.7e308, 5e-324]
    values = [*finite_values, math.nan, math.inf, -math.inf, None]
    assert apply(spark, numbers.finite, values, "double") == [
        *finite_values,
        None,
        None,
        None,
        None,
    ]


def test_parse_timestamp_requires_all_fields_and_defaults_to_utc(spark):
    valid = {
        "2021-03-01T01:30:00+03:00": datetime(2021, 2, 28, 22, 30),
        "2021-03-31T23:15:00.2500009-0200": datetime(2021, 4, 1, 1, 15, 0, 250_000),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2020-02-29T00:00:00Z": datetime(2020, 2, 29),
    }
    invalid = [
        "2021-03-01",
        "2021",
        "2021-02-30T00:00:00Z",
        "2021-03-01T10:00Z",
        "soon",
        None,
    ]
    invalid += [
        "2021-03-01T10:00:00+19:00",
        "2021-03-01T10:00:00Z\n",
        "2021-03-01T10:00:00.",
    ]
    assert_function_outputs(
        spark, dates.parse_timestamp_utc, valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (dates.utc_day, [date(2021, 2, 28), date(2021, 3, 1), date(1969, 12, 31)]),
        (dates.utc_month, [date(2021, 2, 1), date(2021, 3, 1), date(1969, 12, 1)]),
        (dates.utc_week, [date(2021, 2, 22), date(2021, 3, 1), date(1969, 12, 29)]),
    ],
)
def test_date_keys_use_utc(spark, key, expected):
    timestamps = [
        "2021-03-01T01:30:00+03:00",
        "2021-03-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    assert (
        apply(spark, lambda value: key(dates.parse_timestamp_utc(value)), timestamps)
        == expected
    )


def test_only_trailing_utc_offset_is_normalized(spark):
    cases = {"T01:30:00Z": "T01:30:00+0000", "T01:30:00-03:30": "T01:30:00-0330"}
    assert_function_outputs(
        spark,
        dates.normalize_utc_offset,
        cases | {"Z 01:30:00": "Z 01:30:00", None: None},
    )


def test_parse_date_key_allows_time_suffix(spark):
    valid = dict.fromkeys(
        ["2021-03-01", "2021-03-01T", "2021-03-01 noon"], date(2021, 3, 1)
    )
    invalid = dict.fromkeys(
        ["2021-03", "2021-02-30", "2021-03-011", "2021-03-01\n", "", None]
    )
    assert_function_outputs(spark, dates.parse_date_key, valid | invalid)


def test_fold_case_handles_special_unicode_case_mappings(spark):
    assert_function_outputs(
        spark, text.fold_case, dict.fromkeys(["große µl", "GROSSE ΜL"], "grosse μl")
    )


def test_normalize_name_changes_only_case_and_ascii_whitespace(spark):
    cases = {
        " CITÉ\t\n Council ": "cité council",
        "a\xa0b": "a\xa0b",
        " ": "",
        None: None,
    }
    assert_function_outputs(spark, text.normalize_name, cases)


@pytest.mark.parametrize(
    ("keywords", "matching"),
    [
        (["VÉHICULE"], {"Véhicules"}),
        (["m[eé]dic", "test +kit"], {"MÉDICAL", "Test  Kits"}),
        (["µl"], {"50 ΜL"}),
        ([r"\d\S"], {"50 ΜL"}),
        (["^[A-N]é"], {"MÉDICAL"}),
        ([], set()),
    ],
)
def test_keyword_matchers_are_case_insensitive_and_accent_sensitive(
    spark, keywords, matching
):
    texts = ["Véhicules", "vehicule", "MÉDICAL", "Test  Kits", "50 ΜL", ""]
    cases = {value: value in matching for value in texts}
    assert_function_outputs(
        spark, lambda value: text.matches_any(value, keywords), cases
    )
    assert_function_outputs(
        spark, lambda value: text.lowered_matches_any(lower(value), keywords), cases
    )


def split_file(value):
    return transform(csv_text.records(value), csv_text.header_names)


CELLS = st.text(alphabet='ab,"\n\r\\ é#', max_size=5)
CSV_FILES = st.tuples(
    st.lists(st.lists(CELLS, min_size=1, max_size=4), max_size=5),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
    st.sampled_from(["", "\ufeff"]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(files=st.lists(CSV_FILES, min_size=25, max_size=25))
def test_csv_round_trip_preserves_records(spark, files):
    texts = []
    for records, quoting, line_terminator, bom in files:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            records
        )
        texts.append(bom + buffer.getvalue())
    assert apply(spark, split_file, texts) == [records for records, *_ in files]


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    assert apply(spark, split_file, ['5" pipe,1\nvalve,2']) == [
        [['5" pipe', "1"], ["valve", "2"]]
    ]


def test_long_cells_and_records_are_not_truncated(spark):
    cell = 'say "hi",\n' * 100_000
    record = '"' + cell.replace('"', '""') + '"' + ",x" * 50_000
    assert apply(spark, split_file, [record]) == [[[cell, *["x"] * 50_000]]]
