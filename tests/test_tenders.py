"""Tests for tender cleaning, filtering and currency conversion on small, known inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import format_string, lit

from tenderfx.operators import columns, conversion
from tenderfx.operators.cleaning import (
    CURRENCY_COLUMNS,
    clean_tenders,
    coalesced_currency,
)
from tenderfx.operators.selection import FURNITURE, Selection, with_topics
from tests.helpers import assert_rows_equal, rows


def create_string_df(spark, column_names, records):
    return spark.createDataFrame(
        records, ", ".join(f"`{name}` string" for name in column_names)
    )


@pytest.fixture
def legend(spark):
    return create_string_df(
        spark, ["source_file", "country"], [("1_main.csv", "Kenya")]
    )


@pytest.fixture
def tenders(spark):
    column_names = ["source_file", "release_date", *CURRENCY_COLUMNS, "lots.count"]
    return create_string_df(
        spark,
        column_names,
        [("1_main.csv", "2021-03-01T01:30:00+03:00", None, "KES", "USD", "07")],
    )


def test_clean_tenders_skips_missing_optional_columns_and_preserves_extra_columns(
    tenders, legend
):
    cleaned_df = clean_tenders(tenders, legend)
    assert dict(zip(cleaned_df.columns, rows(cleaned_df)[0])) == {
        "source_file": "1_main.csv",
        "lots.count": "07",
        "released_at": datetime(2021, 2, 28, 22, 30),
        "currency": "KES",
        "month": date(2021, 2, 1),
        "source": "Kenya",
    }


@pytest.mark.parametrize("name", ["release_date", *CURRENCY_COLUMNS])
def test_clean_tenders_raises_on_missing_required_column(tenders, legend, name):
    with pytest.raises(ValueError, match=name):
        clean_tenders(tenders.drop(name), legend)


def test_rename_column_raises_on_missing_column(tenders):
    with pytest.raises(ValueError, match="nothing"):
        columns.rename_column(tenders, "nothing", "something")


def test_unions_different_schemas_after_conforming_types(spark):
    first_df = spark.createDataFrame(
        [(1, 20, True)], "amount int, code int, flag boolean"
    )
    second_df = spark.createDataFrame(
        [("A1", "USD 2,500")], "code string, amount string"
    )
    conformed_dfs = [
        columns.conform_types(df, ["amount", "absent"])
        for df in (first_df, second_df, second_df)
    ]
    expected = [(1.0, "20", "true"), (2500.0, "A1", None), (2500.0, "A1", None)]
    assert_rows_equal(columns.union_by_name(conformed_dfs), expected)


def test_coalesced_currency_preserves_empty_string(spark):
    df = create_string_df(
        spark, CURRENCY_COLUMNS, [(None, None, "USD"), ("", "KES", None), (None,) * 3]
    )
    assert rows(df.select(coalesced_currency())) == [("USD",), ("",), (None,)]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (FURNITURE, [True, True, False, False]),
        (Selection(keywords=["ni tu", "^ $"]), [False, False, True, True]),
        (Selection(columns=["tender_title"]), [True, False, False, False]),
        (Selection(keywords=[]), [True, True, True, True]),
    ],
)
def test_keywords_match_against_concatenated_columns(spark, selection, expected):
    texts = [
        ("FURNITURE", None),
        (None, "x" * 60_000 + "furnitures"),
        ("furni", "ture"),
        (None, None),
    ]
    df = create_string_df(spark, FURNITURE.columns, texts)
    assert [
        is_match for (is_match,) in rows(df.select(selection.matches()))
    ] == expected


def test_selection_rejects_bare_string_as_keywords():
    with pytest.raises(TypeError):
        Selection(keywords="furniture")


def test_value_bounds_are_exclusive(spark):
    values_df = spark.createDataFrame([100.0, 100.01, 9999.99, 10000.0, None], "double")
    assert rows(values_df.toDF("value_usd").where(FURNITURE.in_bounds())) == [
        (100.01,),
        (9999.99,),
    ]


def test_with_topics_tags_once_per_topic_and_logs_invalid_keywords(spark, caplog):
    topic_keywords = [
        ("seats", "chair"),
        ("seats", "stool"),
        ("seats", "(x"),
        ("wood", "oak"),
        ("none", "*"),
    ]
    tenders = create_string_df(
        spark, ["title"], [("Oak chairs and stools",), ("steel",)]
    )
    tagged_df = with_topics(
        tenders,
        create_string_df(spark, ["topic", "keyword"], topic_keywords),
        ["title"],
    )
    assert_rows_equal(rows(tagged_df, "topic"), [("seats",), ("wood",)])
    assert "(x" in caplog.text


def test_with_topics_supports_thousands_of_keywords_per_topic(spark):
    topic_keywords = [("parts", f"part {n}x" + "+" * (n % 2)) for n in range(2000)]
    tenders = create_string_df(
        spark, ["title"], [("Part 1999XX",), ("part 4x",), ("part 2000x",)]
    )
    tagged_df = with_topics(
        tenders,
        create_string_df(spark, ["topic", "keyword"], topic_keywords),
        ["title"],
    )
    assert_rows_equal(tagged_df, [("Part 1999XX", "parts"), ("part 4x", "parts")])


def test_last_close_is_forward_filled_for_seven_days_and_never_backfilled(spark):
    daily_rates = spark.createDataFrame(
        [("NGN", date(2021, 3, 2), 2.0), ("NGN", date(2021, 3, 4), 4.0)],
        "currency string, quote_date date, rate_units_per_usd double",
    )
    tenders = spark.range(1, 13).select(
        format_string("2021-03-%02dT00:00:00Z", "id")
        .cast("timestamp")
        .alias("released_at"),
        lit("NGN").alias("currency"),
        lit(8.0).alias("amount"),
    )
    converted_df = conversion.convert_at_last_close(tenders, daily_rates).orderBy(
        "released_at"
    )
    assert [value for (value,) in rows(converted_df, "value_usd")] == [
        None,
        4,
        4,
        *[2] * 8,
        None,
    ]
