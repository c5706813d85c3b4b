"""Select tenders for analysis by keyword and value range."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lower, when

from tenderfx.functions.text import (
    concat_text_columns,
    lowered_matches_any,
    matches_any,
)
from tenderfx.operators.sizes import collect_bounded

log = logging.getLogger(__name__)

MAIN_TEXT_COLUMNS = ("tender_title", "tender_description")
ALL_TEXT_COLUMNS = (*MAIN_TEXT_COLUMNS, "tender_additionalprocurementcategory")


@dataclass(frozen=True)
class Selection:
    """Tender filter criteria: keywords, the columns to search, and exclusive bounds on the USD value.

    Keywords are Java regular expressions. An empty keyword list matches every tender.
    """

    keywords: Sequence[str] = ("furniture",)
    columns: Sequence[str] = MAIN_TEXT_COLUMNS
    min_usd: float = 100
    max_usd: float = 10_000

    def __post_init__(self):
        if isinstance(self.keywords, str) or isinstance(self.columns, str):
            raise TypeError("keywords and columns must be lists, not single strings")

    def matches(self) -> Column:
        """Return a predicate that is true if any keyword occurs in the text, ignoring case."""
        return matches_any(concat_text_columns(self.columns), self.keywords or [""])

    def in_bounds(self, value_column: str = "value_usd") -> Column:
        """Return a predicate that is true if the value lies strictly between the bounds."""
        return (col(value_column) > self.min_usd) & (col(value_column) < self.max_usd)


FURNITURE = Selection()


def with_topics(
    tenders_df: DataFrame,
    keywords_df: DataFrame,
    columns: Sequence[str] = ALL_TEXT_COLUMNS,
) -> DataFrame:
    """Return one row per tender and ``topic`` with a matching ``keyword``.

    Keywords are inlined in the query plan, so all topics are matched in one scan without a
    cross join. Invalid regular expressions are logged and skipped.
    """
    keywords_by_topic = defaultdict(list)
    keyword_rows = collect_bounded(keywords_df.select("topic", "keyword"), "keywords")
    for topic, keyword in sorted(set(keyword_rows)):
        if _is_valid_java_regex(tenders_df.sparkSession, keyword):
            keywords_by_topic[topic].append(keyword)
        else:
            log.warning("ignoring invalid keyword %r of topic %r", keyword, topic)

    topic_exprs = [
        when(lowered_matches_any("_text", patterns), topic)
        for topic, patterns in keywords_by_topic.items()
    ]
    text_df = tenders_df.withColumn("_text", lower(concat_text_columns(columns)))
    tagged_df = text_df.withColumn(
        "topic", explode(array(*topic_exprs).cast("array<string>"))
    )
    return tagged_df.where(col("topic").isNotNull()).drop("_text")


def _is_valid_java_regex(spark: SparkSession, pattern: str) -> bool:
    """Check that the pattern compiles on the JVM, since Java regex syntax differs from Python's."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True
