"""Expressions for searching and normalizing free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)

from tenderfx.functions.names import as_column

# Keywords that are safe to lowercase: Latin letters only, with no escapes, flags or ranges.
_PLAIN_WORDS = re.compile(r"[A-Za-zÀ-ÿ0-9 '-]*")
_PLAIN_PATTERN = re.compile(r"(?!.*\(\?)[A-Za-zÀ-ÿ0-9 '?+*.|()\[\]]*")


def concat_text_columns(columns: Sequence[Column | str]) -> Column:
    """Concatenate columns with spaces. Nulls count as empty strings and keep their separator."""
    return concat_ws(" ", *[coalesce(as_column(column), lit("")) for column in columns])


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain overflows the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])


def matches_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return true if any keyword (a Java regex) matches anywhere in the text, ignoring case."""

    def match_keyword(keyword: str) -> Column:
        needs_unicode = not keyword.isascii() or "\\" in keyword
        return as_column(text).rlike(("(?iu)" if needs_unicode else "(?i)") + keyword)

    return _balanced_or([match_keyword(keyword) for keyword in keywords])


def lowered_matches_any(
    lowercase_text: Column | str, keywords: Sequence[str]
) -> Column:
    """Match like ``matches_any`` on already lowercased text, several times faster per keyword."""
    lowercase_text = as_column(lowercase_text)

    def match_keyword(keyword: str) -> Column:
        if _PLAIN_WORDS.fullmatch(keyword):
            return lowercase_text.contains(keyword.lower())
        if _PLAIN_PATTERN.fullmatch(keyword):
            return lowercase_text.rlike(keyword.lower())
        return matches_any(lowercase_text, [keyword])

    return _balanced_or([match_keyword(keyword) for keyword in keywords])


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def fill_unknown(text: Column | str) -> Column:
    """Replace null or empty strings with ``unknown``."""
    return coalesce(empty_to_null(text), lit("unknown"))


def normalize_name(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of ASCII whitespace to one space and trim the ends."""
    return trim(regexp_replace(lower(as_column(text)), r"\s+", " "))


def fold_case(text: Column | str) -> Column:
    """Case-fold the text, including letters such as ß whose spelling changes in uppercase."""
    # The no-op concat stops the optimizer from eliminating the inner upper().
    return lower(concat(upper(as_column(text)), lit("")))


def words(text: Column | str) -> Column:
    """Tokenize the text into maximal runs of Unicode letters, preserving order."""
    return regexp_extract_all(as_column(text), lit(r"\p{L}+"), 0)
