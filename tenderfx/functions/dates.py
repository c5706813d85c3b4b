"""Timestamp and date key expressions. Day and month boundaries are always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from tenderfx.functions.names import as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Patterns for the components of an ISO 8601 timestamp. Year 0000 is rejected as invalid.
ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIME = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d++)?"
ISO_OFFSET = r"(?:Z|[+-]\d{2}:?\d{2})"


def normalize_utc_offset(text: Column | str) -> Column:
    """Normalize a trailing offset to four digits: ``Z`` to ``+0000``, ``+03:00`` to ``+0300``."""
    with_numeric_offset = regexp_replace(as_column(text), r"Z\z", "+0000")
    return regexp_replace(with_numeric_offset, r"(?<=[+-]\d\d):(?=\d\d\z)", "")


def standardize_separators(text: Column | str) -> Column:
    """Reformat a year-to-second timestamp as ISO 8601 if only its separators differ.

    Each separator may be one of ``-/.:T``, a space or absent. Fractional seconds, offsets and
    non-matching strings are left unchanged.
    """
    pattern = "[-/.:T ]?".join([r"^(\d{4})", *[r"(\d{2})"] * 5])
    return regexp_replace(as_column(text), pattern, "$1-$2-$3T$4:$5:$6")


def parse_timestamp_utc(text: Column | str) -> Column:
    """Parse an ISO timestamp with seconds, defaulting to UTC. Return null for other formats.

    A plain Spark cast would also accept a bare date or year, and would interpret a timestamp
    without an offset in the session time zone.
    """
    text = as_column(text)
    has_offset = text.rlike(rf"^{ISO_DATE}{ISO_TIME}{ISO_OFFSET}\z")
    lacks_offset = text.rlike(rf"^{ISO_DATE}{ISO_TIME}\z")
    with_offset = when(has_offset, text).when(lacks_offset, concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def parse_date_key(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD``, ignoring any suffix after ``T`` or a space. Return null if invalid."""
    return regexp_extract(as_column(text), rf"^({ISO_DATE})(?:[T ]|\z)", 1).try_cast(
        "date"
    )


def parse_day_or_month(text: Column | str) -> Column:
    """Parse like ``parse_date_key``, also accepting ``YYYY-MM`` as the first day of the month."""
    return parse_date_key(regexp_replace(as_column(text), r"^\d{4}-\d{2}\z", "$0-01"))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(as_column(instant)) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(instant), "week")


def more_than_hours_apart(start: Column | str, end: Column | str, hours: int) -> Column:
    """Return true if ``end`` is strictly more than ``hours`` hours after ``start``."""
    elapsed_micros = unix_micros(as_column(end)) - unix_micros(as_column(start))
    return elapsed_micros > hours * MICROS_PER_HOUR
