"""Recover release timestamps in year-month-day formats that strict parsing turns into null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lpad,
    regexp_replace,
    rpad,
    split,
    when,
)

from tenderfx.functions.dates import parse_timestamp_utc
from tenderfx.functions.text import empty_to_null

# A date with an optional time and time zone. Separators are optional in the date and the time.
_DATE_PATTERN = r"(\d{4})(?:[-/. ](\d{1,2})[-/. ](\d{1,2})(?!\d)|(\d{2})(\d{2}))"
_TIME_PATTERN = (
    r"(?:(\d{1,2})[:.h](\d{2})(?:[:.](\d{2}))?|(\d{2})(\d{2})(\d{2})?)(?:[.,](\d++))?"
)
_TIMEZONE_PATTERN = r"\s*+(?:Z|UTC|GMT)?(?:([+-]\d{2}):?(\d{2})?)?"
LENIENT_TIMESTAMP_PATTERN = (
    rf"(?i)^\s*+{_DATE_PATTERN}(?:[T_, ]*+{_TIME_PATTERN}{_TIMEZONE_PATTERN})?\s*+\z"
)

# Maps the capture groups to nine pipe-delimited fields, from the year to the UTC offset minutes.
_FIELDS_REPLACEMENT = "$1|$2$4|$3$5|$6$9|$7$10|$8$11|$12|$13|$14"


def repair_release_timestamps(tenders: DataFrame) -> DataFrame:
    """Add a leniently parsed ``released_at`` and its parse ``status``.

    The status is ``iso`` if strict parsing succeeds, in which case that result is used unchanged;
    ``recovered`` for other formats; ``date_only`` for a date with no time, taken as midnight UTC;
    otherwise ``missing`` or ``unreadable``. Day-first dates stay unreadable because they cannot be
    reliably distinguished from month-first dates.
    """
    raw_date = col("release_date")
    is_recoverable = col("_strict").isNull() & raw_date.rlike(LENIENT_TIMESTAMP_PATTERN)
    fields = split(
        regexp_replace(raw_date, LENIENT_TIMESTAMP_PATTERN, _FIELDS_REPLACEMENT), r"\|"
    )
    status = (
        when(col("_strict").isNotNull(), "iso")
        .when(empty_to_null(raw_date).isNull(), "missing")
        .when(col("released_at").isNull(), "unreadable")
        .when(col("_fields")[3] == "", "date_only")
        .otherwise("recovered")
    )
    return (
        tenders.withColumn("_strict", parse_timestamp_utc(raw_date))
        .withColumn("_fields", when(is_recoverable, fields))
        .withColumn("_iso", _format_iso_timestamp(col("_fields")))
        .withColumn("released_at", coalesce("_strict", parse_timestamp_utc("_iso")))
        .withColumn("status", status)
        .drop("_strict", "_fields", "_iso")
    )


def _format_iso_timestamp(fields: Column) -> Column:
    padded_fields = [lpad(fields[i], 2, "0") for i in range(1, 6)]
    offset = [rpad(fields[7], 3, "+00"), lpad(fields[8], 2, "0")]
    iso = format_string(
        "%s-%s-%sT%s:%s:%s.%s0%s%s", fields[0], *padded_fields, fields[6], *offset
    )
    return when(fields.isNotNull(), iso)
