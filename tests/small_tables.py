"""Builders for small synthetic tables whose expected results can be computed by hand.

By default, a tender is for furniture in Kenya in March 2021, at an exchange rate of 100 KES per
USD.
"""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2021, month, 1) for month in range(1, 6))

LOOKUP_TABLES = {
    "source_legend": [("a.csv", "Kenya"), ("b.csv", "Kenya")],
    "monthly_rates": [(MARCH, "KES", 100.0)],
    "ticker_map": [
        ("KES=X", "KES", "primary"),
        ("USDKES=X", "KES", "fallback"),
        ("NGN=X", "NGN", "primary"),
        ("EUR=X", "EUR", "extra"),
    ],
}


def march_date(day: int) -> date:
    """Return the given day of March 2021. March 1 is a Monday."""
    return date(2021, 3, day)


def tender(
    amount="20000",
    currency="KES",
    at="2021-03-10T12:00:00Z",
    title="Furniture",
    **overrides,
):
    return {
        "source_file": "a.csv",
        "loaded_at": utc(2021, 4, 1),
        "tender_value_amount": amount,
        "tender_value_currency": currency,
        "release_date": at,
        "tender_title": title,
    } | overrides


def closes(
    close_by_day: dict[int, float | None], ticker="KES=X", fetched_on=1
) -> list[tuple]:
    """Build close-only daily price bars for March 2021, fetched on day ``fetched_on`` of April."""
    fetched_at = utc(2021, 4, fetched_on)
    return [
        (ticker, march_date(day), fetched_at, None, None, None, close)
        for day, close in close_by_day.items()
    ]


def write_small_tables(folder: Path, like: str, **tables: list) -> str:
    """Write Parquet tables using the schemas in directory ``like``; tender row IDs start at 1."""
    for name, rows in (LOOKUP_TABLES | tables).items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        if name == "tenders":
            records = [{"row_id": row_id} | row for row_id, row in enumerate(rows, 1)]
        else:
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
