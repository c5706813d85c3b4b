"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, and much of it is deliberately malformed.
"""

import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc

EDGE_CASE_DATES = [
    None,
    "",
    "2021",
    "2021-03-01",
    "2021-02-30T00:00:00Z",
    "2021-03-01T24:00:00Z",
    "2021-03-01T23:59:60Z",
    "2021-03-01T10:00:00Z\n",
    " 2021-03-01T10:00:00Z",
    "2021-03-01t10:00:00z",
    "2021-03-01T10:00:00+03",
    "2021-03-01T10:00:00+03:60",
    "2021-03-01T10:00:00+18:01",
    "2021-03-01T10:00:00+18:00",
    "2021-03-01T01:30:00+03:00",
    "2021-03-31T23:15:00.2509999999-0230",
    "2021-03-31T23:45:00-00:30",
    "2021-03-14 02:30:00",
    "1969-12-31T23:59:59.5Z",
    "0000-06-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "2126-01-22T12:50:00Z",
    "٢٠٢١-٠٣-٠١T10:00:00Z",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-0",
    "-7",
    "7.",
    ".5",
    "1e999",
    "1e-999",
    "2E+04",
    "e",
    "10-20",
]
EDGE_CASE_AMOUNTS += [
    "NGN 5,000",
    "KES 1,000",
    "1.234,56",
    "(500)",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
]
EDGE_CASE_AMOUNTS += ["1" + ",000" * 3000, "1 " + "a" * 20_000]
EDGE_CASE_CURRENCIES = [
    None,
    None,
    "",
    " ",
    "ngn",
    "NGN ",
    "TZS",
    "EUR",
    'a,"b"\nc',
    "NA",
    "#",
]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "furni",
    "ture",
    "Écoles\tMOBILIER",
    "écoles  mobilier ",
    "😀 desks",
]
PRICES = [None, math.nan, math.inf, 0.0, -1.0, 500.0, *[2.0, 2.0, 2.5, 3.0] * 4]
FILE_NAMES = [
    "1_main.csv",
    "1_main.csv",
    "2_main.csv",
    "3_main.csv",
    "unlisted.csv",
    "Kenya",
    "",
]
TICKER_MAP = [
    ("NGN=X", "NGN", "primary"),
    ("USDNGN=X", "NGN", "fallback"),
    ("KES=X", "KES", "primary"),
    ("USDKES=X", "KES", "fallback"),
    ("ZMW=X", "ZMW", "primary"),
    ("USDZMW=X", "ZMW", "fallback"),
    ("GHS=X", "GHS", "primary"),
    ("USDXOF=X", "XOF", "fallback"),
    ("USD=X", "USD", "primary"),
    ("EUR=X", "EUR", "extra"),
]
QUOTED_TICKERS = [
    "NGN=X",
    "USDNGN=X",
    "KES=X",
    "USDKES=X",
    "USDZMW=X",
    "USDXOF=X",
    "USD=X",
    "EUR=X",
    "?=X",
]
CSV_HEADER = "_link,ocid,date,tender_title,tender_value_amount,tender_value_currency"
CSV_RECORD = "1,p1,2021-03-05T10:00:00Z,Furniture,500,USD"
DELIVERED_FILES = [
    ("1_main.csv", f"{CSV_HEADER}\n{CSV_RECORD}\n"),
    ("1_main.csv", f"{CSV_HEADER}\n{CSV_RECORD}\n"),
    (
        "1_main.csv",
        f"\ufeff\r\n{CSV_HEADER.upper()}\r\n\r\n{CSV_RECORD}\r\n{CSV_RECORD},\r\n2,p2\r\n \r\n",
    ),
    ("1_main.csv", ""),
    (
        "1_main.csv",
        f'{CSV_HEADER},source\n"NA","",NA,"a ""b"", c\r\n\r\nfurniture\\", 7 ,NA ,x',
    ),
    ("2_main.csv", f"{CSV_HEADER}\n{CSV_RECORD}\n"),
    (
        "2_main.csv",
        '"tender_title","a,""b""",x.y,`z`,,ocid,OCID,file_id\n"""",1,2,3,4,5,6,7\n',
    ),
    ("2_main.csv", "release_date,x_link,only_in_header\n"),
    ("2_main.csv", "\ufeff\n\r\n"),
    ("2_main.csv", 'ocid\n""\n#1\n,\nNA\n'),
    ("../é a+b%20:[1]~main.csv", f"{CSV_HEADER}\n{CSV_RECORD}"),
    ("_domain.csv", f"release_date,{CSV_HEADER}\nx,{CSV_RECORD}"),
    ("é" * 200 + "main.csv", f"{CSV_HEADER},ı,i,*,values\n{CSV_RECORD}\0"),
    ("3_MAIN.CSV", f"{CSV_HEADER}\n{CSV_RECORD}\n"),
    ("3_awards.csv", "a\n1\n"),
    ("3_awards.csv", "a\n1\n"),
    ("1_main.csv", f"{CSV_HEADER}\n{CSV_RECORD}\n"),
]
KEYWORDS = [
    ("furniture", "furni ?ture"),
    ("furniture", "ÉCOLES"),
    ("furniture", "ÉCOLES"),
    ("furniture", "(unclosed"),
    ("broken", "[a"),
    ("goods", "desks|go+ds"),
    ("nothing", "ecoles"),
]


def _day(rng: Random) -> date:
    start_date = rng.choice([date(2020, 12, 29), date(2021, 2, 26), date(2021, 5, 30)])
    return start_date + timedelta(rng.randrange(14))


def _tenders(rng: Random) -> list[dict]:
    def sample_value(default, edge_cases: list):
        return default if rng.random() < 0.7 else rng.choice(edge_cases)

    tenders = []
    for _ in range(900):
        amount = rng.choice([100, 10_000, 600, 600, int(rng.lognormvariate(7, 2))])
        buyer = rng.randrange(60)
        tenders.append(
            {
                "source_file": rng.choice(FILE_NAMES),
                "ocid": sample_value(
                    f"p{rng.randrange(150)}", [None, "", "hot", "hot", "hot", "HOT"]
                ),
                "release_date": sample_value(f"{_day(rng)}T12:00:00Z", EDGE_CASE_DATES),
                "release_tag": rng.choice(
                    [None, "planning", "tender", "tender", "award"]
                ),
                "buyer_id": sample_value(f"b{buyer}", [None, "", "B1", "～", "😀"]),
                "buyer_name": sample_value(
                    None, ["", " ", f"Cité {buyer}", f" CITÉ\v{buyer + 1}"]
                ),
                "tender_title": sample_value("Office FURNITURE", EDGE_CASE_TITLES),
                "tender_description": rng.choice(EDGE_CASE_TITLES),
                "tender_status": rng.choice([None, "", "active"]),
                "tender_procurementmethod": rng.choice(
                    [None, "", " ", "open", " Open", "\topen"]
                ),
                "tender_mainprocurementcategory": rng.choice(
                    [None, "", "unknown", "goods"]
                ),
                "tender_additionalprocurementcategory": sample_value(None, ["goods"]),
                "tender_value_amount": sample_value(str(amount), EDGE_CASE_AMOUNTS),
                "tender_value_currency": sample_value(
                    rng.choice(["USD", "NGN", "KES"]), EDGE_CASE_CURRENCIES
                ),
                "tender_minvalue_currency": sample_value(
                    None, [*EDGE_CASE_CURRENCIES, "NGN"]
                ),
                "planning_budget_amount_currency": sample_value(
                    None, [*EDGE_CASE_CURRENCIES, "ZMW"]
                ),
                "tender_numberoftenderers": sample_value(
                    str(buyer % 4), [None, "03", "3+", "-1", "0.5"]
                ),
            }
        )
    singleton = {
        "source_file": "lone.csv",
        "tender_title": "furniture",
        "tender_value_amount": "300",
    }
    singleton |= {
        "release_date": "2021-03-05T00:00:00Z",
        "tender_value_currency": "USD",
    }
    tenders += [
        singleton | {"tender_numberoftenderers": "2"},
        *tenders[:40],
        *[tenders[3]] * 60,
    ]
    return [
        tender
        | {
            "row_id": n - 5,
            "x_link": rng.choice(["1", "x2", None]),
            "loaded_at": utc(2021, 1, 3, 12) + timedelta(hours=12 * rng.randrange(400)),
        }
        for n, tender in enumerate(tenders)
    ]


def _quotes(rng: Random) -> list[tuple]:
    boundary_dates = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2025, 12, 30),
        date(2025, 12, 31),
    ]
    bars = {}
    for _ in range(900):
        ticker = rng.choice(QUOTED_TICKERS)
        day = _day(rng) if rng.random() < 0.9 else rng.choice(boundary_dates)
        prices = [rng.choice(PRICES) for _ in range(3)]
        close = None if ticker == "KES=X" else rng.choice(PRICES)
        bars[ticker, day, utc(2021, 7, rng.randint(1, 9))] = (*prices, close)
    quotes = [(*key, *bar) for key, bar in bars.items()]
    return quotes + quotes[:50]


def _generate_panels(rng: Random) -> list[tuple]:
    label_formats = [
        "Close_{}",
        "Close-{}",
        "Close {}",
        "{} Close",
        "Adj Close_{}",
        "{} Adj Close",
        "Close",
    ]
    label_formats += ["close_{}", "Close_{}\n", "Close_{} Close", "Close_EUR"]
    panels = []
    for n in range(80):
        tickers = rng.choices([*QUOTED_TICKERS, None], k=rng.randrange(6))
        if n % 2:
            labels = rng.choices(
                ["Close", "Close", "Adj Close", "close", None], k=len(tickers) + 1
            )
        else:
            labels, tickers = [
                t and rng.choice(label_formats).format(t) for t in tickers
            ], None
        days = [
            {
                "quote_date": rng.choice([None, date(2019, 12, 31), *[_day(rng)] * 4]),
                "cells": rng.choice(
                    [None, *[rng.choices(PRICES, k=rng.randrange(7))] * 5]
                ),
            }
            for _ in range(rng.randrange(5))
        ]
        days += [None] * (n % 9 == 0) + days[:1] * (n % 4 == 0)
        panels.append((n, utc(2021, 7, 1 + n % 3), labels, tickers, days))
    return panels


def _generate_requests(rng: Random) -> list[tuple]:
    currencies = [None, "", "eur", "KES", "GHS", *["USD", "NGN", "EUR", "ZMW"] * 3]
    date_formats = [
        None,
        None,
        "",
        "{}",
        "{}",
        "{}T",
        "{} any\ntext",
        "{}x",
        "{}\n",
        "2021-02-30",
    ]
    requests = [
        (
            n,
            *rng.choices(currencies, k=2),
            date_format and date_format.format(_day(rng)),
        )
        for n, date_format in enumerate(rng.choices(date_formats, k=300))
    ]
    return requests + requests[:20]


def _generate_rates() -> list[tuple]:
    months = [
        date(2020, 11, 1),
        date(2020, 12, 1),
        *(date(2021, m, 1) for m in range(1, 8)),
    ]
    series = {
        "USD": [1.0] * 9,
        "NGN": [2.0, 3.0, None, 0.0, 4.0, 4.5, 400.0, math.nan, 5.0],
        "KES": [None, math.nan, -2.0, 1.5, math.inf, 1.6, 1.7],
    }
    return [
        (m, currency, rate)
        for currency, rates in series.items()
        for m, rate in zip(months, rates)
    ]


def _generate_table_rows() -> dict[str, list]:
    rng = Random(7)
    return {
        "tenders": _tenders(rng),
        "tender_files": [
            (n * 7000 - 7000, name, utc(2021, 1, 1 + n * 5 % 7), text)
            for n, (name, text) in enumerate(DELIVERED_FILES)
        ],
        "tender_labels": [
            (rng.randrange(-20, 400), rng.choice([True, False, None]))
            for _ in range(700)
        ],
        "fx_quotes": _quotes(rng),
        "quote_panels": _generate_panels(rng),
        "rate_requests": _generate_requests(rng),
        "monthly_rates": _generate_rates(),
        "rate_sheet": [
            (date(2010, 1, 1), None, math.nan, math.inf, 0.0, -1.0, 1e7, 0.1 + 0.2, 1.0)
        ],
        "source_legend": [
            ("1_main.csv", "Côte"),
            ("2_main.csv", "Côte"),
            ("3_main.csv", "Kenya"),
        ],
        "ticker_map": TICKER_MAP,
        "search_keywords": KEYWORDS,
    }


def _write_tables(output_dir: Path, like: str, rows_by_table: dict[str, list]) -> str:
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, like: str) -> str:
    """Write the edge-case tables as Parquet, using the table schemas in the ``like`` directory."""
    return _write_tables(output_dir, like, _generate_table_rows())


def write_empty_tables(output_dir: Path, like: str) -> str:
    """Write empty Parquet tables, using the table schemas in the ``like`` directory."""
    return _write_tables(
        output_dir, like, {name: [] for name in _generate_table_rows()}
    )
