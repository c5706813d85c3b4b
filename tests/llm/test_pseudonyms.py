"""Tests for format-preserving pseudonymization. All PII and secrets here are synthetic."""

import re
from datetime import date
from ipaddress import IPv6Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderfx.llm.feistel import Permutation
from tenderfx.llm.pseudonyms import PiiRewriter, pseudonymize, restore
from tenderfx.llm.queries import pseudonymized_documents
from tests.helpers import assert_rows_equal, rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, generate_text

FORWARD = PiiRewriter("made up")
BACKWARD = PiiRewriter("made up", inverse=True)
VALID_PII = {
    "email": ["Jo.Núñez+7@mail3.example.com"],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "BE68 5390 0754 7034",
    ],
    "phone": ["+1 (202) 555-0147", "202.555.0147", "+44 20 7946 0958"],
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "ssn": ["219-09-9999"],
    "ip": ["192.0.2.77"],
    "ipv6": ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"],
    "date": [
        "1984-02-29",
        "13.11.2001",
        "02/28/1999",
        "28/02/1999",
        "2001.11.13",
        "05/May/1999",
    ],
}
INVALID_PII = [
    *[
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-09-9999",
        "192.0.2.256",
        "1.2.3.4.5",
    ],
    *["1985-02-29", "1492-10-12", "Version 2.0.", "x4111111111111111", "12,500.00"],
    *[
        "@home",
        "+1 2",
        "2020:10:15:30",
        "rows[2000::3]",
        "31st of Feb 2020",
        "Marx 12, 2020",
    ],
]


def pseudonym(text: str) -> str:
    return FORWARD.rewrite(text)[0]


def get_format_pattern(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_permutation_is_bijective_and_invertible(size):
    permuted = [Permutation(b"key").number(value, size, "t") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    inverse = Permutation(b"key", inverse=True)
    assert [inverse.number(value, size, "t") for value in permuted] == list(range(size))


@pytest.mark.parametrize(
    ("kind", "value"), [(k, v) for k, values in VALID_PII.items() for v in values]
)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"é😀 {value} BIC.\nend"
    rewritten, findings = FORWARD.rewrite(text)
    assert findings == [(kind, 3, rewritten[3 : 3 + len(value)])]
    assert value not in rewritten and get_format_pattern(
        rewritten
    ) == get_format_pattern(text)
    assert BACKWARD.rewrite(rewritten)[0] == text
    assert PiiRewriter("another secret").rewrite(text)[0] != rewritten


@pytest.mark.parametrize("text", INVALID_PII)
def test_invalid_pii_is_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


@pytest.mark.parametrize("kind", ["phone", "card"])
def test_number_pseudonym_is_consistent_across_formats(kind):
    assert (
        len(
            {re.sub(r"\D", "", pseudonym(value))[-10:] for value in VALID_PII[kind][:2]}
        )
        == 1
    )


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    def format_variants(d: date) -> str:
        return f"{d}T10:00, {d:%d.%m.%Y}, {d:%m/%d/%Y}, {d:%B} {d.day}, {d.year}; {d.day} {d:%B %Y}"

    assert pseudonym(format_variants(day)) == format_variants(
        date.fromisoformat(pseudonym(str(day)))
    )
    assert BACKWARD.rewrite(pseudonym(format_variants(day)))[0] == format_variants(day)


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_preserves_abbreviated_month_and_ordinal_formats(day):
    def format_variants(d: date) -> str:
        suffix = (
            "th"
            if 4 <= d.day <= 20
            else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
        )
        return f"{d:%d-%b-%Y}; {d:%b}. {d.day} {d.year}; the {d.day}{suffix} of {d:%B}, {d.year}"

    assert pseudonym(format_variants(day)) == format_variants(
        date.fromisoformat(pseudonym(str(day)))
    )
    assert BACKWARD.rewrite(pseudonym(format_variants(day)))[0] == format_variants(day)


@pytest.mark.parametrize(
    "ends",
    [
        ("13.01.2020", "15.02.2020"),
        ("2020-01-13", "2020-02-15"),
        ("192.0.2.1", "192.0.2.9"),
    ],
)
def test_replaces_both_range_endpoints(ends):
    assert all(pseudonym(endpoint) != endpoint for endpoint in ends)
    assert pseudonym("-".join(ends)) == "-".join(map(pseudonym, ends))


def test_compressed_and_expanded_ipv6_get_same_pseudonym():
    assert len({IPv6Address(pseudonym(value)) for value in VALID_PII["ipv6"]}) == 1


def test_rewriter_skips_unselected_pii_types_and_requires_secret():
    assert PiiRewriter("made up", ["card"]).rewrite("192.0.2.77") == ("192.0.2.77", [])
    with pytest.raises(ValueError):
        PiiRewriter("")


def test_edge_case_rows_are_consistent_across_tasks_and_reversible(spark):
    card = VALID_PII["card"][0]
    documents = [
        (1, None),
        (2, ""),
        (3, card),
        (3, card),
        (None, f"{generate_text(0, 50_000)} {card}"),
    ]
    documents += [(4, "1" * 100_000), (5, "a." * 50_000 + "@")]
    pseudonymized_df = pseudonymize(
        corpora.with_conflicting_columns(create_documents_df(spark, documents)),
        "made up",
    )
    expected = [
        (n, text and text.replace(card, pseudonym(card))) for n, text in documents
    ]
    assert_rows_equal(rows(pseudonymized_df, "doc_id", "text"), expected)
    assert_rows_equal(
        rows(restore(pseudonymized_df, "made up"), "doc_id", "text"), documents
    )
    assert pseudonymize(create_documents_df(spark, []), "made up").isEmpty()


def test_query_replaces_pii_and_leaves_clean_documents_unchanged(spark, sample_dir):
    original_texts = dict(corpora.load_documents(sample_dir))
    n_replaced = 0
    for doc_id, text, n_findings, _ in rows(pseudonymized_documents(spark, sample_dir)):
        pii_values = re.findall(
            r"\S+@\S+com|\(\d{3}\) 555-\d{4}|\d+(?:\.\d+){3}", original_texts[doc_id]
        )
        assert n_findings >= len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert (n_findings == 0) == (text == original_texts[doc_id])
        assert n_findings == 0 or pii_values or re.search(r"\d{16}", text)
        n_replaced += len(pii_values)
    assert n_replaced > 20
