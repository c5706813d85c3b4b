"""Test named queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from tenderfx.catalog import get_named_queries
from tests.helpers import assert_rows_equal, rows, utc
from tests.small_tables import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    MAY,
    closes,
    march_date,
    tender,
    write_small_tables,
)

QUERIES = get_named_queries()
CROSS_QUOTES = [
    *closes({1: 100.0, 2: 110.0, 3: 120.0}),
    *closes({1: 0.5, 2: 0.55, 3: 0.0}, "EUR=X"),
    *closes({1: 0.8}, "EUR=X", fetched_on=9),
]


@pytest.fixture
def run(spark, sample_dir, tmp_path_factory):
    def run_query(name: str, *columns: str, **tables: list) -> list[tuple]:
        data_dir = write_small_tables(
            tmp_path_factory.mktemp(name), sample_dir, **tables
        )
        return rows(QUERIES[name](spark, data_dir), *columns)

    return run_query


def test_quote_spikes_flags_closes_above_double_or_below_half_local_median(run):
    quotes = closes({1: 10.0, 2: 22.0, 3: 23.0, 4: 12.0, 5: 5.5, 8: 0.0, 9: math.inf})
    expected = [
        ("KES=X", march_date(3), 23.0, 11.0),
        ("KES=X", march_date(8), 0.0, 11.0),
    ]
    assert_rows_equal(run("quote_spikes", fx_quotes=quotes), expected)


def test_despiked_monthly_rates_exclude_spikes_from_mean(run):
    quotes = closes({1: 10.0, 2: 11.0, 3: 1007.0, 4: 12.0})
    result = run("despiked_monthly_rates", fx_quotes=quotes)
    assert_rows_equal(result, [("KES=X", MARCH, 4, 1, 260.0, 11.0, 260 / 11)])


def test_quote_gaps_ignores_weekends_and_reports_closes_revised_to_null(run):
    quotes = closes({4: 1.0, 5: 1.0, 8: 1.0, 9: 1.0, 10: 1.0, 16: 1.0, 17: math.nan})
    assert_rows_equal(
        run("quote_gaps", fx_quotes=quotes + closes({9: None}, fetched_on=2)),
        [
            ("KES=X", march_date(8), march_date(10), 1),
            ("KES=X", march_date(10), march_date(16), 3),
        ],
    )


def test_stale_quote_runs_span_missing_days(run):
    quotes = closes({1: 5.0, 2: None, 9: 5.0, 10: 6.0, 11: 5.0, 12: 5.0, 15: 5.0})
    assert_rows_equal(
        run("stale_quote_runs", fx_quotes=quotes),
        [
            ("KES=X", march_date(1), march_date(9), 2, 5.0),
            ("KES=X", march_date(11), march_date(15), 3, 5.0),
        ],
    )


def test_monthly_rate_statistics_handles_even_count_and_single_quote(run):
    quotes = closes({1: 1.0, 2: 2.0, 3: -1.0, 4: 8.0, 5: 4.0}) + closes(
        {1: 3.0}, "NGN=X"
    )
    assert_rows_equal(
        run("monthly_rate_statistics", fx_quotes=quotes),
        [
            ("KES=X", MARCH, 4, 3.75, 3.0, 1.0, 8.0, 4.0, math.log(2) * math.sqrt(2)),
            ("NGN=X", MARCH, 1, 3.0, 3.0, 3.0, 3.0, 3.0, None),
        ],
    )


def test_fallback_divergence_is_relative_to_primary_close(run):
    quotes = closes({1: 100.0, 2: 100.0, 3: 100.0, 4: 100.0})
    quotes += closes({1: 110.0, 2: 70.0, 3: 0.0, 5: 1.0}, "USDKES=X")
    assert_rows_equal(
        run("fallback_divergence", fx_quotes=quotes), [("KES", MARCH, 2, 0.2, 0.3)]
    )


def test_panel_missing_currencies_reports_empty_downloads_but_not_all_null_columns(run):
    downloads = [
        (
            1,
            utc(2021, 4, 1),
            ["Close", "Open"],
            ["KES=X", "NGN=X"],
            [(MARCH, [None, 1.0])],
        ),
        (2, utc(2021, 4, 1), ["Close_KES=X", "NGN=X Close"], None, []),
    ]
    assert_rows_equal(
        run("panel_missing_currencies", quote_panels=downloads),
        [(1, "NGN", None), (2, "KES", "USDKES=X"), (2, "NGN", None)],
    )


def test_rate_requests_resolve_to_exact_date_or_latest_common_date(run):
    requests = [
        (1, "EUR", "KES", "2021-03-01 noon"),
        (1, "EUR", "KES", "2021-03-01 noon"),
        (2, "EUR", "KES", None),
        (3, "EUR", "KES", "2021-03-03"),
        (4, "eur", "KES", "2021-03-01"),
        (5, "EUR", "KES", ""),
        (6, None, "KES", None),
    ]
    assert_rows_equal(
        run("rate_requests_resolve", rate_requests=requests, fx_quotes=CROSS_QUOTES),
        [
            (1, "resolved", march_date(1), 125.0),
            (2, "resolved", march_date(2), 200.0),
            *((n, "no_rate", None, None) for n in (3, 4)),
            *((n, "bad_request", None, None) for n in (5, 6)),
        ],
    )


def test_latest_rates_use_same_date_for_both_currencies(run):
    expected_usd_rates = [
        ("USD", "USD", march_date(3), 1.0),
        ("USD", "KES", march_date(3), 120.0),
        ("USD", "EUR", march_date(2), 0.55),
    ]
    assert_rows_equal(run("latest_rate", fx_quotes=CROSS_QUOTES), expected_usd_rates)
    assert_rows_equal(
        run("latest_cross_rates", fx_quotes=CROSS_QUOTES),
        [
            *expected_usd_rates,
            ("KES", "USD", march_date(3), 1 / 120),
            ("KES", "KES", march_date(3), 1.0),
            ("KES", "EUR", march_date(2), 0.005),
            ("EUR", "USD", march_date(2), 1 / 0.55),
            ("EUR", "KES", march_date(2), 200.0),
            ("EUR", "EUR", march_date(2), 1.0),
        ],
    )


def test_missing_rate_report_classifies_by_reason(run):
    tenders = [tender(), tender(None, ""), tender("5", "NGN"), tender("7", "NGN")]
    tenders += [tender("9", at="2021-04-01T00:00:00Z"), tender(currency=None)]
    rates = [(MARCH, "KES", 100.0), (MARCH, "NGN", 0.0)]
    assert_rows_equal(
        run("missing_rate_report", tenders=tenders, monthly_rates=rates),
        [
            ("", MARCH, "unknown_currency", 1, None),
            ("NGN", MARCH, "unusable_rate", 2, 12.0),
            ("KES", APRIL, "month_absent", 1, 9.0),
        ],
    )


def test_suspect_rate_exposure_reports_affected_tender_value(run):
    rates = [(FEBRUARY, "KES", 100.0), (MARCH, "KES", 1000.0), (APRIL, "KES", 125.0)]
    result = run(
        "suspect_rate_exposure", tenders=[tender(), tender("5000")], monthly_rates=rates
    )
    assert_rows_equal(result, [("KES", MARCH, 1000.0, 125.0, 2, 25.0, 200.0)])


def test_rate_gap_recovery_interpolates_by_day_without_extrapolating(run):
    rates = [(JANUARY, "KES", 100.0), (MARCH, "KES", None), (APRIL, "KES", 190.0)]
    tenders = [tender("318"), tender(None), tender(at="2021-05-02T00:00:00Z")]
    result = run("rate_gap_recovery", tenders=tenders, monthly_rates=rates)
    assert_rows_equal(result, [(1, "KES", MARCH, 159.0, 2.0)])


def test_rate_revision_moves_tenders_across_both_value_bounds(run):
    tenders = [tender("20000"), tender("60000"), tender("1000000")]
    result = run(
        "rate_revision_restatement", tenders=tenders, fx_quotes=closes({1: 150, 2: 250})
    )
    assert_rows_equal(result, [("Kenya", 2, 2, 1, 1, 400.0, 2650.0)])


def test_export_file_audit_validates_each_file_against_its_header(run):
    header = (
        "DATE,tender_title,tender_description,tender_value_amount,tender_value_currency"
    )
    contents = {
        "1_main.csv": f'{header}\n1,2,3,4,5\n\n1,"2,\n3"\n1,2,3,4,5,\n',
        "2_main.csv": "\n",
    }
    files = [
        (n, name, utc(2021, 1, 1), text)
        for n, (name, text) in enumerate(contents.items())
    ]
    assert_rows_equal(
        run(
            "export_file_audit",
            tender_files=[*files, (2, "1_MAIN.csv", utc(2021, 1, 1), "a")],
        ),
        [
            (
                0,
                "read",
                5,
                3,
                1,
                1,
                "planning_budget_amount_currency,tender_minvalue_currency",
            ),
            (1, "empty", *[None] * 5),
            (2, "ignored", *[None] * 5),
        ],
    )


def test_header_drift_is_case_sensitive_and_ignores_column_order_and_empty_files(run):
    headers = [(4, 1, "a,b"), (1, 2, 'b,"a",a'), (2, 2, ""), (3, 2, "A,b")]
    files = [(n, "main.csv", utc(2021, 1, day), text) for n, day, text in headers]
    assert_rows_equal(
        run(
            "export_header_drift",
            "file_id",
            "column_name",
            "change",
            tender_files=files,
        ),
        [(4, "a", "first"), (4, "b", "first"), (3, "A", "added"), (3, "a", "removed")],
    )


def test_awards_join_to_unique_tender_in_latest_prior_export(run):
    main_header = (
        "_link,ocid,date,tender_title,tender_value_amount,tender_value_currency\n"
    )
    awards_header = "_link,_link_main,value_amount,value_currency\n"
    tender_row = "1,p,2021-03-01 10:00:00,Furniture,500,KES"
    award_rows = ["a,1.0,400,KES", "b,2,1,KES", "c,NA", "d,1,1,KES,surplus"]
    files = [
        (1, "1_main.csv", utc(2021, 1, 2), f"{main_header}1,superseded"),
        (2, "1_main.csv", utc(2021, 1, 2), f"{main_header}{tender_row}\n2\n2"),
        (3, "1_main.csv", utc(2021, 1, 3, 0, 1), f"{main_header}1,too late"),
        (4, "1_awards.csv", utc(2021, 1, 3), awards_header + "\n".join(award_rows)),
        (5, "1_awards.csv", utc(2021, 1, 1), f"{awards_header}e,1,1,KES"),
    ]
    assert_rows_equal(
        run("awards_linked_to_tenders", tender_files=files),
        [
            (4, "a", 2, 1, "1_main.csv", "p", True, 5.0, 4.0),
            (4, "b", 2, 2, *[None] * 5),
            (4, "c", 2, 0, *[None] * 5),
            (5, "e", None, 0, *[None] * 5),
        ],
    )


def test_column_completeness_distinguishes_null_from_empty_and_counts_code_points(run):
    tenders = [tender(title=title) for title in (None, "", " ", "é😀é")]
    result = {
        name: counts for _, name, *counts in run("column_completeness", tenders=tenders)
    }
    assert len(result) == 18
    assert (result["tender_title"], result["ocid"]) == ([1, 1, 2, 3], [4, 0, 0, None])


def test_amount_format_profile_groups_by_pattern(run):
    tenders = [
        tender(amount)
        for amount in ("KES 1,000.50", "NGN 2,000.5", "USD 30,0.0", "", None)
    ]
    assert_rows_equal(
        run("amount_format_profile", tenders=tenders),
        [("a.csv", "A 9,9.9", 3, 1, 300.0, 2000.5), ("a.csv", "", 1, 1, None, None)],
    )


def test_release_date_audit_uses_strict_thresholds_for_late_and_future_dates(run):
    invalid_dates = [None, "", "2021-03-01"]
    boundary_dates = ["2021-03-02T00:00:00Z", "2021-04-01T00:00:00Z"]
    out_of_range_dates = [
        "2021-03-01T01:00:00+03:00",
        "2021-03-01T23:59:59Z",
        "2021-04-01T00:00:01Z",
    ]
    tenders = [
        tender(at=text) for text in invalid_dates + boundary_dates + out_of_range_dates
    ]
    assert_rows_equal(
        run("release_date_audit", tenders=tenders), [("a.csv", 8, 2, 1, 1, 1, 2)]
    )


def test_currency_conflicts_distinguishes_spelling_variants_from_different_currencies(
    run,
):
    cases = [
        ("KES", "KES", None),
        ("KES", " kes", ""),
        (None, "", "NGN"),
        ("KES", "KES", "NGN"),
    ]
    tenders = [
        tender(
            currency=value_ccy,
            tender_minvalue_currency=min_ccy,
            planning_budget_amount_currency=budget_ccy,
        )
        for value_ccy, min_ccy, budget_ccy in cases
    ]
    assert_rows_equal(
        run(
            "currency_conflicts",
            "row_id",
            "currency",
            "other_currency",
            "kind",
            tenders=tenders,
        ),
        [
            (2, "KES", " kes", "spelling"),
            (3, "", "NGN", "spelling"),
            (4, "KES", "NGN", "different"),
        ],
    )


def test_conversion_funnel_counts_each_tender_at_first_failed_stage(run):
    tenders = [
        tender(None, None, None),
        tender(None, None),
        tender(None, "XXX"),
        tender("1", ""),
    ]
    tenders += [
        tender("10000"),
        tender("1000000"),
        tender("10001"),
        tender(title="Rice"),
    ]
    assert_rows_equal(
        run("conversion_funnel", tenders=tenders), [("Kenya", 8, 7, *[1] * 7)]
    )


def test_duplicates_require_multiple_publishers_and_same_utc_date(run):
    tenders = [
        tender(title="Café  chairs"),
        tender(title="café chairs"),
        tender(
            title=" CAFÉ\tchairs", at="2021-03-11T01:00:00+03:00", source_file="b.csv"
        ),
        tender(title="café chairs", at="2021-03-11T01:00:00Z", source_file="b.csv"),
        *[
            tender(),
            tender(),
            tender(title=" "),
            tender(title=" ", source_file="b.csv"),
        ],
    ]
    result = run("cross_publisher_duplicates", tenders=tenders)
    assert_rows_equal(result, [(n, "Kenya", 1, 2) for n in (1, 2, 3)])


def test_monthly_spend_fills_missing_months_and_uses_12_month_rolling_window(run):
    tenders = [
        tender("100"),
        tender("300"),
        tender("-5"),
        tender("800", at="2022-04-09T00:00:00Z"),
    ]
    rates = [(MARCH, "KES", 100.0), (date(2022, 4, 1), "KES", 100.0)]
    result = sorted(
        run("monthly_spend_by_country", tenders=tenders, monthly_rates=rates)
    )
    assert [month for _, month, *_ in result[:3]] == [MARCH, APRIL, MAY]
    expected = [(2, 4.0, 2.0), *[(0, 0.0, 2.0)] * 11, (0, 0.0, None), (1, 8.0, 8.0)]
    assert [row[2:] for row in result] == expected


def test_spend_rollup_totals_match_at_every_level(run):
    tenders = [
        tender("100", tender_mainprocurementcategory="goods"),
        tender("200", title="Rice", tender_mainprocurementcategory=""),
        tender("700", title="Rice"),
    ]
    total = (3, 10.0, 10 / 3, 0.1)
    assert_rows_equal(
        run("spend_rollup", tenders=tenders),
        [
            (0, "Kenya", 2021, "goods", 1, 1.0, 1.0, 1.0),
            (0, "Kenya", 2021, "unknown", 2, 9.0, 4.5, 0.0),
            (1, "Kenya", 2021, None, *total),
            (2, "Kenya", None, None, *total),
            (3, None, None, None, *total),
        ],
    )


def test_constant_rate_spend_uses_mean_of_valid_base_year_rates(run):
    rates = [
        (date(2020, month, 1), "KES", rate)
        for month, rate in [(1, 40), (2, 60), (3, 0)]
    ]
    rates += [(MARCH, "KES", 100.0), (MARCH, "NGN", 400.0)]
    tenders = [tender("1000"), tender("1000", "NGN")]
    result = run("constant_rate_spend", tenders=tenders, monthly_rates=rates)
    assert_rows_equal(result, [("Kenya", 2021, 1, 10.0, 20.0)])


def test_competition_counts_unpriced_tenders_but_excludes_them_from_median(run):
    cases = [
        (" Open", "1", "100"),
        ("open", "03", "400"),
        ("OPEN", "2.0", None),
        ("", "1", "-1"),
    ]
    tenders = [
        tender(amount, tender_procurementmethod=method, tender_numberoftenderers=bids)
        for method, bids, amount in [*cases, ("open", "0", "9"), ("open", "three", "9")]
    ]
    assert_rows_equal(
        run("competition_by_method", tenders=tenders),
        [
            ("Kenya", "open", 3, 2.0, 1 / 3, 2.5),
            ("Kenya", "unknown", 1, 1.0, 1.0, None),
        ],
    )


def test_buyer_concentration_is_sum_of_squared_shares(run):
    spending = [
        ("x", "100"),
        ("x", "200"),
        ("X", "100"),
        ("", "900"),
        (None, "900"),
        ("y", "0"),
    ]
    assert_rows_equal(
        run(
            "buyer_concentration",
            tenders=[tender(a, buyer_id=buyer) for buyer, a in spending],
        ),
        [("Kenya", "x", 2, 3.0, 0.75, 0.625), ("Kenya", "X", 1, 1.0, 0.25, 0.625)],
    )


def test_process_value_uses_only_latest_release(run):
    tenders = [
        *[
            tender("90000", ocid="tie"),
            tender("20000", ocid="tie"),
            tender(ocid="tie", at=None),
        ],
        *[
            tender(ocid="gone"),
            tender(ocid="gone", title="Rice", at="2021-03-11T00:00:00Z"),
        ],
        *[tender("30000", ocid=""), tender("40000", ocid="")],
    ]
    assert_rows_equal(
        run("process_value_by_country", tenders=tenders), [("Kenya", 3, 300.0)]
    )


def test_value_revisions_require_changed_amount_in_same_currency(run):
    releases = [
        ("100", "KES"),
        ("100", "KES"),
        ("0", "KES"),
        ("150", "KES"),
        ("7", "NGN"),
    ]
    tenders = [tender(amount, currency, ocid="p") for amount, currency in releases]
    result = run("tender_value_revisions", tenders=tenders)
    assert_rows_equal(result, [(4, "p", 2, "KES", 100.0, 150.0, 1.5)])


def test_award_lead_times_span_first_tender_to_first_award(run):
    releases = [
        ("p", "tender", 1),
        ("p", "tender", 5),
        ("p", "award", 11),
        ("p", "award", 30),
    ]
    releases += [
        ("q", "tender", 1),
        ("q", "award", 21),
        ("r", "tender", 9),
        ("r", "award", 8),
    ]
    tenders = [
        tender(ocid=ocid, release_tag=tag, at=f"{march_date(day)}T00:00:00Z")
        for ocid, tag, day in releases
    ]
    assert_rows_equal(
        run("award_lead_times", tenders=tenders), [("Kenya", 2, 15.0, 19.0)]
    )


def test_frequency_and_scatter_queries_group_by_unrounded_values(run):
    cases = [
        ("20000", "03"),
        ("20000", "3.0"),
        ("20000", "3+"),
        ("20001", "-1"),
        ("10000", "2"),
    ]
    tenders = [tender(amount, tender_numberoftenderers=bids) for amount, bids in cases]
    assert_rows_equal(
        run("value_frequency", tenders=tenders), [(200.0, 3), (200.01, 1)]
    )
    points = [(200.0, 3.0, 2), (200.01, -1.0, 1)]
    assert_rows_equal(
        run("value_tenderers_scatter", tenders=tenders), [("Kenya", *p) for p in points]
    )
    assert_rows_equal(
        run("scatter_points", tenders=tenders), [*points, (100.0, 2.0, 1)]
    )


def test_wider_value_bounds_retain_more_tenders_and_shift_mean(run):
    tenders = [tender(amount) for amount in ("10000", "500000", "5000000", "0")]
    result = {
        row[1:3]: row[3:] for row in run("value_bounds_sensitivity", tenders=tenders)
    }
    assert result[100, 5000] == (0, 0, None)
    assert result[10, 10_000] == (2, 0.5, 2550)
    assert result[100, 100_000] == (2, 0.5, 27_500)


def test_regression_fits_tenderer_count_against_log_value(run):
    cases = [("20000", "1", "a.csv"), ("40000", "3", "a.csv"), ("80000", "2", "a.csv")]
    cases += [("20000", "1", "lone.csv"), ("20000", "2", "lone.csv")]
    tenders = [
        tender(a, tender_numberoftenderers=bids, source_file=f) for a, bids, f in cases
    ]
    slope = 0.5 / math.log(2)
    assert_rows_equal(
        run("value_tenderers_regression", tenders=tenders),
        [
            ("Kenya", 3, slope, 2 - slope * math.log(400), 0.5),
            ("lone.csv", 2, None, None, None),
        ],
    )


def test_keyword_suggestions_require_five_matching_rows(run):
    titles = [
        *["Furniture: CAFÉ, café2oak"] * 4,
        "Café furnitures",
        "Café",
        *[None] * 4,
    ]
    result = run(
        "keyword_suggestions", tenders=[tender(title=title) for title in titles]
    )
    assert_rows_equal(result, [("café", 5, 6, 5 / 3)])


def test_keyword_filter_accuracy_uses_majority_vote_labels(run):
    tenders = [
        tender(),
        tender(),
        tender(),
        tender(title="Desks"),
        tender(title="Rice"),
    ]
    labels = [
        (1, True),
        (1, True),
        (1, False),
        (2, False),
        (2, None),
        (3, True),
        (3, False),
    ]
    labels += [(4, True), (5, False), (99, True)]
    result = run("keyword_filter_accuracy", tenders=tenders, tender_labels=labels)
    assert_rows_equal(result, [("Kenya", 4, 1, 1, 1, 0.5, 0.5)])
