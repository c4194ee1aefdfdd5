"""Test jobs on small datasets against hand-calculated results. All persons are fictional."""

from datetime import datetime, timedelta

import pytest

from namesieve.plans import batch, learning, quality, review
from tests import made_up
from tests.support import collect_rows

MAX_LONG = 2**63 - 1
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
CUT_OFF = datetime(2024, 1, 2)
NOW = datetime(2024, 2, 1)


def update(update_id, customer_id, changed_at, delay):
    return (
        update_id,
        "credit_card",
        customer_id,
        "CLOSE",
        *[None] * 5,
        changed_at,
        changed_at + delay,
    )


def make_review_row(review_id, listed_name, attributes_match, verdict):
    customer = ("abcdefghij", "1980", "NA")
    entry = (listed_name, *(("1980", "NA") if attributes_match else "xy"))
    return review_id, "credit_card", "1", *customer, "E1", *entry, NOW, verdict


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    verdicts = {"T": "TRUE_MATCH", "F": "FALSE_POSITIVE", "E": "ESCALATED"}
    # The name scores are 50, 60, 70 and 100, respectively.
    pairs = [
        (name, name == "abcdefghij", verdicts[code])
        for name, verdict_codes in {
            "abcdevwxyz": "FF",
            "abcdefwxyz": "T",
            "abcdefgxyz": "TFF",
            "abcdefghij": "TTTE",
        }.items()
        for code in verdict_codes
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("book"),
        housing_loan=[
            ("1", "Tora Lind", "1980-02-29", "NA", "UNKNOWN", MAX_LONG),
            ("1", "LIND, tora", " 1980-02-29 ", "", "", MAX_LONG),
            ("2", "007", "1900-01-01", " bs ", None, 0),
            ("2", "Oz Li", "2024-02-01", "ZZ", "\t", -1),
            (None, " ", "2024-02-02", None, "None", None),
            (None, None, "1981-02-29", "GA", "x", 5),
        ],
        credit_card=[("1", "Lind Tora", "1980-02-29", "BS", None, -MAX_LONG)] * 2,
        watchlist=[
            (1, "E1", "Tora Lind", None, "na", " PEP ", "2020-1-1"),
            (2, "E2", "Ulla Brevik", "1900-01-02", "", "pep", "2020-01-01"),
        ],
        feed_updates=[
            *[update(1, "a", CUT_OFF, DAY)] * 2,
            update(2, "a", CUT_OFF - 9 * DAY, DAY + SECOND),
            update(3, "b", CUT_OFF - SECOND, -SECOND),
            update(4, "b", NOW, SECOND),
            update(5, "c", NOW - 2 * DAY, 2 * DAY),
        ],
        match_reviews=[
            make_review_row(review_id, *pair) for review_id, pair in enumerate(pairs)
        ],
        country_codes=made_up.COUNTRIES,
    )


def counts(result, source):
    """Assert each ratio equals passed / checked, then return (checked, passed) by rule for `source`."""
    rows = collect_rows(result)
    for *_, checked, passed, ratio in rows:
        assert ratio == (passed / checked if checked else None)
    return {row[1]: row[2:4] for row in rows if row[0] == source}


def test_completeness_counts_placeholders_and_zeros_but_not_blanks(spark, book):
    result = quality.dq_completeness(spark, book)
    assert counts(result, "housing_loan") == {
        "customer_id": (6, 4),
        "full_name": (6, 4),
        "dob": (6, 6),
        "nationality": (6, 4),
        "address": (6, 3),
        "loan_amount": (6, 5),
    }
    assert (
        counts(result, "student_loan")["university"] == (0, 0) and result.count() == 24
    )


def test_accuracy_skips_missing_values_and_checks_date_bounds(spark, book):
    result = quality.dq_accuracy(spark, book)
    assert counts(result, "housing_loan") == {
        "name_has_letter": (4, 3),
        "dob_valid": (6, 3),
        "nationality_known": (4, 3),
        "amount_positive": (5, 3),
    }
    assert counts(result, "watchlist") == {
        "name_has_letter": (2, 2),
        "dob_valid": (1, 1),
        "nationality_known": (1, 1),
        "listed_date_valid": (2, 1),
        "category_known": (2, 1),
    }


def test_consistency_compares_normalized_values_and_ignores_blanks_and_null_ids(
    spark, book
):
    result = quality.dq_consistency(spark, book)
    expected_counts = dict.fromkeys(["full_name", "dob", "nationality"], (2, 1))
    assert counts(result, "housing_loan") == expected_counts
    assert counts(result, "credit_card") == dict.fromkeys(expected_counts, (1, 1))
    assert counts(result, "all") == {"nationality_across_feeds": (1, 0)}


def test_timeliness_uses_inclusive_bounds_and_ignores_duplicate_and_future_updates(
    spark, book
):
    assert counts(quality.dq_timeliness(spark, book), "credit_card") == {
        "received_within_24h": (4, 2),
        "refreshed_within_30d": (3, 2),
    }


def test_uniqueness_distinguishes_duplicate_rows_from_duplicate_ids(spark, book):
    assert sorted(collect_rows(quality.dq_uniqueness(spark, book))) == [
        ("credit_card", 2, 1, 0, 1, 1, 2),
        ("housing_loan", 6, 6, 2, 2, 2, 2),
        ("student_loan", 0, 0, 0, 0, 0, 0),
    ]


def test_control_totals_reconcile_across_pipeline_stages(spark, book):
    feed_counts = {"housing_loan": 6, "student_loan": 0, "credit_card": 2}
    assert {
        row[:2]: row[2] for row in collect_rows(batch.stage_row_counts(spark, book))
    } == {
        **{
            (stage, feed): n
            for stage in ("loaded", "ingested")
            for feed, n in feed_counts.items()
        },
        **{(stage, "all"): 8 for stage in ("combined", "screened", "reported")},
        ("loaded", "watchlist"): 2,
        ("matched", "all"): 4,
    }


def test_exposure_is_null_only_when_final_sum_overflows(spark, book):
    exposure = {
        row[:2]: row[3:5] for row in collect_rows(review.hit_exposure(spark, book))
    }
    assert (
        exposure["source", "housing_loan"]
        == exposure["source", "credit_card"]
        == (2, None)
    )
    assert exposure["total", None] == exposure["category", None] == (4, 0)


def test_calibration_pools_scores_with_decreasing_match_rates(spark, book):
    assert sorted(collect_rows(learning.score_calibration(spark, book))) == [
        (50, 2, 0, 0.0),
        (60, 1, 1, 0.5),
        (70, 3, 1, 0.5),
        (100, 3, 3, 1.0),
    ]


def test_linkage_weights_separate_full_agreement_from_full_disagreement(spark, book):
    weights = {
        row[0]: row[1:] for row in collect_rows(learning.linkage_weights(spark, book))
    }
    assert weights == dict.fromkeys(
        ["name", "dob", "nationality"], pytest.approx((1, 0, 0.4))
    )
