"""Test monitoring jobs on boundary values and ties against hand-calculated results. All persons are fictional."""

from datetime import date, datetime
from math import log

import pytest

from namesieve.plans import deliveries, matching, quality, review
from tests import made_up
from tests.support import row_multiset, collect_rows


def changes(*records):
    """Build two identical update rows for each (change type, timestamp, birth date, nationality)."""
    received_at = datetime(2024, 3, 1)
    return 2 * [
        (
            update_id,
            "credit_card",
            "1",
            change_type,
            "Oz Li",
            dob,
            nationality,
            None,
            None,
            changed_at,
            received_at,
        )
        for update_id, (change_type, changed_at, dob, nationality) in enumerate(records)
    ]


def test_amount_on_boundary_is_not_an_outlier(spark, tmp_path):
    amounts = [-21, -20, 10, 10, 12, 14, 16, 18, 20, 50, 51, 51, None]
    loans = [(None, *[""] * 4, amount) for amount in amounts]
    data_dir = made_up.write_tables(tmp_path, housing_loan=loans)
    assert row_multiset(quality.dq_amount_outliers(spark, data_dir)) == {
        ("housing_loan", None, -21, 10, 20, "low"): 1,
        ("housing_loan", None, 51, 10, 20, "high"): 2,
    }


def test_column_profile_uses_code_points_for_length_and_tie_breaking(spark, tmp_path):
    names = ["b", "b", "B", "B", "", "𠀀𠀀𠀀", None]
    entries = made_up.make_watchlist_rows([(name, None, None) for name in names])
    data_dir = made_up.write_tables(tmp_path, watchlist=entries)
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(quality.dq_column_profile(spark, data_dir))
    }
    assert len(profile) == 21
    assert profile["watchlist", "entity_name"] == (
        1,
        4,
        0,
        3,
        pytest.approx(7 / 6),
        "B",
        2,
    )
    assert profile["watchlist", "dob"] == (7, 0, None, None, None, None, 0)
    assert profile["student_loan", "university"] == (0, 0, None, None, None, None, 0)


def test_alert_requires_drop_over_20_percent_from_seven_day_baseline(spark, tmp_path):
    dobs_by_day = {1: ["x"] * 5, 8: ["x"] * 4 + [" "], 9: ["x", None], 17: [""]}
    records = [
        ("CHANGE", datetime(2024, 1, day), dob, "NA")
        for day in dobs_by_day
        for dob in dobs_by_day[day]
    ]
    updates = changes(*records, ("CLOSE", datetime(2024, 1, 8), None, None))
    alerts = quality.dq_daily_alerts(
        spark, made_up.write_tables(tmp_path, feed_updates=updates)
    )
    assert {
        row[1].day: row[3:] for row in collect_rows(alerts.filter("field = 'dob'"))
    } == {
        1: (5, 5, 1.0, None, False),
        8: (5, 4, 0.8, 1.0, False),
        9: (2, 1, 0.5, 0.8, True),
        17: (1, 0, 0.0, None, False),
    }


def test_drift_compares_smoothed_distributions_of_consecutive_months(spark, tmp_path):
    codes_by_month = {
        (2023, 11): ["NA", " na ", None],
        (2023, 12): ["NA", "", "BS"],
        (2024, 2): ["GA"],
    }
    records = [
        ("OPEN", datetime(*m, 1), None, code)
        for m in codes_by_month
        for code in codes_by_month[m]
    ]
    data_dir = made_up.write_tables(tmp_path, feed_updates=changes(*records))
    # The smoothed proportions shift from 3/6, 2/6 and 1/6 to 2/6 each.
    assert collect_rows(quality.dq_nationality_drift(spark, data_dir)) == [
        ("credit_card", date(2023, 12, 1), 3, 3, 3, pytest.approx(log(3) / 6))
    ]


def test_file_is_late_if_first_delivered_after_6am_next_day(spark, tmp_path):
    arrivals = [
        ("a", date(2023, 11, 1), datetime(2023, 11, 2, 6)),
        ("a", date(2023, 11, 1), datetime(2023, 11, 5)),
        ("b", date(2023, 11, 4), datetime(2023, 11, 5, 6, 0, 0, 500_000)),
        ("c", date(2023, 11, 4), datetime(2023, 11, 5)),
        ("d", date(2024, 3, 9), datetime(2024, 3, 11, 6)),
    ]
    files = [
        (file_id, "auto_loan", *arrival, None, None)
        for file_id, arrival in enumerate(arrivals)
    ]
    result = deliveries.delivery_timeliness(
        spark, made_up.write_tables(tmp_path, feed_files=files)
    )
    timeliness_by_date = {row[1]: row[2:] for row in collect_rows(result)}
    assert timeliness_by_date.pop(date(2023, 11, 1)) == (1, 0, None, "on_time")
    assert timeliness_by_date.pop(date(2023, 11, 4)) == (2, 1, 0, "late")
    assert timeliness_by_date.pop(date(2024, 3, 9)) == (1, 1, 86_400, "late")
    assert list(timeliness_by_date.values()) == [(0, 0, None, "missing")] * 89


def test_unknown_countries_form_one_group_and_exposure_sums_only_hits(spark, tmp_path):
    cardholders = [
        *[("Tora Lind", " na ", 100)] * 2,
        ("Tora Lind", "NA", -30),
        ("Oz Li", "NA", 999),
        ("Tora Lind", "ZZ", None),
        ("Oz Li", None, 5),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        credit_card=[
            ("1", name, None, code, None, limit) for name, code, limit in cardholders
        ],
        watchlist=made_up.make_watchlist_rows([("Tora Lind", None, None)]),
        country_codes=made_up.COUNTRIES,
    )
    assert row_multiset(review.hits_by_country(spark, data_dir)) == {
        ("NA", "Northland", "North", "HIGH", 4, 3, 75.0, 170): 1,
        (None, None, None, None, 2, 1, 50.0, 0): 1,
    }


def test_threshold_precision_includes_score_boost_and_never_flags_null_names(
    spark, tmp_path
):
    # The name scores are 70, 70, 100, null and 100, respectively.
    labeled_records = [
        ("abcdefgxyz", "NA", "TRUE_MATCH"),
        ("abcdefgxyz", "BS", "FALSE_POSITIVE"),
        ("abcdefghij", "BS", "TRUE_MATCH"),
        (None, "NA", "TRUE_MATCH"),
        ("abcdefghij", "NA", "ESCALATED"),
    ]
    shared_fields = ("E1", "abcdefghij", "1975", "NA", datetime(2024, 1, 1))
    reviews = [
        (review_id, "credit_card", "1", name, "1980", code, *shared_fields, verdict)
        for review_id, (name, code, verdict) in enumerate(labeled_records)
    ]
    data_dir = made_up.write_tables(tmp_path, match_reviews=reviews)
    metrics = {
        row[0]: row[1:]
        for row in collect_rows(matching.threshold_precision(spark, data_dir))
    }
    assert sorted(metrics) == list(range(50, 101))
    assert metrics[70] == (2, 1, 1, 0, 2 / 3, 2 / 3)
    assert metrics[71] == metrics[75] == (2, 0, 1, 1, 1.0, 2 / 3)
    assert metrics[76] == metrics[100] == (1, 0, 2, 1, 1.0, 1 / 3)
