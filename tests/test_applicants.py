"""Test applicant screening and risk scoring with held-out labels and synthetic people."""

from datetime import datetime

import pytest

from namesieve.plans import onboarding
from tests import made_up
from tests.support import collect_rows

DECEMBER = datetime(2023, 12, 1)
JANUARY = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def few_applicants(tmp_path_factory):
    watchlist_names = ["Irma Volkova", "Tora Lindu", "Kesa Lindu"]
    names = [
        "Ирма Волкова",
        "VOLKOVA, Irma",
        "甲乙 丙丁",
        "戊乙・丙丁",
        "Пётр Иванов",
        None,
    ]
    readings = {
        "甲": ["to"],
        "乙": ["ra", "sa"],
        "丙": ["lin"],
        "丁": ["du"],
        "戊": ["ke"],
    }
    verdicts = [
        (0, "E1", DECEMBER, "FALSE_POSITIVE"),
        (0, "E1", JANUARY, "TRUE_MATCH"),
        (0, "E1", JANUARY, "ESCALATED"),
        (4, "E1", JANUARY, "TRUE_MATCH"),
        (2, "E2", JANUARY, "FALSE_POSITIVE"),
        (2, "E3", JANUARY, "FALSE_POSITIVE"),
        (99, "E1", JANUARY, "TRUE_MATCH"),
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("applicants"),
        watchlist=made_up.make_watchlist_rows(
            (name, "1970", "AA") for name in watchlist_names
        ),
        applicants=[
            (applicant_id, name, "1980", "BB")
            for applicant_id, name in enumerate(names)
        ],
        ideograph_readings=[
            (char, reading) for char in readings for reading in readings[char]
        ],
        script_reviews=[
            (review_id, *verdict) for review_id, verdict in enumerate(verdicts)
        ],
    )


def test_screening_finds_best_match_across_scripts_and_readings(spark, few_applicants):
    screened_df = onboarding.screen_applicants(spark, few_applicants).orderBy(
        "applicant_id"
    )
    assert collect_rows(
        screened_df.select("script", "matched_entity_id", "match_score", "route")
    ) == [
        ("Cyrillic", "E1", 100, "across_scripts"),
        ("Latin", "E1", 100, "as_written"),
        ("Han", "E2", 100, "across_scripts"),
        ("Han", "E3", 100, "across_scripts"),
        ("Cyrillic", None, 0, None),
        ("", None, 0, None),
    ]


def test_accuracy_uses_latest_conclusive_verdict_per_pair(spark, few_applicants):
    assert sorted(
        collect_rows(onboarding.applicant_screening_accuracy(spark, few_applicants))
    ) == [
        ("Cyrillic", 2, 1, 0, 0, 0.5, 1.0),
        ("Han", 0, 0, 2, 1, None, 0.0),
    ]


def test_risk_model_predicts_held_out_checks(spark, medium_dir):
    scored = onboarding.applicant_identity_risk(spark, medium_dir).toPandas()
    assert scored["applicant_id"].is_unique and scored["risk"].between(0, 1).all()
    holdout = scored.dropna(subset="later_outcome")
    is_fake = holdout["later_outcome"] != "GENUINE"
    is_flagged = holdout["risk"] > 0.5
    assert is_flagged[is_fake].mean() > 0.75 and is_fake[is_flagged].mean() > 0.85
    assert (holdout["likely_outcome"] == holdout["later_outcome"]).mean() > 0.85


def test_training_excludes_held_out_and_unlabeled_checks(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        applicants=[
            (1, "Xkqzt Wvvb", None, None),
            (2, None, None, None),
            (3, "Oz Li", "", "NA"),
        ],
        identity_checks=[(1, 1, JANUARY, "INVENTED"), (2, 3, DECEMBER, None)],
    )
    scored = (
        onboarding.applicant_identity_risk(spark, data_dir)
        .orderBy("applicant_id")
        .collect()
    )
    assert [row.risk for row in scored] == pytest.approx([0.5] * 3, abs=0.01)
    assert [row.later_outcome for row in scored] == ["INVENTED", None, None]
