"""Evaluate the learned models against held-out verdicts or injected synthetic cases."""

import random
from datetime import date, datetime
from itertools import product

import pandas as pd
import pytest

from namesieve.operators import anomalies, cross_script
from namesieve.operators.ingest import RECORD_COLUMNS
from namesieve.plans import learning, steps
from namesieve.plans.inputs import read_customers
from namesieve.sources.tables import read_table
from tests import made_up
from tests.support import row_multiset, collect_rows

CUTOFF = datetime(2024, 1, 1)
DECIDED = ["TRUE_MATCH", "FALSE_POSITIVE"]


def area_under_curve(scored):
    is_match = scored["verdict"] == "TRUE_MATCH"
    num_pos = is_match.sum()
    num_neg = (~is_match).sum()
    rank_sum = scored["probability"].rank()[is_match].sum()
    return (rank_sum - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg)


@pytest.fixture(scope="module")
def reviews(medium_dir):
    return pd.read_parquet(f"{medium_dir}/match_reviews.parquet")


def test_classifier_auc_and_brier_score_on_holdout(
    spark, medium_dir, reviews, tmp_path
):
    scored = learning.match_classifier(spark, medium_dir, str(tmp_path)).toPandas()
    is_holdout = reviews["reviewed_at"] >= CUTOFF
    assert sorted(scored["review_id"]) == sorted(reviews["review_id"][is_holdout])
    assert scored["probability"].between(0, 1).all()
    assert list(tmp_path.glob("models/*/metadata"))

    labeled = scored[scored["verdict"].isin(DECIDED)]
    labels = labeled["verdict"] == "TRUE_MATCH"
    training = reviews[~is_holdout & reviews["verdict"].isin(DECIDED)]
    prior = (training["verdict"] == "TRUE_MATCH").mean()
    assert area_under_curve(labeled) >= 0.8
    assert ((labeled["probability"] - labels) ** 2).mean() <= 0.75 * (
        (prior - labels) ** 2
    ).mean()


def test_holdout_verdicts_do_not_leak_into_training(spark, tmp_path):
    rows = made_up.generate_edge_case_tables()["match_reviews"]
    relabeled = [row if row[-2] < CUTOFF else (*row[:-1], "TRUE_MATCH") for row in rows]
    holdout_only = [row for row in rows if row[-2] >= CUTOFF]

    def fit_predict(scenario, rows):
        data_dir = made_up.write_tables(tmp_path / scenario, match_reviews=rows)
        return dict(
            collect_rows(learning.match_classifier(spark, data_dir).drop("verdict"))
        )

    assert fit_predict("flipped", relabeled) == pytest.approx(
        fit_predict("plain", rows)
    )
    assert set(fit_predict("untrained", holdout_only).values()) == {0.5}


def test_queue_keeps_all_hits_and_prioritizes_true_matches(spark, medium_dir, reviews):
    queue = learning.prioritize_hits(spark, medium_dir)
    hits_df = steps.filter_matched_rows(spark, medium_dir).select(queue.columns[:-1])
    assert row_multiset(queue.drop("probability")) == row_multiset(hits_df)

    queue = queue.toPandas().rename(columns={"matched_entity_id": "entity_id"})
    join_keys = ["source_system", "customer_id", "entity_id"]
    holdout = reviews[
        (reviews["reviewed_at"] >= CUTOFF) & reviews["verdict"].isin(DECIDED)
    ]
    assert (
        area_under_curve(
            holdout.merge(queue.groupby(join_keys)["probability"].mean(), on=join_keys)
        )
        >= 0.75
    )


def test_flags_injected_anomalies_with_few_false_positives(spark, medium_dir):
    baseline_df = read_customers(spark, medium_dir).select(*RECORD_COLUMNS)
    common_name = (
        baseline_df.groupBy("full_name").count().orderBy("count").tail(1)[0].full_name
    )
    garbled = [
        "Xkqzt Wvvbnpq",
        "Asdfgh Qwrtyp",
        "Qzxkv Jwwtpfgж",
        "Ξψζχφ Θφψξζκ",
        "Гшщзх Цкнгш",
    ]
    malformed = [f"{common_name} 12345", "丙丁戊己庚辛 丁戊己庚辛"]
    people_by_reason = {
        "garbled_name": [(name, "1981-03-04") for name in garbled],
        "odd_name_shape": [(name, "1983-03-04") for name in malformed],
        "mixed_scripts": [
            ("Xkqzt 12345 жω", "1984-03-04"),
            ("Tora Линδ", "1984-03-04"),
        ],
        "placeholder_name": [
            ("Test Person", f"19{year}-05-06") for year in range(40, 99)
        ],
        "placeholder_dob": [(common_name, "1911-11-11")] * 80,
    }
    anomalous_rows = [
        (f"{reason} {i}", "fake", *person, "BS")
        for reason, people in people_by_reason.items()
        for i, person in enumerate(people)
    ]
    invalid_row = (
        "garbled_name but no valid date",
        "fake",
        "Xkqzt Wvvbnpq",
        None,
        "BS",
    )
    duplicates = [
        (f"id {i}", "fake", common_name, "1912-12-12", "BS") for i in range(20)
    ]
    injected_df = made_up.frame(
        spark, " ".join(RECORD_COLUMNS), [*anomalous_rows, invalid_row, *duplicates]
    )
    records_df = baseline_df.union(injected_df)

    suspects = anomalies.find_suspect_records(records_df, date(2024, 2, 1)).collect()
    reasons = {
        row.customer_id: row.reasons for row in suspects if row.source_system == "fake"
    }
    assert reasons.keys() == {row[0] for row in anomalous_rows}
    assert all(
        customer_id.split()[0] in actual for customer_id, actual in reasons.items()
    )
    assert len(suspects) - len(anomalous_rows) < 0.03 * baseline_df.count()


def test_injected_risk_factor_ranks_first(spark, tmp_path):
    rng = random.Random(11)
    cards, reviews = [], []
    profiles = list(
        product(["NA", "BS", "??"], ["1950-01-02", "2000-01-02"], [500, 50_000])
    )
    for i, (country, dob, amount) in enumerate(profiles * 50):
        cards += [(str(i), "A Name", dob, country, None, amount)] * 2
        is_match = rng.random() < (
            0.6 if (country, dob) == ("NA", "1950-01-02") else 0.02
        )
        for day, verdict in ((1, "TRUE_MATCH"), (2, DECIDED[not is_match])):
            pair = ("credit_card", str(i), None, None, None, "E1", None, None, None)
            reviews.append((len(reviews), *pair, datetime(2024, 1, day), verdict))
    data_dir = made_up.write_tables(
        tmp_path,
        credit_card=cards,
        match_reviews=reviews,
        country_codes=made_up.COUNTRIES,
    )

    ranked = learning.risk_factor_map(spark, data_dir).orderBy("risk_rank").collect()
    top = ranked[0]
    assert [row.risk_rank for row in ranked] == list(range(1, 2 * 4 * 3 * 3))
    assert (top.country, top.age_band, top.risk_tier) == ("NA", "60 and over", "HIGH")
    base_rate = sum(review[-1] == "TRUE_MATCH" for review in reviews[1::2]) / 600
    assert top.lift == pytest.approx(top.confirmed / top.customers / base_rate)
    assert 2 < top.assured_lift < top.lift


def test_risk_ranking_includes_small_groups(spark, tmp_path):
    cards = [
        (str(n), "A Name", None, "NA" if n < 3 else "BS", None, 5) for n in range(100)
    ]
    review_fields = (None, None, None, "E1", None, None, None, CUTOFF, "TRUE_MATCH")
    reviews = [(n, "credit_card", str(n), *review_fields) for n in range(4)]
    data_dir = made_up.write_tables(
        tmp_path,
        credit_card=cards,
        match_reviews=reviews,
        country_codes=made_up.COUNTRIES,
    )
    top = learning.risk_factor_map(spark, data_dir).orderBy("risk_rank").first()
    assert (top.country, top.customers, top.confirmed) == ("NA", 3, 3)


def test_names_match_their_transliterations(spark):
    watchlist_names = [
        "Irma Volkova",
        "Дмитрий Соколов",
        "Nikos Makris",
        "Wang Xiaoming",
        "Tora Lind",
    ]
    expected = {
        "Волкова, Ирма": "E1",
        "Dmitri Sokolov": "E2",
        "Νίκος Μακρής": "E3",
        "王 小明": "E4",
    }
    negative_cases = ["Tora Lind", "Дмитрий Соколов", "Пётр Иванов", "", None]
    entries = made_up.make_watchlist_rows(
        (name, None, "AA") for name in watchlist_names
    )
    people = [(name, "1980", "BB") for name in [*expected, *expected, *negative_cases]]
    hits = cross_script.screen_across_scripts(
        made_up.frame(spark, made_up.PERSON_COLUMNS, people),
        made_up.frame(spark, made_up.ENTRY_COLUMNS, entries),
    ).collect()
    actual = [(hit.full_name, hit.matched_entity_id) for hit in hits]
    assert sorted(actual) == sorted([*expected.items()] * 2)
    assert all(
        hit.plain_name_score < 20 and hit.matched_entity_name in watchlist_names
        for hit in hits
    )


def test_learns_dataset_specific_transliterations(spark):
    names = "Мишакин Mishakin Шорникова Shornikova Кашинов Kashinov Наташа Natasha Жанна".split()
    char_map = cross_script.learn_transliterations(
        made_up.frame(spark, "name", list(zip(names)))
    )
    assert (char_map["ш"], char_map["м"], char_map["ж"]) == ("sh", "m", "zh")


def test_learning_handles_any_word_or_transliteration_length(spark):
    cyrillic_stems = ["бор", "кам", "волконадимиробатурско"]
    latin_stems = ["bor", "kam", "volkonadimirobatursko"]
    names = [f"{stem}щев" for stem in cyrillic_stems] + [
        f"{stem}schtschev" for stem in latin_stems
    ]
    names += ["Яна", "Anna", "Ян", "Ann", "Як", "Ank"]
    char_map = cross_script.learn_transliterations(
        made_up.frame(spark, "name", list(zip(names)))
    )
    assert (char_map["щ"], char_map["я"]) == ("schtsch", "ya")


def test_common_transliterations_match_without_false_positives(spark):
    transliterations = {
        "张伟": "Zhang Wei",
        "王芳": "Wang Fang",
        "刘静": "Jing Liu",
        "欧阳修": "Ouyang Xiu",
        "Chen Jianguo": "陈建国",
        "Юрий Жук": "Yuriy Zhuk",
        "Наталья Щербакова": "Natalia Shcherbakova",
        "Александр Цой": "Alexander Tsoi",
        "Jamal Khodjaev": "Джамал Ходжаев",
        "Ευάγγελος Μπακογιάννης": "Evangelos Bakoyannis",
        "Ελευθερία Ντούνα": "Eleftheria Douna",
        "Χρήστος Φωτόπουλος": "Christos Photopoulos",
    }
    negative_cases = ["张强", "李芳", "Юрий Морозов", "Ευάγγελος Ράπτης", "Zhao Ming"]
    entries = made_up.make_watchlist_rows(
        (name, "1980", "AA") for name in transliterations.values()
    )
    people = [(name, "1980", "AA") for name in [*transliterations, *negative_cases]]
    hits_df = cross_script.screen_across_scripts(
        made_up.frame(spark, made_up.PERSON_COLUMNS, people),
        made_up.frame(spark, made_up.ENTRY_COLUMNS, entries),
    )
    assert (
        dict(collect_rows(hits_df.select("full_name", "matched_entity_name")))
        == transliterations
    )


def test_cross_script_hits_agree_with_analyst_verdicts(spark, medium_dir):
    applicants_df, watchlist_df, readings_df, verdicts_df = (
        read_table(spark, medium_dir, name)
        for name in ("applicants", "watchlist", "ideograph_readings", "script_reviews")
    )
    dictionary = cross_script.read_dictionary(readings_df)
    hits_df = cross_script.screen_across_scripts(
        applicants_df, watchlist_df, dictionary=dictionary
    )
    labeled = verdicts_df.toPandas().merge(hits_df.toPandas(), "left", "applicant_id")
    hit_rate = (
        (labeled["entity_id"] == labeled["matched_entity_id"])
        .groupby(labeled["verdict"])
        .mean()
    )
    assert hit_rate["TRUE_MATCH"] > 0.85 and hit_rate["FALSE_POSITIVE"] < 0.05
