from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from namesieve.functions import dates, keys, text
from tests import brute_force, made_up


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values):
        df = made_up.frame(spark, "value", [(value,) for value in values])
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply


def test_strip_matches_python_unicode_whitespace_handling(evaluate):
    values = [
        f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(1, 0x3100)
    ]
    assert evaluate(text.strip, values) == {value: value.strip() for value in values}


def test_name_key(evaluate):
    expected = {
        "VORL, Tir-Anek": "anek tir vorl",
        "José Müller": "jos mller",
        "Mu\u0308ller": "ller mu",
        "Волкова ИРМА": "волкова ирма",
        "b a b_2": "a b b_2",
        "li Li": "li li",
        "\U00020a33 ａ": "ａ \U00020a33",
        "---": "",
        None: None,
    }
    assert evaluate(keys.name_key, expected) == expected


def test_name_key_is_idempotent(evaluate):
    name_keys = [brute_force.name_key(name) for name in made_up.NAMES]
    assert evaluate(keys.name_key, name_keys) == {key: key for key in name_keys}


def test_key_tokens_are_distinct_and_never_empty(evaluate):
    expected = {"a a b": ["a", "b"], "": [], None: None}
    assert evaluate(keys.key_tokens, expected) == expected


def test_address_key_preserves_word_order_and_requires_digit(evaluate):
    expected = {"12, MAIN_St.\n": "12 main st", "unknown": None, None: None}
    assert evaluate(keys.address_key, expected) == expected


def test_fold_accents_handles_composed_and_decomposed_forms(evaluate):
    expected = {
        "Müller": "Muller",
        "Mu\u0308ller": "Muller",
        "Søren ﬁ": "Søren fi",
        None: None,
    }
    assert evaluate(text.fold_accents, expected) == expected


def test_is_past_date_accepts_only_valid_iso_dates_in_range(evaluate):
    valid = ["1900-01-02", "2000-02-29", "2024-02-01"]
    invalid = [
        "1900-01-01",
        "2024-02-02",
        "1981-02-29",
        "1975",
        "1975-7-4",
        "1975-07-04\n",
        None,
    ]
    actual = evaluate(
        lambda col: dates.is_past_date(col, date(2024, 2, 1)), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_valid_dates_are_normalized_to_iso_format(evaluate):
    parseable = [
        "04/07/1975",
        " 04.07.1975",
        "19750704",
        "1975-07-04 00:00:00",
        "1975-07-04",
    ]
    unparseable = ["31/02/1975", "1975", "04/07.1975", "unknown", "", None]
    expected = dict.fromkeys(parseable, "1975-07-04") | {
        value: value for value in unparseable
    }
    assert evaluate(dates.repaired_date, expected) == expected


def test_timestamps_are_normalized_to_naive_utc():
    aware_timestamp = datetime(2024, 2, 1, 2, tzinfo=timezone(timedelta(hours=3)))
    assert dates.to_naive_utc(aware_timestamp) == datetime(2024, 1, 31, 23)
    assert dates.to_naive_utc(datetime(2024, 2, 1)) == datetime(2024, 2, 1)
