from datetime import date

import pytest

from namesieve import unify
from namesieve.operators.ingest import FeedLayout, cleanse_identity
from tests import made_up
from tests.support import row_multiset, collect_rows

CUSTOMER_COLUMNS = f"customer_id {made_up.PERSON_COLUMNS}"


def test_unify_cleanses_only_identity_columns(spark):
    row = (" 007", " Tora  LIND\t", " 1980-13-45\u3000", " na\n", " 1 Main St ", 5)
    feed_df = made_up.frame(
        spark, made_up.COLUMNS["credit_card"], [row, row, (None,) * 6]
    )
    customers_df = unify({"credit_card": feed_df})
    assert row_multiset(customers_df) == {
        (" 007", "credit_card", "Tora  LIND", "1980-13-45", "NA", " 1 Main St "): 2,
        (None, "credit_card", None, None, None, None): 1,
    }
    assert row_multiset(cleanse_identity(customers_df)) == row_multiset(customers_df)


def test_missing_university_column_defaults_to_empty_but_null_is_preserved(spark):
    missing_column_df = made_up.frame(
        spark, f"{CUSTOMER_COLUMNS} address", [("1", "A", None, None, "not used")]
    )
    null_value_df = made_up.frame(
        spark, f"{CUSTOMER_COLUMNS} university", [("1", "A", None, None, None)]
    )
    assert unify({"student_loan": missing_column_df}).first().address == ""
    assert unify({"student_loan": null_value_df}).first().address is None


def test_feed_without_layout_is_skipped_with_warning(spark, caplog):
    feed_df = made_up.frame(
        spark, f"{CUSTOMER_COLUMNS} address", [("1", "A", None, None, None)]
    )
    customers_df = unify({"auto_loan": feed_df, "housing_loan": feed_df})
    assert collect_rows(customers_df.select("source_system")) == [("housing_loan",)]
    assert "auto_loan" in caplog.text
    with pytest.raises(ValueError, match="no feed"):
        unify({"auto_loan": feed_df})


def test_unify_supports_new_feed_with_custom_layout(spark):
    columns = "customer_id:long full_name dob:date nationality garage price:long"
    feed_df = made_up.frame(
        spark, columns, [(7, "A", date(1980, 2, 1), "bs", "2 Side Rd", 900)]
    )
    layouts = {"auto_loan": FeedLayout(address="garage", amount="price")}
    assert collect_rows(unify({"auto_loan": feed_df}, layouts, with_amount=True)) == [
        ("7", "auto_loan", "A", "1980-02-01", "BS", "2 Side Rd", 900)
    ]
