"""Normalize the product feeds into a unified customer schema."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from namesieve.functions.keys import IDENTITY_COLUMNS, nationality_key
from namesieve.functions.text import strip
from namesieve.operators.keyed import union_all

log = logging.getLogger(__name__)

RECORD_COLUMNS = ("customer_id", "source_system", *IDENTITY_COLUMNS)
UNIFIED_COLUMNS = (*RECORD_COLUMNS, "address")
FEED_FIELDS = ("customer_id", *IDENTITY_COLUMNS, "address", "amount")


@dataclass(frozen=True)
class FeedLayout:
    """Mapping from customer fields to a feed's source columns."""

    address: str = "address"
    amount: str = "loan_amount"
    address_if_absent: str | None = None
    address_is_home: bool = True
    customer_id: str = "customer_id"
    full_name: str = "full_name"
    dob: str = "dob"
    nationality: str = "nationality"

    @property
    def columns(self) -> tuple[str, ...]:
        """The feed's expected source columns, in order."""
        return tuple(getattr(self, field) for field in FEED_FIELDS)


Layouts = Mapping[str, FeedLayout]

FEED_LAYOUTS: Layouts = {
    "housing_loan": FeedLayout(),
    "student_loan": FeedLayout(
        address="university", address_if_absent="", address_is_home=False
    ),
    "credit_card": FeedLayout(amount="credit_limit"),
}


def normalize_feed(
    feed: DataFrame, source_system: str, layout: FeedLayout
) -> DataFrame:
    """Map a feed to the unified schema plus `amount`, without cleansing its values."""
    feed_cols = feed.columns
    address = (
        feed[layout.address]
        if layout.address in feed_cols
        else layout.address_if_absent
    )
    amount = feed[layout.amount] if layout.amount in feed_cols else None
    return feed.select(
        feed[layout.customer_id].cast("string").alias("customer_id"),
        lit(source_system).alias("source_system"),
        *(
            feed[getattr(layout, field)].cast("string").alias(field)
            for field in IDENTITY_COLUMNS
        ),
        lit(address).cast("string").alias("address"),
        lit(amount).try_cast("bigint").alias("amount"),
    )


def cleanse_identity(records: DataFrame) -> DataFrame:
    """Trim the name, birth date and nationality, and uppercase the nationality."""
    return records.withColumns(
        {
            "full_name": strip("full_name"),
            "dob": strip("dob"),
            "nationality": nationality_key("nationality"),
        }
    )


def unify(
    feeds: Mapping[str, DataFrame],
    layouts: Layouts = FEED_LAYOUTS,
    *,
    with_amount: bool = False,
) -> DataFrame:
    """Normalize, union and cleanse the feeds, returning one row per input row.

    A feed without a layout is skipped with a warning.
    """
    for name in feeds.keys() - layouts.keys():
        log.warning("Skipping feed %s: it has no column mapping", name)
    mapped = [
        normalize_feed(feeds[name], name, layouts[name])
        for name in feeds
        if name in layouts
    ]
    if not mapped:
        raise ValueError("There is no feed with a column mapping.")
    customers = cleanse_identity(union_all(mapped))
    return customers if with_amount else customers.drop("amount")
