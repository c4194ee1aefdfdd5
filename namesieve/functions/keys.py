"""Normalized match keys for names, birth dates, nationalities and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    upper,
    when,
)

from namesieve.functions.text import strip

IDENTITY_COLUMNS = ("full_name", "dob", "nationality")
MATCH_KEYS = ("name_key", "dob_key", "nationality_key")
CUSTOMER_KEY_COLUMNS = ("source_system", "customer_id")


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens, preserving their order.

    Characters from U+0080 to U+00FF are removed. A token is a run of letters, numbers and
    underscores, so punctuation acts as a delimiter.
    """
    cleaned = regexp_replace(lower(name), r"[\x80-\xff]+", "")
    return regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}_]+"), 0)


def name_key(name: Column | str) -> Column:
    """The sorted words of a name: 'VORL, Tir-Anek' becomes 'anek tir vorl'."""
    return array_join(sort_array(tokenize_name(name)), " ")


def key_tokens(key: Column | str) -> Column:
    """Return the distinct tokens of a name key, in ascending order."""
    return array_distinct(array_remove(split(key, " "), ""))


def nationality_key(nationality: Column | str) -> Column:
    """Trim and uppercase the nationality."""
    return upper(strip(nationality))


def match_keys(name: Column | str) -> dict[str, Column]:
    """Build the three match keys from `name` and the `dob` and `nationality` columns."""
    return {
        "name_key": name_key(name),
        "dob_key": strip("dob"),
        "nationality_key": nationality_key("nationality"),
    }


def address_key(address: Column | str) -> Column:
    """Join an address's lowercase tokens in order, or return null if it contains no digit.

    Requiring a house number prevents placeholders such as 'unknown' from linking records.
    """
    lowercased = lower(address)
    tokens = regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)
    return when(lowercased.rlike("[0-9]"), array_join(tokens, " "))


def customer_label() -> Column:
    """Build the `source_system:customer_id` label that identifies a customer across all feeds."""
    return concat("source_system", lit(":"), "customer_id")


def split_customer_label(label: Column | str) -> list[Column]:
    """Split a customer label into `source_system` and `customer_id` columns."""
    parts = split(label, ":", 2)
    return [parts[0].alias("source_system"), parts[1].alias("customer_id")]
