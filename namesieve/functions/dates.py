"""Date string parsing and time arithmetic independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

from namesieve.functions.text import as_column, strip

# Sentinel value that source systems use for an unknown date.
PLACEHOLDER_DATE = date(1900, 1, 1)

# Rewrite dd/MM/yyyy, dd.MM.yyyy and yyyyMMdd as ISO dates, and drop a trailing time.
_DATE_FORMAT_REWRITES = {
    r"(\d{2})([/.])(\d{2})\2(\d{4})": "$4-$3-$1",
    r"(\d{4})(\d{2})(\d{2})": "$1-$2-$3",
    r"(\S{10}) \d{2}:\d{2}:\d{2}": "$1",
}


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal, matching how the tables store timestamps."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the system time zone."""
    return lit(day.isoformat()).cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd` string, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def repaired_date(text: Column | str) -> Column:
    """Normalize a valid date in a known format to `yyyy-MM-dd`, or return the trimmed input."""
    text = strip(text)
    normalized = text
    for pattern, replacement in _DATE_FORMAT_REWRITES.items():
        normalized = regexp_replace(normalized, rf"\A{pattern}\z", replacement)
    return coalesce(parse_iso_date(normalized).cast("string"), text)


def is_past_date(text: Column | str, as_of: date) -> Column:
    """Check for a valid date after `PLACEHOLDER_DATE` and on or before `as_of`. Never null."""
    min_date = date_literal(PLACEHOLDER_DATE + timedelta(days=1))
    return coalesce(
        parse_iso_date(text).between(min_date, date_literal(as_of)), lit(False)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds elapsed between two `timestamp_ntz` values, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
