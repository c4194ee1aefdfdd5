"""Parse and audit the CSV files delivered by branches.

`files` has one row per delivery, including its header. `lines` has the raw records of all files.
Spark's built-in CSV reader is unsuitable because headers vary between files and malformed quoting
must be rejected, not repaired.
"""

from collections.abc import Callable
from datetime import date, timedelta
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    nvl2,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    transform,
    when,
)

from namesieve.functions.dates import date_literal, seconds_between
from namesieve.functions.scoring import prevent_pushdown
from namesieve.functions.text import empty_to_null
from namesieve.operators.ingest import FEED_FIELDS, FEED_LAYOUTS, FeedLayout, Layouts
from namesieve.operators.keyed import safe_sum_amounts, get_latest_per_key, lookup

STATUS_ACCEPTED = "ok"
# Delivery deadline, measured from the start (UTC) of the file's business date.
DUE_AFTER = timedelta(days=1, hours=6)

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long
# records.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def is_accepted() -> Column:
    """Return whether a record was parsed successfully."""
    return col("status") == STATUS_ACCEPTED


def has_layout(layouts: Layouts) -> Column:
    """Return whether a file's feed has a column mapping."""
    return col("feed").isin(*layouts)


def _get_layout_setting(
    layouts: Layouts, getter: Callable[[FeedLayout], object]
) -> Column:
    """Look up a layout setting for each file's feed, falling back to the default layout."""
    setting = lit(getter(FeedLayout()))
    for feed, layout in layouts.items():
        if getter(layout) != getter(FeedLayout()):
            setting = when(col("feed") == feed, lit(getter(layout))).otherwise(setting)
    return setting


def _header_without_bom() -> Column:
    return regexp_replace("header_line", r"\A\ufeff", "")


def _resolve_column_positions(files: DataFrame, layouts: Layouts) -> DataFrame:
    """Return each file's column count and the index of each mapped column (-1 if absent)."""
    header_columns = col("names")
    column_mapping = {
        field: _get_layout_setting(layouts, attrgetter(field)) for field in FEED_FIELDS
    }
    return files.withColumn("names", split(_header_without_bom(), ",")).select(
        "file_id",
        "feed",
        array_size(header_columns).alias("width"),
        _get_layout_setting(layouts, attrgetter("address_if_absent")).alias(
            "address_if_absent"
        ),
        *(
            (array_position(header_columns, name) - 1).cast("int").alias(f"{field}_at")
            for field, name in column_mapping.items()
        ),
    )


def _parse_csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields (null if empty), or return null on malformed quoting."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    values = transform(fields, lambda field: empty_to_null(unquote(field)))
    return when(
        record.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"), values
    )


def parse_records(
    files: DataFrame, lines: DataFrame, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Parse non-empty records using their file's header, keeping `line_text` and adding `status`.

    The status is 'malformed' for invalid quoting or a wrong field count, 'bad_amount' for a
    non-integer amount, and 'ok' otherwise. Parsed fields are null unless the status is 'ok'.
    """
    values = {field: get("fields", f"{field}_at") for field in FEED_FIELDS}
    raw_amount = values["amount"]
    values["amount"] = when(
        raw_amount.rlike(r"\A-?[0-9]+\z"), raw_amount.try_cast("bigint")
    )
    values["address"] = when(col("address_at") < 0, col("address_if_absent")).otherwise(
        values["address"]
    )
    amount_status = when(
        raw_amount.isNotNull() & values["amount"].isNull(), "bad_amount"
    )
    status = when(
        array_size("fields") == col("width"), amount_status.otherwise(STATUS_ACCEPTED)
    )
    column_positions = _resolve_column_positions(files, layouts)
    return (
        lookup(
            lines.filter(col("line_text") != ""), column_positions, ["file_id"], "inner"
        )
        .withColumn("fields", prevent_pushdown(_parse_csv_fields(col("line_text"))))
        .withColumn("status", status.otherwise("malformed"))
        .select(
            "file_id",
            "line_no",
            "feed",
            "status",
            *(
                when(is_accepted(), value).alias(field)
                for field, value in values.items()
            ),
            "line_text",
        )
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without their raw text."""
    return parsed.filter(is_accepted()).drop("line_text")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records, with their raw text and the rejection reason in `status`."""
    return parsed.filter(~is_accepted()).select(
        "file_id", "line_no", "feed", "status", "line_text"
    )


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, which supersedes all earlier ones."""
    return get_latest_per_key(files, ["file_name"], ["delivered_at", "file_id"])


def get_feed_records(
    files: DataFrame, lines: DataFrame, feed: str, layout: FeedLayout
) -> DataFrame:
    """Return accepted records from a feed's latest deliveries, using its source column names."""
    latest_files = get_latest_deliveries(files).filter(col("feed") == feed)
    records = accepted_records(parse_records(latest_files, lines, {feed: layout}))
    return records.select(*FEED_FIELDS).toDF(*layout.columns)


def reconcile_deliveries(
    files: DataFrame, lines: DataFrame, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Reconcile each file's declared row count with its received, accepted and rejected counts."""
    file_stats = (
        parse_records(files, lines, layouts)
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count_if(is_accepted()).alias("accepted"),
            count_if(~is_accepted()).alias("rejected"),
            safe_sum_amounts("amount").alias("accepted_amount"),
        )
    )
    stat_columns = file_stats.drop("file_id").columns
    latest_files = get_latest_deliveries(
        files.select("file_name", "delivered_at", "file_id")
    ).select("file_name", col("file_id").alias("last_file_id"))
    declared_count = col("declared_rows")
    record_count = col("record_count")
    status = (
        when(declared_count.isNull(), "undeclared")
        .when(record_count == declared_count, "balanced")
        .when(record_count < declared_count, "short")
        .otherwise("over")
    )
    return (
        lookup(files.join(file_stats, "file_id", "left"), latest_files, ["file_name"])
        .withColumns(
            {name: nvl2(record_count, col(name), lit(0)) for name in stat_columns}
        )
        .select(
            "file_id",
            "feed",
            "declared_rows",
            *stat_columns,
            status.alias("status"),
            (col("file_id") != col("last_file_id")).alias("superseded"),
        )
    )


def detect_schema_drift(files: DataFrame, layouts: Layouts = FEED_LAYOUTS) -> DataFrame:
    """Report missing, extra and reordered columns for each distinct header of a mapped feed."""
    expected = _get_layout_setting(layouts, lambda layout: list(layout.columns))
    actual = coalesce(split(empty_to_null("layout"), ","), array())
    extra = F.filter(actual, lambda name: ~array_contains(expected, name))
    is_reordered = array_intersect(actual, expected) != array_intersect(
        expected, actual
    )
    return (
        files.filter(has_layout(layouts))
        .groupBy("feed", coalesce(_header_without_bom(), lit("")).alias("layout"))
        .agg(
            count("*").alias("file_count"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
        .select(
            "feed",
            "layout",
            array_join(array_except(expected, actual), ",").alias("missing_columns"),
            array_join(extra, ",").alias("extra_columns"),
            is_reordered.alias("reordered"),
            "file_count",
            "first_date",
            "last_date",
        )
    )


def compute_daily_timeliness(
    files: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Classify each feed's deliveries as on time, late or missing for each business date.

    Covers every date in the range, plus any other date that has a file. Lateness is based on a
    file's first delivery, so redeliveries do not affect it.
    """
    group_keys = ["feed", "business_date"]
    day_start = col("business_date").cast("timestamp_ntz")
    seconds_late = seconds_between(day_start, "arrived_at") - int(
        DUE_AFTER.total_seconds()
    )
    daily_stats = (
        files.groupBy(*group_keys, "file_name")
        .agg(F.min("delivered_at").alias("arrived_at"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("file_count"),
            count_if(seconds_late > 0).alias("late_count"),
            F.max(when(seconds_late > 0, seconds_late))
            .cast("bigint")
            .alias("max_late_seconds"),
        )
    )
    date_range = sequence(date_literal(start_date), date_literal(end_date))
    calendar = (
        files.select("feed").distinct().withColumn("business_date", explode(date_range))
    )
    late_count = col("late_count")
    status = (
        when(late_count > 0, "late")
        .when(late_count == 0, "on_time")
        .otherwise("missing")
    )
    return (
        calendar.join(daily_stats, group_keys, "full")
        .withColumn("status", status)
        .fillna(0, ["file_count", "late_count"])
    )
