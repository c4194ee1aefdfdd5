"""Monitor customer updates over time for completeness, drift and arrival delays."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    ln,
    map_from_arrays,
    percentile_approx,
    to_date,
    trunc,
    unix_date,
    when,
)

from namesieve.functions.keys import IDENTITY_COLUMNS, nationality_key
from namesieve.functions.text import empty_to_null, is_filled
from namesieve.operators.keyed import explode_literals, lookup, total
from namesieve.operators.quality import tallies, with_pass_ratio
from namesieve.operators.updates import is_closure, delay_seconds, deduplicate_updates

BASELINE_DAYS = 7
ALERT_DROP_THRESHOLD = Fraction(1, 5)
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_daily_completeness_alerts(updates: DataFrame) -> DataFrame:
    """Compare daily completeness per source and identity field against a trailing baseline."""
    completeness_flags = deduplicate_updates(
        updates.filter(~is_closure()),
        "source_system",
        to_date("changed_at").alias("change_date"),
        *(is_filled(field).alias(field) for field in IDENTITY_COLUMNS),
    )
    daily_completeness = with_pass_ratio(
        completeness_flags.groupBy("source_system", "change_date")
        .agg(tallies({field: col(field) for field in IDENTITY_COLUMNS}))
        .select("source_system", "change_date", inline("tallies"))
        .withColumnRenamed("rule", "field")
    )
    baseline_window = (
        Window.partitionBy("source_system", "field")
        .orderBy(unix_date("change_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_passed = F.sum("passed").over(baseline_window)
    baseline_checked = F.sum("checked").over(baseline_window)
    # Cross-multiply whole numbers so that a drop exactly at the threshold does not raise an alert.
    passed, checked = (
        col(name).cast("decimal(16,0)") for name in ("passed", "checked")
    )
    scaled_drop = (
        baseline_passed * checked - passed * baseline_checked
    ) * ALERT_DROP_THRESHOLD.denominator
    alert = scaled_drop > baseline_checked * checked * ALERT_DROP_THRESHOLD.numerator
    return daily_completeness.withColumns(
        {
            "baseline": baseline_passed / baseline_checked,
            "alert": coalesce(alert, lit(False)),
        }
    )


def compute_nationality_drift(updates: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of nationality per source.

    Add-one smoothing keeps the PSI finite when a value appears in only one of the two months.
    """
    month_keys = ["source_system", "month_start"]
    counts = (
        deduplicate_updates(
            updates.filter(~is_closure()),
            "source_system",
            trunc(to_date("changed_at"), "month").alias("month_start"),
            empty_to_null(nationality_key("nationality")).alias("nationality"),
        )
        .groupBy(*month_keys, "nationality")
        .count()
    )
    # Use each count twice: for its own month and as the next month's baseline.
    lag, count = col("lag"), col("count")
    paired_counts = (
        counts.withColumn("lag", explode_literals([0, 1]))
        .withColumn("month_start", add_months("month_start", lag))
        .groupBy(*month_keys, "nationality")
        .agg(
            total(when(lag == 0, count)).alias("now"),
            total(when(lag == 1, count)).alias("then"),
        )
    )
    monthly_totals = paired_counts.groupBy(*month_keys).agg(
        F.sum("now").alias("updates"),
        F.sum("then").alias("previous_updates"),
        F.count("*").alias("value_count"),
    )
    p = (col("now") + 1) / (col("updates") + col("value_count"))
    q = (col("then") + 1) / (col("previous_updates") + col("value_count"))
    return (
        lookup(
            paired_counts,
            monthly_totals.filter(least("updates", "previous_updates") > 0),
            month_keys,
            "inner",
        )
        .groupBy(*monthly_totals.columns)
        .agg(F.sum((p - q) * ln(p / q)).alias("psi"))
    )


def estimate_delay_quantiles(
    updates: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of update arrival delay for each source."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = map_from_arrays(
        lit(list(percentiles)),
        percentile_approx("delay", quantiles, _QUANTILE_ACCURACY),
    )
    return (
        deduplicate_updates(
            updates, "source_system", delay_seconds().cast("double").alias("delay")
        )
        .groupBy("source_system")
        .agg(F.count("*").alias("update_count"), estimates.alias("estimates"))
        .select("*", explode("estimates").alias("percentile", "delay_seconds"))
        .select("source_system", "percentile", "update_count", "delay_seconds")
    )
