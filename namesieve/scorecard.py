"""Compute the data quality scorecard and store its history."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from namesieve.functions.dates import start_of_day
from namesieve.operators import quality
from namesieve.operators.ingest import FEED_LAYOUTS, FeedLayout, unify
from namesieve.operators.keyed import union_all
from namesieve.sources.tables import overwrite_run_date_partition


def refresh_scorecard(
    feeds: Mapping[str, DataFrame],
    updates: DataFrame,
    countries: DataFrame,
    output_dir: str,
    run_date: date,
    layouts: Mapping[str, FeedLayout] = FEED_LAYOUTS,
) -> DataFrame:
    """Measure each feed's completeness, accuracy, consistency and timeliness as of `run_date`.

    The `rule_counts` and `scorecards` tables in `output_dir` are partitioned by run date, and a
    rerun overwrites only its own partition.
    """
    metrics = {
        "completeness": quality.completeness(feeds),
        "accuracy": quality.measure_feed_accuracy(feeds, countries, run_date, layouts),
        "consistency": quality.measure_feed_consistency(
            unify(feeds, layouts), list(feeds)
        ),
        "timeliness": quality.timeliness(updates, start_of_day(run_date)),
    }
    counts = union_all(
        [df.withColumn("metric", lit(name)) for name, df in metrics.items()]
    )
    stored_counts = overwrite_run_date_partition(
        counts, f"{output_dir}/rule_counts", run_date
    )
    scorecard = quality.build_scorecard(stored_counts, list(feeds), list(metrics))
    return overwrite_run_date_partition(scorecard, f"{output_dir}/scorecards", run_date)
