"""Configure and launch a screening run from a settings mapping.

Settings are typically loaded from a JSON or TOML file, for example:

    output = "out"
    publish_to = "s3a://bucket"
    publish_prefix = "compliance/daily"
    ordered = true
    rules = { threshold = 85, match_on_dob = true }
    watchlist = { location = "in/watchlist.csv" }

    [feeds.auto_loan]
    location = "in/cars"
    format = "csv"
    options = { sep = ";" }
    columns = { full_name = "holder", amount = "principal" }
"""

import json
import tomllib
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from namesieve.operators.ingest import FEED_LAYOUTS, FeedLayout
from namesieve.rules import MatchRules
from namesieve.run import ScreeningRun, run_screening
from namesieve.sources.staging import Source


def load_settings(path: str) -> dict[str, Any]:
    """Load settings from a local file, parsed as TOML if it ends in `.toml` and JSON otherwise."""
    text = Path(path).read_text(encoding="utf-8")
    return tomllib.loads(text) if path.endswith(".toml") else json.loads(text)


def run_from_settings(spark: SparkSession, settings: Mapping[str, Any]) -> ScreeningRun:
    """Call `run_screening` with arguments built from `settings`. Unknown keys raise an error.

    Each source takes the fields of `Source`, and a feed's `columns` takes those of `FeedLayout`. A
    feed without `columns` uses the built-in layout for its name, falling back to the default.
    """
    options = dict(settings)
    feeds, layouts = {}, {}
    for name, feed_config in options.pop("feeds").items():
        source_config = dict(feed_config)
        layout_defaults = vars(FEED_LAYOUTS.get(name, FeedLayout()))
        layouts[name] = FeedLayout(
            **{**layout_defaults, **source_config.pop("columns", {})}
        )
        feeds[name] = Source(**source_config)
    watchlist = Source(**options.pop("watchlist"))
    output = options.pop("output")
    options["rules"] = MatchRules(**options.get("rules", {}))
    if isinstance(options.get("run_time"), str):
        options["run_time"] = datetime.fromisoformat(options["run_time"])
    return run_screening(spark, feeds, watchlist, output, layouts=layouts, **options)
