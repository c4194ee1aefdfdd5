"""Load the configured feeds and the watchlist into staging tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from namesieve.operators.deliveries import get_feed_records
from namesieve.operators.ingest import FEED_LAYOUTS, FeedLayout, Layouts
from namesieve.operators.ordering import with_row_number
from namesieve.session import run_concurrently
from namesieve.sources.csv_files import POSITION_COLUMN, read_csv
from namesieve.sources.storage import exists
from namesieve.sources.tables import TableStore

log = logging.getLogger(__name__)

WATCHLIST = "watchlist"

# Types of the non-string columns in CSV sources.
CSV_TYPES = {
    "loan_amount": LongType(),
    "credit_limit": LongType(),
    "entry_no": LongType(),
}


@dataclass(frozen=True)
class Source:
    """The data source configuration for a feed or watchlist.

    `location` is a path for `csv` and other Spark file formats, a table name for `table`, or a URL
    for `jdbc`. `options`, such as `dbtable` and `partitionColumn`, are passed to Spark's reader.

    The `deliveries` format reads a feed from files delivered by branches. `location` is the path of
    the files table, the `lines` option is the path of the lines table, and `feed` selects the feed.
    """

    location: str
    format: str = "csv"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the source exists. JDBC sources are assumed to exist."""
        if self.format == "table":
            return spark.catalog.tableExists(self.location)
        return self.format == "jdbc" or exists(spark, self.location)

    def read(self, spark: SparkSession, layout: FeedLayout | None = None) -> DataFrame:
        """Read the full source. `layout` supplies the column types for untyped text formats."""
        column_types = CSV_TYPES
        if layout:
            column_types = dict.fromkeys(layout.columns, StringType()) | {
                layout.amount: LongType()
            }
        if self.format == "csv":
            return read_csv(spark, self.location, column_types, self.options)
        if self.format == "deliveries":
            files, lines = map(
                spark.read.parquet, (self.location, self.options["lines"])
            )
            return get_feed_records(
                files, lines, self.options["feed"], layout or FeedLayout()
            )
        reader = spark.read
        if self.format == "json" and layout:
            schema = StructType(
                [StructField(*column) for column in column_types.items()]
            )
            reader = reader.schema(schema).option("mode", "FAILFAST")
        reader = reader.options(**self.options)
        if self.format == "table":
            return reader.table(self.location)
        if self.format == "jdbc":
            return reader.format("jdbc").option("url", self.location).load()
        return reader.format(self.format).load(self.location)


def stage_sources(
    store: TableStore,
    feeds: Mapping[str, Source],
    watchlist: Source,
    layouts: Layouts = FEED_LAYOUTS,
) -> dict[str, DataFrame]:
    """Replace the staging table for each feed and for `watchlist`, and return them by name.

    A missing feed is skipped with a warning, so its stale table from an earlier run is not used. A
    missing watchlist raises an error, because screening without it would clear every customer.
    """
    spark = store.spark
    if not watchlist.exists(spark):
        raise FileNotFoundError(f"The watchlist is missing: {watchlist.location}")
    readers = {}
    for name, source in feeds.items():
        if source.exists(spark):
            readers[name] = partial(source.read, layout=layouts.get(name))
        else:
            log.warning("Skipping feed %s: nothing found at %s", name, source.location)
    readers[WATCHLIST] = partial(read_watchlist, source=watchlist)

    def stage_table(name: str) -> tuple[str, DataFrame]:
        return name, store.replace(name, readers[name](spark))

    return dict(
        run_concurrently(spark, [partial(stage_table, name) for name in readers])
    )


def read_watchlist(spark: SparkSession, source: Source) -> DataFrame:
    """Read the watchlist with `entry_no`, the sequence number that breaks ties between matches.

    If the column is missing, entries are numbered in file order for CSV and by `entity_id` for
    other formats.
    """
    if source.format == "csv":
        entries = read_csv(
            spark, source.location, CSV_TYPES, source.options, with_place=True
        )
        order_by = [POSITION_COLUMN]
    else:
        entries = source.read(spark)
        order_by = ["entity_id", *entries.drop("entity_id").columns]
    columns = entries.drop(POSITION_COLUMN).columns
    if "entry_no" in columns:
        return entries.drop(POSITION_COLUMN)
    return with_row_number(entries, order_by, "entry_no").select("entry_no", *columns)
