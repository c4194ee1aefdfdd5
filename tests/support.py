"""Helpers for comparing results."""

import math
import random
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def row_multiset(result):
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(collect_rows(result))


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    actual_rows = row_multiset(actual.select(exact_cols))
    expected_rows = row_multiset(expected.select(exact_cols))
    surplus = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"

    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    for name in float_cols:
        left, right = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        for a, b in zip(left, right, strict=True):
            is_close = None not in (a, b) and math.isclose(
                a, b, rel_tol=1e-9, abs_tol=1e-12
            )
            assert a == b or is_close, f"{name}: {a} is not {b}"


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def spark_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stages_run(spark):
    """Capture the stages of the Spark jobs run in the block. The list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stages.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))


@contextmanager
def rows_moved(spark):
    """Count the rows `shuffled` and `written` in the block. The counter is populated on exit."""
    row_counts = Counter()
    with stages_run(spark) as stages:
        yield row_counts
    for stage in stages:
        row_counts.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )


def count_input_rows(stages):
    """Return the total number of rows the stages read from files."""
    return sum(stage.inputRecords() for stage in stages)


class IncrementalDataset:
    """A data directory where one table's rows arrive in two batches, in random order."""

    def __init__(self, source, data_dir, table):
        self.path = str(data_dir)
        self._table = data_dir / f"{table}.parquet"
        self._table.mkdir(parents=True)
        for table_path in Path(source).glob("*.parquet"):
            if table_path.stem != table:
                (data_dir / table_path.name).symlink_to(table_path)
        rows = pq.read_table(f"{source}/{table}.parquet")
        self._rows = rows.take(random.Random(4).sample(range(len(rows)), len(rows)))
        pq.write_table(self._rows[: len(rows) // 2], self._table / "first.parquet")

    def add_a_file(self):
        pq.write_table(
            self._rows[len(self._rows) // 2 :], self._table / "second.parquet"
        )

    def rewrite_the_file(self):
        pq.write_table(self._rows, self._table / "first.parquet")
