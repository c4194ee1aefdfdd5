"""Predefined batch jobs that run on a directory of Parquet tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take
`work_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Pass a previous run's
directory to rerun or resume it. Each `<topic>_sql` module holds the DuckDB SQL equivalents of the
jobs in `<topic>`.
"""
