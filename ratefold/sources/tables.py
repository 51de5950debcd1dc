"""Reading the Parquet tables the jobs start from.

Each table is read with its declared schema, so partition or type inference
never turns a code such as 0470 into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratefold import schemas

_DECLARED = {
    "rate_lines": schemas.RATE_LINES_SCHEMA,
    "group_lines": schemas.GROUP_LINES_SCHEMA,
    "group_updates": schemas.GROUP_LINES_SCHEMA,
    "payer_files": schemas.PAYER_FILES_SCHEMA,
    "task_runs": schemas.TASK_RUNS_SCHEMA,
    "task_ranges": schemas.TASK_RANGES_SCHEMA,
    "status_log": schemas.STATUS_LOG_SCHEMA,
    "upload_slices": schemas.UPLOAD_SLICES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    declared = schema or _DECLARED.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base_dir, name))


def spread_lines(df: DataFrame, per_core: int = 1) -> DataFrame:
    """Spread export lines over the session's cores when the scan yields
    fewer partitions than ``per_core`` for each (one large Parquet row group is
    read by one task).  A wide scan, as from many files on a cluster, is left alone, so
    no shuffle is added where the scan is already parallel.  The hash on
    (source_file, line_no) is deterministic, so a retried task reproduces
    its partition.  Adaptive execution chooses the number of partitions by
    their size, so that a task's share does not grow with the table."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores * per_core:
        return df
    return df.repartition("source_file", "line_no")


def rate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_lines(read_table(spark, base_dir, "rate_lines"))


def rate_lines_to_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate lines for tables that store many rows a line.

    Such tasks are long, and a few more of them than cores leave most cores idle at the
    end, so only a scan of several tasks a core is left as it is."""
    return spread_lines(read_table(spark, base_dir, "rate_lines"), per_core=4)


def group_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_lines(read_table(spark, base_dir, "group_lines"))


def group_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_lines(read_table(spark, base_dir, "group_updates"))


def payer_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payer_files")


def upload_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_slices")


def task_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "task_runs")


def status_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "status_log")


def task_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "task_ranges")
