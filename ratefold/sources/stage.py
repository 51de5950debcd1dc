"""A stage folder of uploaded payer documents.

Spark's ``binaryFile`` source lists the folder and, only when the bytes are
selected, reads them; each file becomes one upload row of ``data_file``,
``received_at`` (its modification time) and ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.sources.csv_stage import relative_path


def _listing(spark: SparkSession, stage: str, glob: str = "*") -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(stage))


def list_stage_files(spark: SparkSession, stage: str, glob: str = "*") -> DataFrame:
    """One row per file: path relative to the stage, size in bytes and
    modification time.  The file contents are never read."""
    return _listing(spark, stage, glob).select(
        relative_path(F.col("path"), stage).alias("path"), F.col("length").cast("bigint"),
        F.col("modificationTime").alias("modified_at"))


def read_uploads(spark: SparkSession, stage: str, glob: str = "*.json*") -> DataFrame:
    """Uploads in the stage as ``data_file``, ``received_at``, ``content``."""
    return _listing(spark, stage, glob).select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("data_file"),
        F.col("modificationTime").alias("received_at"), "content")
