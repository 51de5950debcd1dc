"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratefold.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder of the cluster's shared store and read
    it back.  Later steps start from the files, so an executor lost afterwards
    costs no recomputation and no step is evaluated twice.

    It also keeps an aggregate apart from the join that uses it: adaptive execution
    can split a key with very many rows only where the join's own exchange deals the
    rows out, not where the join continues on the aggregate's partitions."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
