"""Data-quality metrics: NULL counts and percentages, distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count, all columns in one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]))
    return wide.select(pairs.alias("m")).select("m.column_name", "m.null_count")


def null_percent(df: DataFrame, column: str) -> DataFrame:
    """100 * NULLs / rows, unrounded; NULL for an empty table."""
    return df.agg(F.try_divide(100.0 * F.count_if(F.col(column).isNull()),
                               F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double"))
                  .alias("null_percent"))


def column_quality_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL count, NULL percentage, exact distinct non-NULL values
    and the row count.

    Columns are unpivoted to (column, value) pairs and counted per pair with a
    map-side partial aggregate, so a frequent value never reaches a reducer
    more than once per task; a second small aggregate folds the pairs into
    one row per column."""
    cols = list(columns or df.columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = (per_value.groupBy("column_name")
                  .agg(F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
                       .alias("null_count"),
                       F.count("value").alias("distinct_count"),
                       F.sum("n").alias("row_count")))
    # Every column's pairs add up to the row count; an empty table has none.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    out = (names.join(per_column, "column_name", "left")
           .withColumn("_rows", F.coalesce("row_count", F.lit(0))))
    return out.select(
        "column_name",
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        F.try_divide(100.0 * F.coalesce(F.col("null_count"), F.lit(0)),
                     F.nullif(F.col("_rows"), F.lit(0)).cast("double")).alias("null_percent"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("_rows").cast("bigint").alias("row_count"))


def duplicate_rate_audit(rate_lines: DataFrame) -> DataFrame:
    """Per rate file: lines read, distinct line numbers, repeats, last line."""
    per_line = (rate_lines.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n")))
    return (per_line.groupBy("source_file")
            .agg(F.sum("n").alias("rows"), F.count("line_no").alias("distinct_lines"),
                 F.max("line_no").alias("max_line_no"))
            .select("source_file", "rows", "distinct_lines",
                    (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
                    "max_line_no"))
