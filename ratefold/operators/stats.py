"""Exact order statistics without gathering a group into one buffer.

Rows are first counted per (group, value), so ranks are found over distinct
values, not rows; the counted values are then range-partitioned on (group,
value), so even a group with very many distinct values is ranked by several
tasks, never gathered into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(counted: DataFrame, groups: list[str], value_col: str) -> DataFrame:
    """Add 0-based ``_start``/``_end`` rank bounds and the group size ``_n``.

    Counted values are range-partitioned on (group, value), so a group with
    very many distinct values spans several partitions instead of one task.
    Running sums are taken inside each (partition, group) slice, and each
    slice is offset by the totals of the same group in earlier partitions,
    from a table with one row per (partition, group).  The partitioned table
    is checkpointed so both uses see the same partitions."""
    parts = max(1, counted.sparkSession.sparkContext.defaultParallelism)
    ranged = (counted.repartitionByRange(parts, *groups, value_col)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    slice_order = Window.partitionBy("_pid", *groups).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    keys = ["_pid", *groups]
    offsets = (totals.withColumn("_offset", F.sum("_t").over(earlier) - F.col("_t"))
               .withColumn("_n", F.sum("_t").over(whole))
               .select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_offset", "_n"))
    local = ranged.withColumn("_local", F.sum("_c").over(slice_order))
    joined = local.join(offsets, [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)])
    return joined.select(
        *groups, value_col, "_c", "_n",
        (F.col("_offset") + F.col("_local")).alias("_end"),
        (F.col("_offset") + F.col("_local") - F.col("_c")).alias("_start"))


def ranked_values(df: DataFrame, groups: list[str], value_col: str) -> DataFrame:
    """One row per group and distinct value, with ``_start``: how many of the
    group's rows have a lower value."""
    return _ranked(df.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_c")), groups, value_col)


def _covers(k):
    """The counted value whose copies span 0-based position ``k``."""
    return (F.col("_start") <= k) & (k < F.col("_end"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: dict[str, float], with_summary: bool = False) -> DataFrame:
    """Quantiles by linear interpolation between closest ranks.

    For each group with n non-NULL values, quantile p is read at 0-based
    position p*(n-1) of the ascending order, interpolating between the two
    neighbouring values.  Returns the group columns, ``n`` and one double
    column per entry of ``probs``; with ``with_summary`` also ``min``,
    ``max`` and the exact ``sum``, from the same counted values.
    """
    groups = list(group_cols)
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_c")))
    ranked = _ranked(counted, groups, value_col)
    value = F.col(value_col).cast("double")
    aggs = [F.first("_n").alias("n")]
    if with_summary:
        aggs += [F.min(value_col).alias("min"), F.max(value_col).alias("max"),
                 F.sum(F.col(value_col) * F.col("_c")).alias("sum")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when(_covers(lo), value)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(_covers(hi), value)).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_frac"))
    out = ranked.groupBy(*groups).agg(*aggs)
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo_v + frac * (hi_v - lo_v))
    summary = ["min", "max", "sum"] if with_summary else []
    return out.select(*groups, "n", *summary, *probs.keys())
