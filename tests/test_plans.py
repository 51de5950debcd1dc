"""Plan shape: filters reach the scan, no Cartesian products, pruned reads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratefold.operators import analytics
from ratefold.plans import csv_track, jobs
from ratefold.schemas import RATE_LINES_SCHEMA
from ratefold.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_filter_reaches_the_landing_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    lines = tables.rate_lines(spark, base)
    out = analytics.lookup_rates_by_code(csv_track.rates_from_lines(lines), "00042")
    plan = _plan(out)
    assert "PushedFilters: [IsNotNull(billing_code), EqualTo(billing_code,00042)]" in plan
    assert "file_modified_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_flagship_has_no_cartesian_product(spark, data_dir):
    out = jobs.compare_npi_prices(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(out)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(billing_code," in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_rates_are_not_shuffled_for_a_few_npis(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # No table counts as small by its estimated size, as with large exports.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for compare in (jobs.compare_npi_prices, jobs.compare_npi_prices_by_service):
            plan = _plan(compare(spark, base, "00042", ["1000000001"]))
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_lines_to_unnest_are_dealt_out_evenly(spark, tmp_path):
    # One file, and one scan task, more than there are cores.
    files = spark.sparkContext.defaultParallelism + 1
    lines = spark.range(0, files, 1, files).select(
        *[F.col("id").cast("string").try_cast(f.dataType).alias(f.name) for f in RATE_LINES_SCHEMA])
    lines.write.parquet(str(tmp_path / "rate_lines.parquet"))
    spread = "hashpartitioning(source_file"
    spark.conf.set("spark.sql.files.minPartitionNum", str(files))
    try:
        assert spread in _plan(tables.rate_lines_to_unnest(spark, str(tmp_path)))
        assert spread not in _plan(tables.rate_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_loose_task_match_is_an_equi_join(spark, data_dir):
    out = jobs.running_tasks(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(out)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
