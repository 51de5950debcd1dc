"""The versioned table store: clones, rewrites and clustering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratefold.plans.warehouse import Warehouse, files_read_for_lookup
from tests.conftest import rows


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, root=str(tmp_path / "wh"), database=f"wh_{tmp_path.name[-8:]}")


def _codes(spark):
    data = [(f"{c:05d}", str(i), i * 1.5) for i, c in enumerate([7] * 300 + list(range(200)) * 3)]
    return spark.createDataFrame(data, "billing_code string, provider_group_id string, rate double")


def test_clone_is_independent(spark, wh):
    wh.write("rates", _codes(spark))
    wh.clone("rates", "copy")
    wh.replace_with("copy", lambda df: df.withColumn("extra", F.lit(1)).where(F.col("rate") > 10))
    assert wh.table("rates").columns == ["billing_code", "provider_group_id", "rate"]
    assert wh.table("rates").count() == 900
    assert wh.table("copy").count() < 900
    wh.replace_with("rates", lambda df: df.limit(0))
    assert wh.table("copy").count() > 0


def test_rewrite_from_itself_keeps_rows(spark, wh):
    wh.write("rates", _codes(spark))
    before = rows(wh.table("rates"))
    old = wh.location("rates")
    wh.replace_with("rates", lambda df: df)
    assert wh.location("rates") != old
    assert rows(wh.table("rates")) == before


def test_cluster_gives_sorted_disjoint_files(spark, wh):
    wh.write("rates", _codes(spark).repartition(7))
    before = rows(wh.table("rates"))
    wh.cluster("rates", ["billing_code"], ["provider_group_id"], rows_per_file=100)
    table = wh.table("rates")
    assert rows(table) == before
    per_file = (table.select(F.col("_metadata.file_path").alias("f"), "billing_code")
                .groupBy("f").agg(F.min("billing_code").alias("lo"), F.max("billing_code").alias("hi"))
                .orderBy("lo", "hi").collect())
    assert len(per_file) >= 9
    for a, b in zip(per_file, per_file[1:]):
        # Ranges only touch where one hot code spans adjacent files.
        assert a["hi"] < b["lo"] or (a["hi"] == b["lo"] == "00007")
    report = files_read_for_lookup(table, "billing_code", "00150").first()
    assert report["files_scanned"] == 1


def test_large_keys_fill_files_evenly(spark, wh):
    table = spark.range(1900).select(F.format_string("%05d", F.col("id") % 10).alias("code"), "id")
    wh.write("rates", table)
    clustered = wh.cluster("rates", ["code"], ["id"], rows_per_file=100)
    per_file = clustered.groupBy(F.col("_metadata.file_path").alias("f")).count().agg(F.max("count"))
    assert per_file.first()[0] < 170
    assert rows(clustered) == rows(table)


def test_failed_rewrite_leaves_the_old_version_live(spark, wh):
    wh.write("rates", _codes(spark))
    before = rows(wh.table("rates"))
    old = wh.location("rates")
    # A rewrite whose computation fails part-way (an invalid cast under ANSI mode).
    def broken(df):
        text = F.when(F.col("rate") > 100, F.lit("x")).otherwise(F.col("rate").cast("string"))
        return df.withColumn("rate", text.cast("double"))

    with pytest.raises(Exception):
        wh.replace_with("rates", broken)
    assert wh.location("rates") == old
    assert rows(wh.table("rates")) == before


def _rows_read(df):
    """Rows that the scan of ``df`` passes on, after skipping."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_one_copy_serves_lookups_by_any_key(spark, wh):
    i = F.col("id")
    table = spark.range(200_000).select(
        *[F.when(i % 997 != 0, F.format_string("%05d", F.pmod(F.xxhash64(i, F.lit(k)), F.lit(n)))).alias(name)
          for k, (name, n) in enumerate((("code", 500), ("npi", 3000), ("group", 900)))], i.alias("row"))
    wh.write("flat", table)
    keys = ["code", "npi", "group"]
    before = {k: wh.table("flat").where(F.col(k) == "00123").count() for k in keys}
    clustered = wh.cluster_together("flat", keys, rows_per_file=6_000, rows_per_page=500)
    assert clustered.exceptAll(table).count() == 0 and clustered.count() == 200_000
    for key in keys:
        found = clustered.where(F.col(key) == "00123")
        assert found.count() == before[key]
        assert _rows_read(found) < 0.4 * 200_000
        # Inside the range of stored values, but not among them.
        assert _rows_read(clustered.where(F.col(key) == "00123x")) < 0.02 * 200_000
