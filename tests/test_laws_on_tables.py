"""Laws checked on the shipped sample tables (folder from TEST_DATA_DIR)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratefold.functions import json_elements_as_text
from ratefold.operators import landing, rates
from ratefold.plans import csv_track, jobs
from ratefold.sources import tables
from tests.conftest import rows


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rates_rows_equal_element_counts(spark, base):
    lines = tables.rate_lines(spark, base)
    passing = landing.typable_rows(landing.landing_rates(lines))
    arr = json_elements_as_text(F.col("provider_references"))
    expected = passing.select(F.sum(F.when(arr.isNotNull(), F.size(arr)).otherwise(0))).first()[0]
    assert rates.build_rates(passing).count() == expected


def test_expanded_rows_equal_array_sizes(spark, base):
    parsed = csv_track.parsed_rates_from_lines(tables.rate_lines(spark, base))
    sizes = parsed.select(F.sum(F.when(F.col("service_code_array").isNotNull(),
                                       F.size("service_code_array")).otherwise(0))).first()[0]
    expanded = rates.expand_service_codes(parsed)
    assert expanded.count() == sizes
    assert expanded.where(~F.array_contains("service_code_array", F.col("service_code"))).count() == 0


def test_unresolved_plus_resolved_is_all_rates(spark, base):
    lines, groups = tables.rate_lines(spark, base), tables.group_lines(spark, base)
    rate_rows = csv_track.rates_from_lines(lines)
    unresolved = rates.unresolved_group_ids(rate_rows, groups).agg(F.sum("rate_rows")).first()[0] or 0
    defined = groups.select(rates.canonical_id(F.col("provider_group_id")).alias("provider_group_id"))
    resolved = rate_rows.join(defined.distinct(), "provider_group_id", "left_semi").count()
    assert unresolved + resolved == rate_rows.count()


def test_dedupe_is_idempotent_and_keyed(spark, base):
    lines = tables.rate_lines(spark, base)
    once = landing.dedupe_rate_lines(lines)
    assert once.count() == lines.select("source_file", "line_no").distinct().count()
    assert rows(landing.dedupe_rate_lines(once)) == rows(once)


def test_missing_value_counts_are_bounded(spark, base):
    out = landing.find_missing_values(tables.rate_lines(spark, base)).collect()
    assert len(out) == 13
    assert all(r["null_count"] + r["empty_count"] <= r["total_rows"] for r in out)


def test_stamp_twice_equals_once(spark, base):
    lines = tables.rate_lines(spark, base)
    once = landing.stamp_payer_labels(lines)
    assert rows(landing.stamp_payer_labels(once)) == rows(once)
    assert once.count() == lines.count()


def test_ingest_counts_match_prices(spark, base):
    status = {r["data_file"]: r for r in jobs.ingest_payer_files(spark, base).collect()}
    prices = jobs.negotiated_prices(spark, base).groupBy("data_file").count().collect()
    for r in prices:
        if status[r["data_file"]]["status"] == "success":
            assert status[r["data_file"]]["prices"] == r["count"]
