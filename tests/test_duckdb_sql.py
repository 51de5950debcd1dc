"""Each job against its DuckDB SQL, run over the same tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import math
import os

import duckdb
import pytest

from ratefold.operators import duckdb_sql as ref
from ratefold.plans import jobs

TABLES = ("rate_lines", "group_lines", "payer_files", "task_runs", "task_ranges")

CASES = {
    "load_payer_landing": ref.LOAD_PAYER_LANDING_SQL,
    "stamp_payer_labels": ref.STAMP_PAYER_LABELS_SQL,
    "fill_blank_labels": ref.FILL_BLANK_LABELS_SQL,
    "load_audit_counts": ref.LOAD_AUDIT_COUNTS_SQL,
    "dedupe_rate_lines": ref.DEDUPE_RATE_LINES_SQL,
    "duplicate_rate_audit": ref.DUPLICATE_RATE_AUDIT_SQL,
    "find_missing_values": ref.FIND_MISSING_VALUES_SQL,
    "null_percent": ref.NULL_PERCENT_SQL,
    "reject_unparseable_rates": ref.REJECT_UNPARSEABLE_RATES_SQL,
    "build_rates": ref.BUILD_RATES_SQL,
    "build_providers": ref.BUILD_PROVIDERS_SQL,
    "expand_service_codes": ref.EXPAND_SERVICE_CODES_SQL,
    "lookup_rates_by_code": ref.LOOKUP_RATES_BY_CODE_SQL,
    "avg_rate_by_group": ref.AVG_RATE_BY_GROUP_SQL,
    "avg_expanded_rate_by_group": ref.AVG_EXPANDED_RATE_BY_GROUP_SQL,
    "avg_rate_by_payer": ref.AVG_RATE_BY_PAYER_SQL,
    "top_k_cheapest_groups": ref.TOP_K_CHEAPEST_GROUPS_SQL,
    "avg_rate_by_billing_class": ref.AVG_RATE_BY_BILLING_CLASS_SQL,
    "current_rates": ref.CURRENT_RATES_SQL,
    "code_coverage_by_payer": ref.CODE_COVERAGE_BY_PAYER_SQL,
    "cross_payer_rate_gap": ref.CROSS_PAYER_RATE_GAP_SQL,
    "rate_distribution_by_code": ref.RATE_DISTRIBUTION_BY_CODE_SQL,
    "unresolved_group_ids": ref.UNRESOLVED_GROUP_IDS_SQL,
    "service_code_rate_summary": ref.SERVICE_CODE_RATE_SUMMARY_SQL,
    "group_membership_stats": ref.GROUP_MEMBERSHIP_STATS_SQL,
    "compare_npi_prices": ref.COMPARE_NPI_PRICES_SQL,
    "compare_npi_prices_by_service": ref.COMPARE_NPI_PRICES_BY_SERVICE_SQL,
    "npi_price_profile": ref.NPI_PRICE_PROFILE_SQL,
    "completed_segment_counts": ref.COMPLETED_SEGMENT_COUNTS_SQL,
    "running_tasks": ref.RUNNING_TASKS_SQL,
    "ingestion_elapsed": ref.INGESTION_ELAPSED_SQL,
    "ranges_to_rerun": ref.RANGES_TO_RERUN_SQL,
    "task_failure_summary": ref.TASK_FAILURE_SUMMARY_SQL,
    "delete_file_rows": ref.DELETE_FILE_ROWS_SQL,
    "basename_collisions": ref.BASENAME_COLLISIONS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=os.environ.get("DUCKDB_SQL_SETS", "sf0.001,odd").split(","))
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder)
    want = duck.execute(CASES[name])
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols
    assert _bag(got.collect()) == _bag(want.fetchall())
