"""Price tables that grow load by load equal those built at once."""

from __future__ import annotations

import pytest
from ratefold.plans import csv_track, jobs
from ratefold.sources import tables


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_refreshed_tables_equal_a_full_build(spark, folder):
    groups = tables.group_lines(spark, folder).unionByName(tables.group_updates(spark, folder))
    want = csv_track.flattened_from_lines(tables.rate_lines(spark, folder), groups)
    got = jobs.refresh_price_tables(spark, folder)
    assert got.columns == want.columns and same(got, want)
