"""Analytics against brute-force answers computed in Python on small rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
import random

import numpy as np
import pytest

from ratefold.operators import analytics
from ratefold.operators.stats import exact_quantiles
from ratefold.schemas import RATES_SCHEMA
from tests.conftest import rows


def _rates(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        code = rnd.choice(["00100", "00100", "00100", "L0001", "0470", "0470 ", "x"])
        name = rnd.choice(["KESTREL_HEALTH", "ORCHARD_MUTUAL", None, ""])
        rate = None if rnd.random() < 0.1 else Decimal(rnd.choice([5, 10, 10, 12, 50, 99999]) +
                                                       rnd.randint(0, 99) / 100).quantize(Decimal("0.01"))
        gid = rnd.choice(["1", "2", "3", "4", "5", None])
        data.append(("t", name, "n", "d", "negotiated", rate, "ffs", code, "CPT",
                     rnd.choice(["professional", "institutional"]), '["11"]', None, gid))
    # Repeated rows stay repeated.
    data += data[:20]
    return spark.createDataFrame(data, RATES_SCHEMA), data


def _providers(spark, seed=3):
    rnd = random.Random(seed)
    data = [(f"10000000{rnd.randint(10, 40)}", rnd.choice(["1", "2", "3", "4", "6", None]),
             "ein", rnd.choice(["t1", "t2", None])) for _ in range(80)]
    data += data[:5]
    return spark.createDataFrame(data, "npi string, provider_group_id string, tin_type string, "
                                       "tin_value string"), data


def _linear_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_quantiles_match_sorting(spark):
    df, data = _rates(spark)
    got = {(r["billing_code"], r["reporting_entity_name"]): (r["n"], r["q1"], r["med"])
           for r in exact_quantiles(df, ["billing_code", "reporting_entity_name"], "negotiated_rate",
                                    {"q1": 0.25, "med": 0.5}).collect()}
    groups = defaultdict(list)
    for row in data:
        if row[5] is not None:
            groups[(row[7], row[1])].append(float(row[5]))
    assert set(got) == set(groups)
    for key, values in groups.items():
        n, q1, med = got[key]
        assert n == len(values)
        assert q1 == pytest.approx(_linear_quantile(values, 0.25))
        assert med == pytest.approx(float(np.median(values)))


def test_distribution_and_outliers(spark):
    df, data = _rates(spark)
    dist = {(r[0], r[1]): r for r in analytics.rate_distribution_by_code(df).collect()}
    for (code, name), r in dist.items():
        vals = [x[5] for x in data if x[7] == code and x[1] == name and x[5] is not None]
        assert r["rate_count"] == len(vals) and r["min_rate"] == min(vals) and r["max_rate"] == max(vals)
        assert r["mean_rate"] == pytest.approx(float(sum(vals)) / len(vals))
    out = analytics.rate_outliers_by_code(df, min_rates=20)
    expected = 0
    by_code = defaultdict(list)
    for x in data:
        if x[5] is not None:
            by_code[x[7]].append(float(x[5]))
    for code, vals in by_code.items():
        if len(vals) < 20:
            continue
        q1, q3 = _linear_quantile(vals, 0.25), _linear_quantile(vals, 0.75)
        expected += sum(1 for v in vals if v < q1 - 1.5 * (q3 - q1) or v > q3 + 1.5 * (q3 - q1))
    assert out.count() == expected


def test_group_averages_are_exact_and_ordered(spark):
    df, data = _rates(spark)
    got = [tuple(r) for r in analytics.avg_rate_by_group(df, "00100").collect()]
    sums, counts, seen = defaultdict(Decimal), defaultdict(int), set()
    for x in data:
        if x[7] == "00100":
            seen.add(x[12])
            if x[5] is not None:
                sums[x[12]] += x[5]
                counts[x[12]] += 1
    expected = {g: (float(sums[g]) / counts[g] if counts[g] else None) for g in seen}
    assert {g: v for g, v in got} == pytest.approx(expected)
    means = [v for _, v in got]
    present = [v for v in means if v is not None]
    assert present == sorted(present) and means[len(present):] == [None] * (len(means) - len(present))
    top = [tuple(r) for r in analytics.top_k_cheapest_groups(df, "00100", 2).collect()]
    assert [r[0] for r in top] == [1, 2] and [r[1:] for r in top] == [g for g in got if g[1] is not None][:2]


def test_payer_gap_and_coverage(spark):
    df, data = _rates(spark)
    gap = {r[0]: r for r in analytics.cross_payer_rate_gap(df).collect()}
    for code, r in gap.items():
        a = [float(x[5]) for x in data if x[7] == code and x[1] == "KESTREL_HEALTH" and x[5] is not None]
        b = [float(x[5]) for x in data if x[7] == code and x[1] == "ORCHARD_MUTUAL" and x[5] is not None]
        assert r["avg_a"] == pytest.approx(sum(a) / len(a)) and r["ratio"] == pytest.approx(
            (sum(b) / len(b)) / (sum(a) / len(a)))
    cov = {r[0]: tuple(r[1:]) for r in analytics.code_coverage_by_payer(df).collect()}
    for name in {x[1] for x in data}:
        sel = [x for x in data if x[1] == name]
        assert cov[name] == (len({x[7] for x in sel}), len({x[12] for x in sel if x[12] is not None}),
                             len(sel))


def test_npi_profile_equals_the_full_join(spark):
    r_df, r_data = _rates(spark)
    p_df, p_data = _providers(spark)
    got = {r["npi"]: (r["codes"], r["pairs"], r["avg_rate"])
           for r in analytics.npi_price_profile(r_df, p_df).collect()}
    pairs = defaultdict(list)
    for p in p_data:
        for r in r_data:
            if p[1] is not None and p[1] == r[12]:
                pairs[p[0]].append(r)
    assert set(got) == set(pairs)
    for npi, rs in pairs.items():
        priced = [float(r[5]) for r in rs if r[5] is not None]
        codes, n, mean = got[npi]
        assert (codes, n) == (len({r[7] for r in rs}), len(rs))
        assert mean == pytest.approx(sum(priced) / len(priced) if priced else None)


def test_distinct_npis_estimate_within_five_percent(spark):
    r_df, r_data = _rates(spark)
    p_df, p_data = _providers(spark)
    exact = defaultdict(set)
    for r in r_data:
        for p in p_data:
            if r[12] is not None and r[12] == p[1]:
                exact[r[7]].add(p[0])
    got = dict(rows(analytics.approx_distinct_npis_by_code(r_df, p_df)))
    assert set(got) == {k for k, v in exact.items() if v}
    for code, npis in exact.items():
        assert abs(got[code] - len(npis)) <= 0.05 * len(npis)


def test_approx_percentiles_have_bounded_rank_error(spark):
    df, data = _rates(spark, n=3000)
    by_code = defaultdict(list)
    for x in data:
        if x[5] is not None:
            by_code[x[7]].append(float(x[5]))
    for r in analytics.approx_rate_percentiles_by_code(df).collect():
        vals = sorted(by_code[r["billing_code"]])
        n = len(vals)
        assert r["rate_count"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_membership_stats(spark):
    p_df, p_data = _providers(spark)
    got = {r[0]: tuple(r[1:]) for r in analytics.group_membership_stats(p_df).collect()}
    for npi in {p[0] for p in p_data}:
        sel = [p for p in p_data if p[0] == npi]
        assert got[npi] == (len({p[1] for p in sel if p[1] is not None}),
                            len({p[3] for p in sel if p[3] is not None}), len(sel))


def test_quantiles_of_a_group_spanning_every_partition(spark):
    rnd = random.Random(9)
    values = [round(rnd.uniform(1, 1000), 2) for _ in range(3000)]
    data = [("hot", Decimal(str(v))) for v in values] + [("cold", Decimal("5.00"))]
    df = spark.createDataFrame(data, "k string, v decimal(10,2)")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", {"q1": 0.25, "med": 0.5, "q9": 0.9},
                                             with_summary=True).collect()}
    assert got["hot"]["n"] == 3000
    for name, p in (("q1", 0.25), ("med", 0.5), ("q9", 0.9)):
        assert got["hot"][name] == pytest.approx(_linear_quantile(values, p))
    assert got["cold"]["med"] == 5.0 and got["cold"]["n"] == 1
