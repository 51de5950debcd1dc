"""The CSV track on small hand-written exports (invented payer data)."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratefold.operators import analytics, landing, rates
from ratefold.sources import csv_stage
from tests.conftest import rows

# Invented exports: payer labels left blank or bare, a rate with three
# decimals, quoted commas, NULL and JSON service codes, decimal-like group ids.
RATE_CSV = (
    '"","",A,"first, with comma",negotiated,1.005,ffs,00100,CPT,professional,"[""11"",""22""]",9999-12-31,"[121.10,7]"\n'
    ',,A,first,negotiated,200,ffs,00100,,institutional,,2025-12-31,[7]\n'
    '"","",B,second,derived,50.5,ffs,L0001,HCPCS,professional,[],9999-12-31,[]\n'
)
PROVIDER_CSV = (
    '121.10,ein,"[1000000001,1000000002]",01-0000001\n'
    '7,npi,[1000000003],1000000003\n'
    '7,ein,[],02-0000002\n'
)


@pytest.fixture(scope="module")
def stage(tmp_path_factory):
    root = tmp_path_factory.mktemp("stage")
    for rel, text in (("orchard_mutual/rates/r1.csv", RATE_CSV),
                      ("orchard_mutual/providers/p1.csv", PROVIDER_CSV)):
        path = root / rel
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return str(root)


@pytest.fixture(scope="module")
def raw_rates(spark, stage):
    return csv_stage.good_lines(csv_stage.read_rate_exports(spark, stage)).cache()


@pytest.fixture(scope="module")
def raw_providers(spark, stage):
    return csv_stage.good_lines(csv_stage.read_provider_exports(spark, stage)).cache()


def test_blank_and_null_labels_are_kept_apart(raw_rates):
    got = rows(raw_rates.select("line_no", "reporting_entity_name"))
    assert got == [(1, ""), (2, None), (3, "")]
    assert raw_rates.where(F.col("service_code").isNull()).count() == 1


def test_fill_blank_touches_only_empty_strings(raw_rates):
    filled = landing.fill_blank_labels(raw_rates)
    assert rows(filled.select("line_no", "reporting_entity_name")) == [
        (1, "ORCHARD_MUTUAL"), (2, None), (3, "ORCHARD_MUTUAL")]
    assert rows(landing.fill_blank_labels(filled).select("line_no", "reporting_entity_name")) == \
        rows(filled.select("line_no", "reporting_entity_name"))


def test_rates_providers_and_expansion_match_the_worked_example(raw_rates, raw_providers):
    labelled = landing.label_payers(raw_rates)
    r = rates.build_rates(landing.typable_rows(labelled))
    assert sorted(x[0] for x in r.select("negotiated_rate").collect()) == [
        Decimal("1.01"), Decimal("1.01"), Decimal("200.00")]
    assert sorted(x[0] for x in r.select("provider_group_id").collect()) == ["121.1", "7", "7"]
    p = rates.build_providers(raw_providers)
    assert p.count() == 3
    expanded = rates.expand_service_codes(rates.parse_service_codes(r))
    assert expanded.count() == 4
    assert r.join(p, "provider_group_id").count() == 4


def test_flattened_rates_keep_text_rates(raw_rates, raw_providers):
    flat = rates.build_flattened_rates(landing.label_payers(raw_rates), raw_providers)
    assert flat.count() == 4
    assert sorted(set(x[0] for x in flat.select("negotiated_rate").collect())) == ["1.005", "200"]
    # Mean at NPI grain: 1.005 twice (group 121.1) and 1.005, 200 once each (group 7).
    got = analytics.avg_rate(rates.count_flattened_rates(raw_rates, raw_providers), "00100").first()[0]
    assert got == pytest.approx((1.005 * 3 + 200) / 4)


def test_compare_prices_returns_group_once_and_multiplies(raw_rates, raw_providers):
    r = rates.build_rates(landing.typable_rows(landing.label_payers(raw_rates)))
    p = rates.build_providers(raw_providers)
    out = analytics.compare_npi_prices(r, p, "00100", ["1000000001", "1000000003"])
    assert out.columns.count("provider_group_id") == 1 and len(out.columns) == 16
    assert rows(out.select("npi", "negotiated_rate")) == [
        ("1000000001", Decimal("1.01")), ("1000000003", Decimal("1.01")),
        ("1000000003", Decimal("200.00"))]
    one = analytics.compare_npi_prices(r, p, "00100", ["1000000001"])
    other = analytics.compare_npi_prices(r, p, "00100", ["1000000003"])
    assert rows(out) == rows(one.unionByName(other))


def test_quarantine_reasons_follow_check_order(spark):
    cols = ["source_file", "line_no", "negotiated_rate", "expiration_date", "provider_references",
            "service_code"]
    data = [
        ("f", 1, "N/A", "bad", "[1]", "[1]"),
        ("f", 2, "1,250.00", "2026-01-01", "[1]", "[1]"),
        ("f", 3, "1.005", "12/31/2026", "[1]", "[1]"),
        ("f", 4, "99999999.995", "2026-01-01", "[1]", "[1]"),
        ("f", 5, "12", "2026-02-30", "[1]", "[1]"),
        ("f", 6, " 12.5 ", " 2026-02-28 ", "{\"a\": 1}", "[1]"),
        ("f", 7, "", "", "", "x"),
        ("f", 8, None, None, None, None),
        ("f", 9, "-3", "2026-02-28", "22", "[11, 22]"),
        ("f", 10, "1.", "2026-02-28", "[]", "[]"),
    ]
    df = spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}"
                                             for c in cols))
    got = rows(landing.reject_unparseable_rates(df))
    assert got == [
        ("f", 1, "negotiated_rate", "N/A"), ("f", 10, "negotiated_rate", "1."),
        ("f", 2, "negotiated_rate", "1,250.00"), ("f", 3, "expiration_date", "12/31/2026"),
        ("f", 4, "negotiated_rate", "99999999.995"), ("f", 5, "expiration_date", "2026-02-30"),
        ("f", 6, "provider_references", "{\"a\": 1}"), ("f", 7, "service_code", "x")]
    assert sorted(r[0] for r in landing.typable_rows(df).select("line_no").collect()) == [8, 9]


def test_labels_by_prefix_whatever_the_order(spark):
    df = spark.createDataFrame(
        [("kestrel_health/rates/a.csv", 1, "x", None), ("orchard_mutual/rates/b.csv", 1, "", " "),
         ("orchard_mutual/rates/b.csv", 2, None, ""), ("other/rates/c.csv", 1, "", "")],
        "source_file string, line_no bigint, reporting_entity_type string, reporting_entity_name string")
    got = rows(landing.label_payers(df))
    assert got == [
        ("kestrel_health/rates/a.csv", 1, "HEALTH_INSURANCE_PAYER", "KESTREL_HEALTH"),
        ("orchard_mutual/rates/b.csv", 1, "HEALTH_INSURANCE_PAYER", " "),
        ("orchard_mutual/rates/b.csv", 2, None, "ORCHARD_MUTUAL"),
        ("other/rates/c.csv", 1, "", "")]


def test_record_numbering_is_independent_of_batch_cuts():
    import random

    import pyarrow as pa

    from ratefold.sources.csv_stage import _numbered_batches

    rnd = random.Random(1)
    lines = []
    for f in ["a", "b", "c"]:
        for _ in range(rnd.randint(1, 40)):
            v = rnd.choice(["x", "y", None, "z"])
            lines.append((f, v))
            if rnd.random() < 0.3:
                lines.append((f, v))

    expected, prev, n = [], None, 0
    for row in lines:
        if prev is None or row[0] != prev[0]:
            n = 0
        if row != prev:
            n += 1
        expected.append(n)
        prev = row

    for _ in range(100):
        cuts = sorted(rnd.sample(range(1, len(lines)), rnd.randint(0, 6)))
        pieces = [lines[i:j] for i, j in zip([0] + cuts, cuts + [len(lines)])]
        batches = [pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in p], pa.string()), pa.array([r[1] for r in p], pa.string())],
            names=["_file", "v"]) for p in pieces]
        got = [x for b in _numbered_batches(["v"])(iter(batches)) for x in b.column("line_no").to_pylist()]
        assert got == expected


def test_flattened_table_spreads_a_group_that_holds_most_rows(spark):
    landing_rows = spark.createDataFrame(
        [("f", i % 90, "n", "d", "c", str(i % 7), "CPT", "1.5", "[1,2,2.0]" if i % 9 else "[3,4]") for i in range(100)],
        "source_file string, line_no bigint, name string, description string, billing_class string, "
        "billing_code string, billing_code_type string, negotiated_rate string, provider_references string")
    groups = spark.createDataFrame([("1", str(list(range(60)))), ("1.0", "[7,7]"), ("2", "[1]"), ("3", "[]"), (None, "[5]")],
                                   "provider_group_id string, npi string")
    table = rates.build_flattened_table(landing_rows, groups, rows_per_task=200)
    want = rates.build_flattened_rates(landing_rows, groups)
    assert rows(table) == rows(want)
    largest = table.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < want.count() / 4
