"""Cross-payer reports on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ratefold.operators import market
from ratefold.schemas import RATES_COLUMNS
from tests.conftest import rows

DAY = dt.date(2026, 12, 31)


@pytest.fixture(scope="module")
def rates(spark):
    kinds = {"negotiated_rate": "decimal(10,2)", "expiration_date": "date"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in RATES_COLUMNS)

    def row(payer, group, code, rate, end=DAY, service='["11"]', kind="negotiated"):
        values = {"reporting_entity_name": payer, "provider_group_id": group, "billing_code": code,
                  "negotiated_rate": None if rate is None else D(rate), "expiration_date": end,
                  "service_code": service, "negotiated_type": kind, "billing_class": "professional"}
        return tuple(values.get(c) for c in RATES_COLUMNS)

    return spark.createDataFrame([
        row("A", "1", "x", "10"), row("A", "1", "x", "30", service='[ "11","11" ]'), row("A", "1", "x", "30"),
        row("A", "2", "x", "20", end=dt.date(2027, 1, 5)), row("B", "1", "x", "40", end=dt.date(2027, 3, 1)),
        row("B", "2", "y", "5", end=dt.date(9999, 12, 31)), row("A", "1", "y", "7", end=None),
        row("A", "2", "y", "9", kind=" Percentage"), row("B", "1", "y", None)], schema)


def test_expiring_rates(rates):
    assert rows(market.expiring_rates_by_payer(rates, DAY, 30)) == [("A", "x", 1, 1, dt.date(2027, 1, 5))]
    assert rows(market.expiring_rates_by_payer(rates, dt.date(2026, 12, 30), 1)) == [
        ("A", "x", 3, 1, DAY), ("A", "y", 1, 1, DAY), ("B", "y", 1, 1, DAY)]


def test_conflicting_prices(rates):
    assert rows(market.conflicting_prices(rates, DAY)) == [
        ("A", "1", None, "x", "professional", "negotiated", None, "11", 2, D("10.00"), D("30.00"))]


def test_market_position(spark, rates):
    groups = spark.createDataFrame([("1.0", "12-3"), ("1", "123"), ("2", " 9 "), ("2", None), ("5", "77")],
                                   "provider_group_id string, tin_value string")
    # Medians: x 30 of (10, 20, 30, 30, 40); y 6 of (5, 7).
    got = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in market.market_position_by_tin(rates, groups).collect()}
    assert got == {("A", "123"): (2, round((70 / 3 / 30 + 7 / 6) / 2, 6)), ("A", "9"): (1, round(20 / 30, 6)),
                   ("B", "123"): (1, round(40 / 30, 6)), ("B", "9"): (1, round(5 / 6, 6))}


def test_treatment_cost(spark, rates):
    providers = spark.createDataFrame([("1", "n1"), ("1", "n1"), ("1", "n2"), ("2", "n2"), ("2", "n3"), ("1", None)],
                                      "provider_group_id string, npi string")
    assert rows(market.treatment_cost_by_npi(rates, providers, ["x", "y"])) == [
        ("A", "n1", D("17.00"), 1), ("A", "n2", D("17.00"), 1), ("B", "n2", D("45.00"), 1)]
    assert rows(market.treatment_cost_by_npi(rates, providers, ["x"]))[2] == ("A", "n3", D("20.00"), 3)


def test_group_tin_conflicts(spark):
    lines = spark.createDataFrame([
        ("a/p/1.csv", "1.50", "Ein ", "12-3"), ("b/p/1.csv", "1.5", "ein", "123"), ("a/p/1.csv", "2", "ein", "4"),
        ("b/p/1.csv", "2", "npi", "4"), ("b/p/1.csv", "2", "npi", "4"), ("a/p/1.csv", "3", "ein", "5"),
        ("a/p/1.csv", "3", "ein", "6"), ("b/p/1.csv", "4", "ein", None), ("a/p/1.csv", "4", "ein", "7")],
        "source_file string, provider_group_id string, tin_type string, tin_value string")
    assert rows(market.group_tin_conflicts(lines)) == [("2", "a", ["ein:4"]), ("2", "b", ["npi:4"])]
