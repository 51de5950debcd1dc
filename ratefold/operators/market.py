"""Reports that set prices and providers against each other across payers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions import canonical_id, json_elements_as_text
from ratefold.operators.analytics import current_rates
from ratefold.operators.stats import exact_quantiles, ranked_values

SERVICE_KEY = ["reporting_entity_name", "provider_group_id", "billing_code_type", "billing_code",
               "billing_class", "negotiated_type", "negotiation_arrangement", "service_codes"]


def _amounts(rates: DataFrame) -> DataFrame:
    """Rates that are amounts of money: not NULL and not percentages."""
    kind = F.lower(F.trim(F.coalesce("negotiated_type", F.lit(""))))
    return rates.where(F.col("negotiated_rate").isNotNull() & (kind != "percentage"))


def _plain_tin(value: Column) -> Column:
    return F.regexp_replace(value, r"[-\s]", "")


def expiring_rates_by_payer(rates: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Rates per payer and code that end after ``as_of``, within ``days`` days."""
    end = F.col("expiration_date")
    soon = rates.where((end > F.lit(as_of)) & (end <= F.date_add(F.lit(as_of), days))
                       & (end != F.lit(dt.date(9999, 12, 31))))
    return (soon.groupBy("reporting_entity_name", "billing_code")
            .agg(F.count(F.lit(1)).alias("expiring_rates"),
                 F.count_distinct("provider_group_id").alias("provider_groups"),
                 F.min("expiration_date").alias("first_expiration")))


def conflicting_prices(rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Services for which one payer has several prices in force for a group.

    Prices are reduced to distinct ones per service before they are counted."""
    codes = F.array_join(F.array_sort(F.array_distinct(json_elements_as_text(F.col("service_code")))), ",")
    distinct = (current_rates(rates, as_of).where(F.col("negotiated_rate").isNotNull())
                .withColumn("service_codes", codes).select(*SERVICE_KEY, "negotiated_rate").distinct())
    return (distinct.groupBy(*SERVICE_KEY)
            .agg(F.count(F.lit(1)).alias("price_count"), F.min("negotiated_rate").alias("min_rate"),
                 F.max("negotiated_rate").alias("max_rate"))
            .where(F.col("price_count") > 1))


def market_position_by_tin(rates: DataFrame, group_lines: DataFrame) -> DataFrame:
    """Per payer and tax id: its prices over the market's median, averaged.

    Rates are summed per group, code and class before they meet the groups' tax
    ids, so no rate row is multiplied by them."""
    amounts = _amounts(rates)
    market = (exact_quantiles(amounts, ["billing_code", "billing_class"], "negotiated_rate", {"market": 0.5})
              .select(F.col("billing_code").alias("_code"), F.col("billing_class").alias("_class"), "market")
              .where(F.col("market") != 0))
    sums = (amounts.groupBy("reporting_entity_name", "provider_group_id", "billing_code", "billing_class")
            .agg(F.sum("negotiated_rate").alias("total"), F.count(F.lit(1)).alias("n")))
    owners = (group_lines.select(canonical_id(F.col("provider_group_id")).alias("provider_group_id"),
                                 _plain_tin(F.col("tin_value")).alias("tin"))
              .where(F.col("tin") != "").distinct())
    owned = (sums.join(owners, "provider_group_id")
             .groupBy("reporting_entity_name", "tin", "billing_code", "billing_class")
             .agg((F.sum("total").cast("double") / F.sum("n")).alias("mean")))
    return (owned.join(market, F.col("billing_code").eqNullSafe(F.col("_code"))
                       & F.col("billing_class").eqNullSafe(F.col("_class")))
            .groupBy("reporting_entity_name", "tin")
            .agg(F.count(F.lit(1)).alias("prices"), F.avg(F.col("mean") / F.col("market")).alias("market_index")))


def treatment_cost_by_npi(rates: DataFrame, providers: DataFrame, codes: list[str]) -> DataFrame:
    """What a treatment of all ``codes`` costs at each provider, per payer, ranked.

    A code's price is the provider's lowest; providers without a price for every code
    are left out."""
    lowest = (_amounts(rates).where(F.col("billing_code").isin(codes))
              .groupBy("reporting_entity_name", "provider_group_id", "billing_code")
              .agg(F.min("negotiated_rate").alias("price")))
    members = providers.where(F.col("npi").isNotNull()).select("provider_group_id", "npi").distinct()
    prices = (lowest.join(members, "provider_group_id").groupBy("reporting_entity_name", "npi", "billing_code")
              .agg(F.min("price").alias("price")))
    costs = (prices.groupBy("reporting_entity_name", "npi")
             .agg(F.sum("price").cast("decimal(20,2)").alias("total_cost"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") == len(set(codes))).drop("_n"))
    # Ranked over distinct costs, in several tasks per payer.
    ranks = ranked_values(costs, ["reporting_entity_name"], "total_cost").select(
        F.col("reporting_entity_name").alias("_payer"), F.col("total_cost").alias("_cost"),
        (F.col("_start") + 1).cast("bigint").alias("cost_rank"))
    return (costs.join(ranks, F.col("reporting_entity_name").eqNullSafe(F.col("_payer"))
                       & (F.col("total_cost") == F.col("_cost")))
            .select("reporting_entity_name", "npi", "total_cost", "cost_rank"))


def group_tin_conflicts(group_lines: DataFrame) -> DataFrame:
    """Groups that two or more payers list with different sets of tax ids."""
    kind = F.lower(F.regexp_replace("tin_type", r"^\s+|\s+$", ""))
    listed = (group_lines.select(
        canonical_id(F.col("provider_group_id")).alias("provider_group_id"),
        F.split_part("source_file", F.lit("/"), F.lit(1)).alias("payer"),
        kind.alias("kind"), _plain_tin(F.col("tin_value")).alias("value"))
        .where((F.trim("provider_group_id") != "") & (F.col("kind") != "") & (F.col("value") != "")))
    tins = (listed.groupBy("provider_group_id", "payer")
            .agg(F.array_sort(F.collect_set(F.concat_ws(":", "kind", "value"))).alias("tins")))
    differ = (tins.groupBy("provider_group_id").agg(F.min("tins").alias("low"), F.max("tins").alias("high"))
              .where(F.col("low") != F.col("high")).select("provider_group_id"))
    return tins.join(differ, "provider_group_id", "left_semi").select("provider_group_id", "payer", "tins")
