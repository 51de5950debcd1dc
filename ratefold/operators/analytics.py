"""Price lookups, comparisons and summaries over rates, providers,
rates_expanded and flattened_rates.

Filters on billing code and NPI are plain column predicates, so they reach
the Parquet scan of whatever table or landing file the input was built from.
The provider lines of given NPIs are few and broadcast, so that no rates are
shuffled for them.  Other joins name no strategy: adaptive execution picks a
broadcast only from the measured size of a filtered side and splits skewed
keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratefold.functions import canonical_id, exact_mean, exact_weighted_mean, text_as_decimal
from ratefold.operators.stats import exact_quantiles
from ratefold.schemas import FLATTENED_RATES_COLUMNS, RATES_COLUMNS, RATES_EXPANDED_COLUMNS


def lookup_rates_by_code(rates: DataFrame, code: str) -> DataFrame:
    """Every rates row whose billing code equals ``code`` exactly."""
    return rates.where(F.col("billing_code") == F.lit(code)).select(*RATES_COLUMNS)


def _providers_for(providers: DataFrame, npis: Sequence[str]) -> DataFrame:
    return F.broadcast(providers.where(F.col("npi").isin(*npis))
                       .select("provider_group_id", "npi", "tin_type", "tin_value"))


def compare_npi_prices(rates: DataFrame, providers: DataFrame, code: str,
                       npis: Sequence[str]) -> DataFrame:
    """What the given providers are paid for one billing code: rates of the
    code joined to the providers rows of the NPIs on group id.  Repeats on
    either side multiply; the group id appears once."""
    left = rates.where(F.col("billing_code") == F.lit(code))
    right = _providers_for(providers, npis)
    return left.join(right, "provider_group_id", "inner").select(
        *RATES_COLUMNS, "npi", "tin_type", "tin_value")


def compare_npi_prices_by_service(rates_expanded: DataFrame, providers: DataFrame, code: str,
                                  npis: Sequence[str], service_code: str | None = None) -> DataFrame:
    """``compare_npi_prices`` at service-code grain, optionally for one code."""
    left = rates_expanded.where(F.col("billing_code") == F.lit(code))
    if service_code is not None:
        left = left.where(F.col("service_code") == F.lit(service_code))
    right = _providers_for(providers, npis)
    return left.join(right, "provider_group_id", "inner").select(
        *RATES_EXPANDED_COLUMNS, "npi", "tin_type", "tin_value")


def lookup_by_code_and_group(flattened: DataFrame, code: str, group_id: str) -> DataFrame:
    """One provider group's flattened rows for one code; the group id given
    is put in canonical form first, so '121.10' finds '121.1'."""
    gid = canonical_id(F.lit(group_id))
    return (flattened.where((F.col("billing_code") == F.lit(code))
                            & (F.col("provider_group_id") == gid))
            .select(*FLATTENED_RATES_COLUMNS))


def _mean_over_npis() -> Column:
    return exact_weighted_mean(text_as_decimal(F.col("negotiated_rate")), F.col("npis")).alias("avg_rate")


def avg_rate(counted: DataFrame, code: str) -> DataFrame:
    """Mean rate of one code at NPI grain, from counted flattened rates; rate text
    that is not a plain decimal is ignored; NULL when nothing qualifies."""
    return counted.where(F.col("billing_code") == F.lit(code)).agg(_mean_over_npis())


def _cheapest_first(df: DataFrame, *ties: str) -> DataFrame:
    return df.orderBy(F.col("avg_rate").asc_nulls_last(), *[F.col(t).asc_nulls_first() for t in ties])


def avg_rate_by_group_and_service(counted: DataFrame, code: str) -> DataFrame:
    """Mean rate per group id, name and description for one code at NPI
    grain, from counted flattened rates, cheapest first."""
    out = (counted.where(F.col("billing_code") == F.lit(code))
           .groupBy("provider_group_id", "name", "description").agg(_mean_over_npis()))
    return _cheapest_first(out, "provider_group_id", "name", "description")


def avg_rate_by_group(rates: DataFrame, code: str) -> DataFrame:
    """Mean rate per provider group for one code, cheapest first."""
    out = (rates.where(F.col("billing_code") == F.lit(code)).groupBy("provider_group_id")
           .agg(exact_mean(F.col("negotiated_rate")).alias("avg_rate")))
    return _cheapest_first(out, "provider_group_id")


def avg_expanded_rate_by_group(rates_expanded: DataFrame, code: str) -> DataFrame:
    """Mean rate per provider group for one code at service-code grain."""
    return avg_rate_by_group(rates_expanded, code)


def avg_rate_by_payer(rates: DataFrame, code: str) -> DataFrame:
    """Mean rate and number of priced rows per payer for one code."""
    return (rates.where(F.col("billing_code") == F.lit(code)).groupBy("reporting_entity_name")
            .agg(exact_mean(F.col("negotiated_rate")).alias("avg_rate"),
                 F.count("negotiated_rate").alias("rate_count")))


def top_k_cheapest_groups(rates: DataFrame, code: str, k: int = 10) -> DataFrame:
    """The k groups with the lowest mean rate for one code, ranked 1..k.

    The code's rows are aggregated per group first, so the global ordering
    runs over one row per group; ``orderBy`` + ``limit`` plans as a
    distributed top-k."""
    per_group = (rates.where(F.col("billing_code") == F.lit(code)).groupBy("provider_group_id")
                 .agg(exact_mean(F.col("negotiated_rate")).alias("avg_rate"))
                 .where(F.col("avg_rate").isNotNull()))
    top = per_group.orderBy("avg_rate", "provider_group_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy("avg_rate", "provider_group_id")).cast("bigint"))
    return ranked.select("rank", "provider_group_id", "avg_rate")


def avg_rate_by_billing_class(rates: DataFrame) -> DataFrame:
    """Priced rows and mean rate per billing code, payer and billing class."""
    return (rates.groupBy("billing_code", "reporting_entity_name", "billing_class")
            .agg(F.count("negotiated_rate").alias("rate_count"),
                 exact_mean(F.col("negotiated_rate")).alias("avg_rate")))


def current_rates(rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Rates still in force on ``as_of``: expiration on or after that day."""
    return rates.where(F.col("expiration_date") >= F.lit(as_of)).select(*RATES_COLUMNS)


def rate_distribution_by_code(rates: DataFrame) -> DataFrame:
    """Exact spread per billing code and payer: count, min, max, mean and
    median, all from one count of rows per (code, payer, rate)."""
    keys = ["billing_code", "reporting_entity_name"]
    q = exact_quantiles(rates, keys, "negotiated_rate", {"median_rate": 0.5}, with_summary=True)
    return q.select(
        *keys, F.col("n").cast("bigint").alias("rate_count"),
        F.col("min").alias("min_rate"), F.col("max").alias("max_rate"),
        (F.col("sum").cast("double") / F.col("n").cast("double")).alias("mean_rate"), "median_rate")


def approx_rate_percentiles_by_code(rates: DataFrame, relative_rank_error: float = 0.001) -> DataFrame:
    """10th, 50th and 90th percentile rates per code from a mergeable
    quantile sketch: each value is an actual rate whose rank is within
    ``relative_rank_error * rate_count`` of the exact rank."""
    accuracy = int(round(1.0 / relative_rank_error))
    pct = F.percentile_approx("negotiated_rate", [0.1, 0.5, 0.9], accuracy)
    out = (rates.where(F.col("negotiated_rate").isNotNull()).groupBy("billing_code")
           .agg(F.count("negotiated_rate").alias("rate_count"), pct.alias("_p")))
    return out.select("billing_code", "rate_count",
                      F.col("_p")[0].cast("double").alias("p10"),
                      F.col("_p")[1].cast("double").alias("p50"),
                      F.col("_p")[2].cast("double").alias("p90"))


def approx_distinct_npis_by_code(rates: DataFrame, providers: DataFrame,
                                 lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct NPIs with a price per billing code.

    Each provider group's NPIs are folded into one HyperLogLog sketch; each
    distinct (code, group) pair then carries one sketch, and sketches are
    unioned per code.  Nothing is multiplied out, whatever a group's size."""
    group_sketch = (providers.where(F.col("npi").isNotNull()).groupBy("provider_group_id")
                    .agg(F.hll_sketch_agg("npi", lg_config_k).alias("sketch")))
    code_groups = rates.select("billing_code", "provider_group_id").distinct()
    joined = code_groups.join(group_sketch, "provider_group_id", "inner")
    return (joined.groupBy("billing_code")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("npi_estimate")))


def cross_payer_rate_gap(rates: DataFrame, payer_a: str = "KESTREL_HEALTH",
                         payer_b: str = "ORCHARD_MUTUAL") -> DataFrame:
    """Per code priced by both payers: each payer's mean rate and b / a."""
    name, rate = F.col("reporting_entity_name"), F.col("negotiated_rate")
    rate_a = F.when(name == F.lit(payer_a), rate)
    rate_b = F.when(name == F.lit(payer_b), rate)
    out = (rates.where(name.isin(payer_a, payer_b)).groupBy("billing_code")
           .agg(exact_mean(rate_a).alias("avg_a"), exact_mean(rate_b).alias("avg_b")))
    return (out.where(F.col("avg_a").isNotNull() & F.col("avg_b").isNotNull())
            .withColumn("ratio", F.try_divide(F.col("avg_b"), F.nullif(F.col("avg_a"), F.lit(0.0)))))


def npi_price_profile(rates: DataFrame, providers: DataFrame) -> DataFrame:
    """Per NPI over the full rates-to-providers join: distinct codes, pairs and
    mean rate.

    The join is never multiplied out row by row.  Rates are reduced to one
    row per group id with its codes, count, priced count and exact sum;
    provider rows to one row per (group id, NPI) with their count.  One join
    of the two reductions and one aggregate per NPI then give pairs and rate
    sums by multiplication, and the codes met through any of the groups.  A
    group's codes travel as one list, not as a row for every NPI and code."""
    per_code = (rates.groupBy("provider_group_id", "billing_code")
                .agg(F.count(F.lit(1)).alias("r_rows"),
                     F.count("negotiated_rate").alias("r_priced"),
                     F.sum("negotiated_rate").alias("r_sum")))
    per_group = (per_code.groupBy("provider_group_id")
                 .agg(F.collect_list("billing_code").alias("r_codes"),
                      F.sum("r_rows").alias("r_rows"), F.sum("r_priced").alias("r_priced"),
                      F.sum("r_sum").alias("r_sum")))
    members = providers.groupBy("provider_group_id", "npi").agg(F.count(F.lit(1)).alias("m"))
    out = (members.join(per_group, "provider_group_id", "inner").groupBy("npi")
           .agg(F.size(F.array_distinct(F.flatten(F.collect_list("r_codes")))).alias("codes"),
                F.sum(F.col("m") * F.col("r_rows")).alias("pairs"),
                F.sum(F.col("m") * F.col("r_priced")).alias("priced"),
                F.sum(F.col("r_sum") * F.col("m")).alias("rate_sum")))
    return out.select(
        "npi", F.col("codes").cast("bigint").alias("codes"), F.col("pairs").cast("bigint").alias("pairs"),
        F.try_divide(F.col("rate_sum").cast("double"),
                     F.nullif(F.col("priced"), F.lit(0)).cast("double")).alias("avg_rate"))


def rate_outliers_by_code(rates: DataFrame, min_rates: int = 20, fence: float = 1.5) -> DataFrame:
    """Rates outside [q1 - fence*IQR, q3 + fence*IQR] of their billing code;
    codes with fewer than ``min_rates`` priced rows are skipped.  Rates without a
    code are compared with each other."""
    q = exact_quantiles(rates, ["billing_code"], "negotiated_rate", {"q1": 0.25, "q3": 0.75})
    q = q.where(F.col("n") >= min_rates).withColumnRenamed("billing_code", "_code")
    iqr = F.col("q3") - F.col("q1")
    rate = F.col("negotiated_rate").cast("double")
    joined = rates.where(F.col("negotiated_rate").isNotNull()).join(
        q, F.col("billing_code").eqNullSafe(F.col("_code")))
    return (joined.where((rate < F.col("q1") - fence * iqr) | (rate > F.col("q3") + fence * iqr))
            .select("billing_code", "reporting_entity_name", "provider_group_id",
                    "negotiated_rate", "q1", "q3"))


def group_membership_stats(providers: DataFrame) -> DataFrame:
    """Per NPI: distinct groups, distinct non-NULL TIN values and rows."""
    return (providers.groupBy("npi")
            .agg(F.count_distinct("provider_group_id").alias("groups"),
                 F.count_distinct("tin_value").alias("tins"),
                 F.count(F.lit(1)).alias("rows")))


def service_code_rate_summary(rates_expanded: DataFrame) -> DataFrame:
    """Rows and mean rate per billing code and service code."""
    return (rates_expanded.groupBy("billing_code", "service_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 exact_mean(F.col("negotiated_rate")).alias("avg_rate")))


def code_coverage_by_payer(rates: DataFrame) -> DataFrame:
    """Per payer: distinct codes, distinct provider groups and rate rows."""
    return (rates.groupBy("reporting_entity_name")
            .agg(F.count_distinct("billing_code").alias("codes"),
                 F.count_distinct("provider_group_id").alias("groups"),
                 F.count(F.lit(1)).alias("rate_rows")))
