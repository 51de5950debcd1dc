"""Typed rate and provider tables of the CSV track, and the joins that
resolve provider group ids."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions import canonical_id, json_elements_as_text
from ratefold.operators.landing import (
    PARSED_REFERENCES,
    PARSED_SERVICE_CODES,
    REASON,
    with_rejection_reason,
)
from ratefold.schemas import (
    FLATTENED_RATES_COLUMNS,
    PROVIDERS_COLUMNS,
    RATES_EXPANDED_COLUMNS,
)


def _present_trimmed(text: Column) -> Column:
    t = F.trim(text)
    return F.when(text.isNotNull() & (t != ""), t)


def typed_rate(text: Column) -> Column:
    """Rate text as decimal(10,2), rounded half up; NULL or '' give NULL.

    Every line is checked by the quarantine before its row is kept, so the
    lenient cast changes nothing for kept rows; it only keeps a reordered
    plan from failing on a line that the quarantine drops."""
    return _present_trimmed(text).try_cast("decimal(10,2)")


def typed_date(text: Column) -> Column:
    """yyyy-mm-dd text as a date; NULL or '' give NULL (checked as for rates)."""
    return F.try_to_date(_present_trimmed(text), "yyyy-MM-dd")


def build_rates(landing_rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rates table: one row per price and provider group id.

    ``landing_rows`` is the labelled rate landing table.  Lines that fail a
    quarantine check contribute no row; each element of a passing line's
    ``provider_references`` becomes one row with its canonical group id, and
    NULL, '' and [] give none.  The lists are parsed once per line and the
    failing lines are dropped inside the unnest, so no check is evaluated
    twice.  ``carry`` names extra columns to keep at the end
    (``service_code_array`` is the parsed service-code list).
    """
    tagged = with_rejection_reason(landing_rows)
    ids = F.when(F.col(REASON).isNull(), F.col(PARSED_REFERENCES))
    exploded = tagged.select("*", F.explode(ids).alias("_gid"))
    extra = [F.col(PARSED_SERVICE_CODES).alias(c) if c == "service_code_array" else F.col(c)
             for c in carry]
    return exploded.select(
        "reporting_entity_type", "reporting_entity_name", "name", "description",
        "negotiated_type",
        typed_rate(F.col("negotiated_rate")).alias("negotiated_rate"),
        "negotiation_arrangement", "billing_code", "billing_code_type", "billing_class",
        "service_code",
        typed_date(F.col("expiration_date")).alias("expiration_date"),
        canonical_id(F.col("_gid")).alias("provider_group_id"),
        *extra,
    )


def provider_group_members(group_lines: DataFrame) -> DataFrame:
    """Provider lines with a canonical group id and their NPIs as an array."""
    return group_lines.withColumns({
        "provider_group_id": canonical_id(F.col("provider_group_id")),
        "npi_list": json_elements_as_text(F.col("npi")),
    })


def build_providers(group_lines: DataFrame) -> DataFrame:
    """The providers table: one row per NPI listed on a provider line."""
    members = provider_group_members(group_lines)
    return members.select(F.explode("npi_list").alias("npi"), "provider_group_id",
                          "tin_type", "tin_value").select(*PROVIDERS_COLUMNS)


def parse_service_codes(rates: DataFrame) -> DataFrame:
    """Add ``service_code_array``: the JSON service-code text as an array of
    text, NULL when the text is NULL or blank, one element for a scalar."""
    return rates.withColumn("service_code_array", json_elements_as_text(F.col("service_code")))


def expand_service_codes(parsed_rates: DataFrame) -> DataFrame:
    """The rates_expanded table: one row per service code of each rate;
    rates with NULL or empty arrays drop out."""
    exploded = parsed_rates.drop("service_code").select(
        "*", F.explode("service_code_array").alias("service_code"))
    return exploded.select(*RATES_EXPANDED_COLUMNS)


def referenced_group_ids(landing: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each line's ``provider_references`` with its
    canonical group id; elements that are not JSON give no row."""
    return (landing.select(*keep, F.explode(json_elements_as_text(F.col("provider_references")))
                           .alias("_gid"))
            .withColumn("provider_group_id", canonical_id(F.col("_gid"))).drop("_gid"))


def build_flattened_rates(landing: DataFrame, group_lines: DataFrame) -> DataFrame:
    """Rates joined to provider lines through the group-id array, then one row
    per NPI.  The rate stays landing text.  The join runs before the NPI
    unnest so only group lines, not NPI rows, cross the shuffle."""
    refs = referenced_group_ids(
        landing, "name", "description", "billing_class", "billing_code", "billing_code_type",
        "negotiated_rate")
    members = provider_group_members(group_lines).select("provider_group_id", "npi_list")
    joined = refs.join(members, "provider_group_id", "inner")
    return joined.select("*", F.explode("npi_list").alias("npi")).select(*FLATTENED_RATES_COLUMNS)


def build_flattened_table(landing: DataFrame, group_lines: DataFrame,
                          rows_per_task: int = 1_000_000) -> DataFrame:
    """``build_flattened_rates`` for a table that is written whole, in tasks of similar size.

    One group with many NPIs that many lines reference can hold half of all rows, while
    its lines are too few for a join to count as skewed.  So rows are counted per group
    first; the lines of a group with more than ``rows_per_task`` are dealt out over pieces,
    each of which meets all of the group's provider lines.  Such groups are fewer than the
    tasks."""
    counted = (count_flattened_rates(landing, group_lines).groupBy("provider_group_id")
               .agg(F.sum("npis").alias("_rows")))
    pieces = F.ceil(F.col("_rows") / F.lit(rows_per_task))
    total, large = counted.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.collect_list(
        F.when(pieces > 1, F.struct("provider_group_id", pieces)))).first()
    spark = landing.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / rows_per_task))
    large = F.broadcast(spark.createDataFrame(pa.Table.from_pylist(
        [{"provider_group_id": group, "_pieces": n} for group, n in large],
        pa.schema([("provider_group_id", pa.string()), ("_pieces", pa.int64())]))))
    of_group = F.coalesce(F.col("_pieces"), F.lit(1))

    refs = referenced_group_ids(
        landing, "source_file", "line_no", "name", "description", "billing_class", "billing_code",
        "billing_code_type", "negotiated_rate").join(large, "provider_group_id", "left")
    refs = (refs.withColumn("_piece", F.pmod(F.xxhash64("source_file", "line_no"), of_group))
            .drop("source_file", "line_no", "_pieces").repartition(tasks, "provider_group_id", "_piece"))
    members = (provider_group_members(group_lines).select("provider_group_id", "npi_list")
               .join(large, "provider_group_id", "left")
               .select("provider_group_id", "npi_list", F.explode(F.sequence(F.lit(0), of_group - 1)).alias("_piece")))
    joined = refs.join(members, ["provider_group_id", "_piece"], "inner")
    return joined.select("*", F.explode("npi_list").alias("npi")).select(*FLATTENED_RATES_COLUMNS)


def count_flattened_rates(landing: DataFrame, group_lines: DataFrame) -> DataFrame:
    """The flattened rates counted instead of unnested: one row per price and group id,
    with the number of flattened rows it stands for in ``npis``.

    Provider lines are added up per group first, so no list of NPIs is shuffled."""
    refs = referenced_group_ids(
        landing, "name", "description", "billing_class", "billing_code", "billing_code_type",
        "negotiated_rate")
    sizes = (provider_group_members(group_lines).groupBy("provider_group_id")
             .agg(F.sum(F.size("npi_list")).alias("npis")).where(F.col("npis") > 0))
    return refs.join(sizes, "provider_group_id", "inner")


def resolve_provider_references(rate_lines: DataFrame, group_lines: DataFrame) -> DataFrame:
    """Each referenced group id of each rate line, matched to every provider
    line that defines it; unknown ids vanish."""
    refs = referenced_group_ids(rate_lines, "source_file", "line_no")
    defs = (group_lines.select(canonical_id(F.col("provider_group_id")).alias("provider_group_id"),
                               F.col("source_file").alias("provider_file"), "tin_type", "tin_value"))
    return (refs.join(defs, "provider_group_id", "inner")
            .select("source_file", "line_no", "provider_group_id", "provider_file", "tin_type",
                    "tin_value"))


def unresolved_group_ids(rates: DataFrame, group_lines: DataFrame) -> DataFrame:
    """Group ids in rates that no provider line defines, with their rate rows.

    Rates are counted per id before the anti join, so only one row per id
    crosses the shuffle however hot the id is."""
    per_id = rates.groupBy("provider_group_id").agg(F.count(F.lit(1)).alias("rate_rows"))
    defined = (group_lines.select(canonical_id(F.col("provider_group_id")).alias("provider_group_id"))
               .where(F.col("provider_group_id").isNotNull()).distinct())
    return per_id.join(defined, "provider_group_id", "left_anti")


def group_id_variants(rate_lines: DataFrame, group_lines: DataFrame) -> DataFrame:
    """Canonical group ids written in two or more raw forms across rate and
    provider exports, with the sorted forms and all raw occurrences."""
    raw_rate_ids = (rate_lines.select(F.explode(json_elements_as_text(F.col("provider_references")))
                                      .alias("raw")))
    raw_group_ids = group_lines.select(F.col("provider_group_id").alias("raw"))
    forms = (raw_rate_ids.unionByName(raw_group_ids).where(F.col("raw").isNotNull())
             .groupBy(canonical_id(F.col("raw")).alias("provider_group_id"), "raw")
             .agg(F.count(F.lit(1)).alias("n")))
    return (forms.groupBy("provider_group_id")
            .agg(F.array_sort(F.collect_list("raw")).alias("forms"),
                 F.sum("n").alias("occurrences"))
            .where(F.size("forms") >= 2))
