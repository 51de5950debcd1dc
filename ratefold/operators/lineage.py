"""Where the lines of the rate exports go, and what their billing codes are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions import canonical_id
from ratefold.operators.landing import PARSED_REFERENCES, REASON, with_rejection_reason
from ratefold.operators.rates import provider_group_members


def trace_rate_files(landing: DataFrame, group_lines: DataFrame) -> DataFrame:
    """One row per rate file: its lines, how many are repeated, rejected or without a
    provider group, the rates rows they give, those whose group no provider line defines,
    and the rows they become once joined with providers.

    References are counted per file and group id before they meet the provider groups, so
    neither a hot id nor a long NPI list multiplies rows."""
    tagged = with_rejection_reason(landing)
    kept = F.col(REASON).isNull()
    groups = F.when(kept, F.coalesce(F.array_size(PARSED_REFERENCES), F.lit(0)))
    per_line = (tagged.select("source_file", "line_no", (~kept).cast("long").alias("rejected"), groups.alias("groups"))
                .groupBy("source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("rejected").alias("rejected"),
                     F.count_if(F.col("groups") == 0).alias("groupless")))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("lines").alias("lines"), (F.sum("lines") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum("rejected").alias("rejected_lines"), F.sum("groupless").alias("lines_without_group"))

    references = (tagged.select("source_file", F.explode(F.when(kept, F.col(PARSED_REFERENCES))).alias("id"))
                  .groupBy("source_file", canonical_id(F.col("id")).alias("group_id"))
                  .agg(F.count(F.lit(1)).alias("rows")))
    sizes = (provider_group_members(group_lines).groupBy(F.col("provider_group_id").alias("defined_id"))
             .agg(F.coalesce(F.sum(F.array_size("npi_list")), F.lit(0)).alias("npis")))
    met = (references.join(sizes, F.col("group_id") == F.col("defined_id"), "left")
           .groupBy(F.col("source_file").alias("rates_file"))
           .agg(F.sum("rows").alias("rates_rows"),
                F.sum(F.when(F.col("defined_id").isNull(), F.col("rows"))).alias("unresolved_rows"),
                F.sum(F.col("rows") * F.col("npis")).alias("npi_rows")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rates_rows", "unresolved_rows", "npi_rows")]
    return (per_file.join(met, F.col("source_file").eqNullSafe(F.col("rates_file")), "left")
            .select(*per_file.columns, *counts))


def _clean(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def billing_code_catalog(rate_lines: DataFrame) -> DataFrame:
    """One row per billing code without outer blanks and in upper case: its types, its most
    frequent name and description (the smallest on a tie), every spelling, and its lines.

    A line read twice counts once.  Lines are counted per value first, so a code with very
    many lines is spread over tasks until only its different values are left."""
    lines = (rate_lines.select("source_file", "line_no", "billing_code", "billing_code_type", "name", "description")
             .dropDuplicates(["source_file", "line_no"])
             .withColumn("code", _clean(F.col("billing_code"))).where(F.col("code") != ""))
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("spelling", F.col("billing_code")), ("type", _clean(F.col("billing_code_type"))),
        ("name", F.col("name")), ("description", F.col("description")))])
    counted = (lines.select("code", F.explode(values).alias("v")).select("code", "v.*")
               .where(_clean(F.col("value")) != "")
               .groupBy("code", "kind", "value").agg(F.count(F.lit(1)).alias("n")))

    def all_of(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))

    def usual(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), F.col("value"))))["value"]

    return (counted.groupBy("code")
            .agg(all_of("type").alias("code_types"), usual("name").alias("name"),
                 usual("description").alias("description"), all_of("spelling").alias("spellings"),
                 F.sum(F.when(F.col("kind") == "spelling", F.col("n"))).alias("lines"))
            .withColumnRenamed("code", "billing_code"))
