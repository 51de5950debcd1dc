"""Runnable jobs: each takes a session and the folder holding the source
tables (``rate_lines``, ``group_lines``, ``payer_files``, ``task_runs``,
``task_ranges`` as Parquet) and returns the job's result as a DataFrame.

Jobs that persist tables write them to a fresh warehouse under the shared
folder (see ``ratefold.session.shared_dir``) and return what was written.
Report jobs without explicit parameters use the data-derived defaults of
``ratefold.plans.parameters``.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.operators import (
    analytics,
    documents,
    governance,
    landing,
    lineage,
    market,
    monitoring,
    networks,
    quality,
    rates,
)
from ratefold.plans import csv_track, document_track, parameters
from ratefold.plans.csv_track import CsvTrack
from ratefold.plans.price_refresh import PriceTables
from ratefold.plans.warehouse import Warehouse, files_read_for_lookup
from ratefold.session import shared_dir
from ratefold.sources import tables
from ratefold.sources.documents import split_slices

log = logging.getLogger(__name__)

# Fixed clock for the monitoring reports, so repeated runs agree.
DEFAULT_NOW = dt.datetime(2027, 1, 31, 0, 0, 0)
# Day the current-rates report is taken on.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def run_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse of its own for one job run, under the shared folder."""
    tag = uuid.uuid4().hex[:12]
    return Warehouse(spark, root=f"{shared_dir(spark)}/runs/{tag}", database=f"run_{tag}")


def _lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.rate_lines(spark, base_dir), tables.group_lines(spark, base_dir)


# -- landing -----------------------------------------------------------------

def load_payer_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load both payers' exports into the landing tables; returns the rate landing table."""
    rate_lines, group_lines = _lines(spark, base_dir)
    track = CsvTrack(run_warehouse(spark))
    track.load(rate_lines, group_lines)
    return track.wh.table(CsvTrack.RAW_RATES)


def append_landing_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grow one stored landing table: the first payer's lines, then a new column, then all
    other lines, sent twice as after a lost reply."""
    lines = tables.rate_lines(spark, base_dir)
    first = F.coalesce(F.col("source_file").startswith("kestrel_health/"), F.lit(False))
    track = CsvTrack(run_warehouse(spark))
    track.declare_landing()
    added = {"first payer": track.append_landing(lines.where(first), "first payer")}
    track.wh.add_column(CsvTrack.GROWING_RATES, "service_code_array", "array<string>")
    others = rates.parse_service_codes(lines.where(~first))
    for attempt in ("other payers", "other payers, sent again"):
        added[attempt] = track.append_landing(others, "other payers")
    log.info("rows appended: %s", added)
    return track.wh.table(CsvTrack.GROWING_RATES).select(
        "source_file", "line_no", "billing_code", "negotiated_rate", "provider_references", "service_code",
        "service_code_array", "inserted_at")


def refresh_price_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flattened rates after three loads: the first payer's lines with all provider
    lines, the other payers' lines (sent twice), and later provider lines."""
    rate_lines, group_lines = _lines(spark, base_dir)
    lines = csv_track.labelled_landing(rate_lines)
    first = F.coalesce(F.col("source_file").startswith("kestrel_health/"), F.lit(False))
    store = PriceTables(run_warehouse(spark))
    for load_id, rates_in, groups_in in (
            ("first payer", lines.where(first), group_lines),
            ("other payers", lines.where(~first), group_lines.limit(0)),
            ("other payers", lines.where(~first), group_lines.limit(0)),
            ("provider updates", lines.limit(0), tables.group_updates(spark, base_dir))):
        log.info("%s: rows added %s", load_id, store.load(load_id, rates_in, groups_in))
    return store.table(CsvTrack.FLATTENED)


def rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, sums and means of rates at every level of the price reports, from two loads."""
    lines = csv_track.labelled_landing(tables.rate_lines(spark, base_dir))
    first = F.coalesce(F.col("source_file").startswith("kestrel_health/"), F.lit(False))
    store = PriceTables(run_warehouse(spark))
    for load_id, part in (("first payer", lines.where(first)), ("other payers", lines.where(~first))):
        store.load_summary(load_id, part)
    return store.summary()


def stamp_payer_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamp the first payer's labels on every landing row, as a table rewrite."""
    wh = run_warehouse(spark)
    wh.write("raw_rates", tables.rate_lines(spark, base_dir))
    out = wh.replace_with("raw_rates", landing.stamp_payer_labels)
    return out.select("source_file", "line_no", "reporting_entity_type", "reporting_entity_name",
                      "billing_code", "negotiated_rate")


def fill_blank_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill empty payer labels with the second payer's, leaving NULLs alone."""
    out = landing.fill_blank_labels(tables.rate_lines(spark, base_dir))
    return out.select("source_file", "line_no", "reporting_entity_type", "reporting_entity_name")


def load_audit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.load_audit_counts(csv_track.labelled_landing(tables.rate_lines(spark, base_dir)))


def dedupe_rate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.dedupe_rate_lines(tables.rate_lines(spark, base_dir))


def reject_unparseable_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined lines, as written to the quarantine table."""
    wh = run_warehouse(spark)
    labelled = csv_track.labelled_landing(tables.rate_lines(spark, base_dir))
    return wh.write(CsvTrack.QUARANTINE, landing.reject_unparseable_rates(labelled))


def find_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.find_missing_values(tables.rate_lines(spark, base_dir))


def duplicate_rate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rate_audit(tables.rate_lines(spark, base_dir))


def trace_rate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """What becomes of each rate file's lines on their way to the flattened rates."""
    rate_lines, group_lines = _lines(spark, base_dir)
    return lineage.trace_rate_files(csv_track.labelled_landing(rate_lines), group_lines)


def billing_code_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every billing code with its usual name, its types and all its spellings."""
    return lineage.billing_code_catalog(tables.rate_lines(spark, base_dir))


# -- typed tables ------------------------------------------------------------

def build_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine and the rates table from the labelled landing rows."""
    track = CsvTrack(run_warehouse(spark))
    return track.build_rates(csv_track.labelled_landing(tables.rate_lines(spark, base_dir)))


def build_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = run_warehouse(spark)
    return wh.write(CsvTrack.PROVIDERS, rates.build_providers(tables.group_lines(spark, base_dir)))


def parse_service_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clone rates and add the parsed service-code array to the clone."""
    wh = run_warehouse(spark)
    wh.write(CsvTrack.RATES, csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))
    track = CsvTrack(wh)
    out = track.parse_service_codes()
    return out.select("billing_code", "provider_group_id", "negotiated_rate", "service_code",
                      "service_code_array")


def expand_service_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = run_warehouse(spark)
    parsed = csv_track.parsed_rates_from_lines(tables.rate_lines_to_unnest(spark, base_dir))
    return wh.write(CsvTrack.RATES_EXPANDED, rates.expand_service_codes(parsed))


def build_flattened_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    wh = run_warehouse(spark)
    return wh.write(CsvTrack.FLATTENED, csv_track.flattened_table_from_lines(rate_lines, group_lines))


def resolve_provider_references(spark: SparkSession, base_dir: str) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    return rates.resolve_provider_references(rate_lines, group_lines)


def unresolved_group_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    return rates.unresolved_group_ids(csv_track.rates_from_lines(rate_lines), group_lines)


def group_id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    return rates.group_id_variants(rate_lines, group_lines)


# -- stored-table maintenance ------------------------------------------------

def _cluster(spark: SparkSession, name: str, df: DataFrame, key: str, split_key: str,
             columns: list[str]) -> DataFrame:
    wh = run_warehouse(spark)
    wh.write(name, df)
    return wh.cluster(name, [key], [split_key]).select(*columns)


def cluster_rates_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    rates_df = csv_track.rates_from_lines(tables.rate_lines(spark, base_dir))
    return _cluster(spark, CsvTrack.RATES, rates_df, "billing_code", "provider_group_id",
                    ["billing_code", "provider_group_id", "negotiated_rate", "reporting_entity_name"])


def cluster_providers_by_npi(spark: SparkSession, base_dir: str) -> DataFrame:
    providers = csv_track.providers_from_lines(tables.group_lines(spark, base_dir))
    return _cluster(spark, CsvTrack.PROVIDERS, providers, "npi", "provider_group_id",
                    ["npi", "provider_group_id", "tin_type", "tin_value"])


def cluster_rates_expanded_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    expanded = csv_track.expanded_from_lines(tables.rate_lines_to_unnest(spark, base_dir))
    return _cluster(spark, CsvTrack.RATES_EXPANDED, expanded, "billing_code", "provider_group_id",
                    ["billing_code", "provider_group_id", "service_code", "negotiated_rate"])


def lookup_scan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and rows a one-code lookup reads before and after clustering rates."""
    rate_lines = tables.rate_lines(spark, base_dir)
    code = parameters.busiest_code(rate_lines)
    wh = run_warehouse(spark)
    # As many files as lines ask for, each with rates of all codes.
    files = max(8, math.ceil(rate_lines.count() / 50_000))
    wh.write(CsvTrack.RATES, csv_track.rates_from_lines(rate_lines).repartition(files))
    before = files_read_for_lookup(wh.table(CsvTrack.RATES), "billing_code", code)
    before = wh.write("lookup_scan_before", before.withColumn("layout", F.lit("unclustered")))
    wh.cluster(CsvTrack.RATES, ["billing_code"], ["provider_group_id"], rows_per_file=50_000)
    after = files_read_for_lookup(wh.table(CsvTrack.RATES), "billing_code", code)
    return before.unionByName(after.withColumn("layout", F.lit("clustered")))


def cluster_flattened_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored copy of the flattened rates, laid out for lookups by billing code, by NPI
    and by provider group; logs what each lookup reads before and after."""
    rate_lines, group_lines = _lines(spark, base_dir)
    wh = run_warehouse(spark)
    table = wh.write(CsvTrack.FLATTENED, csv_track.flattened_table_from_lines(rate_lines, group_lines))
    keys = ["billing_code", "npi", "provider_group_id"]
    sought = table.agg(*[F.max(k).alias(k) for k in keys]).first()
    for layout in ("as built", "clustered"):
        for key in keys:
            log.info("%s, lookup by %s: %s", layout, key, files_read_for_lookup(table, key, sought[key]).first())
        if layout == "as built":
            table = wh.cluster_together(CsvTrack.FLATTENED, keys)
    return table


def clone_table(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = run_warehouse(spark)
    wh.write(CsvTrack.RATES, csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))
    return wh.clone(CsvTrack.RATES, "rates_clone").select(
        "billing_code", "provider_group_id", "negotiated_rate")


# -- price analytics -----------------------------------------------------------

def _code(rate_lines: DataFrame) -> str:
    return parameters.busiest_code(rate_lines) or ""


def compare_npi_prices(spark: SparkSession, base_dir: str, code: str | None = None,
                       npis: list[str] | None = None) -> DataFrame:
    """Flagship: what the given providers are paid for one billing code."""
    rate_lines, group_lines = _lines(spark, base_dir)
    rates_df = csv_track.rates_from_lines(rate_lines)
    providers = csv_track.providers_from_lines(group_lines)
    code = code if code is not None else _code(rate_lines)
    npis = npis if npis is not None else parameters.npis_priced_for(rates_df, providers, code)
    return analytics.compare_npi_prices(rates_df, providers, code, npis)


def compare_npi_prices_by_service(spark: SparkSession, base_dir: str, code: str | None = None,
                                  npis: list[str] | None = None,
                                  service_code: str | None = None) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    rates_df = csv_track.rates_from_lines(rate_lines)
    expanded = csv_track.expanded_from_lines(rate_lines)
    providers = csv_track.providers_from_lines(group_lines)
    code = code if code is not None else _code(rate_lines)
    npis = npis if npis is not None else parameters.npis_priced_for(rates_df, providers, code)
    return analytics.compare_npi_prices_by_service(expanded, providers, code, npis, service_code)


def lookup_rates_by_code(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    rate_lines = tables.rate_lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    return analytics.lookup_rates_by_code(csv_track.rates_from_lines(rate_lines), code)


def lookup_by_code_and_group(spark: SparkSession, base_dir: str, code: str | None = None,
                             group_id: str | None = None) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    if group_id is None:
        group_id = parameters.busiest_group(csv_track.rates_from_lines(rate_lines), code) or ""
    flattened = csv_track.flattened_from_lines(rate_lines, group_lines)
    return analytics.lookup_by_code_and_group(flattened, code, group_id)


def avg_rate(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    return analytics.avg_rate(csv_track.counted_from_lines(rate_lines, group_lines), code)


def avg_rate_by_group_and_service(spark: SparkSession, base_dir: str,
                                  code: str | None = None) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    return analytics.avg_rate_by_group_and_service(
        csv_track.counted_from_lines(rate_lines, group_lines), code)


def avg_rate_by_group(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    rate_lines = tables.rate_lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    return analytics.avg_rate_by_group(csv_track.rates_from_lines(rate_lines), code)


def avg_expanded_rate_by_group(spark: SparkSession, base_dir: str,
                               code: str | None = None) -> DataFrame:
    rate_lines = tables.rate_lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    return analytics.avg_expanded_rate_by_group(csv_track.expanded_from_lines(rate_lines), code)


def avg_rate_by_payer(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    rate_lines = tables.rate_lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    return analytics.avg_rate_by_payer(csv_track.rates_from_lines(rate_lines), code)


def top_k_cheapest_groups(spark: SparkSession, base_dir: str, code: str | None = None,
                          k: int = 10) -> DataFrame:
    rate_lines = tables.rate_lines(spark, base_dir)
    code = code if code is not None else _code(rate_lines)
    return analytics.top_k_cheapest_groups(csv_track.rates_from_lines(rate_lines), code, k)


def avg_rate_by_billing_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.avg_rate_by_billing_class(
        csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))


def current_rates(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    out = analytics.current_rates(csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)), as_of)
    return out.select("billing_code", "provider_group_id", "negotiated_rate", "expiration_date",
                      "reporting_entity_name")


def rate_distribution_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rate_distribution_by_code(
        csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))


def approx_rate_percentiles_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_rate_percentiles_by_code(
        csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))


def approx_distinct_npis_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    return analytics.approx_distinct_npis_by_code(
        csv_track.rates_from_lines(rate_lines), csv_track.providers_from_lines(group_lines))


def cross_payer_rate_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cross_payer_rate_gap(
        csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))


def npi_price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    rate_lines, group_lines = _lines(spark, base_dir)
    return analytics.npi_price_profile(
        csv_track.rates_from_lines(rate_lines), csv_track.providers_from_lines(group_lines))


def rate_outliers_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rate_outliers_by_code(
        csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))


def group_membership_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.group_membership_stats(
        csv_track.providers_from_lines(tables.group_lines(spark, base_dir)))


def service_code_rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.service_code_rate_summary(
        csv_track.expanded_from_lines(tables.rate_lines(spark, base_dir)))


def code_coverage_by_payer(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.code_coverage_by_payer(
        csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))


# -- quality and masking -----------------------------------------------------

def null_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL code types in flattened rates and NULL service codes in the rate landing table."""
    rate_lines, group_lines = _lines(spark, base_dir)
    nulls = F.sum(F.when(F.col("billing_code_type").isNull(), F.col("npis")).otherwise(0))
    flat = csv_track.counted_from_lines(rate_lines, group_lines).select("billing_code_type", "npis").agg(
        F.coalesce(nulls, F.lit(0)).alias("null_count")).select(
        F.lit("flattened_rates").alias("table_name"), F.lit("billing_code_type").alias("column_name"), "null_count")
    raw = quality.null_counts(csv_track.labelled_landing(rate_lines),
                              ["service_code"]).withColumn("table_name", F.lit("raw_rates"))
    return flat.unionByName(raw).select("table_name", "column_name", "null_count")


def null_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_percent(csv_track.labelled_landing(tables.rate_lines(spark, base_dir)),
                                "service_code")


def column_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_quality_profile(
        csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)))


def mask_description(spark: SparkSession, base_dir: str, role: str | None = "PUBLIC") -> DataFrame:
    """A clone of the flattened rates, read by its name as ``role``: description is masked
    unless the role is the analyst role."""
    rate_lines, group_lines = _lines(spark, base_dir)
    wh = run_warehouse(spark)
    source = wh.write(CsvTrack.FLATTENED, csv_track.flattened_table_from_lines(rate_lines, group_lines))
    clone = wh.stage("flattened_rates_masked", source)
    governance.assume_role(spark, role)
    return governance.serve_masked(spark, clone["name"], clone["location"], ["description"])


# -- across payers ---------------------------------------------------------------

def expiring_rates_by_payer(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            days: int = 90) -> DataFrame:
    """Rates per payer and billing code that run out within ``days`` days of ``as_of``."""
    rates_df = csv_track.rates_from_lines(tables.rate_lines(spark, base_dir))
    return market.expiring_rates_by_payer(rates_df, as_of, days)


def conflicting_prices(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Services a payer prices in two or more ways for one provider group at once."""
    return market.conflicting_prices(csv_track.rates_from_lines(tables.rate_lines(spark, base_dir)), as_of)


def market_position_by_tin(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each organisation's prices compare with the market's median, per payer."""
    rate_lines, group_lines = _lines(spark, base_dir)
    return market.market_position_by_tin(csv_track.rates_from_lines(rate_lines), group_lines)


def treatment_cost_by_npi(spark: SparkSession, base_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Providers ranked by the cost of all ``codes`` together (by default the two busiest)."""
    rate_lines, group_lines = _lines(spark, base_dir)
    codes = codes if codes is not None else parameters.busiest_codes(rate_lines)
    return market.treatment_cost_by_npi(csv_track.rates_from_lines(rate_lines),
                                        csv_track.providers_from_lines(group_lines), codes)


def group_tin_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider groups whose tax ids differ between payers, later exports included."""
    lines = tables.group_lines(spark, base_dir).unionByName(tables.group_updates(spark, base_dir))
    return market.group_tin_conflicts(lines)


# -- ingest monitoring ---------------------------------------------------------

def completed_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.completed_segment_counts(tables.task_runs(spark, base_dir))


def running_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.running_tasks(tables.task_runs(spark, base_dir),
                                    tables.task_ranges(spark, base_dir))


def ingestion_elapsed(spark: SparkSession, base_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return monitoring.ingestion_elapsed(tables.task_runs(spark, base_dir), now)


def ranges_to_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.ranges_to_rerun(tables.task_ranges(spark, base_dir),
                                      tables.task_runs(spark, base_dir))


def task_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.task_failure_summary(tables.task_runs(spark, base_dir))


def ingest_parallelism(spark: SparkSession, base_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """How many ingest tasks ran at once, per file and overall."""
    return monitoring.ingest_parallelism(tables.task_runs(spark, base_dir), now)


def ingest_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status records of all ingest runs, numbered per file."""
    return monitoring.ingest_status_history(tables.status_log(spark, base_dir))


def delete_file_rows(spark: SparkSession, base_dir: str, data_file: str | None = None) -> DataFrame:
    """Delete one file's rows from every ingest table before a re-ingest.

    The ingest tables are built from the payer documents, the bookkeeping
    tables hold the given task status and range rows; the file (by default
    the one with the most status rows) is then removed from all of them,
    each table rewritten as a new version.  Returns task_runs after the
    delete."""
    runs = tables.task_runs(spark, base_dir)
    if data_file is None:
        row = (runs.groupBy("data_file").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("data_file").asc_nulls_last()).first())
        data_file = row[0] if row else ""
    store = document_track.DocumentStore(run_warehouse(spark))
    store.ingest(tables.payer_files(spark, base_dir), now=DEFAULT_NOW)
    # One task writes all rows of a file, so that its partition is one stored file.
    store.wh.write(store.TASK_RUNS, runs.repartition("data_file"), partition_by=store.PARTITIONS[store.TASK_RUNS])
    store.wh.write(store.TASK_RANGES, tables.task_ranges(spark, base_dir).repartition("data_file"),
                   partition_by=store.PARTITIONS[store.TASK_RANGES])
    store.delete_file(data_file)
    return store.table(store.TASK_RUNS)


# -- document track ------------------------------------------------------------

def _parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parts of every document, written first: reports use them several times, and
    splitting a document is the costly step."""
    parts = document_track.document_parts(tables.payer_files(spark, base_dir))
    return run_warehouse(spark).write("document_parts", parts)


def ingest_payer_files(spark: SparkSession, base_dir: str, segments_per_task: int = 500,
                       chunk_size: int = 1000) -> DataFrame:
    """Ingest every payer document and report success or error per file."""
    store = document_track.DocumentStore(run_warehouse(spark))
    return store.ingest(tables.payer_files(spark, base_dir), segments_per_task, chunk_size,
                        now=DEFAULT_NOW)


def extract_file_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_warehouse(spark).write(document_track.DocumentStore.FILE_HEADER,
                                      documents.extract_file_header(_parts(spark, base_dir)))


def extract_segment_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_warehouse(spark).write(document_track.DocumentStore.SEGMENT_HEADER,
                                      documents.extract_segment_headers(_parts(spark, base_dir)))


def extract_provider_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_warehouse(spark).write(document_track.DocumentStore.PROVIDER_REFERENCES,
                                      documents.extract_provider_references(_parts(spark, base_dir)))


def chunk_segments(spark: SparkSession, base_dir: str, chunk_size: int = 1000, from_idx: int | None = None,
                   to_idx: int | None = None) -> DataFrame:
    """Chunks of every segment array, or of the segments from ``from_idx`` to ``to_idx``,
    written partitioned by file and segment type."""
    wh = run_warehouse(spark)
    chunks = documents.chunk_segments(_parts(spark, base_dir), chunk_size, from_idx, to_idx)
    out = wh.write(document_track.DocumentStore.CHUNKS, chunks,
                   partition_by=("data_file", "segment_type"))
    return out.select(*chunks.columns)


def bucket_segments(spark: SparkSession, base_dir: str, segments_per_task: int = 500) -> DataFrame:
    files = _parts(spark, base_dir).where((F.col("part") == "file") & F.col("problem").isNull())
    return run_warehouse(spark).write(document_track.DocumentStore.TASK_RANGES,
                                      documents.bucket_segments(files, segments_per_task))


def basename_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.basename_collisions(tables.payer_files(spark, base_dir))


def invalid_payer_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every upload that cannot be ingested, with the first failing reason."""
    parts = document_track.document_parts(tables.payer_files(spark, base_dir), latest_only=False)
    return documents.invalid_uploads(parts)


def arrangement_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.arrangement_headers(documents.extract_segment_headers(_parts(spark, base_dir)))


def _rate_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate chunks staged as a table partitioned by file and segment type,
    read back through the catalog's declared schema, joined to headers."""
    parts = _parts(spark, base_dir)
    wh = run_warehouse(spark)
    wh.write(document_track.DocumentStore.CHUNKS, documents.chunk_segments(parts, 1000),
             partition_by=("data_file", "segment_type"))
    staged = wh.table(document_track.DocumentStore.CHUNKS)
    return documents.rate_segments(staged, documents.extract_file_header(parts))


def rate_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rate_segments(spark, base_dir).drop("records")


def rate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = documents.rate_records(_rate_segments(spark, base_dir))
    return recs.select(F.col("data_file"), "segment_idx", "chunk_no", "negotiated_rates_record_index",
                       "billing_code", "price_count", "group_count", "reference_count")


def _negotiated_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.negotiated_prices(documents.rate_records(_rate_segments(spark, base_dir)))


def negotiated_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _negotiated_prices(spark, base_dir).select(
        "data_file", "segment_idx", "chunk_no", "negotiated_rates_record_index",
        "negotiated_prices_record_index", "billing_code", "billing_class", "expiration_date",
        "negotiated_rate", "negotiated_type", "service_code")


def build_prices_table(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = run_warehouse(spark)
    return wh.write("prices", documents.build_prices_table(_negotiated_prices(spark, base_dir)))


def build_prices_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = run_warehouse(spark)
    prices = documents.build_prices_table(_negotiated_prices(spark, base_dir))
    return wh.write("prices_flat", documents.build_prices_flat(prices))


def document_npi_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document price per provider, referenced provider groups included."""
    return documents.document_npi_prices(_parts(spark, base_dir))


def rate_changes_between_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices added or removed by the latest upload of each file name."""
    parts = documents.spread_parts(split_slices(tables.upload_slices(spark, base_dir)))
    return documents.rate_changes_between_uploads(run_warehouse(spark).write("upload_parts", parts))


def _busiest_document_code(prices: DataFrame) -> str:
    row = (prices.where(F.col("billing_code").isNotNull()).groupBy("billing_code")
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "billing_code").select("billing_code").first())
    return row[0] if row else ""


def avg_rate_by_file(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    prices = _negotiated_prices(spark, base_dir)
    code = code if code is not None else _busiest_document_code(prices)
    return documents.avg_rate_by_file(prices, code)


def lookup_prices_by_code_and_npi(spark: SparkSession, base_dir: str, code: str | None = None,
                                  npi: str | None = None) -> DataFrame:
    flat = documents.build_prices_flat(documents.build_prices_table(_negotiated_prices(spark, base_dir)))
    code = code if code is not None else _busiest_document_code(flat)
    if npi is None:
        row = (flat.where(F.col("billing_code") == F.lit(code)).where(F.col("npi").isNotNull())
               .select(F.min("npi")).first())
        npi = row[0] if row and row[0] is not None else ""
    return documents.lookup_prices_by_code_and_npi(flat, code, npi)


def documents_to_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate landing rows built from the payer documents (one per price)."""
    rates_landing, _ = documents.documents_to_landing(_parts(spark, base_dir))
    return rates_landing


def documents_to_provider_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider landing rows built from the payer documents (one per group)."""
    _, providers_landing = documents.documents_to_landing(_parts(spark, base_dir))
    return providers_landing


def provider_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    return networks.provider_networks(
        csv_track.providers_from_lines(tables.group_lines(spark, base_dir)))
