"""The CSV track end to end: landing tables -> rates, providers,
rates_expanded and flattened_rates.

The ``*_from_lines`` functions compose the steps lazily, so a caller's filter
on billing code or NPI is pushed through every projection and unnest down to
the scan of the landing files.  ``CsvTrack`` persists the same tables in a
``Warehouse`` for teams that query them repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.operators import landing, rates
from ratefold.plans.warehouse import LOAD_ID, Warehouse
from ratefold.schemas import (
    PROVIDER_LANDING_COLUMNS,
    PROVIDER_LANDING_SCHEMA,
    RATE_LANDING_COLUMNS,
    RATE_LANDING_SCHEMA,
)
from ratefold.sources import csv_stage


def labelled_landing(rate_lines: DataFrame) -> DataFrame:
    return landing.landing_rates(rate_lines)


def rates_from_lines(rate_lines: DataFrame) -> DataFrame:
    return rates.build_rates(labelled_landing(rate_lines))


def providers_from_lines(group_lines: DataFrame) -> DataFrame:
    return rates.build_providers(group_lines)


def parsed_rates_from_lines(rate_lines: DataFrame) -> DataFrame:
    """Rates with their parsed service codes.  The codes are parsed once per
    landing line, before the line is unnested into one row per group id."""
    return rates.build_rates(labelled_landing(rate_lines), carry=("service_code_array",))


def expanded_from_lines(rate_lines: DataFrame) -> DataFrame:
    return rates.expand_service_codes(parsed_rates_from_lines(rate_lines))


def flattened_from_lines(rate_lines: DataFrame, group_lines: DataFrame) -> DataFrame:
    return rates.build_flattened_rates(labelled_landing(rate_lines), group_lines)


def flattened_table_from_lines(rate_lines: DataFrame, group_lines: DataFrame) -> DataFrame:
    """The flattened rates for writing them whole; counts them first."""
    return rates.build_flattened_table(labelled_landing(rate_lines), group_lines)


def counted_from_lines(rate_lines: DataFrame, group_lines: DataFrame) -> DataFrame:
    return rates.count_flattened_rates(labelled_landing(rate_lines), group_lines)


class CsvTrack:
    """Persisted tables of the CSV track, by name, in one warehouse."""

    RAW_RATES = "raw_rates"
    RAW_PROVIDERS = "raw_providers"
    GROWING_RATES = "rate_loads"
    GROWING_PROVIDERS = "provider_loads"
    CHECKED = "checked_lines"
    QUARANTINE = "rate_quarantine"
    RATES = "rates"
    PROVIDERS = "providers"
    RATES_PARSED = "rates_with_service_codes"
    RATES_EXPANDED = "rates_expanded"
    FLATTENED = "flattened_rates"

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def load(self, rate_lines: DataFrame, group_lines: DataFrame) -> DataFrame:
        """Write both landing tables; return rows loaded per payer prefix and file."""
        raw = self.wh.write(self.RAW_RATES, labelled_landing(rate_lines))
        self.wh.write(self.RAW_PROVIDERS, landing.landing_providers(group_lines))
        return landing.load_report(raw)

    def declare_landing(self) -> None:
        """Both landing tables, empty; ``inserted_at`` defaults to the time of a load."""
        for name, columns in ((self.GROWING_RATES, RATE_LANDING_COLUMNS),
                              (self.GROWING_PROVIDERS, PROVIDER_LANDING_COLUMNS)):
            self.wh.declare(name, ", ".join([
                "source_file string", "line_no bigint", *[f"`{c}` string" for c in columns],
                "inserted_at timestamp DEFAULT current_timestamp()"]))

    def append_exports(self, stage: str, payer: landing.PayerLabel, load_id: str) -> DataFrame:
        """Append the CSV exports of one payer under ``stage`` to both landing tables.

        Rate lines are labelled on the way.  A line with a wrong number of fields fails the
        load before any of it can be read; a load sent again adds nothing.  Returns the
        load's rows per payer, table and file."""
        spark = self.wh.spark
        lines = csv_stage.read_landing_csv(spark, stage, RATE_LANDING_SCHEMA, f"{payer.prefix}/rates/*.csv", True)
        self.wh.append(self.GROWING_RATES, landing.landing_rates(lines, (payer,)), load_id)
        groups = csv_stage.read_landing_csv(spark, stage, PROVIDER_LANDING_SCHEMA, f"{payer.prefix}/providers/*.csv", True)
        self.wh.append(self.GROWING_PROVIDERS, landing.landing_providers(groups), load_id)
        loaded = [landing.load_report(self.wh.table(name).where(F.col(LOAD_ID) == F.lit(load_id)))
                  .withColumn("table_name", F.lit(name)) for name in (self.GROWING_RATES, self.GROWING_PROVIDERS)]
        return loaded[0].unionByName(loaded[1])

    def append_landing(self, rate_lines: DataFrame, load_id: str) -> int:
        """Append lines as they are; returns the rows added, 0 for a load sent again."""
        stored = self.wh.table(self.GROWING_RATES).columns
        return self.wh.append(self.GROWING_RATES, rate_lines.select(
            *[c for c in rate_lines.columns if c in stored]), load_id)

    def build_rates(self, landing_rows: DataFrame | None = None) -> DataFrame:
        """Write the quarantine and the rates table.

        Checked lines, with their parsed lists, are written once and read for both, so
        nothing is kept on executors in between."""
        source = self.wh.table(self.RAW_RATES) if landing_rows is None else landing_rows
        checked = self.wh.write(self.CHECKED, landing.with_rejection_reason(source))
        self.wh.write(self.QUARANTINE, landing.reject_unparseable_rates(checked))
        return self.wh.write(self.RATES, rates.build_rates(checked))

    def build_providers(self) -> DataFrame:
        return self.wh.write(self.PROVIDERS, rates.build_providers(self.wh.table(self.RAW_PROVIDERS)))

    def parse_service_codes(self) -> DataFrame:
        """Clone rates with the parsed service-code array added to the clone
        only; the clone is written once, already carrying the new column, and
        the source table is not touched."""
        return self.wh.write(self.RATES_PARSED, rates.parse_service_codes(self.wh.table(self.RATES)))

    def expand_service_codes(self) -> DataFrame:
        parsed = self.wh.table(self.RATES_PARSED)
        return self.wh.write(self.RATES_EXPANDED, rates.expand_service_codes(parsed))

    def build_flattened_rates(self) -> DataFrame:
        return self.wh.write(self.FLATTENED, rates.build_flattened_table(
            self.wh.table(self.RAW_RATES), self.wh.table(self.RAW_PROVIDERS)))
