"""Landing tables of the CSV track: payer labels, audits, deduplication and
the quarantine of lines that cannot be typed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions import first_path_segment, is_json_array_or_scalar, json_elements_as_text
from ratefold.schemas import RATE_LANDING_COLUMNS

# Payer type stamped on landing rows.
HEALTH_INSURANCE_PAYER = "HEALTH_INSURANCE_PAYER"


@dataclass(frozen=True)
class PayerLabel:
    """How rows under one stage prefix are labelled with their payer.

    ``overwrite`` sets type and name on every row (the payer loaded first);
    ``fill_blank`` sets each only where it is exactly '' (payers loaded later,
    whose exports leave the labels empty).
    """

    prefix: str
    entity_type: str
    entity_name: str
    mode: str = "fill_blank"


# The two payers whose exports land under the stage, in load order.
DEFAULT_PAYERS = (
    PayerLabel("kestrel_health", HEALTH_INSURANCE_PAYER, "KESTREL_HEALTH", "overwrite"),
    PayerLabel("orchard_mutual", HEALTH_INSURANCE_PAYER, "ORCHARD_MUTUAL", "fill_blank"),
)


def _stamped(value: str) -> Column:
    return F.lit(value)


def _filled(column: str, value: str) -> Column:
    return F.when(F.col(column) == F.lit(""), F.lit(value)).otherwise(F.col(column))


def stamp_payer_labels(df: DataFrame, entity_type: str = HEALTH_INSURANCE_PAYER,
                       entity_name: str = "KESTREL_HEALTH") -> DataFrame:
    """Set payer type and name to constants on every row."""
    return df.withColumns({
        "reporting_entity_type": _stamped(entity_type),
        "reporting_entity_name": _stamped(entity_name),
    })


def fill_blank_labels(df: DataFrame, entity_type: str = HEALTH_INSURANCE_PAYER,
                      entity_name: str = "ORCHARD_MUTUAL") -> DataFrame:
    """Fill payer type and name only where each is exactly ''.

    NULL, text of blanks and any other value stay as they are; the two
    columns are tested separately.
    """
    return df.withColumns({
        "reporting_entity_type": _filled("reporting_entity_type", entity_type),
        "reporting_entity_name": _filled("reporting_entity_name", entity_name),
    })


def label_payers(rate_lines: DataFrame, payers=DEFAULT_PAYERS) -> DataFrame:
    """Label every rate row with its payer, chosen by the first path segment
    of ``source_file``.  Both rules are one projection, so the whole load is a
    single narrow stage whatever the order files arrived in."""
    prefix = first_path_segment(F.col("source_file"))
    type_col, name_col = F.col("reporting_entity_type"), F.col("reporting_entity_name")
    for payer in payers:
        if payer.mode == "overwrite":
            new_type, new_name = F.lit(payer.entity_type), F.lit(payer.entity_name)
        elif payer.mode == "fill_blank":
            new_type = _filled("reporting_entity_type", payer.entity_type)
            new_name = _filled("reporting_entity_name", payer.entity_name)
        else:
            raise ValueError(f"unknown label mode {payer.mode!r}")
        type_col = F.when(prefix == payer.prefix, new_type).otherwise(type_col)
        name_col = F.when(prefix == payer.prefix, new_name).otherwise(name_col)
    return rate_lines.withColumns({"reporting_entity_type": type_col,
                                   "reporting_entity_name": name_col})


def landing_rates(rate_lines: DataFrame, payers=DEFAULT_PAYERS) -> DataFrame:
    """The rate landing table: origin columns and the 13 export columns, labelled."""
    return label_payers(rate_lines, payers).select("source_file", "line_no", *RATE_LANDING_COLUMNS)


def landing_providers(group_lines: DataFrame) -> DataFrame:
    """The provider landing table: provider lines appended unchanged."""
    return group_lines


def load_report(landing: DataFrame) -> DataFrame:
    """Rows loaded per payer prefix and file."""
    return (landing.groupBy(first_path_segment(F.col("source_file")).alias("payer_prefix"),
                            "source_file")
            .agg(F.count(F.lit(1)).alias("rows_loaded")))


def load_audit_counts(landing: DataFrame,
                      labels=tuple(p.entity_name for p in DEFAULT_PAYERS)) -> DataFrame:
    """Per payer prefix: rows loaded, rows whose type is exactly '', rows
    whose type is NULL, and rows already carrying one of the payer names."""
    return (landing.groupBy(first_path_segment(F.col("source_file")).alias("payer_prefix"))
            .agg(F.count(F.lit(1)).alias("rows_loaded"),
                 F.count_if(F.col("reporting_entity_type") == "").alias("blank_type"),
                 F.count_if(F.col("reporting_entity_type").isNull()).alias("null_type"),
                 F.count_if(F.col("reporting_entity_name").isin(*labels)).alias("labelled")))


def dedupe_rate_lines(rate_lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).  Copies of a line are identical, so
    any copy stands for it; a key holds at most a few copies, so the shuffle
    has no hot key."""
    return rate_lines.dropDuplicates(["source_file", "line_no"])


# Decimal number as written in the exports: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?$"
# ISO calendar date text.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _present(text: Column) -> Column:
    return text.isNotNull() & (F.trim(text) != "")


def rate_fails(text: Column) -> Column:
    t = F.trim(text)
    fits = t.rlike(PLAIN_DECIMAL) & t.try_cast("decimal(10,2)").isNotNull()
    return _present(text) & ~fits


def date_fails(text: Column) -> Column:
    t = F.trim(text)
    valid = t.rlike(ISO_DATE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    return _present(text) & ~valid


def json_list_fails(text: Column, parsed: Column | None = None) -> Column:
    """Present text that is not a JSON array or scalar.  ``parsed`` may be the
    already parsed element list of the same text (NULL exactly when the text
    is blank or not such JSON), which saves parsing it again."""
    if parsed is None:
        return _present(text) & ~is_json_array_or_scalar(text)
    return _present(text) & parsed.isNull()


# Parsed element lists carried next to the landing text columns.
PARSED_REFERENCES = "_references"
PARSED_SERVICE_CODES = "_service_codes"
REASON = "_reason"


def with_parsed_lists(landing: DataFrame) -> DataFrame:
    """Add the group-id and service-code lists parsed from their JSON text,
    once per line, for the checks and the unnest to share."""
    if PARSED_REFERENCES in landing.columns:
        return landing
    return landing.withColumns({
        PARSED_REFERENCES: json_elements_as_text(F.col("provider_references")),
        PARSED_SERVICE_CODES: json_elements_as_text(F.col("service_code")),
    })


def rejection_reason(df: DataFrame) -> Column:
    """First column that cannot be typed, in check order, else NULL."""
    refs = F.col(PARSED_REFERENCES) if PARSED_REFERENCES in df.columns else None
    svc = F.col(PARSED_SERVICE_CODES) if PARSED_SERVICE_CODES in df.columns else None
    return (F.when(rate_fails(F.col("negotiated_rate")), F.lit("negotiated_rate"))
            .when(date_fails(F.col("expiration_date")), F.lit("expiration_date"))
            .when(json_list_fails(F.col("provider_references"), refs), F.lit("provider_references"))
            .when(json_list_fails(F.col("service_code"), svc), F.lit("service_code")))


def with_rejection_reason(landing: DataFrame) -> DataFrame:
    """Landing rows with their parsed lists and the first failing column."""
    parsed = with_parsed_lists(landing)
    if REASON in parsed.columns:
        return parsed
    return parsed.withColumn(REASON, rejection_reason(parsed))


def reject_unparseable_rates(landing: DataFrame) -> DataFrame:
    """Lines whose rate, date or JSON lists cannot be typed, with the first
    failing column and its raw text.  NULL and '' never fail."""
    tagged = with_rejection_reason(landing)
    raw = (F.when(F.col(REASON) == "negotiated_rate", F.col("negotiated_rate"))
           .when(F.col(REASON) == "expiration_date", F.col("expiration_date"))
           .when(F.col(REASON) == "provider_references", F.col("provider_references"))
           .otherwise(F.col("service_code")))
    # Failing lines are emitted by a generator rather than kept by a filter:
    # the optimizer pushes filters towards the scan, which would run the
    # checks before the lines are spread over tasks.
    failed = F.when(F.col(REASON).isNotNull(), F.array(F.struct(
        F.col("source_file"), F.col("line_no"), F.col(REASON).alias("reason"),
        raw.alias("raw_value"))))
    return tagged.select(F.inline(failed))


def typable_rows(landing: DataFrame) -> DataFrame:
    """Landing rows that pass every check of ``reject_unparseable_rates``,
    with their parsed lists."""
    return with_rejection_reason(landing).where(F.col(REASON).isNull()).drop(REASON)


def find_missing_values(landing: DataFrame, columns=RATE_LANDING_COLUMNS) -> DataFrame:
    """Per column: NULL count and exactly-'' count, kept apart, in one scan."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.count_if(F.col(c) == "").alias(f"e__{c}"))
    wide = landing.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"),
                 F.col(f"e__{c}").alias("empty_count")) for c in columns]))
    return (wide.select(stacked.alias("m"), "total_rows")
            .select("m.column_name", "m.null_count", "m.empty_count", "total_rows"))
