"""Tables built from split payer documents.

Input is the row stream of ``ratefold.sources.documents.split_documents``:
``file`` rows (header text and counts), ``segment`` rows (the segment without
its arrays), ``item`` rows (one element of a segment array) and
``provider_reference`` rows, each carrying its original JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratefold.functions import (
    basename_before_first_dot,
    canonical_id,
    cleansed_basename,
    json_elements_as_text,
)

# Type of an inline provider group as stored in the prices table.
PROVIDER_GROUPS_TYPE = "array<struct<npi:array<string>,tin:struct<type:string,value:string>>>"


def latest_uploads(payer_files: DataFrame) -> DataFrame:
    """Only the latest upload (greatest ``received_at``) of each file name.

    The newest time per name is found on a scan that never reads the bytes;
    the semi join then keeps the matching uploads (broadcast by adaptive
    execution only when the measured key set is small)."""
    newest = payer_files.groupBy("data_file").agg(F.max("received_at").alias("received_at"))
    return payer_files.join(newest, ["data_file", "received_at"], "left_semi")


def spread_parts(parts: DataFrame) -> DataFrame:
    """Hash-distribute part rows away from the task that read their file, so a
    large document's rows are typed and grouped by many tasks."""
    return parts.repartition("data_file", "part", "seq_no", "array_name", "item_no")


def _field(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def good_files(parts: DataFrame) -> DataFrame:
    return parts.where((F.col("part") == "file") & F.col("problem").isNull())


def extract_file_header(parts: DataFrame) -> DataFrame:
    """One row per parsed document: name, basename, cleansed basename and a
    JSON object of every top-level key except the two big arrays."""
    return good_files(parts).select(
        "data_file",
        basename_before_first_dot(F.col("data_file")).alias("data_file_basename"),
        cleansed_basename(F.col("data_file")).alias("cleansed_data_file_basename"),
        F.col("text").alias("header"))


def segment_fields(parts: DataFrame, *keep: str) -> DataFrame:
    """Segment rows with their scalar fields typed as text."""
    v = F.parse_json(F.col("text"))
    return parts.where(F.col("part") == "segment").select(
        "data_file", *keep, "seq_no", "text", "n_rates", "n_bundled", "n_covered", "n_prices",
        _field(v, "$.negotiation_arrangement").alias("negotiation_arrangement"),
        _field(v, "$.billing_code_type").alias("billing_code_type"),
        _field(v, "$.billing_code").alias("billing_code"),
        _field(v, "$.billing_code_type_version").alias("billing_code_type_version"),
        _field(v, "$.name").alias("name"),
        _field(v, "$.description").alias("description"))


def segment_id(arrangement: Column, code_type: Column, code: Column, version: Column,
               seq_no: Column) -> Column:
    """'arrangement::type::code::version::position', NULL parts as ''."""
    parts = [F.coalesce(c, F.lit("")) for c in (arrangement, code_type, code, version)]
    return F.concat_ws("::", *parts, seq_no.cast("string"))


def extract_segment_headers(parts: DataFrame) -> DataFrame:
    """One row per segment: composite id, the segment without its arrays, and
    the sizes of its three child arrays (0 when missing)."""
    seg = segment_fields(parts)
    return seg.select(
        "data_file",
        segment_id(F.col("negotiation_arrangement"), F.col("billing_code_type"),
                   F.col("billing_code"), F.col("billing_code_type_version"),
                   F.col("seq_no")).alias("segment_id"),
        F.col("text").alias("negotiated_rates_info"),
        F.col("n_rates").alias("negotiated_rates_count"),
        F.col("n_bundled").alias("bundled_codes_count"),
        F.col("n_covered").alias("covered_services_count"))


# The provider_group_id member of a reference object and its value as written.
_GROUP_ID_MEMBER = r'"provider_group_id"\s*:\s*("(?:[^"\\]|\\.)*"|[-+.0-9eE]+)'


def raw_group_id(text: Column, parsed: Column) -> Column:
    """A reference's group id as written in the file: a number keeps its
    digits (121.10 stays 121.10), a string loses its quotes.  Falls back to
    the parsed value when the member is not found as plain text."""
    token = F.regexp_extract(text, _GROUP_ID_MEMBER, 1)
    return (F.when(token == "", _field(parsed, "$.provider_group_id"))
            .when(token.startswith('"'), F.try_variant_get(F.try_parse_json(token), "$", "string"))
            .otherwise(token))


def extract_provider_references(parts: DataFrame) -> DataFrame:
    """One numbered row per top-level provider reference: canonical group id,
    number of groups and the reference's JSON text."""
    v = F.parse_json(F.col("text"))
    groups = F.try_variant_get(v, "$.provider_groups", "array<variant>")
    return parts.where(F.col("part") == "provider_reference").select(
        "seq_no", "data_file",
        canonical_id(raw_group_id(F.col("text"), v)).alias("segment_id"),
        F.coalesce(F.array_size(groups), F.lit(0)).cast("bigint").alias("group_count"),
        F.col("text").alias("provider_reference"))


def chunk_segments(parts: DataFrame, chunk_size: int = 1000, from_idx: int | None = None,
                   to_idx: int | None = None) -> DataFrame:
    """Cut each segment array into chunks of at most ``chunk_size`` elements.

    Items are grouped per (file, segment, array, chunk), so no group ever holds
    more than ``chunk_size`` elements however large a segment is; the segment's
    fields are attached after the grouping, one row per chunk."""
    items = parts.where(F.col("part") == "item")
    if from_idx is not None:
        items = items.where(F.col("seq_no") >= from_idx)
    if to_idx is not None:
        items = items.where(F.col("seq_no") <= to_idx)
    chunks = (items.withColumn("chunk_no", F.floor(F.col("item_no") / F.lit(chunk_size)).cast("bigint"))
              .groupBy("data_file", "seq_no", "array_name", "chunk_no")
              .agg(F.count(F.lit(1)).alias("chunk_len"),
                   F.array_sort(F.collect_list(F.struct("item_no", "text"))).alias("_items")))
    chunks = chunks.withColumn(
        "records", F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["text"]), ","),
                            F.lit("]")))
    seg = segment_fields(parts).select(
        "data_file", "seq_no", "negotiation_arrangement", "billing_code",
        F.concat_ws("_", F.coalesce(F.col("billing_code_type"), F.lit("")),
                    F.coalesce(F.col("billing_code_type_version"), F.lit("")))
        .alias("billing_code_type_and_version"),
        "name", "description")
    return chunks.join(seg, ["data_file", "seq_no"], "inner").select(
        "data_file", "seq_no", "chunk_no", F.col("array_name").alias("segment_type"),
        "negotiation_arrangement", "billing_code", "billing_code_type_and_version", "name",
        "description", "chunk_len", "records")


def bucket_segments(file_rows: DataFrame, segments_per_task: int = 500) -> DataFrame:
    """Contiguous segment ranges of ``segments_per_task`` per file.

    Task names are 't_' and the 1-based range number zero-padded to the
    width of the file's range count, so no name of a file is a substring of
    another ('t_01' .. 't_12')."""
    n = F.col("n_segments")
    buckets = F.ceil(n / F.lit(segments_per_task)).cast("bigint")
    width = F.length(buckets.cast("string"))
    ranges = (file_rows.where(n > 0)
              .select("data_file", F.explode(F.sequence(F.lit(0).cast("bigint"), buckets - 1)).alias("b"),
                      n.alias("_n"), width.alias("_w")))
    from_idx = F.col("b") * segments_per_task
    to_idx = F.least(F.col("_n"), (F.col("b") + 1) * segments_per_task) - 1
    return ranges.select(
        F.col("b").cast("string").alias("bucket"), "data_file",
        F.concat(F.lit("t_"), F.lpad((F.col("b") + 1).cast("string"), F.col("_w"), "0"))
        .alias("assigned_task_name"),
        from_idx.cast("bigint").alias("from_idx"), to_idx.cast("bigint").alias("to_idx"),
        (to_idx - from_idx + 1).cast("bigint").alias("segments_record_count"))


def basename_collisions(payer_files: DataFrame) -> DataFrame:
    """Basenames held by two or more distinct file names, with the names."""
    names = payer_files.select("data_file").distinct().withColumn(
        "basename", basename_before_first_dot(F.col("data_file")))
    return (names.groupBy("basename")
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.array_sort(F.collect_list("data_file")).alias("files"))
            .where(F.col("file_count") >= 2))


def arrangement_headers(segment_header: DataFrame) -> DataFrame:
    """Segment ids split back into their parts next to the header columns."""
    def part(n: int) -> Column:
        return F.split_part(F.col("segment_id"), F.lit("::"), F.lit(n))

    return segment_header.select(
        part(1).alias("negotiation_arrangement"), part(3).alias("billing_code"),
        part(2).alias("billing_code_type"), part(4).alias("billing_code_type_version"),
        part(5).alias("segment_idx"), part(6).alias("additional_attr"),
        "data_file", "segment_id", "negotiated_rates_count", "bundled_codes_count",
        "covered_services_count")


def rate_segments(chunks: DataFrame, file_header: DataFrame) -> DataFrame:
    """Chunks of negotiated rates joined to their file's header.

    A chunk meets the header of the same file name; matching on basename
    alone would give a chunk two headers when two names share a basename."""
    rate_chunks = chunks.where(F.col("segment_type") == "negotiated_rates")
    header = file_header.select("data_file", F.col("data_file_basename").alias("data_fl_basename"))
    joined = rate_chunks.join(
        header, (rate_chunks["data_file"] == header["data_file"])
        & (basename_before_first_dot(rate_chunks["data_file"]) == header["data_fl_basename"]), "inner")
    return joined.select(
        rate_chunks["data_file"], "data_fl_basename", F.col("seq_no").alias("segment_idx"),
        "negotiation_arrangement", "billing_code",
        F.col("billing_code_type_and_version").alias("billing_code_type_version_and_version"),
        "name", "description", "chunk_no", F.col("chunk_len").alias("chunk_size"), "records")


def rate_records(rate_segments_df: DataFrame) -> DataFrame:
    """One row per rate record of each chunk, indexed within the chunk, with
    its prices and inline provider groups."""
    recs = F.try_variant_get(F.parse_json(F.col("records")), "$", "array<variant>")
    exploded = rate_segments_df.select("*", F.posexplode(recs).alias("negotiated_rates_record_index",
                                                                     "_rec"))
    rec = F.col("_rec")
    prices = F.try_variant_get(rec, "$.negotiated_prices", "array<variant>")
    groups = F.try_variant_get(rec, "$.provider_groups", "array<variant>")
    refs = F.try_variant_get(rec, "$.provider_references", "array<variant>")
    return exploded.drop("records").withColumns({
        "negotiated_rates_record_index": F.col("negotiated_rates_record_index").cast("bigint"),
        "negotiated_prices": prices,
        "provider_groups": F.try_variant_get(rec, "$.provider_groups", PROVIDER_GROUPS_TYPE),
        "price_count": F.coalesce(F.array_size(prices), F.lit(0)).cast("bigint"),
        "group_count": F.array_size(groups).cast("bigint"),
        "reference_count": F.array_size(refs).cast("bigint"),
    }).drop("_rec")


def negotiated_prices(records: DataFrame) -> DataFrame:
    """One typed row per negotiated price of every rate record."""
    exploded = records.select("*", F.posexplode("negotiated_prices").alias(
        "negotiated_prices_record_index", "_p"))
    p = F.col("_p")
    return exploded.drop("negotiated_prices").withColumns({
        "negotiated_prices_record_index": F.col("negotiated_prices_record_index").cast("bigint"),
        "billing_class": _field(p, "$.billing_class"),
        "expiration_date": F.try_to_date(_field(p, "$.expiration_date"), "yyyy-MM-dd"),
        "negotiated_rate": _field(p, "$.negotiated_rate", "double"),
        "negotiated_type": _field(p, "$.negotiated_type"),
        "service_code": _field(p, "$.service_code", "array<string>"),
    }).drop("_p")


PRICES_COLUMNS = [
    "data_file", "negotiation_arrangement", "billing_code", "billing_code_type_version_and_version",
    "name", "description", "provider_groups", "billing_class", "expiration_date", "negotiated_rate",
    "negotiated_type",
]


def build_prices_table(prices: DataFrame) -> DataFrame:
    """The prices table: eleven columns, no service codes or indexes."""
    return prices.select(*PRICES_COLUMNS)


def build_prices_flat(prices_table: DataFrame) -> DataFrame:
    """One row per price, inline provider group and NPI."""
    g = prices_table.select("*", F.explode("provider_groups").alias("_g"))
    n = g.select("*", F.explode("_g.npi").alias("npi"))
    cols = [c for c in PRICES_COLUMNS if c != "provider_groups"]
    return n.select(*cols, "npi", F.col("_g.tin.type").alias("tin_type"),
                    F.col("_g.tin.value").alias("tin_value"))


# The provider_references member of a rate record, as written.
_REFERENCES_MEMBER = r'"provider_references"\s*:\s*(\[[^\[\]{}]*\])'


def priced_records(parts: DataFrame, *segment_columns: str) -> DataFrame:
    """Rate records with their segment's fields, prices and provider groups.

    ``provider_groups`` are the record's own; ``group_ids`` are the canonical ids of the
    groups it refers to, cut from the text so that long numbers keep their digits."""
    record = F.parse_json(F.col("text"))
    written_ids = json_elements_as_text(F.nullif(F.regexp_extract("text", _REFERENCES_MEMBER, 1), F.lit("")))
    ids = F.coalesce(written_ids, F.try_variant_get(record, "$.provider_references", "array<string>"))
    records = parts.where((F.col("part") == "item") & (F.col("array_name") == "negotiated_rates")).select(
        "data_file", "received_at", "seq_no",
        F.try_variant_get(record, "$.negotiated_prices", "array<variant>").alias("negotiated_prices"),
        F.try_variant_get(record, "$.provider_groups", PROVIDER_GROUPS_TYPE).alias("provider_groups"),
        F.transform(ids, canonical_id).alias("group_ids"))
    keys = ["data_file", "received_at", "seq_no"]
    segments = segment_fields(parts, "received_at").select(*keys, *segment_columns)
    return records.join(segments, keys)


def document_npi_prices(parts: DataFrame) -> DataFrame:
    """One row per price, provider group of its record, and NPI of the group.

    A record lists groups itself or refers to groups that its document defines once for
    all records; it may do both.  References are resolved within their own document, by
    canonical id, and ``provider_group_id`` is NULL for groups of the record's own.  Ids
    without a definition give no rows; an id defined several times gives the groups of
    every definition.  Records meet the definitions before prices and NPIs are unnested,
    so the join carries neither."""
    records = priced_records(parts, "billing_code")
    own = records.select("*", F.lit(None).cast("string").alias("provider_group_id"),
                         F.explode("provider_groups").alias("_group"))
    reference = F.parse_json(F.col("text"))
    defined = (parts.where(F.col("part") == "provider_reference").select(
        F.col("data_file").alias("_file"), F.col("received_at").alias("_received"),
        canonical_id(raw_group_id(F.col("text"), reference)).alias("_id"),
        F.explode(F.try_variant_get(reference, "$.provider_groups", PROVIDER_GROUPS_TYPE)).alias("_group")))
    referred = records.select("*", F.explode("group_ids").alias("provider_group_id")).join(
        defined, (F.col("data_file") == F.col("_file")) & F.col("received_at").eqNullSafe(F.col("_received"))
        & (F.col("provider_group_id") == F.col("_id"))).select(*own.columns)
    prices = negotiated_prices(own.unionByName(referred).drop("provider_groups", "group_ids"))
    return prices.select(
        "data_file", F.col("seq_no").alias("segment_idx"), "billing_code", "billing_class", "expiration_date",
        "negotiated_rate", "negotiated_type", "provider_group_id", F.explode("_group.npi").alias("npi"),
        F.col("_group.tin.type").alias("tin_type"), F.col("_group.tin.value").alias("tin_value"))


PRICE_COLUMNS = ["data_file", "negotiation_arrangement", "billing_code_type", "billing_code", "provider_group",
                 "billing_class", "negotiated_type", "expiration_date", "service_code", "negotiated_rate"]


def rate_changes_between_uploads(parts: DataFrame) -> DataFrame:
    """Prices that only one of the two latest uploads of a file name holds.

    ``parts`` holds every upload, good or not; those with a problem are passed over, and a
    name with one good upload gives no rows.  ``provider_group`` is the canonical id of a
    referenced group, or the tax id of a group listed in place as 'type:value'.  Both
    versions are aggregated together by price, so repeats and the order of segments and
    records do not matter, and no version is joined with the other."""
    newest = Window.partitionBy("data_file").orderBy(F.col("received_at").desc())
    good = good_files(parts).select("data_file", "received_at").distinct().withColumn("_age", F.row_number().over(newest))
    compared = (good.where(F.col("_age") <= 2).groupBy("data_file")
                .agg(F.max("received_at").alias("_latest"), F.min("received_at").alias("_previous"))
                .where(F.col("_latest") > F.col("_previous")))
    held = parts.join(compared, "data_file").where(F.col("received_at").isin(F.col("_latest"), F.col("_previous")))
    records = priced_records(held.drop("_latest", "_previous"), "negotiation_arrangement", "billing_code_type",
                             "billing_code")
    own = F.transform("provider_groups", lambda g: F.concat(g["tin"]["type"], F.lit(":"), g["tin"]["value"]))
    groups = F.concat(F.coalesce("group_ids", F.array().cast("array<string>")),
                      F.coalesce(own, F.array().cast("array<string>")))
    prices = negotiated_prices(records.select("*", F.explode(F.array_distinct(groups)).alias("provider_group"))
                               .drop("provider_groups", "group_ids"))
    is_latest = F.col("received_at") == F.col("_latest")
    versions = (prices.join(compared.select("data_file", "_latest"), "data_file").groupBy(*PRICE_COLUMNS)
                .agg(F.bool_or(is_latest).alias("_in_latest"), F.bool_or(~is_latest).alias("_in_previous")))
    return (versions.where(F.col("_in_latest") != F.col("_in_previous"))
            .select(*PRICE_COLUMNS, F.when(F.col("_in_latest"), "added").otherwise("removed").alias("change")))


def avg_rate_by_file(prices: DataFrame, code: str) -> DataFrame:
    """Mean rate per document for one code, each price counted once."""
    return (prices.where(F.col("billing_code") == F.lit(code)).groupBy("data_file")
            .agg(F.avg("negotiated_rate").alias("avg_rate"),
                 F.count("negotiated_rate").alias("price_count")))


def lookup_prices_by_code_and_npi(prices_flat: DataFrame, code: str, npi: str) -> DataFrame:
    return prices_flat.where((F.col("billing_code") == F.lit(code)) & (F.col("npi") == F.lit(npi)))


def ingest_status(parts: DataFrame, collisions: DataFrame) -> DataFrame:
    """Success or error per file: parse problems and basename collisions are
    errors with NULL counts; otherwise counts of segments, rate records,
    prices and provider references."""
    files = parts.where(F.col("part") == "file").select(
        "data_file", "problem", "n_segments", "n_references")
    seg = (parts.where(F.col("part") == "segment").groupBy("data_file")
           .agg(F.sum("n_rates").alias("rate_records"), F.sum("n_prices").alias("prices")))
    clashing = collisions.select(F.explode("files").alias("data_file")).distinct()
    out = (files.join(seg, "data_file", "left")
           .join(clashing.withColumn("_clash", F.lit(True)), "data_file", "left"))
    ok = F.col("problem").isNull() & F.col("_clash").isNull()
    return out.select(
        "data_file",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.col("n_segments")).alias("segments"),
        F.when(ok, F.coalesce(F.col("rate_records"), F.lit(0))).cast("bigint").alias("rate_records"),
        F.when(ok, F.coalesce(F.col("prices"), F.lit(0))).cast("bigint").alias("prices"),
        F.when(ok, F.col("n_references")).alias("provider_references"))


def invalid_uploads(parts: DataFrame) -> DataFrame:
    """Uploads that fail validation: not readable, not one JSON value, not an
    object, or an object without an ``in_network`` array."""
    reason = F.coalesce(F.col("problem"), F.col("note"))
    return (parts.where((F.col("part") == "file") & reason.isNotNull())
            .select("data_file", "received_at", reason.alias("reason")))


def scan_payer_files(parts: DataFrame) -> DataFrame:
    """One row per document that parses: its name, payer labels, update date
    and number of segments."""
    header = F.parse_json(F.col("text"))
    return good_files(parts).select(
        "data_file",
        _field(header, "$.reporting_entity_name").alias("reporting_entity_name"),
        _field(header, "$.reporting_entity_type").alias("reporting_entity_type"),
        _field(header, "$.last_updated_on").alias("last_updated_on"),
        F.coalesce(F.col("n_segments"), F.lit(0)).cast("bigint").alias("segments"))


def _json_text_array(values: Column) -> Column:
    """An array of text as the JSON array text of a landing export."""
    return F.when(values.isNotNull(), F.to_json(values))


def _inline_group_id(group_no: Column) -> Column:
    return F.concat_ws(":", cleansed_basename(F.col("data_file")), F.col("seq_no").cast("string"),
                       F.col("record_no").cast("string"), group_no.cast("string"))


def documents_to_landing(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two CSV-style landing tables from payer documents.

    Rate rows: one per negotiated price, with the file header's payer labels,
    the segment's code fields, the price's fields as text and the record's
    provider references as a JSON array.  Inline provider groups get an id of
    their own ('<cleansed basename>:<segment>:<record>:<group>') so both kinds
    of record resolve through the provider landing table.  Provider rows: one
    per provider group of every top-level reference and inline group, with
    its NPIs as a JSON array."""
    header = F.parse_json(F.col("text"))
    files = good_files(parts).select(
        "data_file", _field(header, "$.reporting_entity_type").alias("reporting_entity_type"),
        _field(header, "$.reporting_entity_name").alias("reporting_entity_name"))
    seg = segment_fields(parts).select("data_file", "seq_no", "negotiation_arrangement",
                                       "billing_code", "billing_code_type", "name", "description")
    rec = F.parse_json(F.col("text"))
    records = (parts.where((F.col("part") == "item") & (F.col("array_name") == "negotiated_rates"))
               .select("data_file", "seq_no", F.col("item_no").alias("record_no"),
                       F.try_variant_get(rec, "$.negotiated_prices", "array<variant>").alias("_prices"),
                       F.try_variant_get(rec, "$.provider_groups", "array<variant>").alias("_groups"),
                       F.try_variant_get(rec, "$.provider_references", "array<string>").alias("_refs")))
    # A record may list inline groups and references; it keeps both.
    inline_ids = F.transform(F.col("_groups"), lambda g, i: _inline_group_id(i))
    records = records.withColumn("_ids", F.when(F.col("_groups").isNull(), F.col("_refs"))
                                 .when(F.col("_refs").isNull(), inline_ids)
                                 .otherwise(F.concat(inline_ids, F.col("_refs"))))
    prices = records.select("*", F.posexplode("_prices").alias("price_no", "_p"))
    p = F.col("_p")
    # A number of its own for each price of a file, in document order: 22 bits for the
    # segment, 24 for the record and 17 for the price.
    line_no = (F.shiftleft(F.col("seq_no").cast("bigint"), 41).bitwiseOR(
        F.shiftleft(F.col("record_no").cast("bigint"), 17)).bitwiseOR(F.col("price_no").cast("bigint")))
    rates = (prices.join(seg, ["data_file", "seq_no"]).join(files, "data_file").select(
        F.col("data_file").alias("source_file"), line_no.alias("line_no"), "seq_no", "record_no", "price_no",
        "reporting_entity_type", "reporting_entity_name", "name", "description",
        _field(p, "$.negotiated_type").alias("negotiated_type"),
        _field(p, "$.negotiated_rate").alias("negotiated_rate"),
        "negotiation_arrangement", "billing_code", "billing_code_type",
        _field(p, "$.billing_class").alias("billing_class"),
        _json_text_array(_field(p, "$.service_code", "array<string>")).alias("service_code"),
        _field(p, "$.expiration_date").alias("expiration_date"),
        _json_text_array(F.col("_ids")).alias("provider_references")))
    inline = (records.where(F.col("_groups").isNotNull())
              .select("data_file", "seq_no", "record_no",
                      F.posexplode("_groups").alias("group_no", "_g"))
              .select("data_file", _inline_group_id(F.col("group_no")).alias("provider_group_id"), "_g"))
    ref = F.parse_json(F.col("text"))
    top = (parts.where(F.col("part") == "provider_reference")
           .select("data_file", _field(ref, "$.provider_group_id").alias("provider_group_id"),
                   F.explode(F.try_variant_get(ref, "$.provider_groups", "array<variant>")).alias("_g")))
    g = F.col("_g")
    providers = top.unionByName(inline).select(
        F.col("data_file").alias("source_file"), "provider_group_id",
        _field(g, "$.tin.type").alias("tin_type"),
        _json_text_array(_field(g, "$.npi", "array<string>")).alias("npi"),
        _field(g, "$.tin.value").alias("tin_value"))
    return rates, providers
