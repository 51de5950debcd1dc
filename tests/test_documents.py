"""The document track on a small invented payer document."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from ratefold.operators import analytics, documents as docs, landing, rates
from ratefold.plans import document_track
from ratefold.plans.document_track import DocumentStore
from ratefold.plans.warehouse import Warehouse
from ratefold.schemas import PAYER_FILES_SCHEMA
from tests.conftest import rows

# Invented payer document: inline groups, provider references (one id
# undefined), an empty rate array and a bundled code.
DOC = """{"reporting_entity_name": "PAYER_A", "reporting_entity_type": "health insurance issuer",
 "provider_references": [
  {"provider_group_id": 121.150, "provider_groups": [
    {"npi": [1000000004, 1000000005], "tin": {"type": "ein", "value": "04-0000004"}}]}],
 "in_network": [
  {"negotiation_arrangement": "ffs", "billing_code_type": "CPT", "billing_code_type_version": "2025",
   "billing_code": "00100", "name": "A", "description": "first", "negotiated_rates": [
    {"provider_groups": [
       {"npi": [1000000001, 1000000002], "tin": {"type": "ein", "value": "01-0000001"}},
       {"npi": [1000000003], "tin": {"type": "npi", "value": "1000000003"}}],
     "negotiated_prices": [
       {"negotiated_type": "negotiated", "negotiated_rate": 100.0, "expiration_date": "9999-12-31",
        "billing_class": "professional", "service_code": ["11", "22"]},
       {"negotiated_type": "negotiated", "negotiated_rate": 200.0, "expiration_date": "2025-12-31",
        "billing_class": "institutional"}]},
    {"provider_groups": [{"npi": [], "tin": {"type": "ein", "value": "02-0000002"}}],
     "negotiated_prices": [
       {"negotiated_type": "derived", "negotiated_rate": 600.0, "expiration_date": "9999-12-31",
        "billing_class": "professional", "service_code": []}]}]},
  {"negotiation_arrangement": "ffs", "billing_code_type": "HCPCS", "billing_code_type_version": "2025",
   "billing_code": "L0001", "name": "B", "description": "second", "negotiated_rates": [
    {"provider_references": [121.15, 999],
     "negotiated_prices": [
       {"negotiated_type": "fee schedule", "negotiated_rate": 50.5, "expiration_date": "9999-12-31",
        "billing_class": "professional", "service_code": ["02"]}]}]},
  {"negotiation_arrangement": "bundle", "billing_code_type": "MS-DRG", "billing_code_type_version": "42",
   "billing_code": "0470", "name": "C", "description": "third", "negotiated_rates": [],
   "bundled_codes": [{"billing_code_type": "CPT", "billing_code": "00100"}]}]}"""

T0 = dt.datetime(2026, 12, 1, 0, 0, 0)


def uploads(spark, items):
    return spark.createDataFrame(items, PAYER_FILES_SCHEMA)


@pytest.fixture(scope="module")
def parts(spark):
    df = uploads(spark, [("payer_a.json", T0, DOC.encode())])
    return document_track.document_parts(df).cache()


def test_counts_of_the_worked_example(parts):
    assert docs.extract_segment_headers(parts).count() == 3
    prices = document_track.prices_from_parts(parts)
    assert prices.count() == 4
    chunks = docs.chunk_segments(parts)
    records = docs.rate_records(docs.rate_segments(chunks, docs.extract_file_header(parts)))
    assert records.count() == 3
    flat = docs.build_prices_flat(docs.build_prices_table(prices))
    assert flat.count() == 6
    assert docs.avg_rate_by_file(prices, "00100").first()["avg_rate"] == 300.0
    assert flat.where(F.col("billing_code") == "00100").agg(F.avg("negotiated_rate")).first()[0] == 150.0


def test_segment_header_ids_and_counts(parts):
    got = rows(docs.extract_segment_headers(parts).select(
        "segment_id", "negotiated_rates_count", "bundled_codes_count", "covered_services_count"))
    assert got == [("bundle::MS-DRG::0470::42::2", 0, 1, 0), ("ffs::CPT::00100::2025::0", 2, 0, 0),
                   ("ffs::HCPCS::L0001::2025::1", 1, 0, 0)]
    split = docs.arrangement_headers(docs.extract_segment_headers(parts))
    assert rows(split.select("billing_code", "segment_idx", "additional_attr")) == [
        ("00100", "0", ""), ("0470", "2", ""), ("L0001", "1", "")]


def test_header_and_references_keep_digits(parts):
    header = docs.extract_file_header(parts).first()
    assert json.loads(header["header"]) == {"reporting_entity_name": "PAYER_A",
                                            "reporting_entity_type": "health insurance issuer"}
    refs = docs.extract_provider_references(parts).first()
    assert (refs["segment_id"], refs["group_count"]) == ("121.15", 1)
    assert '121.150' in refs["provider_reference"]


def test_chunks_record_text_and_sizes(parts):
    chunks = docs.chunk_segments(parts, chunk_size=1)
    got = rows(chunks.select("seq_no", "segment_type", "chunk_no", "chunk_len",
                             "billing_code_type_and_version"))
    assert got == [(0, "negotiated_rates", 0, 1, "CPT_2025"), (0, "negotiated_rates", 1, 1, "CPT_2025"),
                   (1, "negotiated_rates", 0, 1, "HCPCS_2025"), (2, "bundled_codes", 0, 1, "MS-DRG_42")]
    rec = chunks.where((F.col("seq_no") == 0) & (F.col("chunk_no") == 0)).first()["records"]
    assert '"negotiated_rate": 100.0' in rec


def test_prices_do_not_depend_on_chunk_size(parts):
    cols = ["data_file", "billing_code", "billing_class", "expiration_date", "negotiated_rate",
            "negotiated_type", "service_code"]
    small = document_track.prices_from_parts(parts, chunk_size=1).select(*cols)
    large = document_track.prices_from_parts(parts, chunk_size=1000).select(*cols)
    assert rows(small) == rows(large)
    svc = sorted(rows(large.select("negotiated_rate", "service_code")), key=lambda t: t[0])
    assert svc == [(50.5, ["02"]), (100.0, ["11", "22"]), (200.0, None), (600.0, [])]


def test_gzip_and_plain_give_the_same_rows(spark):
    df = uploads(spark, [("a.json", T0, DOC.encode()), ("b.json.gz", T0, gzip.compress(DOC.encode()))])
    prices = document_track.prices_from_parts(document_track.document_parts(df))
    a = rows(prices.where(F.col("data_file") == "a.json").drop("data_file", "data_fl_basename"))
    b = rows(prices.where(F.col("data_file") == "b.json.gz").drop("data_file", "data_fl_basename"))
    assert a == b and len(a) == 4


def test_bad_uploads_get_their_first_reason(spark):
    # Invented broken uploads: not gzip, cut off, not an object, no in_network.
    df = uploads(spark, [
        ("x.json.gz", T0, b"plain text"), ("cut.json", T0, DOC[:300].encode()),
        ("arr.json", T0, b"[1, 2]"), ("noin.json", T0, b'{"a": 1}'), ("ok.json", T0, DOC.encode()),
        ("latin.json", T0, '{"in_network": [], "a": "\xe9"}'.encode("latin-1"))])
    parts = document_track.document_parts(df, latest_only=False)
    got = rows(docs.invalid_uploads(parts).select("data_file", "reason"))
    assert got == [("arr.json", "not_object"), ("cut.json", "invalid_json"),
                   ("latin.json", "invalid_json"), ("noin.json", "missing_in_network"),
                   ("x.json.gz", "unreadable")]


def test_bucket_ranges_cover_every_segment_once(parts):
    files = parts.where(F.col("part") == "file")
    got = rows(docs.bucket_segments(files, 2).select("bucket", "assigned_task_name", "from_idx", "to_idx",
                                                    "segments_record_count"))
    assert got == [("0", "t_1", 0, 1, 2), ("1", "t_2", 2, 2, 1)]


def test_documents_feed_the_csv_track(parts):
    rate_rows, provider_rows = docs.documents_to_landing(parts)
    flat = rates.build_flattened_rates(rate_rows, provider_rows)
    npis = rows(flat.where(F.col("billing_code") == "L0001").select("npi"))
    assert npis == [("1000000004",), ("1000000005",)]
    typed = rates.build_rates(landing.typable_rows(rate_rows))
    mean = analytics.avg_rate_by_group(typed, "00100")
    assert mean.count() == 3


def test_ingest_is_repeatable_and_latest_upload_wins(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database="ingest_test")
    store = DocumentStore(wh)
    later = DOC.replace('"negotiated_rate": 50.5', '"negotiated_rate": 55.5')
    first = uploads(spark, [("p.json", T0, DOC.encode()), ("q.json.gz", T0, gzip.compress(DOC.encode())),
                            ("q.json", T0, DOC.encode())])
    status = rows(store.ingest(first, 2, 1, now=T0))
    assert status == [("p.json", "success", 3, 3, 4, 1), ("q.json", "error", None, None, None, None),
                      ("q.json.gz", "error", None, None, None, None)]
    before = {n: rows(wh.table(n)) for n in (DocumentStore.SEGMENT_HEADER, DocumentStore.CHUNKS)}
    store.ingest(first, 2, 1, now=T0)
    assert {n: rows(wh.table(n)) for n in before} == before
    store.ingest(uploads(spark, [("p.json", T0 + dt.timedelta(days=1), later.encode())]), 2, 1, now=T0)
    chunk_text = " ".join(r["records"] for r in wh.table(DocumentStore.CHUNKS).collect())
    assert "55.5" in chunk_text and "50.5" not in chunk_text
    assert wh.table(DocumentStore.TASK_RANGES).count() == 2


def test_object_without_segments_is_ingested_with_zero_counts(spark, tmp_path):
    store = DocumentStore(Warehouse(spark, root=str(tmp_path / "wh"), database="noin_test"))
    empty = b'{"reporting_entity_name": "PAYER_B", "provider_references": [{"provider_group_id": 12.50}]}'
    status = rows(store.ingest(uploads(spark, [("e.json", T0, empty)]), now=T0))
    assert status == [("e.json", "success", 0, 0, 0, 1)]
    refs = rows(store.wh.table(DocumentStore.PROVIDER_REFERENCES).select("segment_id", "group_count"))
    assert refs == [("12.5", 0)]
    parts = document_track.document_parts(uploads(spark, [("e.json", T0, empty)]), latest_only=False)
    assert rows(docs.invalid_uploads(parts).select("reason")) == [("missing_in_network",)]


def test_reingest_swaps_only_that_files_partitions(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database="swap_test")
    store = DocumentStore(wh)
    store.ingest(uploads(spark, [("a.json", T0, DOC.encode()), ("b.json", T0, DOC.encode())]), now=T0)

    def paths(name):
        df = wh.table(name).select("data_file", F.col("_metadata.file_path").alias("p"))
        return {f: sorted(r["p"] for r in df.where(F.col("data_file") == f).collect())
                for f in ("a.json", "b.json")}

    before = paths(DocumentStore.CHUNKS)
    store.ingest(uploads(spark, [("a.json", T0 + dt.timedelta(days=1), DOC.encode())]), now=T0)
    after = paths(DocumentStore.CHUNKS)
    assert after["b.json"] == before["b.json"]
    assert set(after["a.json"]).isdisjoint(before["a.json"]) and after["a.json"]
    store.delete_file("a.json")
    assert wh.table(DocumentStore.CHUNKS).where(F.col("data_file") == "a.json").count() == 0
    assert wh.table(DocumentStore.CHUNKS).where(F.col("data_file") == "b.json").count() == 3


def test_five_level_chunk_layout_round_trip(spark, parts, tmp_path):
    from ratefold.sources.chunk_layout import scan_chunks, write_chunks

    chunks = docs.chunk_segments(parts, chunk_size=1)
    root = str(tmp_path / "raw_parsed")
    write_chunks(chunks, root)
    back = scan_chunks(spark, root)
    assert back.columns[:5] == ["p_data_fl", "p_billing_code", "p_billing_code_type_and_version",
                                "p_negotiation_arrangement", "p_segment_type"]
    got = rows(back.select("p_billing_code", "p_segment_type", "SEQ_NO", "CHUNK_NO", "records"))
    want = rows(chunks.select("billing_code", "segment_type", "seq_no", "chunk_no", "records"))
    assert got == want
    assert ("0470",) in rows(back.select("p_billing_code"))
