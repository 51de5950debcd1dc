"""Late, repeated, malformed and very large input."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from ratefold.functions.jsontext import is_json_array_or_scalar, parse_whole_json
from ratefold.operators import analytics, documents as docs, networks, quality, rates
from ratefold.plans.document_track import DocumentStore, document_parts
from ratefold.plans.warehouse import Warehouse
from ratefold.schemas import PAYER_FILES_SCHEMA
from ratefold.sources import documents
from ratefold.sources.chunk_layout import scan_chunks, write_chunks
from ratefold.streaming.landing_stream import read_landed, start_rate_csv_quarantine, start_rate_csv_stream
from tests.conftest import rows
from tests.test_documents import DOC

T = dt.datetime(2026, 12, 1)
GOOD = '"","",A,x,negotiated,1.5,ffs,00100,CPT,professional,,9999-12-31,[1]\n'


def test_csv_stream_takes_a_file_a_month_older_and_quarantines_short_lines(spark, tmp_path):
    stage, out, bad = tmp_path / "stage", str(tmp_path / "out"), str(tmp_path / "bad")
    for n, (days, text) in enumerate([(0, GOOD), (30, GOOD + "only,three,fields\n")]):
        path = stage / f"kestrel_health/rates/{n}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (time.time() - days * 86400,) * 2)
        start_rate_csv_stream(spark, str(stage), out, str(tmp_path / "c1")).awaitTermination()
        start_rate_csv_quarantine(spark, str(stage), bad, str(tmp_path / "c2")).awaitTermination()
    assert sorted(r["source_file"] for r in read_landed(spark, out).collect()) == [
        "kestrel_health/rates/0.csv", "kestrel_health/rates/1.csv"]
    assert [tuple(r) for r in spark.read.parquet(bad).collect()] == [
        ("kestrel_health/rates/1.csv", 2, "only,three,fields")]


def test_networks_are_complete_or_an_error(spark):
    chain = spark.createDataFrame([(f"g{i}", f"{n:03d}") for i in range(30) for n in (i, i + 1)],
                                  "provider_group_id string, npi string")
    assert {r["network_size"] for r in networks.provider_networks(chain).collect()} == {31}
    with pytest.raises(RuntimeError):
        networks.provider_networks(chain, max_rounds=2)


def test_an_older_upload_changes_nothing(spark, tmp_path):
    store = DocumentStore(Warehouse(spark, str(tmp_path / "w"), "older_upload"))

    def ingest(day, rate):
        upload = [("p.json", T + dt.timedelta(days=day), DOC.replace("50.5", rate).encode())]
        return store.ingest(spark.createDataFrame(upload, PAYER_FILES_SCHEMA), now=T)

    ingest(5, "51.5")
    before = rows(store.table(store.CHUNKS))
    assert [r["status"] for r in ingest(2, "49.5").collect()] == ["success"]
    assert rows(store.table(store.CHUNKS)) == before
    ingest(6, "52.5")
    assert rows(store.table(store.CHUNKS)) != before


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64])
def test_rows_do_not_depend_on_the_read_size(monkeypatch, size):
    text = DOC.replace("50.5", "-5.05e+1").replace("100.0", "1.25E2")
    want = documents.split_document(text)
    monkeypatch.setattr(documents, "_READ_SIZE", size)
    assert documents.split_document(text) == want


@pytest.mark.parametrize("text", ['{"a": NaN, "in_network": []}', '{"in_network": [{"x": -Infinity}]}',
                                  '{"a": 1, "a": 2}', '{"in_network": [{"b": {"c": 1, "c": 1}}]}', '{"a": 1.}'])
def test_text_that_is_not_strict_json_is_an_error_row(spark, text):
    uploads = spark.createDataFrame([("bad.json", T, text.encode()), ("good.json", T, DOC.encode())], PAYER_FILES_SCHEMA)
    found = {r["data_file"]: r["problem"] for r in document_parts(uploads).where("part = 'file'").collect()}
    assert found == {"bad.json": documents.INVALID_JSON, "good.json": None}


def test_a_large_element_is_decoded_a_few_times_only(monkeypatch):
    monkeypatch.setattr(documents, "_READ_SIZE", 1000)
    text = json.dumps({"in_network": [{"name": "x" * 3_000_000}]})
    start = time.perf_counter()
    documents.split_document(text)
    assert time.perf_counter() - start < 5  # decoding it on every read takes minutes


def test_only_one_whole_json_value_counts(spark):
    good = ['["11","22"]', "[]", "22", '"a"', "true", '[[1],{"a":2}]', '[1.50, "x,]"]']
    bad = ['"11","22"', "[1],[2]", "12 34", "{}{}", "[1]x", "[1", ""]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert {r["t"] for r in df.where(is_json_array_or_scalar(F.col("t"))).collect()} == set(good)
    twice = spark.createDataFrame([('{"a":1}{"a":2}',), ('{"a":1}',)], "t string")
    assert twice.where(parse_whole_json(F.col("t")).isNotNull()).count() == 1


def test_a_record_with_groups_and_references_keeps_both(spark):
    text = DOC.replace('{"provider_references": [121.15, 999],', '{"provider_references": [121.15, 999], "provider_groups": '
                       '[{"npi": [1000000009], "tin": {"type": "ein", "value": "09-0000009"}}],')
    parts = document_parts(spark.createDataFrame([("a.json", T, text.encode())], PAYER_FILES_SCHEMA))
    rate_rows, provider_rows = docs.documents_to_landing(parts)
    assert rate_rows.select("source_file", "line_no").distinct().count() == rate_rows.count()
    flat = rates.build_flattened_rates(rate_rows, provider_rows).where("billing_code = 'L0001'")
    assert rows(flat.select("npi")) == [("1000000004",), ("1000000005",), ("1000000009",)]


def test_column_profile_and_null_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (2, "b")], "x long, y string")
    assert rows(quality.column_quality_profile(df)) == [("x", 1, 25.0, 2, 4), ("y", 1, 25.0, 2, 4)]
    assert rows(quality.column_quality_profile(df.where("false"))) == [("x", 0, None, 0, 0), ("y", 0, None, 0, 0)]
    assert rows(quality.null_counts(df, ["x", "y"])) == [("x", 1), ("y", 1)]


def test_group_ids_in_several_forms_and_their_definitions(spark):
    lines = spark.createDataFrame([("r.csv", 1, "[12.500, 7]"), ("r.csv", 2, "[12.5, 99]"), ("r.csv", 3, None)],
                                  "source_file string, line_no long, provider_references string")
    groups = spark.createDataFrame([("p.csv", "12.50", "ein", "1"), ("q.csv", "7", "npi", None), ("q.csv", None, "ein", "3")],
                                   "source_file string, provider_group_id string, tin_type string, tin_value string")
    assert rows(rates.group_id_variants(lines, groups)) == [("12.5", ["12.5", "12.50", "12.500"], 3)]
    assert rows(rates.resolve_provider_references(lines, groups)) == [
        ("r.csv", 1, "12.5", "p.csv", "ein", "1"), ("r.csv", 1, "7", "q.csv", "npi", None),
        ("r.csv", 2, "12.5", "p.csv", "ein", "1")]


def test_a_repeated_ingest_run_adds_no_history(spark, tmp_path):
    store = DocumentStore(Warehouse(spark, str(tmp_path / "w"), "repeated_run"))
    uploads = spark.createDataFrame([("it's.json", T, DOC.encode())], PAYER_FILES_SCHEMA)
    for _ in range(2):
        store.ingest(uploads, now=T)
    assert store.wh.table(store.HISTORY).count() == 1
    store.ingest(uploads, now=T + dt.timedelta(days=1))
    assert store.wh.table(store.HISTORY).count() == 2


def test_chunk_folders_keep_odd_values_apart(spark, tmp_path):
    values = [None, "", "\\\\", "\\\\x", "a+b", "50%", "a%2Bb", "0470", "a/b=c", "é ü"]
    chunks = spark.createDataFrame([(f"{n}.json", 0, 0, "negotiated_rates", v, v, v, None, None, 0, "[]") for n, v in enumerate(values)],
                                   "data_file string, seq_no long, chunk_no long, segment_type string, negotiation_arrangement string, "
                                   "billing_code string, billing_code_type_and_version string, name string, description string, "
                                   "chunk_len long, records string")
    write_chunks(chunks, str(tmp_path / "staged"))
    back = scan_chunks(spark, str(tmp_path / "staged"))
    assert rows(back.select("p_data_fl", "p_billing_code", "p_negotiation_arrangement")) == rows(
        chunks.select("data_file", "billing_code", "negotiation_arrangement"))


def test_outliers_without_a_billing_code_are_found(spark):
    priced = spark.createDataFrame([(code, "p", "1", r) for code in (None, "x") for r in [10] * 12 + [11] * 12 + [900]],
                                   "billing_code string, reporting_entity_name string, provider_group_id string, r int")
    found = analytics.rate_outliers_by_code(priced.withColumn("negotiated_rate", F.col("r").cast("decimal(10,2)")))
    assert rows(found.select("billing_code", F.col("negotiated_rate").cast("int"))) == [("x", 900), (None, 900)]
