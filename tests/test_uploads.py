"""Prices per provider with referenced groups, and changes between uploads."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import tracemalloc

import pytest
from pyspark.sql import functions as F

from ratefold.operators import documents as docs
from ratefold.plans import document_track, jobs
from ratefold.schemas import PAYER_FILES_SCHEMA, UPLOAD_SLICES_SCHEMA
from ratefold.sources.documents import rows_of_slices, split_slices
from tests.conftest import rows
from tests.test_documents import DOC, T0


def price(rate, **other):
    return {"negotiated_type": "negotiated", "negotiated_rate": rate, "expiration_date": "2027-12-31",
            "billing_class": "professional", **other}


def document(*records, code="00100", references="[]") -> str:
    """An invented payer document with one segment."""
    return ('{"provider_references": ' + references + ', "in_network": [{"negotiation_arrangement": "ffs", '
            f'"billing_code_type": "CPT", "billing_code": "{code}", "negotiated_rates": [' + ", ".join(records) + "]}]}")


def record(rate, groups=None, references=None) -> str:
    text = '{"negotiated_prices": ' + json.dumps([price(rate)])
    if groups is not None:
        text += ', "provider_groups": ' + json.dumps(groups)
    if references is not None:
        text += ', "provider_references": ' + references
    return text + "}"


OWN = [{"npi": [1, 1], "tin": {"type": "ein", "value": "7"}}, {"npi": [], "tin": {"type": "ein", "value": "8"}}]


def test_references_are_resolved_in_their_own_document(spark):
    defined = ('[{"provider_group_id": 12.50, "provider_groups": [{"npi": [5, 6], "tin": {"type": "npi", "value": "5"}}]},'
               ' {"provider_group_id": "12.5", "provider_groups": [{"npi": [9], "tin": null}]},'
               ' {"provider_group_id": 12345678901234567890.25, "provider_groups": [{"npi": [3]}]}]')
    first = document(record(1.5, OWN, "[12.5, 99]"), record(2, None, "[12345678901234567890.250]"), record(3), references=defined)
    uploads = spark.createDataFrame([("a.json", T0, first.encode()), ("b.json", T0, document(record(4, None, "[12.5]")).encode())],
                                    PAYER_FILES_SCHEMA)
    got = docs.document_npi_prices(document_track.document_parts(uploads))
    long_id = "12345678901234567890.25"
    assert rows(got.select("data_file", "negotiated_rate", "provider_group_id", "npi", "tin_type", "tin_value")) == rows(
        spark.createDataFrame([("a.json", 1.5, None, "1", "ein", "7")] * 2 + [
            ("a.json", 1.5, "12.5", "5", "npi", "5"), ("a.json", 1.5, "12.5", "6", "npi", "5"),
            ("a.json", 1.5, "12.5", "9", None, None), ("a.json", 2.0, long_id, "3", None, None)],
            "a string, b double, c string, d string, e string, f string"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_prices_of_own_groups_equal_the_flat_prices(spark, data_dir, folder):
    got = jobs.document_npi_prices(spark, f"{data_dir}/{folder}")
    flat = jobs.build_prices_flat(spark, f"{data_dir}/{folder}")
    shared = [c for c in got.columns if c in flat.columns]
    own = got.where(F.col("provider_group_id").isNull()).select(*shared)
    assert own.exceptAll(flat.select(*shared)).count() == 0 == flat.select(*shared).exceptAll(own).count()
    assert got.where(F.col("provider_group_id").isNotNull()).count() > 0


def slices(spark, uploads, size):
    """Uploads (name, day, text) cut into slices of ``size`` bytes, in no order."""
    out = []
    for name, day, text in uploads:
        content = gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        out += [(name, T0 + dt.timedelta(days=day), k, content[a:a + size])
                for k, a in enumerate(range(0, len(content), size))]
    return spark.createDataFrame(out[::-1], UPLOAD_SLICES_SCHEMA)


@pytest.mark.parametrize("size", [3, 100_000])
def test_changes_between_the_two_latest_good_uploads(spark, size):
    kept = record(5, OWN, "[1.50]")
    uploads = [("a.json.gz", 1, document(record(1, None, "[7]"))), ("a.json.gz", 2, document(kept, record(2, OWN[:1]))),
               ("a.json.gz", 3, document(record(3, OWN[:1]), kept, kept.replace("1.50", "1.5"))),
               ("a.json.gz", 4, document(kept)[:-9]), ("b.json", 1, document(record(1, OWN))), ("b.json", 2, "[1]"),
               ("é.json", 1, document(record(1, OWN), code="é")), ("é.json", 2, document(record(1, OWN), code="é"))]
    changes = docs.rate_changes_between_uploads(split_slices(slices(spark, uploads, size)))
    assert changes.columns == [*docs.PRICE_COLUMNS, "change"]
    assert rows(changes.select("data_file", "billing_code", "provider_group", "negotiated_rate", "change")) == [
        ("a.json.gz", "00100", "ein:7", 2.0, "removed"), ("a.json.gz", "00100", "ein:7", 3.0, "added")]


def test_slices_give_the_same_rows_as_the_whole(spark):
    whole = document_track.document_parts(spark.createDataFrame([("a.json", T0, DOC.encode())], PAYER_FILES_SCHEMA))
    cut = split_slices(slices(spark, [("a.json", 0, DOC)], 11))
    assert rows(cut) == rows(whole)


def test_memory_does_not_grow_with_the_upload():
    segment = '{"billing_code": "1", "negotiated_rates": [' + ", ".join([record(1, OWN)] * 200) + "]}"

    def upload(segments):
        yield b'{"in_network": [' + segment.encode()
        for _ in range(segments - 1):
            yield b"," + segment.encode()
        yield b"]}"

    def most(segments):
        tracemalloc.start()
        for last in rows_of_slices("a.json", T0, upload(segments)):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert last["n_segments"] == segments
        return peak

    assert most(400) < 1.3 * most(100)


def test_an_upload_without_content_is_a_problem():
    assert [r["problem"] for r in rows_of_slices("a.json", T0, [])] == ["invalid_json"]
