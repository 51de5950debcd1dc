"""Tables that grow load by load, and the history of ingest runs."""

from __future__ import annotations

import datetime as dt

from ratefold.operators import monitoring
from ratefold.plans import jobs
from ratefold.plans.csv_track import CsvTrack
from ratefold.plans.document_track import DocumentStore
from ratefold.plans.warehouse import Warehouse
from ratefold.schemas import PAYER_FILES_SCHEMA, STATUS_LOG_SCHEMA
from tests.conftest import rows
from tests.test_documents import DOC

T = dt.datetime(2026, 12, 1)


def test_loads_add_up_and_a_repeated_one_adds_nothing(spark, tmp_path):
    track = CsvTrack(Warehouse(spark, str(tmp_path / "w"), "growing_loads"))
    track.declare_landing()
    track.declare_landing()
    lines = spark.createDataFrame([("a.csv", 1, "x"), ("a.csv", 1, "x"), (None, None, None)],
                                  "source_file string, line_no long, billing_code string")
    assert track.append_landing(lines, "it's 1") == 3
    track.wh.add_column(track.GROWING_RATES, "codes", "array<string>")
    later = spark.sql("SELECT 'b.csv' AS source_file, 7L AS line_no, array('11') AS codes, 1 AS unknown")
    assert track.append_landing(later, "2") == 1
    assert track.append_landing(later, "2") == 0
    table = track.wh.table(track.GROWING_RATES)
    assert rows(table.select("source_file", "line_no", "billing_code", "codes")) == [
        ("a.csv", 1, "x", None), ("a.csv", 1, "x", None), ("b.csv", 7, None, ["11"]), (None, None, None, None)]
    assert table.where("inserted_at IS NULL").count() == 0


def test_appended_loads_hold_every_line_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    columns = ["source_file", "line_no", "billing_code", "negotiated_rate", "provider_references", "service_code"]
    stored = jobs.append_landing_loads(spark, folder)
    lines = spark.read.parquet(f"{folder}/rate_lines.parquet").select(*columns)
    assert stored.count() == lines.count()
    assert stored.select(*columns).exceptAll(lines).count() == 0


def test_history_numbers_runs_and_tells_outcomes(spark):
    day = [T + dt.timedelta(days=n) for n in range(3)]
    log = [("f", day[1], "t", T, T, '{"Parsing_error": null}', T), ("f", day[1], "t", T, T, '{"Parsing_error": null}', T),
           ("f", day[0], "t", T, None, None, T), ("f", day[2], "t", T, T, '{"Parsing_error": "x"}', T),
           ("g", day[2], "t", T, T, '{"cut', T), ("g", day[2], "u", T, T, None, T)]
    history = monitoring.ingest_status_history(spark.createDataFrame(log, STATUS_LOG_SCHEMA))
    assert rows(history.select("data_file", "run_no", "latest_run", "task_name", "outcome")) == [
        ("f", 1, False, "t", "open"), ("f", 2, False, "t", "done"), ("f", 3, True, "t", "failed"),
        ("g", 1, True, "t", "unreadable"), ("g", 1, True, "u", "unreadable")]


def test_clearing_a_file_leaves_its_history(spark, tmp_path):
    store = DocumentStore(Warehouse(spark, str(tmp_path / "w"), "kept_history"))
    uploads = spark.createDataFrame([("p.json", T, DOC.encode())], PAYER_FILES_SCHEMA)
    store.ingest(uploads, now=T)
    store.delete_file("p.json")
    store.ingest(uploads, now=T + dt.timedelta(days=1))
    history = monitoring.ingest_status_history(store.wh.table(store.HISTORY))
    assert rows(history.select("run_no", "latest_run", "outcome")) == [(1, False, "done"), (2, True, "done")]
