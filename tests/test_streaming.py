"""Streams end with the same rows as the batch jobs, across a restart."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from ratefold.operators import landing, monitoring
from ratefold.plans.document_track import DocumentStore
from ratefold.plans.warehouse import Warehouse
from ratefold.schemas import PAYER_FILES_SCHEMA, RATE_LINES_SCHEMA, STATUS_LOG_SCHEMA, TASK_RUNS_SCHEMA
from ratefold.streaming.document_stream import start_payer_file_stream
from ratefold.streaming.landing_stream import read_landed, start_rate_line_stream
from ratefold.streaming.monitoring_stream import start_ingestion_elapsed_stream, start_stalled_tasks_stream
from tests.conftest import rows
from tests.test_documents import DOC

T = dt.datetime(2026, 11, 1, 8, 0, 0)


def _rate_lines(spark):
    base = [None] * 13
    data = []
    for f, prefix in ((0, "kestrel_health"), (1, "orchard_mutual"), (2, "orchard_mutual")):
        for line in (1, 2, 2, 3):
            vals = list(base)
            vals[0], vals[1], vals[7] = ("", None, f"{line:05d}") if line != 3 else (" ", "", "0470")
            data.append((f"{prefix}/rates/r{f}.csv", line, T + dt.timedelta(days=f * 20), *vals))
    return spark.createDataFrame(data, RATE_LINES_SCHEMA)


def test_rate_line_stream_equals_batch_load(spark, tmp_path):
    lines = _rate_lines(spark)
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    for f in (0, 1):
        lines.where(lines.source_file.endswith(f"r{f}.csv")).write.mode("append").parquet(f"{src}/w{f}")
    start_rate_line_stream(spark, src, out, ckpt).awaitTermination()
    # A file landing weeks late, picked up after a restart.
    lines.where(lines.source_file.endswith("r2.csv")).write.mode("append").parquet(f"{src}/w2")
    start_rate_line_stream(spark, src, out, ckpt).awaitTermination()
    start_rate_line_stream(spark, src, out, ckpt).awaitTermination()
    assert rows(read_landed(spark, out)) == rows(landing.landing_rates(lines))


def test_document_stream_equals_batch_ingest(spark, tmp_path):
    stage, ckpt = str(tmp_path / "stage"), str(tmp_path / "ckpt")
    uploads = [("p.json", T, DOC.encode()), ("q.json.gz", T + dt.timedelta(hours=1), gzip.compress(DOC.encode())),
               ("p.json", T + dt.timedelta(hours=2), DOC.replace("50.5", "51.5").encode())]
    stream_store = DocumentStore(Warehouse(spark, str(tmp_path / "s"), "stream_docs"))
    for i, (name, at, content) in enumerate(uploads):
        folder = os.path.join(stage, f"u{i}")
        os.makedirs(folder)
        path = os.path.join(folder, name)
        with open(path, "wb") as fh:
            fh.write(content)
        os.utime(path, (at.replace(tzinfo=dt.timezone.utc).timestamp(),) * 2)
        start_payer_file_stream(spark, stage, stream_store, ckpt, now=T).awaitTermination()
    batch_store = DocumentStore(Warehouse(spark, str(tmp_path / "b"), "batch_docs"))
    batch_store.ingest(spark.createDataFrame(uploads, PAYER_FILES_SCHEMA), now=T)
    for table in (DocumentStore.STATUS, DocumentStore.SEGMENT_HEADER, DocumentStore.CHUNKS,
                  DocumentStore.PROVIDER_REFERENCES, DocumentStore.TASK_RANGES):
        assert rows(stream_store.wh.table(table)) == rows(batch_store.wh.table(table)), table


def test_elapsed_stream_equals_batch(spark, tmp_path):
    data = [("f1", "a$T_1", T, T + dt.timedelta(minutes=5), None, T + dt.timedelta(hours=h))
            for h in range(4)]
    data += [("f1", "a$T_2", T - dt.timedelta(hours=1), None, None, T + dt.timedelta(hours=9)),
             ("f2", "b$T_1", T, T + dt.timedelta(minutes=1), None, T)]
    runs = spark.createDataFrame(data, TASK_RUNS_SCHEMA)
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    wh = Warehouse(spark, str(tmp_path / "wh"), "elapsed_stream")
    now = T + dt.timedelta(days=1)
    runs.where(runs.inserted_at < T + dt.timedelta(hours=2)).write.parquet(f"{src}/a")
    start_ingestion_elapsed_stream(spark, src, wh, "elapsed", ckpt, now).awaitTermination()
    runs.where(runs.inserted_at >= T + dt.timedelta(hours=2)).write.parquet(f"{src}/b")
    start_ingestion_elapsed_stream(spark, src, wh, "elapsed", ckpt, now).awaitTermination()
    assert rows(wh.table("elapsed")) == rows(monitoring.ingestion_elapsed(runs, now))


def test_csv_stream_equals_batch_read(spark, tmp_path):
    from ratefold.sources import csv_stage
    from ratefold.streaming.landing_stream import start_rate_csv_stream

    stage, out, ckpt = tmp_path / "stage", str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Invented exports: a quoted comma, a line break inside a value, a repeated line.
    files = {
        "kestrel_health/rates/a.csv": '"","",A,"x, y",negotiated,1.5,ffs,00100,CPT,professional,,9999-12-31,"[1,2]"\n'
                                      '"","",A,"x, y",negotiated,1.5,ffs,00100,CPT,professional,,9999-12-31,"[1,2]"\n',
        "orchard_mutual/rates/b.csv": ',"",B,"two\nlines",derived,2,ffs,L0001,HCPCS,institutional,[],2026-01-01,[3]\n',
    }
    for i, (rel, text) in enumerate(files.items()):
        path = stage / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        start_rate_csv_stream(spark, str(stage), out, ckpt).awaitTermination()
    got = rows(read_landed(spark, out))
    batch = csv_stage.good_lines(csv_stage.read_rate_exports(spark, str(stage)))
    assert got == rows(landing.landing_rates(batch))
    assert [r[1] for r in got] == [1, 1, 1]


def test_stalled_tasks_are_reported_once_across_restarts(spark, tmp_path):
    minute = dt.timedelta(minutes=1)
    data = []
    for i, (ended, seen) in enumerate([(None, 0), (30, 0), (60, 0), (61, 0), (200, 0), (None, 90), (95, 90), (20, None)]):
        start = T + i * minute
        if seen is not None:
            data += [("f", T, f"t{i}", start, None, None, start + seen * minute)] * 2
        if ended is not None:
            data.append(("f", T, f"t{i}", start, start + ended * minute, "{}", start + ended * minute))
    data += [("f", T, "last", T + 150 * minute, None, None, T + 150 * minute)]
    data.sort(key=lambda r: r[-1])
    latest, want = data[-1][-1], []
    for task in sorted({(r[2], r[3]) for r in data}):
        mine = [r for r in data if (r[2], r[3]) == task]
        opened = [r[-1] for r in mine if r[4] is None]
        if opened:
            due = max(task[1] + 60 * minute, min(opened))
            if due < latest and not any(r[4] is not None and r[-1] <= due for r in mine):
                want.append((*task, due))
    assert len(want) >= 4
    for waves in (1, 4):
        root = tmp_path / str(waves)
        store = Warehouse(spark, str(root / "wh"), f"stalled_{waves}")
        for wave in range(waves):
            part = data[len(data) * wave // waves:len(data) * (wave + 1) // waves]
            spark.createDataFrame(part, STATUS_LOG_SCHEMA).write.parquet(str(root / f"log/{wave}"))
            for _ in range(2):
                start_stalled_tasks_stream(spark, str(root / "log"), store, "stalled", str(root / "ckpt")).awaitTermination()
        assert rows(store.table("stalled").select("task_name", "start_time", "due_at")) == want


def test_small_files_share_a_batch(spark, tmp_path):
    lines = _rate_lines(spark).coalesce(1)
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    for f in (0, 1, 2):
        lines.where(lines.source_file.endswith(f"r{f}.csv")).write.parquet(f"{src}/w{f}")
    start_rate_line_stream(spark, src, out, ckpt).awaitTermination()
    assert sorted(os.listdir(f"{ckpt}/commits")) == [".0.crc", "0"]
    assert rows(read_landed(spark, out)) == rows(landing.landing_rates(lines))


def test_uploads_of_one_name_share_a_batch(spark, tmp_path):
    stage, ckpt = tmp_path / "stage", str(tmp_path / "ckpt")
    # Three made-up uploads, two of them under one name; the later one counts.
    uploads = [("p.json", T, DOC.encode()), ("q.json", T + dt.timedelta(hours=1), DOC.encode()),
               ("p.json", T + dt.timedelta(hours=2), DOC.replace("50.5", "51.5").encode())]
    for i, (name, at, content) in enumerate(uploads):
        (stage / f"u{i}").mkdir(parents=True)
        (stage / f"u{i}" / name).write_bytes(content)
        os.utime(stage / f"u{i}" / name, (at.replace(tzinfo=dt.timezone.utc).timestamp(),) * 2)
    stores = [DocumentStore(Warehouse(spark, str(tmp_path / n), f"shared_{n}")) for n in ("stream", "batch")]
    start_payer_file_stream(spark, str(stage), stores[0], ckpt, now=T).awaitTermination()
    stores[1].ingest(spark.createDataFrame(uploads, PAYER_FILES_SCHEMA), now=T)
    assert sorted(os.listdir(f"{ckpt}/commits")) == [".0.crc", "0"]
    for table in (DocumentStore.STATUS, DocumentStore.CHUNKS, DocumentStore.TASK_RANGES):
        assert rows(stores[0].wh.table(table)) == rows(stores[1].wh.table(table)), table
