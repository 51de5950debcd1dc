"""The document track end to end: payer uploads -> split parts -> header,
segment, provider-reference, chunk, task-range and status tables.

``DocumentStore.ingest`` is repeatable: every table first loses all rows of
the files in the batch, then gains the rows of their latest uploads, so
ingesting again (or after more files arrive) leaves each file's outputs as
one ingest of its latest upload would.  Every table is partitioned by file:
the new rows of a batch are written to fresh version folders and only then
are the batch files' partitions repointed, so the rest of a table is never
rewritten and readers never see a file half replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions import cleansed_basename
from ratefold.operators import documents as docs
from ratefold.plans.warehouse import Warehouse
from ratefold.schemas import STATUS_LOG_SCHEMA, TASK_RANGES_SCHEMA, TASK_RUNS_SCHEMA
from ratefold.sources.documents import split_documents

STATUS_COLUMNS = ["data_file", "status", "segments", "rate_records", "prices", "provider_references"]


def document_parts(payer_files: DataFrame, latest_only: bool = True) -> DataFrame:
    """Split parts of the uploads (by default only each name's latest upload)."""
    uploads = docs.latest_uploads(payer_files) if latest_only else payer_files
    return docs.spread_parts(split_documents(uploads))


def staged_chunks(parts: DataFrame, chunk_size: int = 1000) -> DataFrame:
    return docs.chunk_segments(parts, chunk_size)


def prices_from_parts(parts: DataFrame, chunk_size: int = 1000) -> DataFrame:
    chunks = staged_chunks(parts, chunk_size)
    segments = docs.rate_segments(chunks, docs.extract_file_header(parts))
    return docs.negotiated_prices(docs.rate_records(segments))


def task_status_rows(ranges: DataFrame, file_rows: DataFrame, now: dt.datetime) -> DataFrame:
    """One finished status record per planned range of an ingested file."""
    joined = ranges.join(file_rows.select("data_file", "n_segments"), "data_file")
    last = F.col("n_segments") - 1
    status = F.to_json(F.struct(
        F.col("from_idx").alias("start_rec_num"), F.col("to_idx").alias("end_rec_num"),
        last.alias("last_seg_no"),
        F.when(F.col("to_idx") == last, F.lit("True")).otherwise(F.lit("False")).alias("EOF_Reached")))
    ts = F.lit(now).cast("timestamp")
    return joined.select(
        "data_file",
        F.concat(F.lit("DAG_"), F.upper(cleansed_basename(F.col("data_file"))), F.lit("$"),
                 F.upper(F.col("assigned_task_name"))).alias("task_name"),
        ts.alias("start_time"), ts.alias("end_time"), status.alias("task_ret_status"),
        ts.alias("inserted_at"))


class DocumentStore:
    """Ingest outputs of payer documents, by table name, in one warehouse."""

    FILE_HEADER = "file_header"
    SEGMENT_HEADER = "segment_header"
    PROVIDER_REFERENCES = "provider_references"
    CHUNKS = "chunks"
    TASK_RANGES = "task_ranges"
    TASK_RUNS = "task_runs"
    STATUS = "ingest_status"
    HISTORY = "status_log"

    # Every ingest table is partitioned by file, so a re-ingest or a delete
    # swaps or drops that file's partitions and leaves the rest untouched.
    PARTITIONS = {
        FILE_HEADER: ("data_file",),
        SEGMENT_HEADER: ("data_file",),
        PROVIDER_REFERENCES: ("data_file",),
        CHUNKS: ("data_file", "segment_type"),
        TASK_RANGES: ("data_file",),
        TASK_RUNS: ("data_file",),
        STATUS: ("data_file",),
    }
    COLUMNS = {
        FILE_HEADER: ["data_file", "data_file_basename", "cleansed_data_file_basename", "header"],
        SEGMENT_HEADER: ["data_file", "segment_id", "negotiated_rates_info", "negotiated_rates_count",
                         "bundled_codes_count", "covered_services_count"],
        PROVIDER_REFERENCES: ["seq_no", "data_file", "segment_id", "group_count", "provider_reference"],
        CHUNKS: ["data_file", "seq_no", "chunk_no", "segment_type", "negotiation_arrangement",
                 "billing_code", "billing_code_type_and_version", "name", "description", "chunk_len",
                 "records"],
        TASK_RANGES: TASK_RANGES_SCHEMA.fieldNames(),
        TASK_RUNS: TASK_RUNS_SCHEMA.fieldNames(),
        STATUS: STATUS_COLUMNS,
    }

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def ingest(self, payer_files: DataFrame, segments_per_task: int = 500, chunk_size: int = 1000,
               now: dt.datetime | None = None) -> DataFrame:
        """Ingest every name in ``payer_files`` from its latest upload and
        return one success or error record per name."""
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        asked = payer_files.select("data_file").distinct()
        payer_files = self._not_outdated(payer_files)
        parts = document_parts(payer_files).checkpoint(eager=True)
        batch = payer_files.select("data_file").distinct()
        known = batch
        if self.wh.exists(self.STATUS):
            known = known.unionByName(self.wh.table(self.STATUS).select("data_file")).distinct()
        collisions = docs.basename_collisions(known)
        # Names that share a basename are all errors, including names ingested
        # earlier that only now meet a twin; their outputs go too.
        clashing = collisions.select(F.explode("files").alias("data_file"))
        affected = batch.unionByName(clashing).distinct()
        status = docs.ingest_status(parts, collisions)
        earlier = (affected.join(status.select("data_file"), "data_file", "left_anti")
                   .select("data_file", F.lit("error").alias("status"),
                           *[F.lit(None).cast("bigint").alias(c) for c in
                             ("segments", "rate_records", "prices", "provider_references")]))
        received = parts.where(F.col("part") == "file").groupBy("data_file").agg(
            F.max("received_at").alias("received_at"))
        if self.wh.exists(self.STATUS):
            received = received.unionByName(self.wh.table(self.STATUS).select("data_file", "received_at"))
        received = received.groupBy("data_file").agg(F.max("received_at").alias("received_at"))
        status = (status.unionByName(earlier).join(received, "data_file", "left").checkpoint(eager=True))
        batch = affected.checkpoint(eager=True)
        ok = status.where(F.col("status") == "success").select("data_file")
        good = parts.join(ok, "data_file", "left_semi")
        files = good.where(F.col("part") == "file")
        ranges = docs.bucket_segments(files, segments_per_task).withColumn(
            "inserted_at", F.lit(now).cast("timestamp"))

        fresh = {
            self.FILE_HEADER: docs.extract_file_header(good),
            self.SEGMENT_HEADER: docs.extract_segment_headers(good),
            self.PROVIDER_REFERENCES: docs.extract_provider_references(good),
            self.CHUNKS: docs.chunk_segments(good, chunk_size),
            self.TASK_RANGES: ranges.select(*TASK_RANGES_SCHEMA.fieldNames()),
            self.TASK_RUNS: task_status_rows(ranges, files, now).select(*TASK_RUNS_SCHEMA.fieldNames()),
            self.STATUS: status,
        }
        # The names whose outputs this batch replaces: bounded by the files in
        # the batch and the names that share a basename with them.
        cleared = [r["data_file"] for r in batch.collect()]
        staged = []
        for name, new_rows in fresh.items():
            partition_by = self.PARTITIONS[name]
            if self.wh.exists(name):
                staged.append(self.wh.stage_partitions(name, new_rows, partition_by, cleared))
            else:
                staged.append(self.wh.stage(name, new_rows, partition_by))
        self.wh.publish(staged)
        self._add_to_history(status.where(F.col("status") == "success"), now)
        wanted = batch.unionByName(asked).distinct()
        out = self.wh.table(self.STATUS).join(wanted, "data_file", "left_semi")
        return out.select(*STATUS_COLUMNS)

    def _not_outdated(self, payer_files: DataFrame) -> DataFrame:
        """Uploads that are not older than the one a name was last ingested from."""
        if not self.wh.exists(self.STATUS):
            return payer_files
        known = self.wh.table(self.STATUS).select(F.col("data_file").alias("_known"),
                                                  F.col("received_at").alias("_last"))
        return payer_files.join(known, (F.col("data_file") == F.col("_known"))
                                & (F.col("received_at") < F.col("_last")), "left_anti")

    def _add_to_history(self, ingested: DataFrame, now: dt.datetime) -> None:
        """Keep this run's status records for good; ``delete_file`` leaves them.

        A run is known by its time and uploads, so one that is repeated after a stop adds
        nothing."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STATUS_LOG_SCHEMA.fields)
        self.wh.declare(self.HISTORY, columns)
        uploads = sorted(f"{r[0]} {r[1]}" for r in ingested.select("data_file", "received_at").collect())
        run_id = hashlib.sha256("\n".join([str(now), *uploads]).encode()).hexdigest()
        records = self.wh.table(self.TASK_RUNS).join(ingested, "data_file", "left_semi")
        self.wh.append(self.HISTORY, records.withColumn("run_started_at", F.lit(now).cast("timestamp"))
                       .select(*STATUS_LOG_SCHEMA.fieldNames()), run_id)

    def table(self, name: str) -> DataFrame:
        """An ingest table with its columns in their documented order."""
        df = self.wh.table(name)
        return df.select(*self.COLUMNS[name]) if name in self.COLUMNS else df

    def delete_file(self, data_file: str) -> None:
        """Remove one file's rows from every ingest table (before a re-ingest):
        its partitions are dropped, nothing else is rewritten."""
        for name in self.PARTITIONS:
            if self.wh.exists(name):
                self.wh.drop_partitions(name, {"data_file": data_file})
