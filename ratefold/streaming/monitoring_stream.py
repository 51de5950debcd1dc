"""Ingest timing and stalled tasks, kept current as task status rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratefold.functions import minutes_between
from ratefold.plans.warehouse import LOAD_ID, Warehouse
from ratefold.schemas import STATUS_LOG_SCHEMA, TASK_RUNS_SCHEMA
from ratefold.sources.arrivals import MAX_FILE_AGE


def start_ingestion_elapsed_stream(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                                   table: str, checkpoint_dir: str, now: dt.datetime,
                                   files_per_batch: int = 1,
                                   available_now: bool = True) -> StreamingQuery:
    """Running first start and last end (open tasks as ``now``) per file.

    The aggregate state holds one row per file and has no watermark, so a
    status row written hours late still updates its file.  Each batch
    publishes the complete result as a new version of ``table``."""
    runs = (spark.readStream.schema(TASK_RUNS_SCHEMA)
            .option("maxFilesPerTrigger", str(files_per_batch)).option("maxFileAge", MAX_FILE_AGE)
            .option("recursiveFileLookup", "true").parquet(source_dir))
    end = F.coalesce(F.col("end_time"), F.lit(now).cast("timestamp"))
    per_file = runs.groupBy("data_file").agg(F.min("start_time").alias("start_time"),
                                             F.max(end).alias("end_time"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.write(table, batch.withColumn(
            "elapsed_minutes", minutes_between(F.col("start_time"), F.col("end_time"))))

    writer = (per_file.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


TASK = ["data_file", "run_started_at", "task_name", "start_time"]
TASK_COLUMNS = "data_file string, run_started_at timestamp, task_name string, start_time timestamp"


def start_stalled_tasks_stream(spark: SparkSession, source_dir: str, warehouse: Warehouse, table: str,
                               checkpoint_dir: str, limit_minutes: int = 60, files_per_batch: int = 1000,
                               available_now: bool = True) -> StreamingQuery:
    """Append each task that stays open for more than ``limit_minutes`` to ``table``, once.

    Status rows arrive in the order they were inserted, and the latest of them tells the
    time, so a task falls due without another record of its own.  The stream's state holds
    when each task was first seen open and first seen ended; ``<table>_waiting`` holds the
    open tasks not yet due after each batch.  A batch that runs again after a stop finds
    what it wrote and adds nothing."""
    waiting = f"{table}_waiting"
    warehouse.declare(table, f"{TASK_COLUMNS}, due_at timestamp")
    warehouse.declare(waiting, f"{TASK_COLUMNS}, due_at timestamp, clock timestamp")
    log = (spark.readStream.schema(STATUS_LOG_SCHEMA)
           .option("maxFilesPerTrigger", str(files_per_batch)).option("maxFileAge", MAX_FILE_AGE)
           .option("recursiveFileLookup", "true").parquet(source_dir))
    is_open = F.col("end_time").isNull()
    tasks = log.groupBy(*TASK).agg(F.min(F.when(is_open, F.col("inserted_at"))).alias("opened"),
                                   F.min(F.when(~is_open, F.col("inserted_at"))).alias("ended"),
                                   F.max("inserted_at").alias("clock"))
    due = F.greatest(F.col("start_time") + F.make_dt_interval(mins=F.lit(limit_minutes)), F.col("opened"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.has_load(waiting, str(batch_id)):
            return
        changed = warehouse.write(f"{table}_changed", batch)
        earlier = [int(p[LOAD_ID]) for p in warehouse.partitions(waiting)]
        before = warehouse.table(waiting).where(F.col(LOAD_ID) == str(max(earlier, default=-1)))
        clock = before.select("clock").unionByName(changed.select("clock")).agg(F.max("clock")).first()[0]
        if clock is None:
            return
        still_open = changed.withColumn("due_at", due).where(
            F.col("opened").isNotNull() & (F.col("ended").isNull() | (F.col("ended") > F.col("due_at"))))
        watched = (before.where(F.col("task_name").isNotNull()).join(changed, TASK, "left_anti")
                   .select(*TASK, "due_at").unionByName(still_open.select(*TASK, "due_at"))
                   .join(warehouse.table(table), TASK, "left_anti"))
        # Written before either table that it reads is added to.
        watched = warehouse.write(f"{table}_watched", watched)
        now = F.lit(clock).cast("timestamp")
        warehouse.append(table, watched.where(F.col("due_at") < now), str(batch_id))
        # One row without a task keeps the clock when no task waits.
        mark = spark.createDataFrame([(None,) * 5], f"{TASK_COLUMNS}, due_at timestamp")
        warehouse.append(waiting, watched.where(F.col("due_at") >= now).unionByName(mark)
                         .withColumn("clock", now), str(batch_id))
        for old in sorted(earlier)[:-1]:
            warehouse.drop_partitions(waiting, {LOAD_ID: str(old)})

    writer = (tasks.writeStream.outputMode("update").foreachBatch(watch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
