"""Continuous load of rate lines into the rate landing table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratefold.operators.landing import DEFAULT_PAYERS, landing_rates
from ratefold.sources import csv_stage
from ratefold.schemas import RATE_LINES_SCHEMA
from ratefold.sources.arrivals import MAX_FILE_AGE, batch_limit


def start_rate_line_stream(spark: SparkSession, source_dir: str, output_dir: str,
                           checkpoint_dir: str, payers=DEFAULT_PAYERS, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Label and append every rate-line file that lands under ``source_dir``.

    Files are taken oldest first, ``files_per_batch`` at a time or, by default,
    as many as a batch has room for (see ``batch_limit``).  Labels
    depend only on the payer prefix of each row's ``source_file``, so the
    result does not depend on arrival order or batch sizes.  The Parquet file
    sink commits each batch in its own log next to the data: a restart
    resumes from the checkpoint, and a batch that was written but not yet
    committed is written again under the same batch id, never twice."""
    source = (spark.readStream.schema(RATE_LINES_SCHEMA)
              .options(**batch_limit(files_per_batch)).option("maxFileAge", MAX_FILE_AGE)
              .option("recursiveFileLookup", "true")
              .parquet(source_dir))
    writer = (landing_rates(source, payers).writeStream.format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_rate_csv_stream(spark: SparkSession, stage: str, output_dir: str, checkpoint_dir: str,
                          payers=DEFAULT_PAYERS, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Label and append every rate CSV export that lands under ``stage``.

    Files are read whole, oldest first, numbered as in the batch reader, and
    labelled by payer prefix; lines with a wrong field count go to the table
    that ``start_rate_csv_quarantine`` keeps.  The Parquet sink's
    commit log makes each file's rows land exactly once across restarts."""
    lines = csv_stage.good_lines(csv_stage.stream_landing_csv(spark, stage,
                                                              files_per_batch=files_per_batch))
    writer = (landing_rates(lines, payers).writeStream.format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_rate_csv_quarantine(spark: SparkSession, stage: str, output_dir: str, checkpoint_dir: str,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the lines of every rate CSV export that have a wrong field count,
    as read, with their file and line number.  Runs beside
    ``start_rate_csv_stream`` with a checkpoint of its own."""
    lines = csv_stage.bad_lines(csv_stage.stream_landing_csv(spark, stage,
                                                             files_per_batch=files_per_batch))
    writer = (lines.writeStream.format("parquet").option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_landed(spark: SparkSession, output_dir: str):
    """The rows the stream committed (the file sink's log decides which files count)."""
    return spark.read.parquet(output_dir)
