"""Continuous ingest of payer documents as they land in the stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratefold.plans.document_track import DocumentStore
from ratefold.sources.arrivals import MAX_FILE_AGE, batch_limit

# Bytes of uploads in one micro-batch; most are compressed, and grow when they are split.
DOCUMENT_BYTES = 256 << 20

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def start_payer_file_stream(spark: SparkSession, stage: str, store: DocumentStore,
                            checkpoint_dir: str, files_per_batch: int | None = None,
                            segments_per_task: int = 500, chunk_size: int = 1000,
                            available_now: bool = True, now=None) -> StreamingQuery:
    """Ingest uploads oldest first; each micro-batch runs ``DocumentStore.ingest``.

    An upload's name is its file name and its receipt time the file's
    modification time, so a name uploaded again (under another folder of the
    stage) is a new upload and replaces the earlier one's outputs.  The store
    replaces every output of the files in a batch, so a batch replayed after
    a stop at any point, even between writing chunks and bookkeeping, leaves
    the same tables as one run."""
    uploads = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
               .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json*")
               .options(**batch_limit(files_per_batch, DOCUMENT_BYTES))
               .option("maxFileAge", MAX_FILE_AGE).load(stage)
               .select(F.element_at(F.split(F.col("path"), "/"), -1).alias("data_file"),
                       F.col("modificationTime").alias("received_at"), "content"))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        store.ingest(batch, segments_per_task, chunk_size, now=now)

    writer = (uploads.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
