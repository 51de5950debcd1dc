"""Reading payer CSV exports from a stage, by column position.

Exports have no header.  Values may be quoted with doubled inner quotes and
may hold commas and line breaks; a quoted empty value is the empty string
and a bare empty value is NULL, and the two must stay apart.  Lines whose
field count is wrong are never dropped silently: they are returned in a
quarantine column, or fail the read.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratefold.schemas import PROVIDER_LANDING_SCHEMA, RATE_LANDING_SCHEMA
from ratefold.sources.arrivals import MAX_FILE_AGE, batch_limit

# The record numbering runs in Python workers; ship this module's code with
# the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRUPT = "_corrupt_record"
# A null marker no export contains, so only a bare empty field reads as NULL.
_NULL_MARKER = "\u0000"

# Where each export kind lies under a payer prefix.
RATE_FILES = "*/rates/*.csv"
PROVIDER_FILES = "*/providers/*.csv"


def _options(failfast: bool) -> dict:
    return {
        "header": "false", "multiLine": "true", "escape": '"', "quote": '"',
        "nullValue": _NULL_MARKER, "emptyValue": "", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST" if failfast else "PERMISSIVE",
    }


def _reader(spark: SparkSession, schema: T.StructType, failfast: bool):
    if failfast:
        return spark.read.schema(schema).options(**_options(True))
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return spark.read.schema(full).options(columnNameOfCorruptRecord=CORRUPT, **_options(False))


def relative_path(file_path: Column, stage: str) -> Column:
    """Path of a file relative to the stage folder."""
    root = stage.rstrip("/")
    root = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    root = "/" + root.lstrip("/") + "/"
    return F.substring(file_path, F.instr(file_path, root) + len(root), 1 << 30)


def _numbered_batches(columns: list[str]):
    """Arrow function numbering records within each file, in read order.

    A record equal in every column to the record before it in the same file
    is the same line read again and keeps its number.  State (the last file,
    its last record and number) is carried across batches of a partition."""

    def number(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        last_file, last_row, counter = None, None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            files = batch.column("_file")
            values = [batch.column(c) for c in columns]
            same = np.zeros(n, dtype=bool)
            if n > 1:
                eq = np.ones(n - 1, dtype=bool)
                for col in values + [files]:
                    a, b = col.slice(1), col.slice(0, n - 1)
                    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
                    equal = pc.fill_null(pc.equal(a, b), False)
                    eq &= pc.or_(both_null, equal).to_numpy(zero_copy_only=False)
                same[1:] = eq
            first = tuple(v[0].as_py() for v in values)
            file_list = files.to_pylist()
            same[0] = file_list[0] == last_file and first == last_row
            new_file = np.ones(n, dtype=bool)
            if n > 1:
                new_file[1:] = pc.fill_null(pc.not_equal(files.slice(1), files.slice(0, n - 1)),
                                            True).to_numpy(zero_copy_only=False)
            new_file[0] = file_list[0] != last_file
            # Running count of new lines, restarted at every file start; rows
            # before the first start continue the previous batch's file.
            running = np.cumsum((~same).astype(np.int64))
            start = np.maximum.accumulate(np.where(new_file, np.arange(n), -1))
            before_start = running[np.clip(start - 1, 0, n - 1)]
            base = np.where(start > 0, before_start, 0)
            line_no = np.where(start >= 0, running - base, running + counter)
            counter = int(line_no[-1])
            last_file = file_list[-1]
            last_row = tuple(v[n - 1].as_py() for v in values)
            yield batch.append_column("line_no", pa.array(line_no, type=pa.int64()))

    return number


def number_records(raw: DataFrame, schema: T.StructType, stage: str,
                   failfast: bool = False) -> DataFrame:
    """Number the records of a CSV read (batch or streaming) and put the
    file path relative to the stage; see ``read_landing_csv``."""
    raw = raw.withColumn("_file", F.col("_metadata.file_path"))
    compared = list(schema.fieldNames()) + ([] if failfast else [CORRUPT])
    out_schema = T.StructType(list(raw.schema.fields) + [T.StructField("line_no", T.LongType())])
    numbered = raw.mapInArrow(_numbered_batches(compared), out_schema)
    cols = ["source_file", "line_no", *schema.fieldNames()] + ([] if failfast else [CORRUPT])
    return numbered.withColumn("source_file", relative_path(F.col("_file"), stage)).select(*cols)


def read_landing_csv(spark: SparkSession, stage: str, schema: T.StructType = RATE_LANDING_SCHEMA,
                     pattern: str = RATE_FILES, failfast: bool = False) -> DataFrame:
    """Every record of the matching CSV files under ``stage``, numbered.

    Returns ``source_file`` (relative to the stage), ``line_no`` and the
    declared columns, plus ``_corrupt_record`` (NULL for good lines) unless
    ``failfast``.  Multi-line records make a file unsplittable, so each file
    is read by one task, whole and in order; records are numbered as they
    stream through that task, with no shuffle or sort.  The export carries no
    line numbers: records are numbered 1, 2, ... and a record identical to
    the one before it counts as the same line read again, as when a file is
    appended twice."""
    raw = _reader(spark, schema, failfast).csv(f"{stage.rstrip('/')}/{pattern}")
    return number_records(raw, schema, stage, failfast)


def stream_landing_csv(spark: SparkSession, stage: str, schema: T.StructType = RATE_LANDING_SCHEMA,
                       pattern: str = RATE_FILES, files_per_batch: int | None = None) -> DataFrame:
    """The same records as ``read_landing_csv``, as a stream of files landing
    under ``stage`` (oldest first); every file is numbered within the batch
    that reads it, whole."""
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.readStream.schema(full).options(**_options(False))
           .option("columnNameOfCorruptRecord", CORRUPT)
           .options(**batch_limit(files_per_batch)).option("maxFileAge", MAX_FILE_AGE)
           .csv(f"{stage.rstrip('/')}/{pattern}"))
    return number_records(raw, schema, stage)


def read_rate_exports(spark: SparkSession, stage: str, failfast: bool = False) -> DataFrame:
    return read_landing_csv(spark, stage, RATE_LANDING_SCHEMA, RATE_FILES, failfast)


def read_provider_exports(spark: SparkSession, stage: str, failfast: bool = False) -> DataFrame:
    return read_landing_csv(spark, stage, PROVIDER_LANDING_SCHEMA, PROVIDER_FILES, failfast)


def good_lines(read: DataFrame) -> DataFrame:
    return read.where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def bad_lines(read: DataFrame) -> DataFrame:
    return read.where(F.col(CORRUPT).isNotNull()).select("source_file", "line_no", CORRUPT)
