"""The five-level staged-chunk layout, written and scanned.

Chunks can be staged under
``<root>/<file>/<billing code>/<code type and version>/<arrangement>/<segment type>/``
so that a lookup by file or billing code lists only the matching folders.
Spark writes the levels as ``name=value`` folders; the scanner also reads a
positional layout (bare values).  Path values are always read as text, so a
code such as 0470 keeps its leading zero.  Spark has one folder name for missing and
empty values; so an empty value is written as a backslash, and a value that begins with
one gets another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Path levels, outermost first, and the chunk columns they come from.
LEVELS = [
    ("p_data_fl", "data_file"),
    ("p_billing_code", "billing_code"),
    ("p_billing_code_type_and_version", "billing_code_type_and_version"),
    ("p_negotiation_arrangement", "negotiation_arrangement"),
    ("p_segment_type", "segment_type"),
]

# Columns stored in each chunk file (the levels live in the path).
CHUNK_FILE_SCHEMA = T.StructType([
    T.StructField("SEQ_NO", T.LongType()),
    T.StructField("CHUNK_NO", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("chunk_len", T.LongType()),
    T.StructField("records", T.StringType()),
])


# Folder name that Spark gives a missing value.
MISSING = "__HIVE_DEFAULT_PARTITION__"


def _marked(value: Column) -> Column:
    return F.when((value == "") | value.startswith("\\"), F.concat(F.lit("\\"), value)).otherwise(value)


def write_chunks(chunks: DataFrame, root: str) -> None:
    """Write chunks five levels deep, one folder set per file and code."""
    staged = chunks.select(
        *[_marked(F.col(src)).alias(level) for level, src in LEVELS],
        F.col("seq_no").alias("SEQ_NO"), F.col("chunk_no").alias("CHUNK_NO"), "name", "description",
        "chunk_len", "records")
    (staged.repartition(*[level for level, _ in LEVELS])
     .write.mode("errorifexists").partitionBy(*[level for level, _ in LEVELS]).parquet(root))


def _unescaped(text: Column) -> Column:
    # The decoder would read a plus sign as a blank; it stands for itself in paths.
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _level(path: Column, depth_from_file: int, named: bool, name: str) -> Column:
    # Spark reports paths in escaped form.
    folder = _unescaped(F.element_at(F.split(path, "/"), -1 - depth_from_file))
    if not named:
        return folder
    value = _unescaped(F.regexp_replace(folder, f"^{name}=", ""))
    return F.when(value != MISSING, F.when(value.startswith("\\"), F.substring(value, 2, 1 << 30)).otherwise(value))


def scan_chunks(spark: SparkSession, root: str, named_levels: bool = True) -> DataFrame:
    """Chunk rows with the five path levels as text columns, in level order.

    The files are read with their declared schema and no partition
    inference; each level is cut from the file's path (``name=value``
    folders, or bare values when ``named_levels`` is false)."""
    df = (spark.read.schema(CHUNK_FILE_SCHEMA).option("recursiveFileLookup", "true")
          .parquet(root).withColumn("_path", F.col("_metadata.file_path")))
    depth = len(LEVELS)
    levels = [_level(F.col("_path"), depth - i, named_levels, name).alias(name)
              for i, (name, _) in enumerate(LEVELS)]
    return df.select(*levels, *CHUNK_FILE_SCHEMA.fieldNames())
