"""A versioned Parquet table store on a shared folder.

Every write goes to a fresh version folder; only after Spark has committed
it is the catalog table pointed at the new location.  Readers therefore see
the old version until the new one is complete, a failed write leaves the old
version live, and a table can be rewritten from itself (clustering, label
updates) without reading and overwriting the same files.  One writer per
table at a time; there is no transaction log.
"""

from __future__ import annotations

from collections.abc import Sequence
import math
import time
from urllib.parse import unquote
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.session import shared_dir

# Partition column of tables that grow load by load.
LOAD_ID = "load_id"


class Warehouse:
    """Named tables, each a catalog entry over its latest committed version."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "ratefold"):
        self.spark = spark
        self.root = (root or shared_dir(spark) + "/warehouse").rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    # -- naming --------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _new_location(self, name: str) -> str:
        return f"{self.root}/{name}/v{time.time_ns()}_{uuid.uuid4().hex[:8]}"

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row[0] == "Location":
                return row[1]
        raise KeyError(name)

    # -- reading -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # -- writing -------------------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              max_records_per_file: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and point the table at it."""
        location = self._new_location(name)
        writer = df.write.mode("errorifexists").format("parquet").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
        writer.save(location)
        self._point(name, location, df, partition_by)
        return self.table(name)

    def stage(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> dict:
        """Write the next version of ``name`` without publishing it yet."""
        location = self._new_location(name)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        return {"name": name, "location": location, "df": df, "partition_by": tuple(partition_by)}

    def publish(self, staged: Sequence[dict]) -> None:
        """Point each table (or its replaced partitions) at its staged
        version, after all were written."""
        for item in staged:
            if "dirs" in item and self.exists(item["name"]):
                self._swap_partitions(item)
            else:
                self._point(item["name"], item["location"], item["df"], item["partition_by"])

    def _point(self, name: str, location: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        qualified = self.qualified(name)
        if self.exists(name):
            current = self.table(name)
            # A partitioned table keeps each partition's own location, so a
            # whole-table write re-creates the entry instead of moving its root.
            if not partition_by and current.schema == self._table_schema(df, partition_by):
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
                if partition_by:
                    self.spark.catalog.recoverPartitions(f"{self.database}.{name}")
                self.spark.catalog.refreshTable(f"{self.database}.{name}")
                return
            self.spark.sql(f"DROP TABLE {qualified}")
        ordered = self._table_schema(df, partition_by)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.fields)
        parts = ""
        if partition_by:
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        self.spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING parquet{parts} LOCATION '{location}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(f"{self.database}.{name}")

    @staticmethod
    def _table_schema(df: DataFrame, partition_by: Sequence[str]):
        data = [f for f in df.schema.fields if f.name not in partition_by]
        parts = [df.schema[c] for c in partition_by]
        from pyspark.sql.types import StructType
        return StructType(data + parts)

    # -- partition-level replacement -----------------------------------------
    @staticmethod
    def _bound(spec: dict) -> tuple[str, dict]:
        """A partition spec whose values are named parameters, and the values."""
        return (", ".join(f"`{k}` = :p{i}" for i, k in enumerate(spec)),
                {f"p{i}": str(v) for i, v in enumerate(spec.values())})

    def partitions(self, name: str, prefix: dict | None = None) -> list[dict]:
        """Partition specs of ``name``, optionally only those under ``prefix``."""
        names, values = self._bound(prefix or {})
        where = f" PARTITION ({names})" if prefix else ""
        found = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}{where}", args=values).collect():
            found.append(dict(tuple(unquote(x) for x in part.split("=", 1))
                              for part in row[0].split("/")))
        return found

    def stage_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str],
                         cleared: Sequence[str]) -> dict:
        """Write the new partitions of ``name`` to a fresh version folder.

        ``cleared`` lists values of the first partition column (for example
        file names) whose partitions the new rows replace; the swap happens in
        ``publish``.  Only the rows of those values are written, never the
        rest of the table."""
        location = self._new_location(name)
        df.write.mode("errorifexists").format("parquet").partitionBy(*partition_by).save(location)
        written = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", "*.parquet").load(location)
                   .select(F.regexp_extract(F.col("path"), r"^(.*)/[^/]+$", 1).alias("dir"))
                   .distinct().collect())
        dirs = []
        for row in written:
            tail = row["dir"].split("/")[-len(partition_by):]
            spec = dict(tuple(unquote(x) for x in part.split("=", 1)) for part in tail)
            dirs.append((spec, row["dir"]))
        return {"name": name, "location": location, "df": df, "partition_by": tuple(partition_by),
                "cleared": list(cleared), "dirs": dirs}

    def _swap_partitions(self, item: dict) -> None:
        name, first = item["name"], item["partition_by"][0]
        qualified = self.qualified(name)
        new_specs = {tuple(spec[k] for k in item["partition_by"]): (spec, path)
                     for spec, path in item["dirs"]}
        for value in item["cleared"]:
            for old in self.partitions(name, {first: value}):
                key = tuple(old[k] for k in item["partition_by"])
                if key not in new_specs:
                    names, values = self._bound(old)
                    self.spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS PARTITION ({names})", args=values)
        existing = set()
        for value in {spec[first] for spec, _ in item["dirs"]}:
            existing.update(tuple(p[k] for k in item["partition_by"])
                            for p in self.partitions(name, {first: value}))
        for key, (spec, path) in new_specs.items():
            names, values = self._bound(spec)
            change = (f"PARTITION ({names}) SET LOCATION :path" if key in existing
                      else f"ADD PARTITION ({names}) LOCATION :path")
            self.spark.sql(f"ALTER TABLE {qualified} {change}", args={**values, "path": path})
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def drop_partitions(self, name: str, prefix: dict) -> None:
        """Remove every partition under ``prefix`` (the files stay on disk in
        their version folder; readers no longer see them)."""
        for spec in self.partitions(name, prefix):
            names, values = self._bound(spec)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({names})", args=values)
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    # -- tables that grow load by load ---------------------------------------
    def declare(self, name: str, columns: str) -> None:
        """Create ``name`` empty, if it is not there, for ``append``.

        ``columns`` is DDL and may hold defaults, which fill columns that a load lacks."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}, `{LOAD_ID}` string) "
                       f"USING parquet PARTITIONED BY (`{LOAD_ID}`) "
                       "LOCATION :path", args={"path": self._new_location(name)})

    def has_load(self, name: str, load_id: str) -> bool:
        return {LOAD_ID: load_id} in self.partitions(name)

    def append(self, name: str, rows: DataFrame, load_id: str) -> int:
        """Add ``rows`` to a declared table; returns how many were added.

        A load is one partition, which readers see once it is complete.  Sending a load
        again adds nothing, and a load that failed half-way is written anew."""
        if self.has_load(name, load_id):
            return 0
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        names, values = self._bound({LOAD_ID: load_id})
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION ({names}) "
                       f"({columns}) SELECT {columns} FROM {{rows}}", args=values, rows=rows)
        return self.table(name).where(F.col(LOAD_ID) == F.lit(load_id)).count()

    def add_column(self, name: str, column: str, type_: str) -> None:
        """Add a nullable column to a stored table; no file is rewritten."""
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS (`{column}` {type_})")

    # -- whole-table operations ---------------------------------------------
    def clone(self, source: str, target: str) -> DataFrame:
        """An independent copy of ``source`` under ``target``: later writes to
        either leave the other as it was."""
        return self.write(target, self.table(source))

    def replace_with(self, name: str, transform) -> DataFrame:
        """Rewrite ``name`` from itself through ``transform`` (an update)."""
        return self.write(name, transform(self.table(name)))

    def cluster(self, name: str, keys: Sequence[str], split_keys: Sequence[str] = (),
                rows_per_file: int = 500_000) -> DataFrame:
        """Rewrite ``name`` ordered by ``keys`` so files hold disjoint key ranges.

        Rows are counted per key first.  A key with more rows than one file
        holds gets a sub-key (a hash of the row, over pieces of half a file at
        most, which fill files evenly), every other key the sub-key 0; such keys
        are fewer than the files written, so their table is small and broadcast;
        range partitioning on (keys, sub-key) then never cuts an ordinary key
        across files, while a hot key spreads over adjacent files instead of one
        oversized task.  A task sorts one file's rows in memory, however large the table.
        Files are sorted by ``keys`` then ``split_keys``; their number
        follows the row count, with at least one per core."""
        df = self.table(name)
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        total = counts.agg(F.sum("_rows")).first()[0] or 0
        # At least one file per core, so the rewrite runs on every core.
        n = max(self.spark.sparkContext.defaultParallelism, math.ceil(total / rows_per_file))
        # Keys larger than a file: fewer than n of them exist, so this table
        # is bounded by the number of files written and is broadcast.
        hot = (counts.where(F.col("_rows") > rows_per_file)
               .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                       F.ceil(F.col("_rows") * 2 / F.lit(rows_per_file)).alias("_pieces")))
        match = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
        columns = df.columns
        sub = F.when(F.col("_pieces").isNotNull(),
                     F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.col("_pieces"))).otherwise(0)
        tagged = df.join(F.broadcast(hot), match, "left").select(*columns, sub.alias("_sub"))
        clustered = (tagged.repartitionByRange(n, *keys, "_sub")
                     .sortWithinPartitions(*keys, *split_keys).drop("_sub"))
        return self.write(name, clustered)


    def cluster_together(self, name: str, keys: Sequence[str], rows_per_file: int = 1_000_000,
                         rows_per_page: int = 20_000) -> DataFrame:
        """Rewrite ``name`` so that a lookup by any one of ``keys`` reads little of it.

        Each key's values are cut into ranges, and rows are ordered along a curve that
        takes the keys' range numbers bit by bit in turn, so neighbouring rows are close in
        every key.  Files, row groups and pages then hold narrow ranges of each key, which
        Parquet's statistics skip by; Bloom filters tell absent values.  There are about as
        many cells as pages, at most 64 ranges a key."""
        df = self.table(name)
        total = df.count()
        bits = min(6, max(1, math.ceil(math.log2(max(total / rows_per_page, 2)) / len(keys))))
        places = [_range_number(F.col(k), self._range_starts(df, k, 1 << bits)).alias(f"_place{i}")
                  for i, k in enumerate(keys)]
        curve = F.lit(0)
        for bit in range(bits):
            for i in range(len(keys)):
                one = F.shiftright(f"_place{i}", bit).bitwiseAND(F.lit(1))
                curve = curve.bitwiseOR(F.shiftleft(one, bit * len(keys) + len(keys) - 1 - i))
        n = max(self.spark.sparkContext.defaultParallelism, math.ceil(total / rows_per_file))
        ordered = (df.select("*", *places).select(*df.columns, curve.alias("_curve"))
                   .repartitionByRange(n, "_curve", *keys).sortWithinPartitions("_curve", *keys).drop("_curve"))
        return self.write(name, ordered, options={f"parquet.bloom.filter.enabled#{k}": "true" for k in keys}
                          | {"parquet.page.row.count.limit": str(rows_per_page)})

    @staticmethod
    def _range_starts(df: DataFrame, key: str, ranges: int) -> list:
        """The smallest value of each but the first of up to ``ranges`` ranges with about
        equally many different values."""
        values = df.select(key).where(F.col(key).isNotNull()).distinct().repartitionByRange(ranges, key)
        starts = values.groupBy(F.spark_partition_id().alias("part")).agg(F.min(key).alias("start")).collect()
        return sorted(row["start"] for row in starts)[1:]


def _range_number(value: Column, starts: list, first: int = 0) -> Column:
    """Number of the range that holds ``value``, by binary search; NULL is in the last."""
    if not starts:
        return F.lit(first)
    middle = len(starts) // 2
    return (F.when(value < F.lit(starts[middle]), _range_number(value, starts[:middle], first))
            .otherwise(_range_number(value, starts[middle + 1:], first + middle + 1)))


def files_read_for_lookup(df: DataFrame, column: str, value: str) -> DataFrame:
    """Data skipping report: the files whose min/max range of ``column``
    admits ``value`` and the rows they hold, against the whole table."""
    per_file = (df.select(F.col("_metadata.file_path").alias("file"), F.col(column))
                .groupBy("file").agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                                     F.count(F.lit(1)).alias("rows")))
    hit = (F.col("lo") <= F.lit(value)) & (F.col("hi") >= F.lit(value))
    return per_file.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                        F.count_if(hit).alias("files_scanned"),
                        F.sum(F.when(hit, F.col("rows")).otherwise(0)).alias("rows_scanned"))
