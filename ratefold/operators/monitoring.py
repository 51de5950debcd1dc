"""Ingest monitoring over the task status rows and the planned segment ranges.

A status is JSON text such as
``{"start_rec_num":0,"end_rec_num":499,"last_seg_no":5999,"EOF_Reached":"True"}``
with an optional ``Parsing_error``; NULL while a task runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratefold.functions import minutes_between, parse_whole_json


def status_object(status: Column) -> Column:
    """The status parsed as a variant when it is one JSON object, else NULL."""
    v = parse_whole_json(F.trim(status))
    return F.when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), v)


def status_field(obj: Column, key: str, type_: str) -> Column:
    return F.try_variant_get(obj, f"$.{key}", type_)


def has_value(obj: Column, key: str) -> Column:
    """The key is present and its value is not JSON null."""
    field = status_field(obj, key, "variant")
    return field.isNotNull() & (F.schema_of_variant(field) != "VOID")


def _eof_text(obj: Column) -> Column:
    # Only a JSON string holds the flag; a JSON boolean does not count.
    field = status_field(obj, "EOF_Reached", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", status_field(obj, "EOF_Reached", "string"))


def completed_segment_counts(task_runs: DataFrame) -> DataFrame:
    """Distinct finished task records whose status says EOF_Reached is the
    string 'True', with their record range and elapsed minutes, by start."""
    obj = status_object(F.col("task_ret_status"))
    rows = task_runs.select(
        "data_file", "task_name",
        status_field(obj, "start_rec_num", "bigint").alias("start_rec_num"),
        status_field(obj, "end_rec_num", "bigint").alias("end_rec_num"),
        status_field(obj, "last_seg_no", "bigint").alias("total_no_of_segments"),
        minutes_between(F.col("start_time"), F.col("end_time")).alias("elapsed"),
        status_field(obj, "Parsing_error", "string").alias("parsing_error"),
        _eof_text(obj).alias("eof_reached"))
    return (rows.where(F.col("eof_reached") == "True").distinct()
            .orderBy(F.col("start_rec_num").asc_nulls_first()))


def running_tasks(task_runs: DataFrame, task_ranges: DataFrame) -> DataFrame:
    """Open tasks (no end time) with every range of the same file whose
    assigned name occurs in the task name, ignoring case.

    Tasks and ranges meet on their file, which has few open tasks and ranges;
    the containment test then decides."""
    open_runs = task_runs.where(F.col("end_time").isNull()).select(
        F.col("data_file").alias("_file"), "task_name", "start_time")
    matched = open_runs.join(
        task_ranges, (F.col("_file") == F.col("data_file"))
        & F.lower("task_name").contains(F.lower("assigned_task_name"))
        & (F.col("assigned_task_name") != ""))
    return matched.select("task_name", "start_time", "bucket", "assigned_task_name", "from_idx",
                          "to_idx", "segments_record_count")


def ingestion_elapsed(task_runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Per file: first start, last end with open tasks counted as ``now``,
    and the minute boundaries between them."""
    end = F.coalesce(F.col("end_time"), F.lit(now).cast("timestamp"))
    out = (task_runs.groupBy("data_file")
           .agg(F.min("start_time").alias("start_time"), F.max(end).alias("end_time")))
    return out.withColumn("elapsed_minutes", minutes_between(F.col("start_time"), F.col("end_time")))


def task_key(task_name: Column) -> Column:
    """Lower-cased text after the last '$' of a task name: '...$T_1' -> 't_1'."""
    return F.lower(F.substring_index(task_name, "$", -1))


def ranges_to_rerun(task_ranges: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Planned ranges that no task finished cleanly, with whether one runs.

    Runs are reduced per (file, task) before meeting the ranges: the furthest
    record reached by a clean finished run, and whether any run is open."""
    obj = status_object(F.col("task_ret_status"))
    clean_end = F.when(
        F.col("end_time").isNotNull() & obj.isNotNull()
        & ~has_value(obj, "Parsing_error"),
        status_field(obj, "end_rec_num", "bigint"))
    per_task = (task_runs.groupBy("data_file", task_key(F.col("task_name")).alias("_key"))
                .agg(F.max(clean_end).alias("_reached"),
                     F.max(F.col("end_time").isNull()).alias("_open")))
    ranges = (task_ranges.select("data_file", "bucket", "assigned_task_name", "from_idx", "to_idx")
              .distinct().withColumn("_key", F.lower("assigned_task_name")))
    joined = ranges.join(per_task, ["data_file", "_key"], "left")
    done = F.coalesce(F.col("_reached") >= F.col("to_idx"), F.lit(False))
    return (joined.where(~done)
            .select("data_file", "bucket", "assigned_task_name", "from_idx", "to_idx",
                    F.coalesce(F.col("_open"), F.lit(False)).alias("running")))


def task_failure_summary(task_runs: DataFrame) -> DataFrame:
    """Per file over distinct status rows: runs, failures, open tasks,
    unreadable statuses and distinct task names."""
    rows = task_runs.distinct()
    obj = status_object(F.col("task_ret_status"))
    failed = obj.isNotNull() & has_value(obj, "Parsing_error")
    return (rows.groupBy("data_file")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(failed).alias("failed"),
                 F.count_if(F.col("end_time").isNull()).alias("open"),
                 F.count_if(F.col("task_ret_status").isNotNull() & obj.isNull()).alias("bad_status"),
                 F.count_distinct("task_name").alias("tasks")))


def ingest_status_history(status_log: DataFrame) -> DataFrame:
    """Every distinct status record of every ingest run, with the run's number within
    its file, whether it is the file's last run, and how the task ended.

    Runs are numbered on one row per file and run, so a file with very many records
    is not sorted by one task."""
    records = status_log.select("data_file", "run_started_at", "task_name", "start_time", "end_time",
                                "task_ret_status", "inserted_at").distinct()
    in_file = Window.partitionBy("_file").orderBy("_run")
    runs = (records.select(F.col("data_file").alias("_file"), F.col("run_started_at").alias("_run")).distinct()
            .select("_file", "_run", F.row_number().over(in_file).cast("bigint").alias("run_no"),
                    F.lead(F.lit(1)).over(in_file).isNull().alias("latest_run")))
    obj = status_object(F.col("task_ret_status"))
    outcome = (F.when(F.col("end_time").isNull(), F.lit("open"))
               .when(obj.isNull(), F.lit("unreadable"))
               .when(has_value(obj, "Parsing_error"), F.lit("failed"))
               .otherwise(F.lit("done")))
    return (records.join(runs, F.col("data_file").eqNullSafe(F.col("_file"))
                         & F.col("run_started_at").eqNullSafe(F.col("_run")))
            .select("data_file", "run_no", "run_started_at", "latest_run", "task_name", "start_time",
                    "end_time", "task_ret_status", "inserted_at", outcome.alias("outcome")))


def ingest_parallelism(task_runs: DataFrame, now: dt.datetime) -> DataFrame:
    """How many task attempts ran at once, per file and (``data_file`` NULL) over all files.

    An attempt runs from its start until just before its latest end, or before ``now`` if
    it has none.  Starts and ends are added up per moment, moments per day; only the days
    are summed in order by one task, then each day's moments go on from its opening count."""
    end = F.coalesce(F.max("end_time"), F.lit(now).cast("timestamp"))
    attempts = task_runs.groupBy("data_file", "task_name", "start_time").agg(end.alias("end"))
    scopes = attempts.select(F.explode(F.array(F.col("data_file"), F.lit(None))).alias("data_file"),
                             "start_time", "end", (F.col("end") > F.col("start_time")).alias("ran"))
    minutes = (F.unix_micros("end") - F.unix_micros("start_time")) / F.lit(60e6)
    totals = scopes.groupBy("data_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum(F.when(F.col("ran"), minutes)), F.lit(0.0)).alias("busy_minutes"))

    change = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                     F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    moments = (scopes.where("ran").select("data_file", F.explode(change).alias("c")).select("data_file", "c.*")
               .groupBy("data_file", "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    by_day = Window.partitionBy("data_file").orderBy("day")
    days = (moments.groupBy("data_file", "day").agg(F.sum("change").alias("day_change"), F.min("at").alias("first_at"))
            .select(F.col("data_file").alias("_file"), F.col("day").alias("_day"),
                    (F.sum("day_change").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
                     - F.col("day_change")).alias("open_before"),
                    F.lead("first_at").over(by_day).alias("next_day_at")))
    in_day = Window.partitionBy("data_file", "day").orderBy("at")
    running = (moments.join(days, F.col("data_file").eqNullSafe(F.col("_file")) & (F.col("day") == F.col("_day")))
               .select("data_file", "at", (F.col("open_before") + F.sum("change").over(in_day)).alias("tasks"),
                       F.coalesce(F.lead("at").over(in_day), F.col("next_day_at")).alias("until")))
    active = (F.unix_micros("until") - F.unix_micros("at")) / F.lit(60e6)
    peaks = running.groupBy(F.col("data_file").alias("_file")).agg(
        F.min(F.struct((-F.col("tasks")).alias("n"), F.col("at"))).alias("peak"),
        F.sum(F.when(F.col("tasks") > 0, active)).alias("active"))
    return (totals.join(peaks, F.col("data_file").eqNullSafe(F.col("_file")), "left")
            .select("data_file", "attempts", F.coalesce(-F.col("peak.n"), F.lit(0)).alias("peak_tasks"),
                    F.col("peak.at").alias("peak_at"), "busy_minutes",
                    F.coalesce("active", F.lit(0.0)).alias("active_minutes")))


def without_file(df: DataFrame, data_file: str, column: str = "data_file") -> DataFrame:
    """Rows of every file but ``data_file``; the name is bound as a value and
    compared exactly, and rows with a NULL file stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(data_file)))
