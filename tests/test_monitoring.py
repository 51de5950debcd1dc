"""Ingest monitoring on small invented status rows."""

from __future__ import annotations

import datetime as dt

from ratefold.operators import monitoring
from ratefold.schemas import TASK_RANGES_SCHEMA, TASK_RUNS_SCHEMA
from tests.conftest import rows

T = dt.datetime(2026, 11, 1, 10, 0, 59)
M = dt.timedelta(minutes=1)
NOW = dt.datetime(2026, 11, 1, 12, 0, 0)


def _runs(spark):
    ok = '{"start_rec_num": 0, "end_rec_num": 499, "last_seg_no": 999, "EOF_Reached": "False"}'
    done = '{"start_rec_num": 500, "end_rec_num": 999, "last_seg_no": 999, "EOF_Reached": "True"}'
    err = ('{"start_rec_num": 500, "end_rec_num": 999, "last_seg_no": 999, '
           '"Parsing_error": "bad token", "EOF_Reached": "True"}')
    boolean = '{"start_rec_num": 500, "end_rec_num": 999, "last_seg_no": 999, "EOF_Reached": true}'
    data = [
        ("f1", "DAG_F1$T_1", T, T + dt.timedelta(seconds=2), ok, T),
        ("f1", "DAG_F1$T_2", T, T + 3 * M, done, T),
        ("f1", "DAG_F1$T_2", T, T + 3 * M, done, T),
        ("f1", "DAG_F1$T_10", T, None, None, T),
        ("f2", "DAG_F2$T_1", T, T + M, err, T),
        ("f2", "DAG_F2$T_1", T + M, T + 2 * M, boolean, T),
        ("f2", "DAG_F2$T_2", T, T + M, '{"start_rec_num": 5', T),
        ("f2", "DAG_F2$T_3", T, T + M, '[1, 2]', T),
    ]
    return spark.createDataFrame(data, TASK_RUNS_SCHEMA), data


def _ranges(spark):
    data = [("0", "f1", "t_1", 0, 499, 500, T), ("1", "f1", "t_2", 500, 999, 500, T),
            ("9", "f1", "t_10", 4500, 4999, 500, T), ("9", "f1", "t_10", 4500, 4999, 500, T),
            ("0", "f2", "t_1", 0, 499, 500, T), ("1", "f2", "t_2", 500, 999, 500, T),
            ("2", "f3", "t_1", 0, 9, 10, T)]
    return spark.createDataFrame(data, TASK_RANGES_SCHEMA), data


def test_completed_counts_keep_only_string_true(spark):
    runs, _ = _runs(spark)
    got = rows(monitoring.completed_segment_counts(runs))
    assert got == [("f1", "DAG_F1$T_2", 500, 999, 999, 3, None, "True"),
                   ("f2", "DAG_F2$T_1", 500, 999, 999, 1, "bad token", "True")]


def test_running_tasks_match_loosely_like_a_brute_force(spark):
    runs, run_data = _runs(spark)
    ranges, range_data = _ranges(spark)
    got = rows(monitoring.running_tasks(runs, ranges))
    expected = sorted(
        [(r[1], r[2], g[0], g[2], g[3], g[4], g[5]) for r in run_data for g in range_data
         if r[3] is None and r[0] == g[1] and g[2].lower() in r[1].lower()],
        key=lambda t: tuple((v is None, str(v)) for v in t))
    assert got == expected and len(got) == 3


def test_elapsed_uses_now_for_open_tasks(spark):
    runs, _ = _runs(spark)
    got = rows(monitoring.ingestion_elapsed(runs, NOW))
    assert got == [("f1", T, NOW, 120), ("f2", T, T + 2 * M, 2)]


def test_ranges_to_rerun_match_exact_task_names(spark):
    runs, _ = _runs(spark)
    ranges, _ = _ranges(spark)
    got = rows(monitoring.ranges_to_rerun(ranges, runs))
    # f2 t_1 is done: its retry finished without a parsing error (the flag's
    # type plays no part here); f2 t_2 only has an unreadable status.
    assert got == [("f1", "9", "t_10", 4500, 4999, True), ("f2", "1", "t_2", 500, 999, False),
                   ("f3", "2", "t_1", 0, 9, False)]


def test_failure_summary_counts_distinct_rows(spark):
    runs, _ = _runs(spark)
    got = rows(monitoring.task_failure_summary(runs))
    assert got == [("f1", 3, 0, 1, 0, 3), ("f2", 4, 1, 0, 2, 3)]


def test_delete_file_is_exact_and_idempotent(spark):
    runs, data = _runs(spark)
    with_null = runs.unionByName(spark.createDataFrame([(None, "x", T, T, None, T)], TASK_RUNS_SCHEMA))
    once = monitoring.without_file(with_null, "f1")
    assert rows(once) == rows(monitoring.without_file(once, "f1"))
    assert once.count() == 5 and monitoring.without_file(with_null, "F1").count() == 9


def _parallelism(attempts):
    """Peak, its first moment, and the seconds with any and with all attempts, second by second."""
    running = {}
    for start, end in attempts:
        for second in range(int((end - start).total_seconds())):
            at = start + dt.timedelta(seconds=second)
            running[at] = running.get(at, 0) + 1
    peak = max(running.values(), default=0)
    first = min((at for at, n in running.items() if n == peak), default=None)
    return peak, first, sum(running.values()), len(running)


def test_parallelism_equals_a_count_of_every_second(spark):
    import random
    rng = random.Random(4)
    start = dt.datetime(2026, 11, 1, 23, 50)
    data = []
    for i in range(60):
        at = start + dt.timedelta(seconds=rng.randrange(2400))
        end = rng.choice([None, at, at + dt.timedelta(seconds=rng.randrange(1, 900))])
        data += [(f"f{i % 3}", f"t{i}", at, end, None, T)] * rng.choice([1, 2])
    data += [("f9", "t", start, start - M, None, T), ("f8", "t", start, start + M, None, T), ("f8", "t", start, start + 3 * M, None, T),
             ("f8", "u", start + dt.timedelta(days=3), start + dt.timedelta(days=3, seconds=5), None, T)]
    now = start + dt.timedelta(seconds=1800)
    ends = {}
    for file, task, at, end, _, _ in data:
        known = ends.setdefault((file, task, at), end)
        ends[(file, task, at)] = max(filter(None, (known, end)), default=None)
    want = {}
    for name in (None, "f0", "f1", "f2", "f8", "f9"):
        spans = [(at, end or now) for (file, _, at), end in ends.items() if name in (None, file)]
        want[name] = (len(spans), *_parallelism([s for s in spans if s[1] > s[0]]))
    got = {r[0]: (r[1], r[2], r[3], round(r[4] * 60, 3), round(r[5] * 60, 3))
           for r in monitoring.ingest_parallelism(spark.createDataFrame(data, TASK_RUNS_SCHEMA), now).collect()}
    assert got == want
