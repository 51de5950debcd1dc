from pyspark.sql import functions as F

from ratefold.functions import (
    canonical_id,
    cleansed_basename,
    contains_ignore_case,
    json_elements_as_text,
    minutes_between,
    split_part,
)


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_canonical_id_strips_trailing_zeros_of_decimal_like_ids(spark):
    got = _one(spark, canonical_id, ["121.10", "121.1", "12.000", "12", "0470", "1.0E2", None,
                                     "abc.100", "10.0", "100"])
    assert got == ["121.1", "121.1", "12", "12", "0470", "1.0E2", None, "abc.100", "10", "100"]


def test_json_elements_keep_text_as_written(spark):
    values = ['[121.10, 7, "12.50"]', "22", '"22"', "[]", "", "  ", None, "N/A", "[11, 22]",
              '["a\\"b", "x,y"]', '[1000000000000000000000001]', '{"a": 1}', '[[1], {"a": 2}]',
              ' ["02", "22"] ', '""']
    got = _one(spark, json_elements_as_text, values)
    assert got == [["121.10", "7", "12.50"], ["22"], ["22"], [], None, None, None, None,
                   ["11", "22"], ['a"b', "x,y"], ["1000000000000000000000001"], None,
                   ["[1]", '{"a":2}'], ["02", "22"], [""]]


def test_cleansed_basename_replaces_one_for_one(spark):
    got = _one(spark, cleansed_basename, ["2026-11-29_harbor_in-network-rates_p000_00.json.gz",
                                          "Ämter plan.json", "no_dot"])
    assert got == ["2026_11_29_harbor_in_network_rates_p000_00", "Ämter_plan", "no_dot"]


def test_minutes_between_counts_boundaries(spark):
    df = spark.createDataFrame(
        [("2026-01-01 10:00:59", "2026-01-01 10:01:01"), ("2026-01-01 10:00:00", "2026-01-01 10:00:59"),
         ("2026-01-01 10:00:00", None)], "a string, b string")
    got = [r[0] for r in df.select(minutes_between(F.col("a").cast("timestamp"),
                                                   F.col("b").cast("timestamp"))).collect()]
    assert got == [1, 0, None]


def test_split_part_and_contains(spark):
    df = spark.createDataFrame([("ffs::CPT::0470::2025::3", "DAG_X$T_10", "t_1")], "s string, t string, a string")
    r = df.select(split_part(F.col("s"), "::", 3), split_part(F.col("s"), "::", 6),
                  contains_ignore_case(F.col("t"), F.col("a"))).first()
    assert tuple(r) == ("0470", "", True)
