"""The JSON-text list parser against Python's json module on generated text."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from ratefold.functions import canonical_id, is_json_array_or_scalar, json_elements_as_text


def _reference(text):
    """Elements as written: numbers keep their raw digits, strings unescaped."""
    if text is None or text.strip() == "":
        return None
    try:
        value = json.loads(text.strip(), parse_float=str, parse_int=str)
    except ValueError:
        return None
    if isinstance(value, dict):
        return None
    if not isinstance(value, list):
        value = [value]
    out = []
    for v in value:
        if isinstance(v, (list, dict)) or isinstance(v, bool):
            return "skip"
        out.append(v)
    return out


def _number(rnd):
    whole = rnd.choice(["0", str(rnd.randint(1, 99999))])
    frac = rnd.choice(["", "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 9)))])
    return rnd.choice(["", "-"]) + whole + frac


def _string(rnd):
    chars = "abc, 01é\\\"/[]"
    body = "".join(rnd.choice(chars) for _ in range(rnd.randint(0, 6)))
    return json.dumps(body, ensure_ascii=rnd.random() < 0.5)


def _texts(n=400, seed=11):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rnd.random()
        items = [rnd.choice([_number, _string])(rnd) for _ in range(rnd.randint(0, 8))]
        sep = rnd.choice([",", ", ", " ,", ",\n"])
        text = "[" + sep.join(items) + "]"
        if kind < 0.1:
            text = items[0] if items else "7"
        elif kind < 0.2:
            text = text.replace(",", ",,", 1) if "," in text else text + "x"
        elif kind < 0.25:
            text = "{\"a\": " + (items[0] if items else "1") + "}"
        elif kind < 0.3:
            text = "[0470, 12]"
        out.append(rnd.choice(["", " "]) + text + rnd.choice(["", " "]))
    return out + ["", "  ", "null", "[null]", "N/A", "[1e5, 2E-3]", '["x"]', "[]"]


def test_parser_matches_json_module(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", json_elements_as_text(F.col("t")).alias("e"),
                    is_json_array_or_scalar(F.col("t")).alias("ok")).collect()
    checked = 0
    for row in got:
        want = _reference(row["t"])
        if want == "skip" or row["t"].strip() == "null":
            continue
        assert row["e"] == want, row["t"]
        present = row["t"].strip() != ""
        assert bool(row["ok"]) == (want is not None) or not present, row["t"]
        checked += 1
    assert checked > 300


def test_canonical_ids_agree_across_written_forms(spark):
    rnd = random.Random(3)
    pairs = []
    for _ in range(200):
        base = f"{rnd.randint(1, 9999)}.{rnd.randint(1, 9999999)}"
        base = base.rstrip("0").rstrip(".")
        pairs.append((base, base + "0" * rnd.randint(0, 3)))
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.where(canonical_id(F.col("a")) != canonical_id(F.col("b"))).count() == 0
