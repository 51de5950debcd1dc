"""Operators on single texts and on groups of texts, against brute force."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratefold.llm import exact_dedup, language_id, line_dedup, secret_scan, source_mix, token_counts
from tests.llm import corpus

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.documents(spark)


def test_token_counts_equal_the_library(spark, docs):
    rows, df = docs
    library = Tokenizer.from_file(TOKENIZER)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(df, TOKENIZER).collect()}
    assert got == {r[0]: len(library.encode(r[1] or "", add_special_tokens=False)) for r in rows}
    assert token_counts.count_tokens(corpus.empty(spark), TOKENIZER).count() == 0


@pytest.mark.parametrize("text", [
    "don't we'll  stop \n\n here<|endoftext|>and on " * 60, "a" * 3000, " " * 2000 + "x" + "\n" * 900,
    "<|endoftext|>" * 200, "déjà vu 12345 ... " * 150, "'re're're" * 300])
def test_overlapping_chunks_count_as_the_whole(text):
    with open(TOKENIZER, encoding="utf-8") as file:
        counter = token_counts.Counter(file.read())
    whole = len(counter.tokenizer.encode(text, add_special_tokens=False))
    for chunk, overlap in ((300, 60), (333, 50), (1000, 90)):
        assert counter.count_huge(text, chunk, overlap) == whole
    assert counter.count([text]) == [whole]


def test_known_pieces_take_bounded_memory(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        counter = token_counts.Counter(file.read())
    monkeypatch.setattr(token_counts, "KNOWN_PIECES", 50)
    texts = [" ".join(f"w{i}{'x' * (i % 60)}" for i in range(at, at + 40)) for at in range(0, 400, 40)]
    library = [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert counter.count(texts) == library
    assert [counter.count([t])[0] for t in texts] == library
    assert 0 < len(counter.known) <= 50 and max(map(len, counter.known)) <= token_counts.KNOWN_CHARS


def test_exact_duplicates(spark, docs):
    rows, df = docs
    rows = rows + [(5000, "one", None, None, None, None), (2, " one", None, None, None, None)]
    df = spark.createDataFrame(rows, corpus.SCHEMA)
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    marked = exact_dedup.mark_duplicates(df, exact_dedup.squeeze_blanks(F.col("text")))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in marked.collect()} == want
    plan = marked._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert exact_dedup.mark_duplicates(corpus.empty(spark), F.col("text")).count() == 0


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (4, "a"), (4, "a"), (9, "a")], "doc_id long, text string")
    got = sorted(map(tuple, exact_dedup.mark_duplicates(df, F.col("text")).collect()), key=str)
    assert got == sorted([(None, 4, 4, False), (None, None, 1, True), (4, 4, 4, True), (4, 4, 4, True),
                          (9, 4, 4, False)], key=str)


def test_repeated_lines_stay_in_the_last_document_only(spark, docs):
    rows, df = docs
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(r[0])
    want = {}
    for r in rows:
        lines = (r[1] or "").split("\n")
        left = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == r[0]]
        want[r[0]] = (len(lines), len(lines) - len(left), None if r[1] is None else "\n".join(left))
    out = line_dedup.drop_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in out.collect()} == want
    assert sum(v[1] for v in want.values()) > 5
    assert line_dedup.drop_repeated_lines(corpus.empty(spark)).count() == 0


def test_runs_are_merged_level_by_level(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, b"same"), (batch, bytes([batch]))], "id long, line_hash binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.repeated(2).collect()] == [(b"same", 5, 4)]
    # Each line is in one run only; the later batches' copies are set aside.
    stored = [r["line_hash"] for level in runs.levels for run in level for r in run.collect()]
    assert sorted(stored) == sorted({b"same", *(bytes([b]) for b in range(5))})


LANGUAGES = {"en": "the quick house and those other things with water", "de": "der schnelle Fuchs und übrige Dinge mit Wasser",
             "fr": "la maison rapide où les autres choses avec l'eau"}


def test_language_on_held_out_texts(spark):
    import random
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(LANGUAGES[lang].split(), k=rng.randrange(8, 60))), lang)
            for i, lang in enumerate(sorted(LANGUAGES) * 60)]
    df = spark.createDataFrame(rows + [(900, None, "en"), (901, "", None), (902, "12 -- 34", "de")],
                               "doc_id long, text string, lang string")
    model = language_id.train(df.where(F.col("doc_id") % 4 != 2))
    found = {r["doc_id"]: r for r in language_id.identify(df, model).collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(found[r[0]]["lang_pred"] == r[2] for r in held) >= 0.97 * len(held)
    assert not any(found[r[0]]["rejected"] for r in held)
    assert all(tuple(found[i])[3:] == ("und", 0.0, True) for i in (900, 901, 902))
    # Nonsense and a language that the labels lack, both made up for the test; and a mix of two known ones.
    odd = spark.createDataFrame([(1, "zxqv kjwq pqzx wvkj " * 9, None), (2, "это русский текст о погоде " * 5, None),
                                 (3, f"{LANGUAGES['en']} {LANGUAGES['de']}", None)], df.schema)
    assert {r["doc_id"]: r["rejected"] for r in language_id.identify(odd, model).collect()} == {1: True, 2: True, 3: False}
    nothing = language_id.train(df.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(df, nothing).collect()} == {"und"}


def test_mix_reaches_the_targets(spark, docs):
    rows, df = docs
    out = source_mix.mix_sources(df).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in out} == size
    taken, target = defaultdict(int), {}
    for r in out:
        assert r["taken"] in {k * r["size"] for k in range(4)}
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # One text of 9,000 words sets how close a small source can come.
    assert all(abs(taken[s] - t) <= max(5, 0.03 * t) for s, t in target.items())
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    again = source_mix.mix_sources(df).collect()
    assert sorted(out, key=str) == sorted(again, key=str)
    assert source_mix.mix_sources(corpus.empty(spark)).count() == 0


def test_targets_stop_at_three_times_the_size():
    assert source_mix.share_targets([10, 1000, 0], [5, 2, 1], 1010) == [30, 980, 0]


def test_subset_sum_is_as_close_as_any_choice():
    from itertools import product
    counts = {7: 2, 12: 1, 5: 3}
    sums = {sum(k * n for k, n in zip(counts, pick)) for pick in product(*[range(n + 1) for n in counts.values()])}
    for budget in range(45):
        taken = source_mix.subset_sum(counts, budget)
        assert all(n <= counts[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == min(sums, key=lambda s: (abs(s - budget), s))


def test_short_documents_are_repeated_where_a_long_one_does_not_fit(spark):
    rows = [(0, "w " * 5000, "a")] + [(i, "w " * 50, "a") for i in range(1, 21)] + [(99, "w " * 13_200, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = source_mix.mix_sources(df, weights=(1.0, 10.375)).collect()
    taken = {r["doc_id"]: r["taken"] // r["size"] for r in out if r["source"] == "a"}
    assert next(r["target"] for r in out if r["source"] == "a") == pytest.approx(1688, abs=1)
    assert taken.pop(0) == 0 and sum(taken.values()) == 34 and set(taken.values()) == {1, 2}
    assert source_mix.fit_copies({5000: 1, 50: 20}, 1600, 3) == {5000: 0, 50: 32}


@pytest.mark.parametrize("counts, budget", [
    ({300_000: 1, 100: 400}, 320_000),
    ({300_000: 10, 100: 400}, 3_020_000),
    ({300_000: 1000, 100: 400}, 150_030_000),
    ({300_000: 1, 300_050: 1, 100: 400}, 320_050),
    ({200_000 + 7919 * i: 1 for i in range(12)}, 6 * 200_000 + 7919 * 30)])
def test_budgets_with_long_documents_are_met(counts, budget):
    taken = source_mix.fit_budget(counts, budget)
    assert sum(k * n for k, n in taken.items()) == budget
    assert all(0 <= n <= counts[k] for k, n in taken.items())


def test_secrets_by_pattern_and_by_learned_format(spark):
    # All credentials here are made up for the test.
    import random
    rng = random.Random(3)
    token = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, f"é say token = '{token()}' now") for i in range(60)]
    rows += [(100, "PassWord:short api_key=abcd-1234"), (101, "key AKIAABCDEFGH1234 AKIAAB"), (102, token()),
             (103, f"see {token()[:30].upper()} here"), (104, "mail7.example.com and a_plain_word_2024_report"),
             (105, None), (106, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(secret_scan.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]]
             for r in secret_scan.scan_secrets(df).collect()}
    assert found[0] == [("assign", 6, 55), ("hex", 15, 55)]
    assert found[100] == [("assign", 15, 32)]
    assert found[101] == [("access", 4, 20)]
    assert found[102] == [("hex", 0, 40)]
    assert found[103] == [("learned", 4, 34)]
    assert found[104] == found[105] == found[106] == []
    assert secret_scan.scan_secrets(corpus.empty(spark)).count() == 0
