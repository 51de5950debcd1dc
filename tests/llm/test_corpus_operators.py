"""Operators that compare documents with each other, and archives, by brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from ratefold.llm import components, decontaminate, near_dedup, passage_dedup, warc
from tests.llm import corpus


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.documents(spark, seed=4)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_lose_no_link(spark, docs):
    rows, df = docs
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r[1]))
        sets[r[0]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    want = {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    got = near_dedup.find_groups(df).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == want
    assert 20 < sum(not kept for _, _, kept in want.values())
    assert near_dedup.find_groups(corpus.empty(spark)).count() == 0


@pytest.mark.parametrize("percent", [10, 50, 80, 85, 99, 100])
def test_bands_miss_hardly_a_pair(percent):
    bands, rows = near_dedup.band_shape(percent)
    assert bands * rows <= near_dedup.HASHES
    assert (1 - (percent / 100) ** rows) ** bands <= 3e-7


def test_mix_holds_no_copies_of_four_fifths(spark):
    # Made-up texts: each pair shares 41 of 51 shingles, 80.4 percent.
    rows = []
    for i in range(30):
        words = [f"t{i}w{k}" for k in range(50)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:45], *(f"u{i}w{k}" for k in range(5))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_dedup.find_groups(docs).where("kept").count() == 60
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(0, 60, 2))


def test_stages_drop_rows_and_not_ids(spark, tmp_path):
    # Made-up texts under NULL and repeated ids.
    one, two, three, leak = (" ".join(f"{c}{k}" for k in range(30)) for c in "abcd")
    rows = [(None, one), (None, two), (1, one), (1, one), (1, three), (2, three), (None, leak), (2, leak + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert left.columns == docs.columns
    got = [tuple(r) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(None, two), (1, one), (1, three), (2, leak + " end")], key=str)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == sorted(rows[:6], key=str)


def test_blocks_of_a_large_bucket_meet(spark, docs, monkeypatch):
    want = sorted(map(tuple, near_dedup.find_groups(docs[1]).collect()))
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 2)
    assert sorted(map(tuple, near_dedup.find_groups(docs[1]).collect())) == want


def test_benchmark_passages(spark, docs):
    rows, _ = docs
    plain = [r[1] for r in rows if r[1] and 30 < len(r[1].split()) < 300]
    items = [(1, " ".join(plain[0].split()[5:25])), (2, "Totally ABSENT, words of nothing at all in here today ok"),
             (3, None), (4, "changed"), (5, ""), (6, " ".join(plain[1].split()[:12]) + " zz"), (7, "no such")]
    df = spark.createDataFrame([*rows, (9001, plain[0].upper(), None, None, None, None)], corpus.SCHEMA)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item)
    want = {}
    for r in df.collect():
        words, hit, found = split(r["text"]), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        want[r["doc_id"]] = (len(words), len(hit), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_leaks(df, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"]), r["contaminated"]) for r in got} == want
    assert want[9001][1] >= 20
    assert not any(r["contaminated"] for r in decontaminate.find_leaks(df, benchmark.where("false")).collect())
    assert decontaminate.find_leaks(corpus.empty(spark), benchmark).count() == 0


def test_a_long_copied_passage_is_one_leak(spark):
    rng = random.Random(8)
    passage = corpus.words(rng, 30_000, 5000)
    df = spark.createDataFrame([(1, f"before {passage} after"), (2, "nothing")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("long", passage)], "item_id string, text string")
    got = {r[0]: tuple(r)[1:] for r in decontaminate.find_leaks(df, benchmark).collect()}
    assert got == {1: (30_002, 30_000, ["long"], True), 2: (1, 0, [], False)}


def without_repeats(rows):
    seen, out = set(), {}
    for r in sorted(rows):
        data = (r[1] or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[r[0]] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("shard, crowd", [(1 << 18, 20_000), (600, 3)])
def test_repeated_passages(spark, docs, monkeypatch, shard, crowd):
    monkeypatch.setattr(passage_dedup, "ANCHOR_SEGMENTS", crowd)
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", shard)
    got = passage_dedup.remove_repeats(docs[1]).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in got} == \
        without_repeats(docs[0])
    assert passage_dedup.remove_repeats(corpus.empty(spark)).count() == 0


def test_shards_merged_by_binary_search_agree_with_one():
    rng = np.random.default_rng(0)
    text = rng.integers(0, 2, 900).astype(np.uint8)
    text[400:700] = text[50:350]
    starts = np.arange(801)
    whole, _ = passage_dedup.first_places(text, starts, starts)
    cut = [(text[:500], np.arange(401), np.arange(401)), (text[401:], np.arange(400), np.arange(401, 801))]
    merged = passage_dedup.merged_first_places(cut)
    assert np.concatenate(merged).tolist() == whole.tolist()


@pytest.mark.parametrize("letters, size", [(1, 500), (2, 700), (4, 3000), (26, 1), (200, 900)])
def test_suffix_array_and_common_prefixes(letters, size):
    data = np.random.default_rng(letters).integers(0, letters, size).astype(np.uint8)
    text = data.tobytes()
    order = passage_dedup.suffix_array(data)
    assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
    shared = passage_dedup.common_prefixes(data, order)
    for rank in range(1, size):
        a, b = text[order[rank - 1]:][:100], text[order[rank]:][:100]
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[rank] == same


PAGES = [(5, "http://a/ b\n", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://c", None), (8, "", ""), (None, "u", "solo"),
         (3, "http://d", "WARC/1.1\r\n\r\n" * 9), (4, "http://e", "y" * 600_000), (2, None, "<p>é</p>")]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    bundles = warc.write_bundles(pages)
    rows = warc.read_bundles(bundles).collect()
    kept = {r["record_id"]: r["payload"] for r in rows if r["record_type"] == "response"}
    assert sorted((r["record_id"] or "", r["payload_bytes"], r["refers_to"]) for r in rows if r["record_type"] == "revisit") \
        == [("5", 9, "2"), ("9", 0, "8")]
    assert {k: bytes(v).decode() for k, v in kept.items()} == {
        "2": "<p>é</p>", "8": "", None: "solo", "3": PAGES[5][2], "4": PAGES[6][2]}
    assert len(rows) == len(PAGES)
    assert warc.read_bundles(warc.write_bundles(pages.where("false"))).count() == 0
    for bundle in bundles.collect():
        for place in bundle["records"]:
            headers, _ = warc.read_one(bytes(bundle["content"]), place)
            assert headers["WARC-Record-ID"] == f"<urn:page:{place['record_id']}>"


def test_bundle_reads_as_one_plain_stream():
    writer = warc.BundleWriter(frame_bytes=500)
    records = [warc.record(i, None, b"z" * i * 40, None) for i in range(30)]
    for i, data in enumerate(records):
        assert not list(writer.add(str(i), data))
    bundle = writer.finish()
    assert len(warc.frames_of(bundle["content"])) > 3
    stream = zstandard.ZstdDecompressor().stream_reader(bundle["content"], read_across_frames=True)
    assert stream.read() == b"".join(records)
