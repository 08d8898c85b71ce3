"""Near duplicates, repeated passages and nearest vectors against brute force on small made-up rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcraft.llm import nearest, suffix_dedup
from tripcraft.llm.components import connected_components
from tripcraft.llm.jaccard_join import near_duplicates
from tripcraft.llm.nearest import quantised, top_k, usable
from tripcraft.llm.suffix_dedup import cut_repeats, find_repeats, open_runs, remove_repeats
from tripcraft.llm.suffix_sort import sort_windows
from tripcraft.llm.text import unpack_columns


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_removed string")


def groups_plainly(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)]
    base = [list(rng.choice(words, 60)) for _ in range(8)]
    texts = [None, "", " ", "One two", "one TWO", "one two three"]
    for _ in range(250):  # copies with up to five changed words, near the limit of similarity
        copy = list(base[rng.integers(8)])
        for k in rng.integers(0, 60, rng.integers(0, 6)):
            copy[k] = str(rng.choice(words))
        texts.append(" ".join(copy))
    passage = " ".join(rng.choice(words, 40))
    texts += [passage + " " + " ".join(rng.choice(words, int(n))) for n in rng.integers(5, 80, 100)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == groups_plainly(texts)


def test_rows_without_id_are_in_the_result(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == [
        (1, 2, 1), (2, 2, 1), (None, 0, None), (None, 2, None)]


def test_no_documents(spark):
    none = documents(spark, ["x"]).where("false")
    assert near_duplicates(none).count() == 0 and cut_repeats(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_windows_are_sorted(spark):
    rng = np.random.default_rng(2)
    data = np.frombuffer(b"".join(rng.choice([b"abcabcab", b"abcabcac", b"zz", b"\x00\xff"], 400)), np.uint8)
    starts = rng.permutation(len(data) - 49)
    order, new = sort_windows(data, starts, 50)
    texts = [data[s:s + 50].tobytes() for s in starts[order]]
    assert texts == sorted(texts)
    assert new.tolist() == [i == 0 or texts[i] != texts[i - 1] for i in range(len(texts))]


def test_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    parts = ["".join(rng.choice(list("abcé "), int(n))) for n in rng.integers(5, 160, 40)]
    texts = [None, "", "a" * 49, "a" * 200, "a" * 200, "é" * 60]
    texts += ["".join(rng.choice(parts, rng.integers(1, 6))) for _ in range(300)]
    found = {r.doc_id: r for r in cut_repeats(documents(spark, texts)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        own = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, x in enumerate(own) if x in seen for j in range(50)}
        seen.update(own)
        r = found[i]
        assert bytes(r.kept) == bytes(c for k, c in enumerate(raw) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), len(gone), sum(k - 1 not in gone for k in gone))


def test_equal_windows_have_equal_anchors_in_texts_of_any_length(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PLACE", np.uint64(1023))  # stretches of 1 KB in a text of 20 KB
    rng = np.random.default_rng(9)
    parts = ["".join(rng.choice(list("abcdef "), 150)) for _ in range(12)]
    data = np.frombuffer("".join(rng.choice(parts, 140)).encode(), np.uint8)
    keys, first, last, _ = suffix_dedup._anchored_runs(data, np.array([0, len(data)]), 50)
    assert first[0] == 0 and last[-1] == len(data) - 50 and (first[1:] == last[:-1] + 1).all()
    anchors = {}
    for key, a, b in zip(keys, first, last):
        for k in range(a, b + 1):
            assert anchors.setdefault(data[k:k + 50].tobytes(), key) == key


def test_rows_without_id_are_cut_by_all_others(spark):
    passage = "one passage that two documents and a row without an id have in common"
    docs = spark.createDataFrame([(5, passage), (None, passage + "!"), (None, passage + "!"), (None, None)],
                                 "doc_id long, text string")
    assert sorted(r.n_removed for r in cut_repeats(docs).collect()) == [0, 0, len(passage), len(passage)]


def test_no_block_gets_all_runs_of_a_common_line(spark):
    rng = np.random.default_rng(6)
    noise = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n))
    texts = [noise(40) + "\nall rights are reserved by us\n" + noise(40) for _ in range(400)]
    texts += [t[20:] + noise(9) for t in texts[:50]] + [noise(5) + texts[0][:75]] * 2
    docs = documents(spark, texts).select("doc_id", "text", (F.col("doc_id") % 6).alias("home"))
    sizes = {}
    for r in open_runs(docs, 50, 8, 100).where("runs is not null or spread").collect():
        windows = len(unpack_columns([r.places], *(np.uint64,) * 2, np.int64, np.uint32)[0]) if r.spread else \
            int((unpack_columns([r.places], np.uint64, np.int64, *(np.uint32,) * 2)[3].astype(int) - 49).sum())
        sizes[r.block] = sizes.get(r.block, 0) + windows
    assert len(sizes) == 8 and max(sizes.values()) < 2 * sum(sizes.values()) / 8

    def cuts(most_runs):
        found = set()
        for r in find_repeats(docs, 50, 8, most_runs).collect():
            for a, b in zip(*unpack_columns([r.cuts], np.uint32, np.uint32)):
                found.update((r.home, k) for k in range(a, b + 1))
        return found

    assert cuts(100) == cuts(10**9) == cuts(0) != set()


def test_cut_characters_are_dropped_whole(spark):
    texts = ["x" + "é" * 40, "y" + "é" * 40 + "end", None, "�", "é" * 40 + "�end�",
             "😀" + "a" * 49, "\U0001f680\U0001f600" + "a" * 49 + "�", "\U0001f640" + "a" * 49]
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert rows[1].text == "yend" and rows[1].n_removed == 80
    assert rows[0].text == texts[0] and rows[2].text is None and rows[3].text == "�"
    assert rows[4].text == "�end�"  # replacement characters of the text itself stay
    assert rows[6].text == "\U0001f680�"
    assert rows[7].text == "" and rows[7].n_removed == 50  # 3 of the first character's 4 bytes stood there before


@pytest.mark.parametrize("rows_each", [8192, 100])
def test_nearest_equal_brute_force(spark, monkeypatch, rows_each):
    # With 100 rows, rings are split into blocks; with 3 queries, the queries into several shares.
    monkeypatch.setattr(nearest, "BLOCK_ROWS", rows_each)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 8192 if rows_each > 100 else 3)
    rng = np.random.default_rng(4)
    x = rng.normal(0, 0.3, (600, 8)).round(3)
    x[100:300] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1050, [float("nan")] * 8), (1100, [None] * 8), (1150, [1.0]), (1200, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    clean = vectors.where(usable(F.col("embedding"))).select("vec_id", quantised(F.col("embedding")).alias("vector"))
    found: dict[int, list] = {}
    for r in top_k(clean, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    q = np.floor(256 * x)
    assert set(found) == set(range(0, 600, 50))
    for i, own in found.items():
        score = q @ q[i]
        best = [j for j in np.lexsort((np.arange(600), -score)) if j != i][:5]
        assert own == [(j, score[j]) for j in best]
    assert top_k(clean.where("false"), F.lit(True)).count() == 0
    assert top_k(clean.where("vec_id < 3"), F.lit(True)).count() == 6
