"""Near words, forms and roots against a comparison of all pairs of invented words."""

import numpy as np
import pytest

from tripcraft.llm.spelling import near_words, spelling_variants, text_words
from tripcraft.llm.suffix_ranks import SuffixRanks, WordList


def one_apart(a, b):
    k = 0
    while k < min(len(a), len(b)) and a[k] == b[k]:
        k += 1
    return a != b and any(x == y for x, y in ((a[k + 1:], b[k + 1:]), (a[k + 1:], b[k:]), (a[k:], b[k + 1:])))


@pytest.fixture(scope="module")
def counts():
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé𝄞"), rng.integers(1, 9))) for _ in range(900)}
    return {w: int(n) for w, n in zip(sorted(words), rng.integers(1, 40, len(words)))}


def test_either_half_and_one_error(counts):
    words = list(counts)
    index = WordList(words)
    half, asked = index.lengths // 2, np.arange(len(words))
    pairs = lambda found: set(zip(*[x.tolist() for x in found]))
    expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)}
    assert pairs(SuffixRanks(index).one_error(asked, 0 * half)) == expected
    right = pairs(SuffixRanks(index).one_error(asked, index.lengths - half))
    left = pairs(SuffixRanks(index.reversed()).one_error(asked, half))
    assert right < expected and left < expected and right | left == expected


@pytest.mark.parametrize("share_rows", [50_000, 20])
def test_near_words_equal_all_pairs(spark, counts, share_rows):
    # With 20 rows most halves are shared by too many words and are split further.
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), share_rows)
    expected = {}
    for a in counts:
        near = [b for b in counts if one_apart(a, b)]
        if near:
            best = min(near, key=lambda b: (-counts[b], b))
            expected[a] = (len(near), best, counts[best])
    assert {r.word: (r.n_near, r.best, r.best_n) for r in found.collect()} == expected


def test_chains_of_forms(spark):
    rows = [("spelling", 40), ("speling", 9), ("spelin", 4), ("spelinx", 3), ("other", 5), ("spel", 90), (None, 9)]
    words = spark.createDataFrame([(w, i, "x") for w, n in rows for i in range(n)], "word string, n long, form string")
    assert sorted(map(tuple, spelling_variants(words).collect())) == [
        ("other", None, "other", 5, 0, None), ("spelin", "speling", "spelling", 4, 2, 9),
        ("speling", "spelling", "spelling", 9, 3, 40), ("spelinx", "speling", "spelling", 3, 2, 9),
        ("spelling", None, "spelling", 40, 1, None)]
    assert spelling_variants(words.where("false")).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Él CAFÉ_x2y É×a  Straße"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in text_words(docs).collect()] == [
        (1, w) for w in ("Él", "cafÉ", "x", "y", "É×a", "straße")]
