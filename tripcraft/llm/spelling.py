"""Grouping of spelling variants: frequent words one letter away from a more frequent one.

If two words differ by one letter, they agree in the first or in the second half of
either. Words are therefore dealt out by their halves, so that all words that may be
near a word through one of its halves meet in one task. There an FM-index of these
words matches that half exactly and extends across the other, allowing one error.

Some halves are shared by very many words. Their free part is halved again, which
adds letters to the part that has to agree, until no share is too large. No pair is
lost by that: the one error lies in one of the two new free parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.suffix_ranks import SuffixRanks, WordList, shared_beginning
from tripcraft.llm.text import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "".join(map(chr, range(65, 91)))
SHARE_ROWS = 50_000


def text_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word``, each run of Latin letters of every text, beside the other columns of ``docs``.

    Only A to Z are lower-cased. Null texts have no words.
    """
    runs = docs.withColumn("word", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))))
    # lower() would also change letters with accents, which only longer encodings hold.
    plain = F.octet_length("word") == F.length("word")
    return runs.drop(text).withColumn("word", F.when(plain, F.lower("word")).otherwise(
        F.translate("word", CAPITALS, CAPITALS.lower())))


def _part(word: Column, size: Column, first: Column, last: Column) -> Column:
    """Hash of what agrees with a word of ``size`` letters outside its free part from ``first`` to ``last``."""
    behind = size - last
    return F.xxhash64(size, first, last, F.substring(word, F.lit(1), first),
                      F.when(behind > 0, F.substring(word, F.length(word) - behind + 1, behind)).otherwise(""))


def _shares(words: DataFrame, share_rows: int) -> DataFrame:
    """Words under the hash of each part that a near word may share with them.

    ``first`` to ``last`` is the free part in a word of ``size`` letters; the word
    itself looks for near ones where ``size`` is its own length.
    """
    size, half = F.col("size"), F.floor(F.col("size") / 2).cast("int")
    own = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(own - 1, own, own + 1)).alias("size")).where("size > 0") \
        .select("word", "n", "size", F.explode(F.array(
            F.struct(F.lit(0).alias("first"), half.alias("last")), F.struct(half.alias("first"), size.alias("last"))))
            .alias("free")).select("word", "n", "size", "free.first", "free.last").where("first < last")
    done = []
    while True:
        entries = stored(entries.withColumn("part", _part(F.col("word"), size, F.col("first"), F.col("last"))),
                         "word-parts")
        large = stored(entries.groupBy("part").count().where((F.col("count") > share_rows)), "large-parts")
        splits = entries.where("last - first > 1").join(large, "part", "left_semi")
        if large.isEmpty() or splits.isEmpty():
            return _union([*done, entries])
        done.append(entries.join(large, "part", "left_anti").unionByName(
            entries.where("last - first <= 1").join(large, "part", "left_semi")))
        middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        entries = splits.select("word", "n", "size", F.explode(F.array(
            F.struct("first", middle.alias("last")), F.struct(middle.alias("first"), "last"))).alias("free")) \
            .select("word", "n", "size", "free.first", "free.last")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for more in tables[1:]:
        out = out.unionByName(more)
    return out


def _search(rows: pa.Table) -> pa.Table:
    """For the words that look for near ones here: how many there are, and the most frequent."""
    texts, number = np.unique(np.array(rows["word"].to_pylist(), object), return_inverse=True)
    n = np.zeros(len(texts), np.int64)
    n[number] = rows["n"].to_numpy()
    words = WordList(list(texts))
    size, first, last = (rows[c].to_numpy().astype(np.int64) for c in ("size", "first", "last"))
    asks = np.flatnonzero(size == words.lengths[number])
    # The longer of the two ends that have to agree decides the direction.
    to_right = first[asks] >= (size - last)[asks]
    pairs = []
    for own, index, exact in ((asks[to_right], words.reversed(), first), (asks[~to_right], words, size - last)):
        if len(own):
            at, near = SuffixRanks(index).one_error(number[own], exact[own])
            pairs.append((own[at], near))
    row, near = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*pairs)) or [(), ()]))
    # A pair counts where its error lies in the free part, so only once over all tasks.
    error = shared_beginning(words, number[row], near)
    here = (error >= first[row]) & ((error < last[row]) | ((error == last[row]) & (last[row] == size[row])))
    row, near = row[here], near[here]
    order = np.lexsort((near, -n[near], row))
    row, near = row[order], near[order]
    begins = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
    return pa.table({"word": pa.array(texts[number[row[begins]]], pa.string()),
                     "n_near": pa.array(np.diff(np.append(begins, len(row))), pa.int64()),
                     "best_n": pa.array(n[near[begins]], pa.int64()),
                     "best": pa.array(texts[near[begins]], pa.string())})


def near_words(words: DataFrame, share_rows: int = SHARE_ROWS) -> DataFrame:
    """``word``, ``n_near``, ``best`` and ``best_n`` for each word that has near ones.

    ``words`` has distinct ``word`` and their counts ``n``. Near words differ by one
    inserted, deleted or replaced code point; ``best`` is the one of largest ``n``
    (ties: the first in code-point order).
    """
    entries = stored(_shares(words, share_rows), "word-shares")
    tasks = max(1, -(-entries.count() // (2 * share_rows)))
    found = entries.withColumn("task", F.pmod("part", F.lit(tasks))).groupBy("task") \
        .applyInArrow(_search, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top")).select(
        "word", "n_near", "top.best", (-F.col("top.order")).alias("best_n"))


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts with the word.

    Counts at least double along a chain, and each round doubles the steps taken.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if longer.where("moved").isEmpty():
            return roots
        roots = longer.drop("moved")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2,
                      share_rows: int = SHARE_ROWS) -> DataFrame:
    """Frequent words with the spelling that they are probably a variant of.

    ``words`` has one row for each occurrence, in ``word``; other columns are
    ignored and null words left out. Words of at least ``min_length`` code points
    and ``min_count`` occurrences (``n``) are returned with the number of near
    words, ``form``, the most frequent of them if it occurs at least ``ratio`` times
    as often, its count ``form_n``, and ``root``, the last form reached from the
    word, or the word itself. No words give an empty result.
    """
    counted = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= min_count), "words")
    near = near_words(counted, share_rows)
    is_form = F.col("best_n") >= ratio * F.col("n")
    judged = stored(counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "word-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
