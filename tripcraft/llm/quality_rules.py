"""Quality rules: drop documents whose text statistics are far from their peers'.

Every text is measured once. Per language and source, the minimum covariance
determinant (MCD) method then estimates where the bulk of the documents lies:
starting from medians, concentration steps keep the three quarters of the rows
nearest to the current centre and take mean and covariance from those. A
document is rejected if its squared Mahalanobis distance exceeds ``cutoff``.

The steps are grouped sums over a narrow table of statistics, so a source with a
third of all rows is summed in parallel like any other. What they return has one
row per group and is stored: Spark knows its size and sends it to all tasks while it
is small, so documents are not shuffled by language and source.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.text import IS_SPACE, shingle_hashes, span_hashes, stored, text_chunks, word_spans

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Standard deviation that each feature has at least; without it, a group whose
#: documents hold no symbols at all would reject the first one that does.
FEATURE_FLOOR = {"length": 0.5, "word_length": 0.05, "symbols": 0.04, "dup_lines": 0.12, "repeats": 0.12}
FEATURES = tuple(FEATURE_FLOOR)
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _seen_before(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, key): whether an earlier one is equal, and whether any other is."""
    order = np.lexsort((keys, rows))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order], other[order] = same[:-1], same[:-1] | same[1:]
    return earlier, other


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of each text in a chunk of UTF-8 bytes."""
    n = len(offsets) - 1
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    triples, _ = shingle_hashes(words, rows, 3)
    at = np.flatnonzero(rows[:-2] == rows[2:]) if len(rows) > 2 else np.zeros(0, np.int64)
    repeated = at[_seen_before(triples, rows[at])[1]]
    covered = np.zeros(len(rows), bool)
    for k in range(3):
        covered[repeated + k] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    # A line ends at the next break, or else with its text.
    own = np.searchsorted(offsets, line_starts, "right") - 1
    stops = np.append(breaks, len(data))
    line_ends = np.minimum(stops[np.searchsorted(breaks, line_starts)], offsets[own + 1])
    has_word = np.searchsorted(starts, line_ends, "left") > np.searchsorted(starts, line_starts, "left")
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    repeats = _seen_before(span_hashes(data, line_starts, line_ends), line_rows)[0]
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": _per_row(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_row(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_rows[repeats], minlength=n),
        "n_repeat_words": np.bincount(rows[covered], minlength=n),
        "n_lines": np.bincount(line_rows, minlength=n),
    }


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the statistics of each whole text.

    Null and empty texts have zeros throughout. Other columns are dropped.
    """
    names = (*STATISTICS, "n_lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            found = measure(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(k) for k in ("doc_id", "lang", "source")]
                + [pa.array(found[k], pa.int64()) for k in names], ["doc_id", "lang", "source", *names])

    narrow = docs.select("doc_id", F.col("lang").cast("string").alias("lang"),
                         F.col("source").cast("string").alias("source"), F.col(text).alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    return narrow.mapInArrow(run, f"doc_id {kind}, lang string, source string, "
                             + ", ".join(f"{k} long" for k in names))


def _features() -> list[Column]:
    """Shares and logarithms, on which ordinary documents lie in one compact cloud."""
    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))

    return [F.log1p("n_words").alias("length"),
            F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)).alias("word_length"),
            share("n_symbols", "word_chars").alias("symbols"),
            share("n_dup_lines", "n_lines").alias("dup_lines"),
            share("n_repeat_words", "n_words").alias("repeats")]


def _distance() -> Column:
    """Squared Mahalanobis distance from the estimate's centre; precision holds the lower triangle."""
    terms, k = [], 0
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES[:i + 1]):
            terms.append((F.col(a) - F.col("centre")[i]) * (F.col(b) - F.col("centre")[j])
                         * F.col("precision")[k] * (1 if i == j else 2))
            k += 1
    return reduce(Column.__add__, terms)


def _estimates(sums: DataFrame, consistency: float) -> DataFrame:
    """Centre and inverse covariance of each group from its sums."""
    floor = np.diag([x * x for x in FEATURE_FLOOR.values()])
    lower = np.tril_indices(len(FEATURES))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            centres, precisions = [], []
            for n, total, cross in zip(frame["n"], frame["total"], frame["cross"]):
                mean = np.asarray(total, float) / n
                square = np.zeros((len(FEATURES),) * 2)
                square[lower] = np.asarray(cross, float) / n
                square = square + np.tril(square, -1).T - np.outer(mean, mean)
                centres.append(mean)
                precisions.append(np.linalg.inv(consistency * square + floor)[lower])
            yield pd.DataFrame({"lang": frame["lang"], "source": frame["source"],
                                "centre": centres, "precision": precisions})

    return sums.mapInPandas(solve, "lang string, source string, centre array<double>, precision array<double>")


def robust_outliers(stats: DataFrame, coverage: float = 0.75, steps: int = 3,
                    cutoff: float = 35.0) -> DataFrame:
    """``stats`` with ``distance`` (squared Mahalanobis) and ``outlier`` for each row.

    ``coverage`` is the share of rows that each concentration step keeps. Null
    languages and sources are grouped with empty ones.
    """
    sums = [F.count("*").alias("n"), F.array(*[F.sum(a) for a in FEATURES]).alias("total"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES)
                      for b in FEATURES[:i + 1]]).alias("cross")]
    rows = stats.select("*", *_features()).withColumns(
        {k: F.coalesce(k, F.lit("")) for k in ("lang", "source")})
    group = ["lang", "source"]

    middle = rows.groupBy(*group).agg(F.array(*[F.percentile_approx(a, 0.5, 1000) for a in FEATURES]).alias("centre"))
    start = np.diag([1 / (x * x) for x in FEATURE_FLOOR.values()])[np.tril_indices(len(FEATURES))]
    estimate = stored(middle.withColumn("precision", F.array(*[F.lit(float(x)) for x in start])), "mcd")
    for _ in range(steps):
        measured = rows.join(estimate, group).withColumn("distance", _distance())
        near = stored(measured.groupBy(*group).agg(F.percentile_approx("distance", coverage, 1000).alias("reach")),
                      "mcd-reach")
        kept = measured.join(near, group).where("distance <= reach")
        # The nearest 75 % of a normal cloud spread less than the whole of it.
        estimate = stored(_estimates(kept.groupBy(*group).agg(*sums), 1.6), "mcd")
    return rows.join(estimate, group).withColumn("distance", _distance()) \
        .withColumn("outlier", F.col("distance") > cutoff).drop(*FEATURES, "centre", "precision")


def quality_rules(docs: DataFrame, text: str = "text", cutoff: float = 35.0) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    The base rule fails texts under 50 words, null and empty ones included, and
    texts over half of whose words stand in repeated three-word windows. Only
    documents that pass it take part in the estimates. An empty table gives no rows.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(text_statistics(docs, text).withColumn("base_failed", failed), "statistics")
    judged = robust_outliers(stats.where("not base_failed"), cutoff=cutoff)
    out = ["doc_id", *STATISTICS, "base_failed", "distance"]
    return judged.select(*out, (~F.col("outlier")).alias("kept")).unionByName(
        stats.where("base_failed").select(*out[:-1], F.lit(None).cast("double").alias("distance"),
                                          F.lit(False).alias("kept")))
