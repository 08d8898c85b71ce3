"""Quality classifier: which labelled texts does a document compress like?

Two zstandard dictionaries are built, from texts labelled good and bad. Every
document is compressed with each, in short pieces, so that a piece leans on the
dictionary rather than on the text before it. The difference of the two sizes over
their sum is turned into a probability by a logistic curve fitted on labelled texts
that took no part in the dictionaries. The curve also sees how far the text shrinks at
all: one that says the same few words over and over fits both dictionaries alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PIECE = 250
LEVEL = 3
#: Bytes that two compressed frames need besides their content, roughly.
FRAME = 30


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(x) for x in (self.good, self.bad)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def compressed_sizes(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor
                     ) -> tuple[float, float]:
    """What the curve sees of a text; both values are 0 for an empty one.

    The first is -1 to 1 and positive if the good dictionary makes the text smaller. The
    second is the logarithm of the share that is left of the text, near 0 for very short ones.
    """
    if not text:
        return 0.0, 0.0
    pieces = [text[k:k + PIECE] for k in range(0, len(text), PIECE)]
    a, b = (sum(len(tool.compress(x)) for x in pieces) for tool in (good, bad))
    return (b - a) / (a + b), float(np.log((a + b + FRAME) / (2 * len(text) + FRAME)))


def build_dictionary(texts: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; the plain texts if they are too few to train one."""
    samples = [t[k:k + 1000] for t in texts for k in range(0, len(t), 1000)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """A weight for each column of ``x`` and the intercept by Newton's method, lightly regularised."""
    scale = np.std(x, axis=0)
    scale[scale == 0] = 1.0
    design = np.c_[x / scale, np.ones(len(x))]
    w = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(len(w)),
                               design.T @ (y - p) - 1e-2 * w)
        w = w + np.clip(step, -5, 5)
    return w[:-1] / scale, float(w[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list:
    """At most ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Only the chosen ids, a number fixed by the parameter, are sent to the tasks
    that read the texts.
    """
    order = F.xxhash64("doc_id", F.lit(11))
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = known.where("label = 0").orderBy(order).limit(per_class).unionAll(
        known.where("label = 1").orderBy(order).limit(per_class))
    picked = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return sorted(picked.collect(), key=lambda r: (str(r.doc_id), r.text))


def train_compression_model(docs: DataFrame, labels: DataFrame, label: str = "quality",
                            per_class: int = 2000, dictionary_bytes: int = 112 << 10) -> CompressionModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    Half of them train the dictionaries and half fit the curve, weighted to the
    share that each class has in ``labels``.
    Without texts of both classes, every score is the share of good labels.
    """
    rows = labelled_sample(docs, labels, label, per_class)
    counts = {r[label]: r["n"] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*").alias("n")).collect()}
    texts = {k: [r.text.encode() for r in rows if r.label == k and r.text] for k in (0, 1)}
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if min(map(len, texts.values())) < 2:
        return CompressionModel(b"", b"", intercept=float(np.log(prior / (1 - prior))))
    content = {k: build_dictionary(own[::2], dictionary_bytes) for k, own in texts.items()}
    tools = [_compressor(content[1]), _compressor(content[0])]
    x = [np.array([compressed_sizes(t, *tools) for t in texts[k][1::2]]) for k in (0, 1)]
    weights, intercept = fit_logistic(np.concatenate(x), np.repeat([0.0, 1.0], [len(x[0]), len(x[1])]))
    intercept += float(np.log(prior / (1 - prior)) - np.log(len(x[1]) / len(x[0])))
    return CompressionModel(content[1], content[0], tuple(weights.tolist()), intercept)


def score_quality(docs: DataFrame, model: CompressionModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but an older ``score``, with ``score``: the probability of a good label.

    Whole texts are compressed; a null text scores like an empty one.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        tools = fitted.compressors() if fitted.good else None
        for batch in batches:
            x = np.array([compressed_sizes((t.as_py() or "").encode(), *tools) if tools else (0.0, 0.0)
                          for t in batch.column(text)], float).reshape(-1, 2)
            score = 1 / (1 + np.exp(-np.clip(x @ np.array(fitted.weights) + fitted.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
