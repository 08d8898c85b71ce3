"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Each byte becomes a short vector;
filters two, three and four bytes wide slide over the window, the highest answer
of each filter is kept, and a softmax layer turns these into language
probabilities. A document's probabilities are the mean over all of its windows.

The network is trained in numpy. For scoring, the answers of all filters to every
pair of neighbouring bytes are tabulated, so a position costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.text import text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
SPAN = max(WIDTHS)
DEPTH = 8
PER_WIDTH = 8
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """``conv`` is (SPAN * DEPTH, filters); narrower filters have zeros in their last rows."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    conv: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Answers of the filters to the first and to the last two bytes under them."""
        taps = [self.embedding @ self.conv[k * DEPTH:(k + 1) * DEPTH] for k in range(SPAN)]
        join = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1).astype(np.float32)
        return join(taps[0], taps[1]), join(taps[2], taps[3])


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-padded windows that together hold every byte, and the row each belongs to."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(int(first[-1]) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)] = data
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), counts)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def predict_windows(model: LanguageModel, tables: tuple[np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
    answer = np.take(tables[0], pairs[:, :-2], axis=0)
    answer += np.take(tables[1], pairs[:, 2:], axis=0)
    return _softmax(np.maximum(answer.max(1) + model.bias, 0) @ model.dense + model.offset)


def fit_network(x: np.ndarray, y: np.ndarray, languages: tuple[str, ...], epochs: int = 8,
                batch: int = 64, rate: float = 0.01) -> LanguageModel:
    """Train on windows ``x`` with language numbers ``y`` by Adam."""
    rng = np.random.default_rng(5)
    filters = PER_WIDTH * len(WIDTHS)
    mask = np.zeros((SPAN * DEPTH, filters), np.float32)
    for k, width in enumerate(WIDTHS):
        mask[:width * DEPTH, k * PER_WIDTH:(k + 1) * PER_WIDTH] = 1
    p = {"embedding": rng.normal(0, 0.5, (256, DEPTH)), "conv": rng.normal(0, 0.2, mask.shape) * mask,
         "bias": np.zeros(filters), "dense": rng.normal(0, 0.2, (filters, len(languages))),
         "offset": np.zeros(len(languages))}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    mean, square, t = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2)), None, 0
    mean, square = mean
    places = np.arange(WINDOW - SPAN + 1)[:, None] + np.arange(SPAN)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for first in range(0, len(x), batch):
            rows = order[first:first + batch]
            seen = x[rows][:, places]
            patches = p["embedding"][seen].reshape(len(rows), len(places), -1)
            answer = patches @ p["conv"]
            best = answer.argmax(1)
            top = np.take_along_axis(answer, best[:, None], 1)[:, 0] + p["bias"]
            pooled = np.maximum(top, 0)
            wrong = _softmax(pooled @ p["dense"] + p["offset"])
            wrong[np.arange(len(rows)), y[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ p["dense"].T) * (top > 0)
            chosen = np.take_along_axis(patches, best[:, :, None], 1)
            grad = {"dense": pooled.T @ wrong, "offset": wrong.sum(0), "bias": back.sum(0),
                    "conv": np.einsum("bf,bfd->df", back, chosen) * mask}
            into = (back[:, :, None] * p["conv"].T[None]).reshape(-1, DEPTH)
            grad["embedding"] = np.zeros_like(p["embedding"])
            np.add.at(grad["embedding"], np.take_along_axis(seen, best[:, :, None], 1).ravel(), into)
            t += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                p[k] -= rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-7)
    return LanguageModel(languages, **p)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang",
                         per_language: int = 500, windows_per_text: int = 4) -> LanguageModel | None:
    """Train on about ``per_language`` documents of each language found in ``docs``.

    Documents are chosen by a hash of their id, windows evenly over each text.
    Rows without text or language are not used; None if no rows are left.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        "doc_id", F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000))
    share = F.create_map(*[F.lit(v) for k, n in sorted(counts.items())
                           for v in (k, min(1_000_000, -(-1_000_000 * per_language // n)))])
    rows = sorted((r.lang, r.text) for r in known.where(draw < share[F.col("lang")]).collect())
    languages = tuple(sorted({k for k, _ in rows}))
    xs, ys = [], []
    for k, value in rows:
        data = np.frombuffer(value.encode(), np.uint8)
        own, _ = windows_of(data, np.array([0, len(data)]))
        own = own[np.unique(np.linspace(0, len(own) - 1, windows_per_text).astype(int))]
        xs.append(own)
        ys += [languages.index(k)] * len(own)
    return fit_network(np.concatenate(xs), np.array(ys), languages)


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, its probability.

    Every byte of a text is looked at. A null text, one without any letter, and
    every text if there is no model are ``und`` with score 0. Older columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        tables = fitted.pair_tables() if fitted else None
        for rows, data, offsets in text_chunks(batches, text):
            letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
            known = letters[offsets[1:]] > letters[offsets[:-1]]
            for i in np.flatnonzero(~known & (np.diff(offsets) > 0)):
                known[i] = any(c.isalpha() for c in rows.column(text)[int(i)].as_py())
            best, score = np.full(len(known), "und", object), np.zeros(len(known))
            if fitted:
                x, owner = windows_of(data, offsets)
                total = np.zeros((len(known), len(fitted.languages)))
                for first in range(0, len(x), 512):
                    np.add.at(total, owner[first:first + 512], predict_windows(fitted, tables, x[first:first + 512]))
                total /= np.maximum(1, np.bincount(owner, minlength=len(known)))[:, None]
                best[known] = np.array(fitted.languages, object)[total.argmax(1)][known]
                score[known] = total.max(1)[known]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(best, pa.string()), pa.array(score, pa.float64())],
                [*rows.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
