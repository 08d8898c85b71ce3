"""SentencePiece encoding and decoding of whole columns.

An Aho-Corasick automaton over all pieces reads a text once. At each position its
output links give the pieces that end there, longest first, and the best way to
reach the position is kept, as in Viterbi's algorithm. For a unigram model the best
way has the highest sum of piece scores. A byte-pair model has no such sum; there
the way is the one whose last piece byte-pair merging would leave next to the piece
before it, which exactly one piece satisfies.

Ids equal those of the sentencepiece library for models that keep texts as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.text import text_chunks
from tripcraft.llm.tokens import UnitEncoder

SPACE = "▁"
#: Remembered answers about neighbouring pieces; a new one takes the place of an older one.
REMEMBERED = 1 << 18


class Pieces:
    """The pieces of a model file, their scores and the automaton over them."""

    def __init__(self, path: str, unigram: bool = False):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.unigram, self.unknown = unigram, model.unk_id()
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        self.scores = [model.get_score(i) for i in ids]
        self.bytes = {int(self.texts[i][3:-1], 16): i for i in ids if model.is_byte(i)}
        self.whole = {self.texts[i]: i for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.whole.items():
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.neighbours = [-1] * REMEMBERED

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging: join the neighbours with the highest score until none are left."""
        parts = list(text)
        while True:
            joined = [(self.scores[i], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                      if (i := self.whole.get(a + b)) is not None]
            if not joined:
                return parts
            k = -max(joined)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces leaves just these two."""
        pair = left * len(self.texts) + right
        slot = pair % REMEMBERED
        if self.neighbours[slot] >> 1 != pair:
            a, b = self.texts[left], self.texts[right]
            self.neighbours[slot] = pair << 1 | (self.merged(a + b) == [a, b])
        return bool(self.neighbours[slot] & 1)

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which spaces are ``SPACE`` already."""
        n = len(text)
        last, size, best = [-1] * (n + 1), [0] * (n + 1), [float("-inf")] * (n + 1)
        best[0], reached = 0.0, 0
        for at, (piece, length) in self.automaton.iter(text):
            end = at + 1
            while reached < at:  # characters without a piece stand alone
                reached += 1
                if not size[reached]:
                    size[reached], best[reached] = 1, best[reached - 1] - 1e6
            start = end - length
            if self.unigram:
                score = best[start] + self.scores[piece]
                if not size[end] or score > best[end]:
                    last[end], size[end], best[end] = piece, length, score
            elif not size[end] and (last[start] < 0 or self.stay_apart(last[start], piece)):
                last[end], size[end] = piece, length
        out, end = [], n
        while end:
            if last[end] >= 0:
                out.append(last[end])
            else:
                raw = text[end - 1].encode()
                out += [self.bytes[x] for x in reversed(raw)] if self.bytes else [self.unknown]
            end -= size[end] or 1
        return out[::-1]


class PieceEncoder(UnitEncoder):
    """Cuts texts between characters that stand side by side in no piece."""

    def __init__(self, path: str, unigram: bool):
        super().__init__()
        self.pieces = Pieces(path, unigram)
        letter = np.array([chr(i).isalpha() for i in range(128)])
        cut = np.zeros((256, 256), bool)
        cut[:128, :128] = ~(letter[:, None] & letter)
        for text in self.pieces.whole:
            raw = np.frombuffer(text.replace(SPACE, " ").encode(), np.uint8)
            cut[raw[:-1], raw[1:]] = False
        self.cut = cut.ravel()

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        new = np.zeros(len(data), bool)
        new[1:] = self.cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        new[offsets[:-1][filled]] = True
        starts = np.flatnonzero(new)
        return data, (starts, np.append(starts[1:], len(data))[:len(starts)],
                      np.searchsorted(offsets, starts, "right") - 1)

    def encode_units(self, units: list[str]) -> list[list[int]]:
        return [self.pieces.encode(x.replace(" ", SPACE)) for x in units]


@lru_cache(maxsize=2)
def piece_encoder(path: str, unigram: bool) -> PieceEncoder:
    """One encoder for each worker process."""
    return PieceEncoder(path, unigram)


class PieceDecoder:
    """The bytes that each id stands for."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        raw = [bytes([int(text[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
               else text.replace(SPACE, " ").encode() for i, text in enumerate(
                   map(model.id_to_piece, range(model.get_piece_size())))]
        self.sizes = np.array([len(x) for x in raw])
        self.begin, self.store = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(raw), np.uint8)

    def decode(self, flat: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids; ``at`` says where they begin and end."""
        total = np.concatenate([[0], np.cumsum(self.sizes[flat])])
        data = self.store[np.arange(total[-1]) + np.repeat(self.begin[flat] - total[:-1], self.sizes[flat])].tobytes()
        ends = total[at].tolist()
        # The model puts a space before every text.
        return [data[a + (data[a:a + 1] == b" "):b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def piece_decoder(path: str) -> PieceDecoder:
    """One decoder for each worker process."""
    return PieceDecoder(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", unigram: bool = False,
                  check: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``ids`` (array of int), the pieces of the whole text.

    Null and empty texts have no ids. ``model`` is the path of a model file. With
    ``check``, the column ``round_trip`` says whether decoding the ids gives the
    text again. Older columns of these names are replaced. Repeated rows have equal
    ids, and an empty table stays empty.
    """
    added = ["ids", "round_trip"] if check else ["ids"]
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model, unigram)
        for rows, data, offsets in text_chunks(batches, text):
            flat, at = encoder.encode(data, offsets)
            new = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(flat.astype(np.int32)))]
            if check:
                raw, ends = data.tobytes(), offsets.tolist()
                new.append(pa.array([found == raw[a:b] for found, a, b in zip(
                    piece_decoder(model).decode(flat, at), ends, ends[1:])], pa.bool_()))
            yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, *added])

    types = {"ids": "array<int>", "round_trip": "boolean"}
    return docs.mapInArrow(run, docs.withColumns({k: F.lit(None).cast(types[k]) for k in added}).schema)


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """All columns of ``docs`` with ``decoded``, the text that the ids stand for.

    No ids, null ones included, give an empty text. Bytes that are not valid UTF-8
    become replacement characters. An older column ``decoded`` is replaced.
    """
    docs = docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_decoder(model)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                column = part.column(ids)
                counts = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
                texts = decoder.decode(column.flatten().to_numpy(zero_copy_only=False),
                                       np.concatenate([[0], np.cumsum(counts)]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                    [*part.schema.names, "decoded"])

    return docs.mapInArrow(run, docs.withColumn("decoded", F.lit("")).schema)
