"""Token ids of whole columns, by a public tokenizer file.

The tokenizer lowers case and never joins letters with digits or punctuation, so
texts are cut into such units, each distinct unit is encoded once, and its ids are
copied to wherever the unit stands.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripcraft.llm.text import LOWER, span_hashes, text_chunks, word_spans

#: 0: never cut next to it (white space, apostrophe, beyond ASCII), 1: letter, 2: digit, 3: other.
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(33), 39, 127, *range(128, 256)]] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unit_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The text in lower case; start, end and row of units that can be encoded apart.

    Words are cut between ASCII letters, digits and punctuation. A chunk with a
    special token's text, or with a capital sigma, whose lower case depends on
    its neighbours, is left as it is and cut at white space only.
    """
    starts, ends, rows = word_spans(data, offsets)
    low = LOWER[data]
    raw = low.tobytes()
    if b"<|" in raw and (b"<|startoftext|>" in raw or b"<|endoftext|>" in raw) or b"\xce\xa3" in raw:
        return data, (starts, ends, rows)
    kind = _KIND[data]
    a, b = kind[:-1], kind[1:]
    cut = np.flatnonzero((a > 0) & (b > 0) & ((a != b) | (a == 2))) + 1
    cut = cut[~np.isin(cut, offsets)]
    starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return low, (starts, ends, np.searchsorted(offsets, starts, "right") - 1)


class UnitEncoder:
    """Ids of many texts, by units that can be encoded apart from each other.

    Units seen before are looked up in a hash table of ``2**bits`` slots. It is
    emptied when it is half full, which bounds its memory.
    """

    def __init__(self, bits: int = 21):
        self.mask = np.uint64(2**bits - 1)
        self.forget()

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The bytes to encode; start, end and row of each unit in them."""
        raise NotImplementedError

    def encode_units(self, units: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def forget(self) -> None:
        slots = int(self.mask) + 1
        self.keys = np.zeros(slots, np.uint64)
        self.at = np.zeros(slots, np.int32)
        self.sizes = np.zeros(slots, np.int32)
        self.used = 0
        self.ids = np.zeros(1 << 20, np.uint32)
        self.filled = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys that are not in the table."""
        slots = np.full(len(keys), -1, np.int64)
        left, probe = np.arange(len(keys)), np.uint64(0)
        while len(left):
            at = ((keys[left] + probe) & self.mask).astype(np.int64)
            there = self.keys[at]
            hit = there == keys[left]
            slots[left[hit]] = at[hit]
            left, probe = left[~hit & (there != 0)], probe + np.uint64(1)
        return slots

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = self.encode_units(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begin = self.filled + np.cumsum(sizes) - sizes
        self.filled += int(sizes.sum())
        if self.filled > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(self.filled, np.uint32)])
        self.ids[begin[0]:self.filled] = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
        self.used += len(keys)
        left, probe = np.arange(len(keys)), np.uint64(0)
        while len(left):
            at = ((keys[left] + probe) & self.mask).astype(np.int64)
            free = np.flatnonzero(self.keys[at] == 0)
            _, first = np.unique(at[free], return_index=True)
            put = free[first]
            self.keys[at[put]], self.at[at[put]], self.sizes[at[put]] = (
                keys[left[put]], begin[left[put]], sizes[left[put]])
            left, probe = np.delete(left, put), probe + np.uint64(1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk of UTF-8 texts, and where each text's ids begin and end."""
        data, (starts, ends, rows) = self.units(data, offsets)
        keys = span_hashes(data, starts, ends) | np.uint64(1)
        slots = self._find(keys)
        if (slots < 0).any():
            if self.used > len(self.keys) // 2:
                self.forget()
                slots[:] = -1
            new = np.flatnonzero(slots < 0)
            unseen, first = np.unique(keys[new], return_index=True)
            first = new[first]
            raw = data.tobytes()
            self._learn(unseen, [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first], ends[first])])
            slots[new] = self._find(keys[new])
        sizes = self.sizes[slots]
        total = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=total[1:])
        flat = self.ids[np.arange(total[-1]) + np.repeat(self.at[slots] - total[:-1], sizes)]
        return flat, total[np.searchsorted(rows, np.arange(len(offsets)), "left")]


class WordEncoder(UnitEncoder):
    """Encodes with a file of the tokenizers library that holds a lower-casing word model."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
        return unit_spans(data, offsets)

    def encode_units(self, units: list[str]) -> list[list[int]]:
        """Only words in lower case can go straight to the model, which does not lower case itself."""
        model = self.tokenizer.model
        return [[x.id for x in model.tokenize(w)] if w.isascii() and w.isalpha() and w.islower()
                else self.tokenizer.encode(w, add_special_tokens=False).ids for w in units]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, which later tasks find with its words."""
    return WordEncoder(path)


def encoded_texts(batches: Iterable[pa.RecordBatch], path: str, end: int, text: str = "text"
                  ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their ids as one array and its offsets; every text is followed by the id ``end``."""
    encoder = word_encoder(path)
    for rows, data, offsets in text_chunks(batches, text):
        flat, at = encoder.encode(data, offsets)
        yield rows, np.insert(flat, at[1:], end), at + np.arange(len(at))
