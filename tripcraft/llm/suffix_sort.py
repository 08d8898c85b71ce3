"""Deep-shallow sorting of byte windows, for all groups of equal beginnings at once.

Down to a shallow depth, multikey quicksort: windows are split by one wide symbol
of eight bytes, and only those that agree go on to the next symbol. Windows that
still agree then share long prefixes, and blind tries order them: each window is
compared with the first of its group, which gives the depth where it branches off
and the byte it branches by, and only windows on the same branch stay together.
"""

from __future__ import annotations

import numpy as np

SYMBOL = 8
SHALLOW = 2 * SYMBOL
EQUAL = 64 << 8


def symbols(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(SYMBOL, np.uint8)])
    out = np.zeros(len(data) + 1, np.uint64)
    for k in range(SYMBOL):
        out = out << np.uint64(8) | padded[k:k + len(out)]
    return out


def _starts(group: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _branches(words: np.ndarray, first: np.ndarray, own: np.ndarray, depth: int) -> np.ndarray:
    """Place of each window among those compared with the same first window, as a sortable number."""
    code = np.full(len(own), EQUAL, np.int64)
    left = np.arange(len(own))
    for at in range(SHALLOW, depth, SYMBOL):
        at = min(at, depth - SYMBOL)
        a, b = words[first[left] + at], words[own[left] + at]
        differs = a != b
        rows, a, b = left[differs], a[differs], b[differs]
        gap = a ^ b
        byte = np.zeros(len(rows), np.int64)
        for k in range(1, SYMBOL):
            byte += gap < (np.uint64(1) << np.uint64(64 - 8 * k))
        shared = at + byte
        value = (b >> (56 - 8 * byte).astype(np.uint64) & np.uint64(255)).astype(np.int64)
        # Before the first window, later branches come later; after it, earlier ones do.
        code[rows] = np.where(b < a, shared, 128 - shared) << 8 | value
        left = left[~differs]
    return code


def sort_windows(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows of ``depth`` bytes (16 to 60), and where in it a new content begins."""
    words = symbols(data)
    order = np.argsort(words[starts])
    new = _starts(words[starts[order]])
    group = np.cumsum(new)
    left = np.flatnonzero(~(new & np.append(new[1:], True)))
    word = words[starts[order[left]] + SYMBOL]
    again = np.lexsort((word, group[left]))
    order[left] = order[left[again]]
    new[left] = _starts(group[left], word[again])
    placed = np.zeros(len(order), bool)
    while True:
        left = np.flatnonzero(~(new & np.append(new[1:], True)) & ~placed)
        if not len(left):
            return order, new
        heads = np.flatnonzero(new[left])
        group = np.cumsum(new[left]) - 1
        code = _branches(words, starts[order[left[heads]]][group], starts[order[left]], depth)
        again = np.argsort(group << 16 | code, kind="stable")
        order[left] = order[left[again]]
        new[left] = _starts(group, code[again])
        placed[left] = code[again] == EQUAL
