"""FM-index over a delimited word list, searched for words that differ by one letter.

The index holds the words, each between two delimiters, in suffix order together
with the letter before each suffix. Going one letter to the left turns the interval
of suffixes that start with a string into that of the longer string. A second index
over the reversed words goes to the right in the same way, so a search can start
with either end of a word, match that part exactly and allow one error in the rest.

All searches of a list advance together as arrays of intervals.
"""

from __future__ import annotations

import numpy as np

QUERIES = 8192


class WordList:
    """Words as one array of code points with the place where each starts."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def reversed(self) -> WordList:
        out = object.__new__(WordList)
        within = np.arange(len(self.letters)) - np.repeat(self.starts, self.lengths)
        out.letters = self.letters[np.repeat(self.starts + self.lengths - 1, self.lengths) - within]
        out.lengths, out.starts = self.lengths, self.starts
        return out


def shared_beginning(words: WordList, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of letters that the words ``a`` and ``b`` (by number) have in common from the start."""
    out = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    while len(left):
        at = out[left]
        left = left[at < np.minimum(words.lengths[a[left]], words.lengths[b[left]])]
        at = out[left]
        left = left[words.letters[words.starts[a[left]] + at] == words.letters[words.starts[b[left]] + at]]
        out[left] += 1
    return out


class SuffixRanks:
    """The index over one list of distinct words."""

    def __init__(self, words: WordList):
        n = len(words.letters) + len(words.lengths) + 1
        used, codes = np.unique(words.letters, return_inverse=True)
        self.words, self.symbols, self.size = words, len(used) + 1, n
        self.codes = codes.astype(np.int64) + 1
        text = np.zeros(n, np.int64)
        text[np.arange(len(codes)) + np.repeat(np.arange(len(words.lengths)), words.lengths) + 1] = self.codes
        order = self._suffix_order(text)
        before = text[order - 1]
        # Sorted by letter, then rank: where a letter and a rank fall in here is the rank one letter further left.
        self.before = before
        self.steps = np.sort(before * n + np.arange(n))
        self.delimiters = len(words.lengths) + 1
        self.word_at = np.searchsorted(words.starts + np.arange(len(words.starts)) + 1, order, "right") - 1

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Positions sorted by the text from each up to the next delimiter, equal ones by position."""
        n = len(text)
        ends = np.flatnonzero(text == 0)
        ahead = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        rank, width = text, 1
        while width <= ahead.max():
            then = np.where(ahead >= width, rank[np.minimum(np.arange(n) + width, n - 1)] + 1, 0)
            key = rank * (n + 2) + then
            order = np.argsort(key, kind="stable")
            new = np.zeros(n, np.int64)
            new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
            rank, width = new, width * 2
        return np.argsort(rank, kind="stable")

    def _left(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the strings one ``symbol`` longer."""
        return (np.searchsorted(self.steps, symbol * self.size + low),
                np.searchsorted(self.steps, symbol * self.size + high))

    def _letter(self, word: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The last of the ``left`` letters of each word that are still to be matched."""
        return self.codes[self.words.starts[word] + left - 1]

    def _every_letter(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters stand before each interval: interval number and letter, each pair once."""
        width = high - low
        narrow, wide = np.flatnonzero(width <= self.symbols), np.flatnonzero(width > self.symbols)
        own = np.repeat(narrow, width[narrow])
        within = np.arange(len(own)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow])
        pairs = np.unique(own * self.symbols + self.before[low[own] + within])
        pairs = np.concatenate([pairs, (wide[:, None] * self.symbols + np.arange(self.symbols)).reshape(-1)])
        pairs = pairs[pairs % self.symbols > 0]
        return pairs // self.symbols, pairs % self.symbols

    def one_error(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words one insertion, deletion or replacement away from the words ``asked`` (by number).

        The last ``exact`` letters have to match. Returns positions in ``asked``
        and the numbers of the words found, each pair once.
        """
        found = [self._one_error(asked[k:k + QUERIES], exact[k:k + QUERIES]) for k in range(0, len(asked), QUERIES)]
        return (np.concatenate([np.zeros(0, np.int64), *[a + k * QUERIES for k, (a, _) in enumerate(found)]]),
                np.concatenate([np.zeros(0, np.int64), *[b for _, b in found]]))

    def _one_error(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        who = np.arange(len(asked))
        left = self.words.lengths[asked].copy()
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), self.delimiters, np.int64)
        for step in range(int(exact.max(initial=0))):
            now = np.flatnonzero(exact > step)
            low[now], high[now] = self._left(self._letter(asked[now], left[now]), low[now], high[now])
            left[now] -= 1
        erring = []
        while len(who):
            some = (left > 0) & (self.words.lengths[asked[who]] > 1)
            erring.append((who[some], left[some] - 1, low[some], high[some]))  # a letter too many
            own, letter = self._every_letter(low, high)
            a, b = self._left(letter, low[own], high[own])
            own, letter, a, b = (x[b > a] for x in (own, letter, a, b))
            erring.append((who[own], left[own], a, b))  # a letter missing
            more = left[own] > 0
            own, letter, a, b = own[more], letter[more], a[more], b[more]
            same = letter == self._letter(asked[who[own]], left[own])
            erring.append((who[own[~same]], left[own[~same]] - 1, a[~same], b[~same]))
            who, left, low, high = who[own[same]], left[own[same]] - 1, a[same], b[same]
        who, left, low, high = (np.concatenate(x) for x in zip(*erring))
        matched = []
        while len(who):
            done = left == 0
            matched.append((who[done], low[done], high[done]))
            who, left, low, high = who[~done], left[~done], low[~done], high[~done]
            low, high = self._left(self._letter(asked[who], left), low, high)
            some = high > low
            who, left, low, high = who[some], left[some] - 1, low[some], high[some]
        who, low, high = (np.concatenate(x) for x in zip(*matched))
        # Whole words are the suffixes with a delimiter before them; a word occurs once.
        first, last = self._left(np.zeros(len(low), np.int64), low, high)
        whole = last > first
        word = self.word_at[self.steps[first[whole]]]
        pairs = np.unique(who[whole] * len(self.words.lengths) + word)
        return pairs // len(self.words.lengths), pairs % len(self.words.lengths)
