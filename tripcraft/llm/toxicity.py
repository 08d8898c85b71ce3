"""Toxicity: score insulting and threatening clauses with weighted finite-state transducers.

A lexicon turns the words of a clause into symbols. Four transducers, composed
into one machine, rewrite them in turn: reported speech and negation turn an
insult or a threat into a denied one, a nearby target turns it into an aimed one.
A document's score grows with the weights of the symbols that come out.

The grammar has common insults and the words for threats, targets, negation and
speech. Further insulting stems and all weights are learned from labelled texts. Some
stems also begin harmless words; these count by how many different words beyond the
usual number a text has of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.compression_quality import labelled_sample

THREATS = ("kill", "murder", "strangle", "stab", "shoot", "hurt you", "destroy you", "umbringen", "töten",
           "matar", "matarte", "tuer", "égorger")
INSULTS = ("idiot", "moron", "stupid", "pathetic", "scum", "worthless", "trash", "loser", "garbage", "dumbass",
           "imbecile", "bastard", "vermin", "dummkopf", "trottel", "abschaum", "wertlos", "arschloch", "estúpid",
           "imbécil", "escoria", "basura", "pendejo", "crétin", "connard", "ordure", "minable", "abruti")
TARGETS = frozenset("you your he she they them du dich dein ihr sie tu te toi vous vos tú usted ustedes él".split())
NEGATIONS = frozenset("not never no nicht kein keine nie pas jamais nunca jamás isn't aren't don't".split())
REPORTS = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó".split())

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, DENIED, AIMED, AIMED_THREAT = range(9)
SCORED = (INSULT, THREAT, DENIED, AIMED, AIMED_THREAT)
#: Weights before any label is seen, for the scored symbols and for words with an ambiguous stem.
PRIOR = np.array([4.0, 1.0, 1.0, 5.0, 5.0, 3.0])

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass
class Transducer:
    """Arcs (state, symbol) -> (state, symbol); a missing arc copies the symbol and stays."""

    arcs: dict[tuple[int, int], tuple[int, int]]
    start: int = 0

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (state, symbol))

    def compose(self, after: Transducer) -> Transducer:
        """The machine that feeds this one's output to ``after``."""
        number, arcs, queue = {(self.start, after.start): 0}, {}, [(self.start, after.start)]
        while queue:
            pair = queue.pop()
            for symbol in range(9):
                a, middle = self.step(pair[0], symbol)
                b, out = after.step(pair[1], middle)
                if (a, b) not in number:
                    number[a, b] = len(number)
                    queue.append((a, b))
                arcs[number[pair], symbol] = number[a, b], out
        return Transducer(arcs)

    def run(self, symbols: Iterable[int]) -> list[int]:
        state, out = self.start, []
        for symbol in symbols:
            state, symbol = self.step(state, symbol)
            out.append(symbol)
        return out


def _within(trigger: int, rewrite: dict[int, int], reach: int) -> Transducer:
    """Rewrite symbols that follow ``trigger`` by at most ``reach`` words."""
    arcs = {}
    for left in range(reach + 1):
        arcs[left, trigger] = reach, trigger
        for symbol in set(range(9)) - {trigger}:
            out = rewrite.get(symbol, symbol) if left else symbol
            arcs[left, symbol] = max(0, left - 1), out
    return Transducer(arcs)


def clause_machine() -> Transducer:
    """Reported speech, then negation, then target, as one transducer."""
    denied = {INSULT: DENIED, THREAT: DENIED}
    return _within(REPORT, denied, 8).compose(_within(NEGATION, denied, 3)).compose(
        _within(TARGET, {INSULT: AIMED, THREAT: AIMED_THREAT}, 4))


@dataclass(frozen=True)
class ToxicityModel:
    stems: tuple[str, ...]
    weights: tuple[float, ...] = tuple(PRIOR)
    intercept: float = -4.0
    threats: tuple[str, ...] = field(default=THREATS)
    ambiguous: tuple[str, ...] = ()
    #: Different words with an ambiguous stem for each character of the clean texts that have any.
    usual: float = 0.0

    def matcher(self) -> ClauseMatcher:
        return ClauseMatcher(self.stems, self.threats, self.ambiguous, self.usual)


class ClauseMatcher:
    """Counts the scored symbols of a text's clauses, looking only at those with a lexicon hit."""

    def __init__(self, stems: tuple[str, ...], threats: tuple[str, ...] = THREATS,
                 ambiguous: tuple[str, ...] = (), usual: float = 0.0):
        self.stems, self.threats, self.ambiguous, self.usual = stems, frozenset(threats), ambiguous, usual
        self.machine = clause_machine()
        self.hits = ahocorasick.Automaton()
        for x in (*stems, *(x.split()[0] for x in threats), *ambiguous):
            self.hits.add_word(x, len(x))
        if len(self.hits):
            self.hits.make_automaton()

    def symbol(self, word: str, following: str = "") -> int:
        """A word's symbol; some words are a threat only before a certain other one."""
        if word.startswith(self.stems) or word.startswith(self.ambiguous):
            return INSULT
        return (THREAT if word in self.threats or f"{word} {following}" in self.threats else TARGET if word in TARGETS
                else NEGATION if word in NEGATIONS else REPORT if word in REPORTS else OTHER)

    def clauses(self, text: str) -> Iterator[str]:
        """The lower-cased clauses in which a stem or threat begins a word."""
        low, over = text.lower(), 0
        if not len(self.hits):
            return
        for last, size in self.hits.iter(low):
            at = last - size + 1
            if at < over or at and low[at - 1].isalpha():
                continue
            before = max(low.rfind(x, over, at) for x in ".!?;:\n") + 1
            end = CLAUSE_END.search(low, at)
            over = end.start() if end else len(low)
            yield low[before:over]

    def read(self, text: str | None) -> tuple[list[int], set[str]]:
        """Counts of the scored symbols, and the words with an ambiguous stem that no clause denies."""
        found, unsure = Counter(), set()
        for clause in self.clauses(text or ""):
            words = WORD.findall(clause)
            for word, out in zip(words, self.machine.run(map(self.symbol, words, [*words[1:], ""]))):
                if not word.startswith(self.ambiguous) or word.startswith(self.stems):
                    found[out] += 1
                elif out != DENIED:
                    unsure.add(word)
        return [found[x] for x in SCORED], unsure

    def signals(self, text: str | None) -> list[float]:
        """What the weights apply to; all 0 for a text without a match."""
        counts, unsure = self.read(text)
        beyond = math.log1p(len(unsure)) - math.log1p(self.usual * len(text or ""))
        return [*map(math.log1p, counts), max(0.0, beyond)]


def beginnings(text: str) -> dict[str, dict[str, str]]:
    """The beginnings of a text's words, each with those words and a word before them."""
    words, found = WORD.findall(text.lower()), {}
    for word, before in dict(zip(words, ["", *words])).items():
        for k in range(3, min(len(word), 12) + 1):
            found.setdefault(word[:k], {})[word] = before
    return found


def learn_stems(toxic: list[str], clean: list[str], most: int = 200) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Beginnings of insulting words: the sure and the ambiguous ones.

    Sure are common insults, unless clean texts use them more than toxic ones, and
    beginnings that next to no clean text has. Ambiguous are those of which toxic texts
    have several words and few clean ones do.

    They are picked greedily by how many toxic texts without a pick so far they explain,
    so that the other words of a much copied toxic text are not taken for insults. A pick
    must follow more different words than any of so many rare words would by chance.
    """
    once, several = Counter(), Counter()
    for text in clean:
        found = beginnings(text)
        once.update(found.keys())
        several.update(x for x, words in found.items() if len(words) > 1)
    where: dict[str, dict[int, str]] = {}
    repeated: dict[str, dict[int, str]] = {}
    for i, text in enumerate(toxic):
        for x, words in beginnings(text).items():
            before = next(iter(words.values()))
            where.setdefault(x, {})[i] = before
            if len(words) > 1:
                repeated.setdefault(x, {})[i] = before
    share = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)
    covered: set[int] = set()

    def pick(found: dict[str, dict[int, str]]) -> Iterator[str]:
        least = max(3, len(toxic) // 200, math.ceil(math.log(10 * len(found) + 1) / -math.log(share)))
        for _ in range(most):
            found = {x: left for x, s in found.items()
                     if len(set((left := {i: w for i, w in s.items() if i not in covered}).values())) >= least}
            if not found:
                return
            best = max(found, key=lambda x: (len(found[x]), len(x), x))
            covered.update(found[best])
            yield best

    sure = [x for x in INSULTS if once[x] <= max(1, len(where.get(x, ())))]
    covered.update(*(where.get(x, ()) for x in sure))
    ambiguous = tuple(pick({x: s for x, s in repeated.items() if len(s) > 2 and several[x] * 5 <= len(s)}))
    sure += pick({x: s for x, s in where.items() if len(s) > 2 and once[x] * 100 <= len(s)})
    return tuple(sure), ambiguous


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                         per_class: int = 2500) -> ToxicityModel:
    """Learn stems and weights from at most ``per_class`` labelled documents of each class.

    Repeated texts count once. Without toxic or clean texts the grammar's own
    threats and weights remain.
    """
    rows = labelled_sample(docs, labels, label, per_class)
    texts = {k: sorted({r.text for r in rows if r.label == k}) for k in (0, 1)}
    if not texts[0] or not texts[1]:
        return ToxicityModel(())
    stems, ambiguous = learn_stems(texts[1], texts[0])
    match = ClauseMatcher(stems, ambiguous=ambiguous)
    harmless = [(len(unsure), len(t)) for t in texts[0] if (unsure := match.read(t)[1])]
    match.usual = sum(n for n, _ in harmless) / max(1, sum(size for _, size in harmless))
    x = np.array([match.signals(t) for k in (0, 1) for t in texts[k]])
    y = np.repeat([0.0, 1.0], [len(texts[0]), len(texts[1])])
    w, b = PRIOR.copy(), -4.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30)))
        design = np.c_[x, np.ones(len(x))]
        pull = 0.5 * np.r_[w - PRIOR, 0.02 * (b + 4)]
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design
                               + np.diag([0.5] * len(w) + [0.01]), design.T @ (y - p) - pull)
        w, b = w + np.clip(step[:-1], -1, 1), b + float(np.clip(step[-1], -1, 1))
    return ToxicityModel(stems, tuple(np.maximum(w, 0.0).tolist()), b, ambiguous=ambiguous, usual=match.usual)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but an older ``score``, with ``score``: the probability of a toxic label.

    Whole texts are read. Null, empty and unmatched texts get the lowest score.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        match = fitted.matcher()
        for batch in batches:
            signals = np.array([match.signals(t.as_py()) for t in batch.column(text)]).reshape(-1, len(PRIOR))
            z = signals @ np.array(fitted.weights) + fitted.intercept
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))), pa.float64())],
                [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
