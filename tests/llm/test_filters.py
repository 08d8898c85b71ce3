"""Statistics, quality rules, classifiers and language identification on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcraft.llm.compression_quality import score_quality, train_compression_model
from tripcraft.llm.language import identify_language, train_language_model
from tripcraft.llm.quality_rules import FEATURE_FLOOR, measure, quality_rules, robust_outliers, text_statistics
from tripcraft.llm.toxicity import AIMED, DENIED, INSULT, ClauseMatcher, score_toxicity, train_toxicity_model

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = ["", None, " \n\t ", "one", "a b c a b c a b c", "é # ü\n\nsame line\nsame line\n same line", "x" * 300_000,
       "  no-break   line", "a a a a\n#<>|$%&*"]


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, None, "old") for i, t in enumerate(texts)], SCHEMA)


def measured_plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark):
    rng = np.random.default_rng(1)
    texts = ODD + ["".join(rng.choice(list("ab  \n#é"), 200)) for _ in range(50)]
    for r in text_statistics(documents(spark, texts)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == \
            measured_plainly(texts[r.doc_id])


def test_repeated_first_lines_of_later_texts():
    texts = ["first\nfirst", "again\nx\nagain", "", "again", " \nz\n \nz\nz"]
    raw = [t.encode() for t in texts]
    found = measure(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert found["n_dup_lines"].tolist() == [1, 1, 0, 0, 2]


def test_estimate_equals_plain_concentration_steps(spark):
    rng = np.random.default_rng(8)
    n = 400
    counts = np.column_stack([rng.integers(60, 400, n), rng.integers(200, 3000, n), rng.integers(0, 40, n),
                              rng.integers(0, 3, n), rng.integers(0, 20, n), rng.integers(5, 30, n)])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    stats = spark.createDataFrame([(i, "en", "web", *row) for i, row in enumerate(counts.tolist())],
                                  ["doc_id", "lang", "source", *names])
    words, chars, symbols, dup, repeats, lines = counts.T.astype(float)
    share = lambda part, whole: np.arcsin(np.sqrt(np.minimum(1, part / np.maximum(whole, 1))))
    x = np.column_stack([np.log1p(words), np.log((chars + 1) / (words + 1)), share(symbols, chars), share(dup, lines),
                         share(repeats, words)])
    floor = np.diag(np.square(list(FEATURE_FLOOR.values())))
    lower = lambda values, at: np.sort(values)[int(np.ceil(at * n)) - 1]
    centre, precision = np.array([lower(column, 0.5) for column in x.T]), np.linalg.inv(floor)
    away = lambda: np.einsum("ij,jk,ik->i", x - centre, precision, x - centre)
    for _ in range(3):
        near = x[away() <= lower(away(), 0.75)]
        centre, precision = near.mean(0), np.linalg.inv(1.6 * np.cov(near.T, bias=True) + floor)
    found = np.array([r.distance for r in robust_outliers(stats).orderBy("doc_id").collect()])
    assert np.allclose(found, away(), rtol=1e-6)


def test_rules_reject_the_outlier_and_short_texts_only(spark):
    rng = np.random.default_rng(2)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(n))
    texts = [prose(int(n)) for n in rng.integers(100, 400, 200)] + [prose(200).replace(" ", "#$% ")] + ODD[:4]
    kept = {r.doc_id: r.kept for r in quality_rules(documents(spark, texts)).collect()}
    assert len(kept) == len(texts) and all(kept[i] for i in range(200))
    assert not any(kept[i] for i in range(200, len(texts)))


def test_rules_on_an_empty_table(spark):
    assert quality_rules(documents(spark, ["x"]).where("false")).count() == 0


def labelled(spark, bad, good, name):
    texts = bad + good
    return documents(spark, texts), spark.createDataFrame(
        [(i, int(i < len(bad)) if name == "toxic" else int(i >= len(bad))) for i in range(len(texts))],
        f"doc_id long, {name} int")


@pytest.fixture(scope="module")
def sentences():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(300)]
    return [" ".join(rng.choice(words, 80)) for _ in range(400)]


def test_compression_tells_junk_from_prose(spark, sentences):
    docs, labels = labelled(spark, [s.replace(" ", "%%% ") for s in sentences[:150]], sentences[150:], "quality")
    seen = "doc_id % 3 != 0"
    model = train_compression_model(docs.where(seen), labels.where(seen))
    found = score_quality(docs, model)
    assert found.columns == [*docs.columns[:-1], "score"]
    right = found.where("doc_id % 3 = 0").select(((F.col("score") > 0.5) == (F.col("doc_id") >= 150)).cast("int"))
    assert np.mean([r[0] for r in right.collect()]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(documents(spark, ODD), model).collect())


def test_classifiers_without_labels_give_one_score(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (score_quality(docs, train_compression_model(docs, labels)),
                   score_toxicity(docs, train_toxicity_model(docs, labels))):
        assert scored.select("score").distinct().count() == 1 and scored.count() == len(ODD)


def test_toxic_stems_are_learned(spark, sentences):
    # The insult is an invented word with varying endings.
    toxic = [s[:198] + f"zzurk{'aeiou'[i % 5]}{i % 7} " + s[198:] for i, s in enumerate(sentences[:60])]
    docs, labels = labelled(spark, toxic, sentences[60:], "toxic")
    seen = "doc_id % 3 != 0"
    model = train_toxicity_model(docs.where(seen), labels.where(seen))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert [i for i, score in scores.items() if score > 0.7] == list(range(60))


def test_stems_that_harmless_words_share(spark, sentences):
    # Invented words: insults begin like a word that every fifth clean text has once.
    toxic = [s[:198] + f"zzurk{'aeiou'[i % 5]} " + s[198:300] + f" zzurk{'nrst'[i % 4]} zzurkel{i % 3} " + s[300:]
             for i, s in enumerate(sentences[:60])]
    clean = [s + " zzurkan" if i % 5 == 0 else s for i, s in enumerate(sentences[60:])]
    docs, labels = labelled(spark, toxic, clean, "toxic")
    seen = "doc_id % 3 != 0"
    model = train_toxicity_model(docs.where(seen), labels.where(seen))
    assert model.ambiguous == ("zzurk",)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert [i for i, score in scores.items() if score > 0.7] == list(range(60))


def test_clauses_are_judged_by_their_grammar():
    match = ClauseMatcher(("fool",))
    kinds = (INSULT, "threat", DENIED, AIMED, "aimed threat")
    found = lambda text: {k for k, n in zip(kinds, match.read(text)[0]) if n}
    assert found("what a fool.") == {INSULT}
    assert found("You are a fool!") == {AIMED}
    assert found("That is not a fool.") == {DENIED}
    assert found("She wrote that some call him a fool") == {DENIED}
    assert found("I never said. Fools!") == {INSULT}
    assert found("I will find you and kill you") == {"aimed threat"}
    assert found("I will hurt you") == found("We destroy  you all.") == {"threat"}
    assert found("I would never hurt you") == {DENIED}
    assert not found("It can hurt. You destroy it") and found("hurt you fool") == {"threat", AIMED}
    assert not found("befool") and not found(None)


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["ung", "sch", "ein", "ß"], "cc": ["ción", "ll", "que", "ñ"]}
    rows = [(i, " ".join("".join(rng.choice(parts[k], 3)) for _ in range(60)), k, None, None)
            for i, k in enumerate(sorted(parts) * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_language_model(docs.where("doc_id < 120"))
    found = identify_language(docs.where("doc_id >= 120"), model)
    assert found.where("lang_pred = lang").count() >= 58
    odd = [r.lang_pred for r in identify_language(documents(spark, ["", None, "12 $", "ß", "ein " * 99_999]), model)
           .orderBy("doc_id").collect()]
    assert odd[:3] == ["und"] * 3 and odd[4] == "bb" and odd[3] != "und"
    assert train_language_model(docs.where("false")) is None
