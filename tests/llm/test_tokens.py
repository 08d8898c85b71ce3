"""Token ids against the public libraries, and packing without loss."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripcraft.llm.packing import best_fit, pack_documents
from tripcraft.llm.sentence_pieces import Pieces, decode_pieces, encode_pieces
from tripcraft.llm.token_output import best_fit_decreasing, read_matrix, token_matrix
from tripcraft.llm.tokens import encoded_texts, tokenizer_file

TEXTS = ["", None, " ", "Hello, World's  end\n\n42 cats; isn't it? ÉCOLE naïve", "<|endoftext|> a<|ENDOFTEXT|>b",
         "ΑΣ. ΑΣ.Α", "á 　  x ▁ 😀!", "x" * 5000, "go " * 9000, "same text", "same text"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def expected():
    encode = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).encode
    return [encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def test_pieces_are_placed_without_loss(docs, expected):
    rows = sorted(pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect(),
                  key=lambda r: (r.doc_id, r.piece))
    for i, ids in enumerate(expected):
        own = [r for r in rows if r.doc_id == i]
        assert [(r.start, r.length) for r in own] == [(k, min(4096, len(ids) - k)) for k in range(0, len(ids), 4096)]
        assert [r.ids_crc32 for r in own] == [
            zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(map(len, expected)) // 4096)


def test_input_in_order_of_length_takes_no_more_sequences(spark):
    texts = ["go " * 2099] * 100 + ["go " * 499] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(4, "doc_id")
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    assert rows.agg({"length": "sum"}).first()[0] == 100 * 2100 + 300 * 500
    assert rows.select("sequence_id").distinct().count() == 100


def test_matrix_gives_back_every_id(docs, expected):
    rows = token_matrix(docs, tokenizer_file("word_bpe_49k.json"), capacity=512).collect()
    ids, positions = read_matrix(rows)
    found = {i: {} for i in range(len(TEXTS))}
    for r, row, place in zip(rows, ids.tolist(), positions.tolist()):
        for doc, start, a, b in zip(r.doc_ids, r.starts, [0, *r.segment_ends], r.segment_ends):
            found[doc][start] = row[a:b]
            assert place[a:b] == list(range(b - a))
    assert [sum((own[k] for k in sorted(own)), []) for own in found.values()] == expected


def test_capitals_beside_a_text_that_keeps_its_case():
    texts = ["Hello World", "ΑΣ Hello", "<|endoftext|> Hello"]
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for other in texts[1:]:
        rows = pa.RecordBatch.from_pydict({"text": [texts[0], other]})
        (_, flat, at), = encoded_texts([rows], tokenizer_file("word_bpe_49k.json"), 1)
        assert [flat[a:b].tolist() for a, b in zip(at, at[1:])] == [
            library.encode(t, add_special_tokens=False).ids + [1] for t in (texts[0], other)]


def test_both_searches_find_the_tightest_bin():
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    bins = best_fit_decreasing(sizes, 100)
    numbers, offsets, fill = best_fit(sizes, 100)
    assert sorted(i for own in bins for i in own) == list(range(500))
    assert len(bins) == len(fill) and sorted(sizes[own].sum() for own in bins) == sorted(fill)
    assert (offsets + sizes <= fill[numbers]).all() and fill.max() <= 100


def test_piece_ids_equal_the_library_and_decode(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = decode_pieces(encode_pieces(docs, path), path).orderBy("doc_id").collect()
    for text, r in zip(TEXTS, rows):
        assert r.ids == library.encode(text or "")
        assert r.decoded == library.decode(r.ids)


def test_unigram_way_has_the_highest_score():
    pieces = Pieces(tokenizer_file("piece_bpe_32k.model"), unigram=True)
    text = "▁streams"
    best = {0: 0.0}
    for end in range(1, len(text) + 1):
        best[end] = max(best[k] + pieces.scores[pieces.whole[text[k:end]]]
                        for k in range(end) if text[k:end] in pieces.whole)
    assert sum(pieces.scores[i] for i in pieces.encode(text)) == best[len(text)]


def test_check_of_the_round_trip(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = encode_pieces(docs, path, check=True).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [r.ids for r in rows] == [library.encode(t or "") for t in TEXTS]
    # The model reads its own space sign as a space.
    assert [r.round_trip for r in rows] == ["▁" not in (t or "") for t in TEXTS]
    assert encode_pieces(docs.where("false"), path, check=True).count() == 0
