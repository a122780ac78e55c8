"""Token counts, token files and the piece lattice against the tokenizer libraries."""

import itertools
import os
import tempfile

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtally.llm import subword_lattice, token_counts, token_files
from tests.llm.frames import ODD_TEXTS, documents, words

TEXTS = ODD_TEXTS + ["the same text", "the same text"] + [words(i, 40) for i in range(30)]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def test_counts_equal_the_library(spark, model_path, library):
    docs = documents(spark, enumerate(TEXTS))
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, model_path).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_lattice_ids_and_round_trip(spark, model_path, library):
    docs = documents(spark, enumerate(TEXTS))
    table = subword_lattice.read_piece_table(model_path)
    for r in subword_lattice.with_pieces(docs, table).collect():
        assert r.piece_ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")


def test_words_dropped_from_the_table_are_segmented_again(model_path, library, monkeypatch):
    monkeypatch.setattr(subword_lattice, "MAX_RECENT_WORDS", 20)
    encoder = subword_lattice.LatticeEncoder(subword_lattice.read_piece_table(model_path))
    for text in TEXTS * 2:
        assert encoder.encode([text or ""])[0].tolist() == library.encode(text or "")
        assert len(encoder.words) <= 20 + len((text or "").split(" ")) + (text or "").count("\n")


def test_unigram_path_has_the_highest_total():
    pieces = {"a": (-1.0, 1), "b": (-1.5, 2), "ab": (-2.0, 3), "ba": (-2.9, 4), "aba": (-3.2, 5), "bb": (-2.8, 6)}
    table = subword_lattice.PieceTable(pieces, {}, 0, merges=False)
    encoder = subword_lattice.LatticeEncoder(table)
    score = {i: s for s, i in pieces.values()}
    for letters in itertools.product("ab", repeat=6):
        word = "".join(letters)
        cuts = itertools.product((0, 1), repeat=5)
        best = -1e9
        for cut in cuts:
            parts = "".join(c + "|" * k for c, k in zip(word, (*cut, 0))).split("|")
            if all(p in pieces for p in parts):
                best = max(best, sum(pieces[p][0] for p in parts))
        assert sum(score[i] for i in encoder.segment(word)) == pytest.approx(best)


@pytest.fixture(scope="module")
def word_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return token_files.WordEncoder(f.read())


LETTERS = "abzABZ019'sdtrel.,!?-_~`\"<|>\t\x07\x7f\xad\xa0 \nàÉßŸıſŉñ中😀İ\u0301ﬁ"


@settings(max_examples=1500, deadline=None)
@given(st.text(LETTERS, max_size=30) | st.text(max_size=12) | st.sampled_from(["a<|endoftext|>b", "we'LL 'S", "x <|startoftext|>"]))
def test_words_encode_as_whole_texts_do(word_encoder, text):
    ids = np.frombuffer(word_encoder.encode(text), "<u4").tolist()
    assert ids == word_encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = list(enumerate(TEXTS))[::-1]
    out = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(documents(spark, rows), out, path, end_id=1)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, out).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        start += len(ids)
    one = token_files.read_token_files(spark, out, doc_ids=[7]).collect()
    assert [(r.doc_id, r.start, r.ids) for r in one] == [(7, got[7].start, got[7].ids)]


def test_empty_tables(spark, model_path):
    none = documents(spark, [])
    out = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(none, out, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, out).count() == 0
    assert token_counts.with_token_counts(none, model_path).count() == 0
