"""Personal data, toxicity, quality and mixing on small made-up tables."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from railtally.llm import mixing, personal_data, quality, toxicity
from tests.llm.frames import ODD_TEXTS, documents, words

PLAIN = (
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)


@settings(max_examples=500, deadline=None)
@given(st.text("aZ.@+-1234 90(\n", max_size=40))
def test_linear_patterns_find_what_plain_ones_find(text):
    plain = [(k, m.start(), m.end()) for k, p in enumerate(PLAIN) for m in p.finditer(text)]
    assert personal_data.pattern_matches(text) == plain


def test_personal_data_kept_and_masked(spark):
    # Made-up contacts; the card number is a well-known test number.
    text = "mail bo@mail.example.com or +1 (212) 555-0100, card 4111 1111 1111 1111, host 10.0.0.7, not 999.1.1.1"
    docs = documents(spark, [(i, t) for i, t in enumerate([text, *ODD_TEXTS])])
    rows = {r.doc_id: r.found for r in docs.select("doc_id", personal_data.personal_spans(None).alias("found")).collect()}
    assert [s.split(":")[0] for s in rows[0].spans.split(",")] == ["email", "ip", "card", "phone"]
    assert all(r.spans == "" for i, r in rows.items() if i)
    masked = {r.doc_id: r.text for r in personal_data.with_masked_text(docs, None).collect()}
    assert masked[0] == "mail <EMAIL> or <PHONE>, card <CARD>, host <IP>, not 999.1.1.1"
    assert [masked[i + 1] for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_model_finds_cards_behind_stray_digits():
    rng = np.random.default_rng(0)

    def card():
        head = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return next(head + d for d in "0123456789" if personal_data._luhn(head + d))

    # Made-up card numbers with a valid check digit.
    texts = ["{} {} {} version 2.{}".format(words(i, 8), card(), words(-i, 8), i) for i in range(400)]
    windows, labels = personal_data.training_windows(texts)
    tagger = personal_data.SpanTagger(5)
    tagger.fit(windows, labels)
    finder = personal_data.Finder(tagger)
    hidden = ["{} 12 {} {}".format(words(1000 + i, 6), card(), words(2000 + i, 6)) for i in range(50)]
    found = finder.find(hidden)
    missed = [t for t, (base, spans) in zip(hidden, found) if not base and not spans]
    unseen = [t for t, (base, _) in zip(hidden, found) if not base]
    assert len(unseen) > 30 and len(missed) < 0.3 * len(unseen)


def labelled_texts():
    """Made-up texts: every sixth holds invented insults, every fifth is shouted."""
    texts, toxic, good = [], [], []
    for i in range(900):
        t = words(i, 30 + i % 50)
        toxic.append(int(i % 6 == 0))
        good.append(int(i % 5 != 0))
        t = t + " grumbot snarkle" if toxic[-1] else t
        texts.append(t if good[-1] else t.upper().replace(" ", "!! "))
    return texts, toxic, good


@pytest.fixture(scope="module")
def tables(spark):
    texts, toxic, good = labelled_texts()
    docs = documents(spark, enumerate(texts))
    rows = [(i, g, t) for i, (g, t) in enumerate(zip(good, toxic)) if i % 7]
    return docs, spark.createDataFrame(rows, "doc_id long, quality int, toxic int"), toxic, good


def test_toxicity_on_documents_without_labels(spark, tables):
    docs, labels, toxic, _ = tables
    scores = toxicity.with_toxicity(docs, toxicity.train_from_tables(docs, labels)).collect()
    right = [(r.score >= 0.5) == toxic[r.doc_id] for r in scores if r.doc_id % 7 == 0]
    assert np.mean(right) > 0.97
    untrained = toxicity.train_from_tables(docs, labels.where("toxic = 0"))
    odd = toxicity.with_toxicity(documents(spark, enumerate(ODD_TEXTS)), untrained).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score < 0.5 for r in odd)


def test_quality_on_documents_without_labels(spark, tables):
    docs, labels, _, good = tables
    model = quality.train_from_tables(docs, labels)
    right = [(r.score >= 0.5) == good[r.doc_id] for r in quality.with_quality(docs, model).collect() if r.doc_id % 7 == 0]
    assert np.mean(right) > 0.97
    odd = quality.with_quality(documents(spark, enumerate(ODD_TEXTS)), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert quality.with_quality(docs, None).where("score is null").count() == docs.count()


def test_targets_share_all_words_within_the_limit():
    targets = mixing.source_targets({"a": 600, "b": 10, None: 300, "c": 90})
    assert targets == {"a": pytest.approx(700 / 2), "b": 30, "c": 270, None: pytest.approx(700 / 2)}
    assert sum(targets.values()) == pytest.approx(1000)
    assert mixing.source_targets({}) == {}


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCUMENTS", 50)
    rows = [(i, words(i, 5 + i % 40), "abc"[i % 3] if i % 7 else None) for i in range(900)]
    rows += [(None, "no id", "a"), (1, rows[1][1], rows[1][2]), (2000, None, "b"), (2001, "", "d")]
    docs = documents(spark, rows)
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == len(rows) and mixed["repeats"].between(0, 3).all()
    mixed["taken"] = mixed["size"] * mixed["repeats"]
    for _, own in mixed.groupby("source", dropna=False):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= max(60, 0.02 * own["target"].iloc[0])
    key = ["doc_id", "size", "repeats"]
    again = mixing.mix_sources(docs).toPandas()
    assert again[key].sort_values(key).reset_index(drop=True).equals(mixed[key].sort_values(key).reset_index(drop=True))
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_mixing_stage_takes_rows_that_share_an_id(spark):
    rows = [([None, 1, i][i % 3], words(i, 20), "ab"[i % 2]) for i in range(300)]
    docs = documents(spark, rows)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert taken["a"] == pytest.approx(100, abs=3) and taken["b"] == pytest.approx(200, abs=3)


def test_balancing_keeps_both_totals():
    rng = np.random.default_rng(2)
    size, share = rng.integers(1, 500, 300).astype(float), np.full(300, 0.37)
    out = mixing.balance(share, size, 1)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(share.sum()) and out @ size == pytest.approx(share @ size)
