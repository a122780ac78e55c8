"""Shingle join, fingerprints and embedding neighbours against brute force."""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from railtally.llm import embedding_neighbours, fingerprints, shingle_join
from tests.llm.frames import ODD_TEXTS, documents, words


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(ids, linked):
    name = {i: i for i in ids}
    while True:
        new = {i: min([name[i], *(name[j] for j in ids if linked(i, j))]) for i in ids}
        if new == name:
            return name
        name = new


def edited_copies():
    """Made-up texts: copies with a few words changed, a shared passage, equal texts."""
    rng = random.Random(5)
    texts = list(ODD_TEXTS) + ["One", "one "]
    passage = words("passage", 60)
    for i in range(12):
        base = words(i, 80 + 10 * i).split()
        texts += [" ".join(base)] * 2 + [passage + " " + words(100 + i, 90)]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(1, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


def check_join(spark):
    texts = edited_copies()
    sets = [shingles(t) for t in texts]

    def linked(i, j):
        common = len(sets[i] & sets[j])
        return i != j and common > 0 and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common)

    expected = components(range(len(texts)), linked)
    rows = shingle_join.near_duplicates(documents(spark, enumerate(texts))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_join_equals_brute_force(spark):
    check_join(spark)


def test_join_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    check_join(spark)


def test_join_of_nothing_and_null_ids(spark):
    assert shingle_join.near_duplicates(documents(spark, [])).count() == 0
    rows = shingle_join.near_duplicates(documents(spark, [(None, "a b"), (3, "a b"), (None, None)])).collect()
    assert sorted((r.doc_id is None, r.component_id is None) for r in rows) == [(False, False), (True, False), (True, True)]


def test_join_links_equal_and_near_texts_after_one_without_id(spark):
    text = words(1, 80)
    docs = documents(spark, [(None, text), (3, text), (5, text + " more")]).coalesce(1)
    rows = shingle_join.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, 3), (3, 3), (5, 3)]


def test_one_row_of_each_group_is_kept(spark):
    a, b, c, d = (words(seed, 40) for seed in range(4))
    rows = [(7, a), (3, a), (7, b), (None, c), (None, c), (9, d), (9, d), (None, d + " more"), (None, None), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    expected = [(3, a), (7, b), (None, c), (9, d), (None, None), (None, None)]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(expected, key=str)


def test_fingerprints_estimate_similarity(spark):
    texts = edited_copies()
    pairs = [(i, t) for i, t in enumerate(texts)]
    docs = fingerprints.with_fingerprint(documents(spark, pairs), "text", "fingerprint")
    rows = fingerprints.with_next(docs, "doc_id", {"text": "other", "fingerprint": "other_fingerprint"})
    near = fingerprints.likeness(rows["fingerprint"], rows["other_fingerprint"])
    found = rows.select("doc_id", "text", "other", "fingerprint", near.alias("near")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.other == texts[r.doc_id - 1]  # the first document follows the last
        a, b = cased_shingles(r.text), cased_shingles(r.other)
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r.near - exact) < 0.2
        assert (r.fingerprint == "") == (not a)


def cased_shingles(text):
    w = (text or "").encode().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_joined_sets_equal_brute_force():
    rng = np.random.default_rng(3)
    for turn in range(60):
        pool = np.sort(rng.choice(1 << 40, rng.integers(8, 90), replace=False))
        bases = [rng.random(len(pool)) < rng.random() for _ in range(6)]
        sets = []
        for _ in range(rng.integers(40, 80)):
            chosen = bases[rng.integers(6)] ^ (rng.random(len(pool)) < 0.06 * rng.random())
            sets.append(pool[chosen] if chosen.any() else pool[:1])
        ids = np.arange(len(sets))
        blocks = ids % 2 if turn % 2 else np.zeros_like(ids)

        def linked(i, j):
            meets = i != j and (turn % 2 == 0 or blocks[i] != blocks[j])
            return meets and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))

        near = {(i, j) for i in ids for j in ids if linked(i, j)}
        found = shingle_join.joining_links(ids, blocks, sets)
        assert all(link in near for link in found)
        both = {*found, *((b, a) for a, b in found)}
        assert components(ids, lambda i, j: (i, j) in both) == components(ids, lambda i, j: (i, j) in near)


def test_texts_that_differ_in_one_word_are_ruled_out_together():
    rng = np.random.default_rng(8)
    common = np.arange(7) + (1 << 60)
    sets = [np.append(own, common) for own in rng.choice(1 << 40, 3000, replace=False)]
    meetings = shingle_join.Meetings(sets)
    assert all(meetings.of(i).tolist() == [i] for i in range(0, 3000, 100))


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_neighbours, "BLOCK_VECTORS", 7)
    rng = np.random.default_rng(4)
    vectors = []
    for _ in range(12):
        centre = rng.standard_normal(16)
        vectors += [(centre + 0.07 * rng.standard_normal(16)).tolist() for _ in range(rng.integers(1, 12))]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(1000, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    stored = {r.vec_id: r for r in table.collect()}

    def unit(r):
        v = r.embedding
        if r.label is None or not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        v = np.array(v, float)
        return v / np.linalg.norm(v)

    units = {i: unit(r) for i, r in stored.items()}

    def linked(i, j):
        a, b = units[i], units[j]
        return i != j and a is not None and b is not None and stored[i].label == stored[j].label and a @ b >= 0.98

    expected = components(list(stored), linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_neighbours.near_neighbours(table).collect()}
    assert got == {i: (sum(linked(i, j) for j in stored), c, c == i) for i, c in expected.items()}


def test_neighbours_in_a_large_group_of_unequal_copies(spark):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(64)
    centre /= np.linalg.norm(centre)
    vectors = (centre + 0.0205 * rng.standard_normal((20_000, 64))).astype(np.float32)
    units = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = np.concatenate([(units[at : at + 2000] @ units.T >= 0.98).sum(axis=1) - 1 for at in range(0, len(units), 2000)])
    reached, new = np.zeros(len(units), bool), np.array([0])
    while len(new):
        reached[new] = True
        near = np.zeros(len(units), bool)
        for at in range(0, len(new), 2000):
            near |= (units[new[at : at + 2000]] @ units.T >= 0.98).any(axis=0)
        new = np.flatnonzero(near & ~reached)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": np.ones(len(vectors), np.int32)})
    got = embedding_neighbours.near_neighbours(spark.createDataFrame(table)).toPandas().sort_values("vec_id")
    assert (got["n_links"].to_numpy() == links).all()
    assert ((got["component_id"] == 0).to_numpy() == reached).all()
