"""Small document tables for the tests; all texts are made up."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, size long"


def documents(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, source), with columns that clash with results."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), "mine", -1) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


ODD_TEXTS = [None, "", " ", "one", "two words", "a  b\t c\n\nd ", "é 中 😀 ▁x", "x" * 30_000, words(0, 9000), "<s> </s> <|endoftext|>"]
