"""Text rules, the filter audit and the source divergence against SQL and brute force; all texts are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm import filter_audit
from tests import sqlcheck
from tests.llm.frames import ODD_TEXTS, documents, words

LABELS = "doc_id long, quality int, toxic int"


def against_sql(result, sql, folder=None, **tables):
    import duckdb

    con = duckdb.connect()
    for name, rows in tables.items():
        con.register(name, rows.toPandas().convert_dtypes(dtype_backend="pyarrow"))
    if folder:
        for name in ("documents", "labels"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sqlcheck.diff(result, con, sql)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, copies across languages and sources, repeated ids, a missing id and null fields."""
    texts = [*ODD_TEXTS, words(1, 150), words(1, 150), words(2, 120).upper(), "# " + words(3, 110), "a b c d e\n" * 30, "The the THE é É"]
    rows = []
    for i, text in enumerate(texts * 4):
        lang = [None, "", "en", "fr"][i % 4]
        rows.append((None if i == 9 else i // 2 if i > 40 else i, text, lang, [None, "", "web", "news", "wiki"][i % 5], 0, "mine", -1))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, part string, rank long")


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, [0, 1, None][i % 3], [1, 0][i % 2]) for i in range(40)] + [(3, 1, 1), (3, 0, 0), (None, 1, 1)]
    return spark.createDataFrame(rows, LABELS)


def test_filter_audit_equals_sql(odd, labels, data_root, spark):
    found = filter_audit.filter_interactions(odd, labels)
    assert against_sql(found, filter_audit.FILTER_AUDIT_SQL, documents=odd, labels=labels) is None
    assert found.count() == 600 * 3
    folder = os.path.join(data_root, "sf0.001")
    assert against_sql(filter_audit.filter_audit(spark, folder), filter_audit.FILTER_AUDIT_SQL, folder) is None


def test_filter_audit_of_nothing(none, labels):
    assert filter_audit.filter_interactions(none, labels).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_bits_are_counted(values):
    plain = [sum(v >> b & 1 for v in values) for b in range(32)]
    assert filter_audit.bit_counts(np.array(values, "uint32")).tolist() == plain
