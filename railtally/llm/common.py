"""Shared helpers of the text operators: reading tables, bounded samples, model files."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.sources.tables import read_table

_SPAN = 1 << 40


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file (a few MB, independent of the data) for every task."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def hashed_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows of ``df``, the same ones on every run, for fitting a model.

    Rows are chosen by a hash of ``key``, so the sample does not depend on how the
    table is split.  About twice ``n`` rows pass the filter and are then cut to
    ``n`` in hash order; nothing larger is ever sorted.  Null keys are left out.
    """
    rows = df.where(F.col(key).isNotNull())
    total = rows.count()
    order = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_SPAN))
    share = min(1.0, (2.0 * n + 100) / max(total, 1))
    return rows.where(order < int(share * _SPAN)).orderBy(order, key).limit(n)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
