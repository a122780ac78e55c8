"""The corpus pipeline: stored documents made ready for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of
stored tables, and returns the documents it keeps.  Between stages they are written
as Parquet and read again, so no stage recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents, tokenizer_path
from railtally.llm.mixing import mix_sources
from railtally.llm.personal_data import train_tagger, with_masked_text
from railtally.llm.shingle_join import near_duplicates
from railtally.llm.subword_lattice import read_piece_table, with_pieces
from railtally.llm.toxicity import train_from_tables, with_toxicity
from railtally.sources.tables import read_table
from railtally.util import materialize, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = train_from_tables(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row as ``_row``, which tells rows apart that share a doc_id or have none.

    Stored, as the numbers could change when the documents are read again.
    """
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), scratch_path(spark, "numbered-rows"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart even where they share a doc_id or have none.  A row without a
    doc_id stays only if no other row of its group has one.
    """
    rows = numbered(spark, docs)
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = with_masked_text(docs, train_tagger(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    rows = numbered(spark, docs)
    taken = mix_sources(rows.withColumn("doc_id", F.col("_row"))).select(F.col("doc_id").alias("_row"), "repeats")
    mixed = rows.join(taken.where("repeats > 0"), "_row")
    return mixed.withColumn("_turn", F.explode(F.sequence(F.lit(1), "repeats"))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their piece ids and the text these decode to."""
    return with_pieces(docs, read_piece_table(tokenizer_path("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the stored documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
