"""Compact fingerprints of documents: one-permutation MinHash in DataFrame functions.

Every five-word shingle is hashed once; the top bits of the hash name a bin and
each bin keeps its smallest hash.  An empty bin takes over the value of another
bin, chosen by a fixed pseudo-random search that is the same for all documents,
so equal sets still agree everywhere.  Only the low eight bits of each bin are
stored, as two hex digits; :func:`likeness` corrects for the share of bins that
agree by chance.  No Python runs on the executors.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.llm.common import documents

BINS = 128
_BIN_SHIFT = 57
_LOW_BITS = 0xFF
SHINGLE_WORDS = 5
PROBES = 8
_SEPARATORS = r"[\x20\x09-\x0D]+"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of the column ``text`` as the string column ``name``.

    Words are separated by ASCII white space; a text of fewer than five words is
    one shingle.  A text without words, or null, has the empty string.
    """
    words, shingles, bins = "_fp_words", "_fp_shingles", "_fp_bins"
    split = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), _SEPARATORS), lambda w: w != "")
    df = df.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
    word = F.col(words)
    several = F.transform(
        F.sequence(F.lit(0), F.size(word) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[word[i + j] for j in range(SHINGLE_WORDS)]),
    )
    hashes = F.when(F.size(word) >= SHINGLE_WORDS, several).otherwise(F.array(F.xxhash64(word)))
    # One largest possible hash per bin marks bins that no shingle fell into.
    unused = [((b - BINS // 2) << _BIN_SHIFT) | ((1 << _BIN_SHIFT) - 1) for b in range(BINS)]
    marks = F.split(F.lit(",".join(map(str, unused))), ",").cast("array<bigint>")
    df = df.withColumn(shingles, F.sort_array(F.concat(hashes, marks)))
    hashed = F.col(shingles)
    smallest = F.filter(
        hashed,
        lambda h, i: (i == 0) | (F.shiftright(h, _BIN_SHIFT) != F.shiftright(hashed[F.greatest(i - 1, F.lit(0))], _BIN_SHIFT)),
    )
    df = df.withColumn(bins, smallest)
    value = F.col(bins)
    largest = (1 << _BIN_SHIFT) - 1

    def used(h: Column) -> Column:
        return h.bitwiseAND(F.lit(largest)) != largest

    def borrowed(i: Column) -> Column:
        tries = [value[F.xxhash64(i, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int")] for t in range(PROBES)]
        # Whatever the first tries miss, the used bin with the smallest hash of both bins decides.
        rank = F.array_min(F.transform(
            F.filter(value, used),
            lambda h: F.xxhash64(i, F.shiftright(h, _BIN_SHIFT)).bitwiseAND(F.lit(~_LOW_BITS)).bitwiseOR(h.bitwiseAND(F.lit(_LOW_BITS))),
        ))
        return F.coalesce(*[F.when(used(t), t) for t in tries], rank)

    filled = F.transform(value, lambda h, i: F.when(used(h), h).otherwise(borrowed(i)))
    digits = F.transform(filled, lambda h: F.substring(F.hex(h.bitwiseAND(F.lit(_LOW_BITS)).bitwiseOR(F.lit(0x100))), 2, 2))
    packed = F.when(F.size(word) > 0, F.array_join(digits, "")).otherwise(F.lit(""))
    return df.withColumn(name, packed).drop(words, shingles, bins)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the shingle sets behind two fingerprints.

    Two texts without words are alike (1), a text without words and another are not (0).
    """
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substr(a, i * 2 + 1, F.lit(2)) == F.substr(b, i * 2 + 1, F.lit(2))))
    chance = 1.0 / (_LOW_BITS + 1)
    corrected = F.greatest((equal / F.lit(float(BINS)) - chance) / (1 - chance), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def with_next(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``df`` with columns of the row that follows in descending order of ``key``.

    ``columns`` maps source columns to new names.  The first row follows the
    last; null keys come last.  Rows are dealt by ranges of the key and each range
    also receives the row just below it, so every row moves once and no task
    sees the whole table.
    """
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / ranges for i in range(ranges)]
    found = df.agg(F.percentile_approx(key, shares, 10 * ranges), F.max(key)).first()
    bounds = sorted({*(found[0] or []), found[1]} - {None}) or [0]
    step = ceil(sqrt(len(bounds)))

    def literal(values: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: b < F.col(key)))

    coarse = F.greatest(below(literal(bounds[::step])) - 1, F.lit(0)) * step
    here = F.coalesce(coarse + below(F.slice(literal(bounds), coarse + 1, F.lit(step))), F.lit(0))
    dealt = df.withColumn("_range", here)
    is_bound = F.coalesce(F.col(key) == F.element_at(literal(bounds), F.col("_range") + 1), F.lit(False))
    above = F.pmod(F.col("_range") + 1, F.lit(len(bounds)))
    own = F.struct(F.col("_range").alias("at"), F.lit(0).alias("copy"))
    # The copy of the very last key closes the circle below the first range.
    other = F.struct(above.alias("at"), F.when(above == 0, 2).otherwise(1).alias("copy"))
    dealt = dealt.withColumn("_to", F.explode(F.when(is_bound, F.array(own, other)).otherwise(F.array(own))))
    w = Window.partitionBy("_to.at").orderBy(
        (F.col("_to.copy") == 2).asc(), F.col(key).desc_nulls_last(), *[F.col(c) for c in columns]
    )
    followed = dealt.select("*", *[F.lead(c).over(w).alias(n) for c, n in columns.items()])
    return followed.where("_to.copy = 0").drop("_range", "_to")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a spliced edit of it, and compare them.

    The edit replaces the second half of a text by the start of the next document
    (in descending doc_id), which shows how well the fingerprints follow a change.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = with_fingerprint(docs, "text", "fingerprint")
    pairs = with_next(own, "doc_id", {"text": "_next", "fingerprint": "_next_fingerprint"})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("_next", F.lit(1), half))
    edits = with_fingerprint(pairs.withColumn("_edited", edited), "_edited", "edited_fingerprint")
    return edits.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next_fingerprint")).alias("near_next"),
    )
