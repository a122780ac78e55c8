"""Token ids stored as compact files with random access to single documents.

Documents are put in ascending ``doc_id`` order, encoded, and each one is
compressed on its own with a zstandard dictionary trained on serialized id
arrays, which makes short documents compress well.  Many documents share a
block: a Parquet row holding their ids, token counts, byte offsets, the
dictionary's hash and the concatenated frames.  A reader takes one document out
of a block by its offset without decompressing its neighbours.  Spark writes
both the blocks and the dictionary, so the files may lie in any store it knows.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.llm.common import broadcast_file, documents, hashed_sample, tokenizer_path
from railtally.util import scratch_path, ship_package

SAMPLE_DOCUMENTS = 500
"""Documents the compression dictionary is trained on."""

DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 4 << 20
"""A block is closed once its compressed documents reach this size."""

MAX_CACHED_WORDS = 800_000

_BLOCKS = pa.schema([
    ("part", pa.int32()), ("tokens_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("dictionary", pa.string()), ("frames", pa.binary()),
])
_BLOCKS_DDL = (
    "part int, tokens_before long, doc_ids array<long>, n_tokens array<long>, "
    "offsets array<long>, dictionary string, frames binary"
)


# Byte-level models write a byte as the character of that number, or, where that is no
# visible character, as the next free one from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _SHOWN))}
_PLAIN_END = "\u0180"
"""Below this character, lower-casing is all that normalizing does to visible text."""


def plain_pieces(config: dict) -> regex.Pattern | None:
    """The pattern that cuts lower-cased Latin text into pieces, if ``config`` does no more to it."""
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}, {}]
    normal = [n["type"] for n in (config.get("normalizer") or {}).get("normalizers") or []]
    split, last = steps[0], steps[-1]
    if (
        normal == ["NFC", "Replace", "Lowercase"]
        and len(steps) == 2
        and (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
        and (last.get("type"), last.get("add_prefix_space"), last.get("use_regex")) == ("ByteLevel", False, False)
    ):
        return regex.compile(split["pattern"]["Regex"])
    return None


class WordEncoder:
    """Encodes texts word by word, asking the tokenizer once per distinct word.

    The tokenizer must drop white space and never join pieces across it.  Ids
    are kept as little-endian unsigned 32-bit bytes, so a text's ids are the
    joined bytes of its words.  Where the tokenizer only lower-cases and splits
    Latin words, its model is asked directly, once per distinct piece.
    """

    def __init__(self, tokenizer: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.narrow = self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16
        self.model = self.tokenizer.model
        config = json.loads(tokenizer)
        self.split = plain_pieces(config)
        self.special = [t["content"] for t in config.get("added_tokens") or []]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARS)
            ids = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids

    def _learn(self, new: list[str], plain: bool) -> None:
        others = new
        if plain:
            others, cut, piece = [], self.split.findall, self._piece
            for w in new:
                if w.isprintable() and (w.isascii() or max(w) < _PLAIN_END):
                    self.words[w] = b"".join([piece(p) for p in cut(w.lower())])
                else:
                    others.append(w)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found))

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.words)
        if new:
            if len(self.words) > MAX_CACHED_WORDS:
                self.words.clear()
                new = set(words)
            if len(self.pieces) > MAX_CACHED_WORDS:
                self.pieces.clear()
            self._learn(list(new), self.split is not None and not any(t in text for t in self.special))
        return b"".join(map(self.words.__getitem__, words))

    def serialize(self, ids: bytes) -> bytes:
        """Ids as stored: two bytes each where the vocabulary allows, else four."""
        return np.frombuffer(ids, "<u4").astype("<u2").tobytes() if self.narrow else ids


@lru_cache(maxsize=1)
def word_encoder(tokenizer: bytes) -> WordEncoder:
    """The encoder of a tokenizer file; a worker's tasks share it and the words it has seen."""
    return WordEncoder(tokenizer)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized id arrays; few samples serve as they are."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write blocks and dictionary under the new folder ``path``.

    Every document ends with ``end_id``; a null text is an empty document.  Rows
    come in ascending doc_id, null ids first, equal ids by text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = broadcast_file(spark, tokenizer)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    encoder = WordEncoder(vocabulary.value)
    sample = hashed_sample(docs, "doc_id", SAMPLE_DOCUMENTS).toLocalIterator()
    trained = train_dictionary([encoder.serialize(encoder.encode(r.text) + end) for r in sample])
    digest = hashlib.sha256(trained).hexdigest()
    id_bytes = 2 if encoder.narrow else 4
    spark.createDataFrame(
        [(digest, id_bytes, bytearray(trained))], "dictionary string, id_bytes int, content binary"
    ).coalesce(1).write.parquet(path + "/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder = word_encoder(vocabulary.value)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained))
        part, before = TaskContext.get().partitionId(), 0
        ids, counts, offsets, frames, size = [], [], [0], [], 0

        def block() -> pa.RecordBatch:
            row = [part, before, ids, counts, offsets, digest, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCKS.types)], schema=_BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoder.encode(text.as_py()) + end
                frame = compressor.compress(encoder.serialize(tokens))
                size += len(frame)
                ids.append(doc_id)
                counts.append(len(tokens) // 4)
                offsets.append(size)
                frames.append(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    ids, counts, offsets, frames, size = [], [], [0], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _BLOCKS_DDL).write.parquet(path + "/blocks")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files under ``path``: doc_id, start, n_tokens, ids (binary, unsigned 32-bit).

    ``start`` counts the tokens of all documents before.  With ``doc_ids`` only
    the frames of those documents are decompressed.
    """
    ship_package(spark)
    stored = {r.dictionary: (r.id_bytes, bytes(r.content)) for r in spark.read.parquet(path + "/dictionary").collect()}
    wanted = None if doc_ids is None else frozenset(doc_ids)
    schema = pa.schema([
        ("part", pa.int32()), ("doc_id", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()),
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        readers = {
            k: (zstandard.ZstdDecompressor(dict_data=_dictionary(d)), width) for k, (width, d) in stored.items()
        }
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, ids, counts, offsets, key, frames = (batch.column(c)[i].as_py() for c in _BLOCKS.names)
                reader, width = readers[key]
                rows = []
                for k, (doc_id, n) in enumerate(zip(ids, counts)):
                    if wanted is None or doc_id in wanted:
                        raw = reader.decompress(frames[offsets[k] : offsets[k + 1]])
                        rows.append((part, doc_id, start, n, np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes()))
                    start += n
                for at in range(0, len(rows), 1000):
                    columns = zip(*rows[at : at + 1000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    blocks = spark.read.schema(_BLOCKS_DDL).parquet(path + "/blocks")
    # One row per written partition: small enough to sum in one place and to broadcast.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(int(i)) for i in wanted])))
    decoded = blocks.mapInArrow(decode, "part int, doc_id long, before long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids and describe them as read back: position, count and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(documents(spark, data_dir), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
