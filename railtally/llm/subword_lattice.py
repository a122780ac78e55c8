"""SentencePiece encoding and decoding as a lattice of pieces over words.

The substrings of a word that are pieces are its edges, each from one character to
a later one.  They are looked up in the piece table inside each task, for many words
at once.  A fold over the edges then picks the segmentation: for a unigram model the path with the highest total
score (Viterbi), for a BPE model the path that merging the best-ranked neighbours
leads to, because that is what such a model was trained with and the highest total
score would give other ids.  Words are independent, so texts are put together from their
words' ids, which a worker remembers from one task to the next.
"""

from __future__ import annotations

import gc
import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents, tokenizer_path
from railtally.util import ship_package

MAX_RECENT_WORDS = 150_000
"""Words remembered before the older half of the table is dropped; those still in use move on."""

SHORT_WORD = 24
WORDS_AT_ONCE = 4096
TEXT_AT_ONCE = 1 << 20
"""Characters encoded together; a longer text is encoded alone."""

WORD = re.compile("(?: +|\n)[^ \n]*")
"""No piece goes on after a letter with a space, and none holds a line break."""

SPACE = "▁"
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_BPE = 2

Edge = tuple[int, int, float, int]  # first character, end, score, piece id


@dataclass(frozen=True, eq=False)
class PieceTable:
    """The pieces of a model: text to (score, id), and the ids that stand for single bytes."""

    pieces: dict[str, tuple[float, int]]
    bytes_: dict[int, int]
    unknown: int
    merges: bool

    def beginnings(self) -> dict[str, tuple[float, int] | None]:
        """Every beginning of a piece, with the piece's score and id where it is a whole one."""
        found = {p[:n]: None for p in self.pieces for n in range(1, len(p))}
        return found | self.pieces


def read_piece_table(path: str) -> PieceTable:
    """The piece table of a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    pieces, bytes_, unknown = {}, {}, 0
    for i, p in enumerate(model.pieces):
        if p.type in (_NORMAL, _USER_DEFINED):
            pieces[p.piece] = (p.score, i)
        elif p.type == _BYTE:
            bytes_[int(p.piece[1:-1], 16)] = i
        elif p.type == _UNKNOWN:
            unknown = i
    return PieceTable(pieces, bytes_, unknown, model.trainer_spec.model_type == _BPE)


def word_edges(word: str, beginnings: dict[str, tuple[float, int] | None]) -> list[Edge]:
    """The lattice of a word: each of its substrings that is a piece.

    Substrings from one character on are tried only as long as some piece begins so.
    """
    edges, n = [], len(word)
    for a in range(n):
        for b in range(a + 1, n + 1):
            part = word[a:b]
            if part not in beginnings:
                break
            if found := beginnings[part]:
                edges.append((a, b, found[0], found[1]))
    return edges


def best_path(length: int, edges: list[Edge]) -> list[tuple[int, int, int | None]]:
    """Steps (start, end, id) with the highest total score; id None where no piece fits.

    A character outside all pieces costs more than any piece.  Of equal totals the
    one whose last piece is longest wins.
    """
    missing = min((e[2] for e in edges), default=0.0) - 10.0
    ending: list[list[Edge]] = [[] for _ in range(length + 1)]
    for edge in edges:
        ending[edge[1]].append(edge)
    total, came = [0.0], [(0, 0, None)]
    for end in range(1, length + 1):
        total.append(total[end - 1] + missing)
        came.append((end - 1, end, None))
        for start, _, score, piece in ending[end]:
            if total[start] + score > total[end] or (total[start] + score == total[end] and start < came[end][0]):
                total[end], came[end] = total[start] + score, (start, end, piece)
    steps, at = [], length
    while at:
        steps.append(came[at])
        at = came[at][0]
    return steps[::-1]


def merged_path(length: int, edges: list[Edge]) -> list[tuple[int, int, int | None]]:
    """Steps (start, end, id) left after merging neighbours, best score first, then leftmost."""
    found = {(a, b): (-score, piece) for a, b, score, piece in edges}
    ends = list(range(1, length + 1))  # end of the symbol that starts at each character
    starts = list(range(length))  # start of the symbol that ends after each character
    waiting = [(found[a, a + 2][0], a, a + 1, a + 2) for a in range(length - 1) if (a, a + 2) in found]
    heapq.heapify(waiting)
    while waiting:
        _, a, middle, b = heapq.heappop(waiting)
        if ends[a] != middle or middle == length or ends[middle] != b:
            continue
        ends[a], ends[middle], starts[b - 1] = b, 0, a
        if b < length and (a, ends[b]) in found:
            heapq.heappush(waiting, (found[a, ends[b]][0], a, b, ends[b]))
        if a and (starts[a - 1], b) in found:
            heapq.heappush(waiting, (found[starts[a - 1], b][0], starts[a - 1], a, b))
    steps, at = [], 0
    while at < length:
        steps.append((at, ends[at], found.get((at, ends[at]), (0, None))[1]))
        at = ends[at]
    return steps


class MergeTable:
    """The lattices of many short words at once, as arrays, folded in merge order.

    A beginning is a number, and ``keys`` lists every step from one beginning to the
    next by one more character, so each step over all words is one sorted lookup.
    """

    def __init__(self, beginnings: dict[str, tuple[float, int] | None]) -> None:
        number = {"": 0} | {text: i for i, text in enumerate(beginnings, 1)}
        steps = sorted(((number[t[:-1]] << 21) | ord(t[-1]), i) for t, i in number.items() if t)
        self.keys = np.array([k for k, _ in steps] + [-1], np.int64)
        self.next = np.array([i for _, i in steps] + [0], np.int32)
        found = [None, *beginnings.values()]
        self.cost = np.array([-f[0] if f else np.inf for f in found], np.float32)
        self.piece = np.array([f[1] if f else -1 for f in found], np.int32)

    def edges(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """For each word, first character and length: the beginning found there, or 0."""
        n = int(lengths.max())
        letters = np.array(words, "U{}".format(n)).view(np.uint32).reshape(len(words), n)
        found = np.zeros((len(words), n, n + 1), np.int32)
        word, first = np.nonzero(np.arange(n) < lengths[:, None])
        at = np.zeros(len(word), np.int64)
        for size in range(1, n + 1):
            inside = first + size <= lengths[word]
            word, first, at = word[inside], first[inside], at[inside]
            key = (at << 21) | letters[word, first + size - 1]
            place = np.searchsorted(self.keys[:-1], key)
            hit = self.keys[place] == key
            word, first, at = word[hit], first[hit], self.next[place[hit]].astype(np.int64)
            found[word, first, size] = at
        return found

    def segment(self, words: list[str]) -> list[bytes | None]:
        """Piece ids of each word as int32 bytes; None for a word with a character outside all pieces."""
        lengths = np.array([len(w) for w in words])
        edges = self.edges(words, lengths)
        n = edges.shape[1]
        # ends[w, a]: where the symbol starting at a ends; merged symbols point to a column of zeros.
        merged = n + 1
        ends = np.where(np.arange(n + 2) < lengths[:, None], np.arange(1, n + 3), 0)
        starts, live = np.arange(n), np.arange(len(words))
        while len(live):
            middle = ends[live, :n]
            pair = np.maximum(ends[live[:, None], middle] - starts, 0)
            cost = self.cost[edges[live[:, None], starts, pair]]
            a = cost.argmin(axis=1)
            better = np.isfinite(cost[np.arange(len(live)), a])
            live, a = live[better], a[better]
            b = ends[live, a]
            ends[live, a] = ends[live, b]
            ends[live, b] = merged
        ends = ends[:, :n]
        word, a = np.nonzero((ends > 0) & (ends < merged))
        ids = self.piece[edges[word, a, ends[word, a] - a]]
        stops = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        unknown = set(word[ids < 0].tolist())
        data, begin, out = ids.tobytes(), 0, []
        for i, stop in enumerate(stops.tolist()):
            out.append(None if i in unknown else data[begin:stop])
            begin = stop
        return out


class LatticeEncoder:
    """Encodes texts with a piece table; a word is segmented once while it is remembered."""

    def __init__(self, table: PieceTable) -> None:
        self.table, self.beginnings = table, table.beginnings()
        self.merges = MergeTable(self.beginnings) if table.merges else None
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def segment(self, word: str) -> list[int]:
        """Piece ids of one word; characters without a piece become bytes, else the unknown id."""
        edges = word_edges(word, self.beginnings)
        fold = merged_path if self.table.merges else best_path
        ids: list[int] = []
        for a, b, piece in fold(len(word), edges):
            if piece is not None:
                ids.append(piece)
            elif self.table.bytes_:
                ids += [self.table.bytes_[v] for v in word[a:b].encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.table.unknown:
                ids.append(self.table.unknown)
        return ids

    def learn(self, words: set[str]) -> None:
        """Segment new words: short ones together, the others one by one."""
        short = sorted((w for w in words if len(w) <= SHORT_WORD), key=len) if self.merges else []
        for i in range(0, len(short), WORDS_AT_ONCE):
            part = short[i : i + WORDS_AT_ONCE]
            self.words.update(zip(part, self.merges.segment([w.replace(" ", SPACE) for w in part])))
        for w in words:
            if self.words.get(w) is None:
                self.words[w] = np.array(self.segment(w.replace(" ", SPACE)), np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.words) > MAX_RECENT_WORDS:
            self.earlier, self.words = self.words, {}
        new = set().union(*split).difference(self.words)
        again = new.intersection(self.earlier)
        self.words.update(zip(again, map(self.earlier.__getitem__, again)))
        self.learn(new - again)
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]


class LatticeDecoder:
    """Turns ids back into text; runs of byte pieces are read as UTF-8."""

    def __init__(self, table: PieceTable) -> None:
        self.parts = {i: p.replace(SPACE, " ").encode() for p, (_, i) in table.pieces.items()}
        self.parts.update((i, bytes([b])) for b, i in table.bytes_.items())
        self.parts[table.unknown] = " ⁇ ".encode()

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.parts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def coders(table: PieceTable) -> tuple[LatticeEncoder, LatticeDecoder]:
    """Encoder and decoder of a piece table; a worker's tasks share them and the words they have seen."""
    made = LatticeEncoder(table), LatticeDecoder(table)
    gc.freeze()  # the tables stay; looking through them again and again would double the time
    return made


def portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about TEXT_AT_ONCE characters."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= TEXT_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def with_pieces(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``decoded``, the text read back from the ids.

    A null text counts as empty.  Existing columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("piece_ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = coders(shared.value)
        for texts in chain.from_iterable(map(portions, batches)):
            ids = encoder.encode(texts)
            yield pd.DataFrame({"piece_ids": ids, "decoded": [decoder.decode(i) for i in ids]})

    coded = docs.withColumn("_coded", encode(F.coalesce("text", F.lit(""))))
    ids = F.col("_coded.piece_ids")
    return coded.withColumns({"piece_ids": ids, "n_pieces": F.size(ids), "decoded": F.col("_coded.decoded")}).drop("_coded")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every stored document, and the text they decode to."""
    table = read_piece_table(tokenizer_path("piece_bpe_32k.model"))
    return with_pieces(documents(spark, data_dir).select("doc_id", "text"), table).drop("text")
