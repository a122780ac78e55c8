"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is plainly written.  A pattern takes the longest run of
digits, so a number with other digits in front of it is missed; for those a
character-level bidirectional LSTM with CRF transitions, trained on labelled spans,
proposes where a span begins and ends.  It reads overlapping windows around every
digit or @ that no pattern has explained (each kind needs one of them), and the
proposals of all windows of a text are reconciled: the longest come first and none
overlap.  A proposal must pass the same checks as a pattern's match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents, hashed_sample
from railtally.llm.span_tagger import WINDOW, SpanTagger
from railtally.util import ship_package

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 4000
"""Documents the model is trained on; every document is searched."""

SAMPLE_WINDOWS = 3000
MAX_CACHED_WINDOWS = 50_000

Span = tuple[int, int, int]  # kind, start, end

# Possessive digits and the look-behind change no match; they keep long runs linear.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EVIDENCE = re.compile(r"[0-9@]")
_MARGIN = 24


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _holds(kind: int, found: str) -> bool:
    """Whether a match of the kind's pattern passes the kind's check."""
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    if kind == 2:
        digits = _digits(found)
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == 0 or 8 <= len(_digits(found)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses from each @ outwards, which reads a long run of letters only once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield 0, start, end
        at = text.find("@", max(at + 1, end))


def pattern_matches(text: str) -> list[Span]:
    """Every match of the four patterns, whether or not it passes the kind's check."""
    found = list(_emails(text))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text)]
    return found


def base_spans(text: str) -> list[Span]:
    """Spans by pattern, sorted by kind and position; matches that fail their check are dropped."""
    return [(k, a, b) for k, a, b in pattern_matches(text) if _holds(k, text[a:b])]


_WHOLE = (re.compile(r"[A-Za-z0-9._%+-]+@" + _DOMAIN.pattern), _IP, _CARD, _PHONE)


def _acceptable(kind: int, text: str) -> bool:
    return bool(_WHOLE[kind].fullmatch(text)) and _holds(kind, text)


def unexplained_windows(text: str, base: list[Span]) -> list[int]:
    """Starts of overlapping windows around each digit or @ outside ``base``."""
    starts: list[int] = []
    covered = sorted((a, b) for _, a, b in base)
    i = at = 0
    while m := _EVIDENCE.search(text, at):
        at = m.start()
        while i < len(covered) and covered[i][1] <= at:
            i += 1
        if i < len(covered) and covered[i][0] <= at:
            at = covered[i][1]
            continue
        # The next window starts half a window on, so any shorter span lies whole in one.
        starts.append(max(0, at - _MARGIN))
        at = starts[-1] + WINDOW // 2 + _MARGIN
    return starts


def labelled_runs(labels: np.ndarray) -> list[Span]:
    """Runs of one kind in a window's labels; label 0 is none, 1 the first kind."""
    cuts = np.flatnonzero(np.diff(labels)) + 1
    bounds = [0, *cuts.tolist(), len(labels)]
    return [(int(labels[a]) - 1, a, b) for a, b in zip(bounds, bounds[1:]) if labels[a]]


def reconcile(proposed: list[Span], base: list[Span]) -> list[Span]:
    """Base spans and those proposals, longest first, that overlap none kept before; sorted."""
    kept: list[Span] = []
    for k, a, b in sorted(set(proposed), key=lambda s: (s[1] - s[2], s)):
        if all(b <= c or d <= a for _, c, d in (*base, *kept)):
            kept.append((k, a, b))
    return sorted(base + kept)


def training_windows(texts: list[str], limit: int = SAMPLE_WINDOWS) -> tuple[list[str], np.ndarray]:
    """Windows around digits and @, with labels from the patterns' matches.

    Some windows get stray digits before a span, the case that patterns miss.
    """
    rng = np.random.default_rng(3)
    windows, labels = [], []
    for text in texts:
        spans = [s for s in pattern_matches(text) if s[0] != 2 or 16 <= len(_digits(text[s[1] : s[2]])) <= 19]
        marks = np.zeros(len(text), np.int8)
        for kind, a, b in spans:
            marks[a:b] = kind + 1
        for start in unexplained_windows(text, [])[:50]:
            piece, mark = text[start : start + WINDOW], marks[start : start + WINDOW]
            at = int(np.argmax(mark > 1))
            if mark.any() and mark[at] > 1 and rng.random() < 0.4:
                stray = str(rng.integers(1, 999)) + " "
                piece = (piece[:at] + stray + piece[at:])[:WINDOW]
                mark = np.concatenate([mark[:at], np.zeros(len(stray), np.int8), mark[at:]])[:WINDOW]
            windows.append(piece)
            labels.append(np.pad(mark, (0, WINDOW - len(mark))))
    if len(windows) > limit:
        keep = rng.permutation(len(windows))[:limit]
        windows, labels = [windows[i] for i in keep], [labels[i] for i in keep]
    return windows, np.array(labels, np.int64).reshape(-1, WINDOW)


def train_tagger(docs: DataFrame) -> SpanTagger | None:
    """A tagger trained on a bounded sample of ``docs``; None if that holds no labelled span."""
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    windows, labels = training_windows([r.text for r in hashed_sample(texts, "doc_id", SAMPLE_DOCUMENTS).toLocalIterator()])
    if not labels.any():
        return None
    tagger = SpanTagger(len(KINDS) + 1)
    tagger.fit(windows, labels)
    return tagger


class Finder:
    """Finds the personal data of texts; equal windows are labelled once."""

    def __init__(self, tagger: SpanTagger | None) -> None:
        self.tagger = tagger
        self.known: dict[str, list[Span]] = {}

    def _label(self, windows: set[str]) -> None:
        new = [w for w in windows if w not in self.known]
        if len(self.known) > MAX_CACHED_WINDOWS:
            self.known.clear()
            new = list(windows)
        for at in range(0, len(new), 512):
            part = new[at : at + 512]
            for w, labels in zip(part, self.tagger.label(part)):
                self.known[w] = labelled_runs(labels[: len(w)])

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Base spans and all spans of each text."""
        base = [base_spans(t) for t in texts]
        if self.tagger is None:
            return [(b, b) for b in base]
        found = []
        for at in range(0, len(texts), 500):
            part = list(zip(texts[at : at + 500], base[at : at + 500]))
            starts = [unexplained_windows(t, b) for t, b in part]
            self._label({t[s : s + WINDOW] for (t, _), own in zip(part, starts) for s in own})
            for (text, own), places in zip(part, starts):
                proposed = []
                for s in places:
                    for kind, a, b in self.known[text[s : s + WINDOW]]:
                        if (a == 0 and s > 0) or (b == WINDOW and s + b < len(text)):
                            continue  # cut off here; another window has the rest
                        a, b = s + a, s + b
                        a, b = a + len(text[a:b]) - len(text[a:b].lstrip()), b - len(text[a:b]) + len(text[a:b].rstrip())
                        if _acceptable(kind, text[a:b]):
                            proposed.append((kind, a, b))
                found.append((own, reconcile(proposed, own) if proposed else own))
        return found


def _joined(spans: list[Span]) -> str:
    return ",".join("{}:{}:{}".format(KINDS[k], a, b) for k, a, b in spans)


def personal_spans(tagger: SpanTagger | None, text: str = "text") -> Column:
    """A struct column with ``base`` and ``spans``: kind:start:end, comma-joined, of each whole text.

    Positions count characters, the end is exclusive, and spans are sorted by kind
    and start.  A null text counts as empty.
    """

    @F.pandas_udf("base string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = Finder(tagger)
        for texts in batches:
            rows = [(_joined(base), _joined(spans)) for base, spans in finder.find(list(texts))]
            yield pd.DataFrame(rows, columns=["base", "spans"], dtype="object")

    return find(F.coalesce(F.col(text), F.lit("")))


def with_masked_text(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(tagger)
        for texts in batches:
            present = texts[texts.notna()]
            masked = [masked_text(t, spans) for t, (_, spans) in zip(present, finder.find(list(present)))]
            yield pd.Series(masked, index=present.index, dtype="object").reindex(texts.index, fill_value=None)

    return docs.withColumn("text", mask("text"))


def masked_text(text: str, spans: list[Span]) -> str:
    """``text`` without the characters of any span; overlapping spans become one mark."""
    parts, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], "<{}>".format(KINDS[kind].upper())]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every stored document: counts per kind and all positions."""
    ship_package(spark)
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = docs.withColumn("found", personal_spans(train_tagger(docs))).select("doc_id", "found.*")
    counts = [F.regexp_count("spans", F.lit(k + ":")).cast("long").alias("n_" + k) for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
