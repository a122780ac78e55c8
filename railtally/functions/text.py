"""Spelling keys for names that differ only by case, accents or spacing.

Spark has no Unicode canonical decomposition built in, so the key is computed
by a vectorized pandas UDF (Arrow batches).  Callers apply it to *distinct*
names only, a set far smaller than the rows that carry them.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")
# Hyphen characters folded to a space in town keys: hyphen-minus, hyphen, non-breaking hyphen.
_HYPHENS = re.compile("[-‐‑]")
_RIGHT_QUOTE = "’"


def strip_marks(text: str) -> str:
    """Canonical decomposition with combining marks removed."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def station_key(text: str | None) -> str | None:
    """Accents removed, white space runs collapsed, trimmed, upper-cased."""
    if text is None:
        return None
    return _SPACES.sub(" ", strip_marks(text)).strip().upper()


def town_key(text: str | None) -> str | None:
    """As :func:`station_key`, with ’ read as ' and hyphens as spaces, lower-cased."""
    if text is None:
        return None
    folded = _HYPHENS.sub(" ", strip_marks(text).replace(_RIGHT_QUOTE, "'"))
    return _SPACES.sub(" ", folded).strip().lower()


@F.pandas_udf(T.StringType())
def _station_key_udf(names: pd.Series) -> pd.Series:
    return names.map(station_key, na_action="ignore")


@F.pandas_udf(T.StringType())
def _town_key_udf(names: pd.Series) -> pd.Series:
    return names.map(town_key, na_action="ignore")


def station_name_key(c: Column) -> Column:
    return _station_key_udf(c)


def town_name_key(c: Column) -> Column:
    return _town_key_udf(c)
