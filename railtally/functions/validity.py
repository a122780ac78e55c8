"""Column expressions that decide which raw text values are usable.

A declared integer field is *valid* when it is null, or an optional sign
followed by ASCII digits only whose value fits the declared width.  The regular
expression is needed on top of ``try_cast`` because Spark's cast trims spaces
and would accept a padded ``' 17'`` that the CSV reader of the declared schema
rejects.  All of these stay JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $: the latter also matches before a final line break.
_DIGITS = r"^[+-]?[0-9]+\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FRENCH_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, bits: int = 32) -> Column:
    """Typed value of a digits-only field, null when empty or malformed."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(c.rlike(_DIGITS), c.try_cast(target))


def is_int_text(c: str | Column, bits: int = 32) -> Column:
    """True when the field is sign-and-digits within range; null stays null."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return c.rlike(_DIGITS) & c.try_cast(target).isNotNull()


def int_valid(c: str | Column, bits: int = 32) -> Column:
    """True when the field is null or a well-formed integer of the given width."""
    c = _col(c)
    return c.isNull() | F.coalesce(is_int_text(c, bits), F.lit(False))


def malformed(c: str | Column, bits: int = 32) -> Column:
    """True when the field holds text that is not a well-formed integer."""
    return ~int_valid(c, bits)


def out_of_range(c: str | Column, bits: int = 32) -> Column:
    """True for sign-and-digits text whose value does not fit the width."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return c.rlike(_DIGITS) & c.try_cast(target).isNull()


def parse_day(c: str | Column) -> Column:
    """Calendar date of a ``YYYY-MM-DD`` or ``DD/MM/YYYY`` text; null otherwise.

    Impossible dates such as 2015-02-30 give null as well.  Once the pattern
    has fixed the exact shape, Spark's own date cast (much cheaper than a
    formatter) is exact; the French form is rearranged to ISO first.
    """
    c = _col(c)
    french_as_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))
    return (
        F.when(c.rlike(_ISO_DAY), c.try_cast("date"))
        .when(c.rlike(_FRENCH_DAY), french_as_iso.try_cast("date"))
    )


def measure(c: str | Column = "nb_vald") -> Column:
    """The validation count as int; only meaningful on rows where it is valid."""
    return _col(c).try_cast("int")
