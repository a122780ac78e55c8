"""Malformed-row handling for the text-typed inputs.

Reading with the declared schema and ``DROPMALFORMED`` makes the kept rows
depend on which columns a query reads (Spark parses only those).  Here the
check is explicit: a row is kept when each *checked* integer field is valid
(:func:`railtally.functions.validity.int_valid`), and the checked fields are
then typed.  The result is the same whatever a later step selects, and it can
be cached or checkpointed without changing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.validity import int_valid, out_of_range, parse_int


def _all_valid(checked: dict[str, int]):
    return reduce(lambda a, b: a & b, [int_valid(c, bits) for c, bits in checked.items()])


def keep_valid(df: DataFrame, checked: dict[str, int]) -> DataFrame:
    """Keep rows whose checked fields are null or well-formed; type those fields.

    ``checked`` maps a column to its declared width in bits (32 or 64).  Other
    columns pass unchanged, repeated rows stay.
    """
    kept = df.where(_all_valid(checked))
    return kept.select(
        [
            parse_int(c, checked[c]).alias(c) if c in checked else F.col(c)
            for c in df.columns
        ]
    )


def drop_malformed(df: DataFrame, measure: str = "NB_VALD") -> DataFrame:
    """The report's only filter: keep rows whose measure is empty or a 32-bit integer."""
    return keep_valid(df, {measure: 32})


def typed_validations(text: DataFrame) -> DataFrame:
    """The eight fact columns typed as declared, dropping rows with a bad integer field."""
    return keep_valid(text, {c: 32 for c in schemas.VALIDATION_INT_COLUMNS}).select(
        schemas.VALIDATION_COLUMNS
    )


def typed_stations(text: DataFrame) -> DataFrame:
    """The eleven dimension columns typed as declared (RANG, ARRONDISSEMENT int; TRAFFIC bigint)."""
    return keep_valid(text, {"RANG": 32, "TRAFFIC": 64, "ARRONDISSEMENT": 32}).select(
        schemas.STATION_COLUMNS
    )


def station_attributes(stations: DataFrame) -> DataFrame:
    """Network, station, town and district of the traffic rows with a valid district.

    Only ARRONDISSEMENT is checked, as it is the only integer the report reads.
    """
    return keep_valid(stations, {"ARRONDISSEMENT": 32}).select(
        "RESEAU", "STATION", "VILLE", "ARRONDISSEMENT"
    )


def malformed_rows(df: DataFrame, measure: str = "nb_vald") -> DataFrame:
    """Rows dropped by :func:`drop_malformed`, with why: out_of_range or not_integer."""
    m = F.col(measure)
    return df.where(~int_valid(m)).withColumn(
        "reason", F.when(out_of_range(m), F.lit("out_of_range")).otherwise(F.lit("not_integer"))
    )


def failing_fields(df: DataFrame, checked: dict[str, int], name: str = "failed") -> DataFrame:
    """Rows with at least one malformed checked field; ``name`` lists them, comma-joined."""
    flags = [F.when(~int_valid(c, bits), F.lit(c.lower())) for c, bits in checked.items()]
    listed = F.concat_ws(",", *flags)
    return df.where(~_all_valid(checked)).withColumn(name, listed)
