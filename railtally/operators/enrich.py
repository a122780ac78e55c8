"""Left enrichment of station totals and the JSON form of line lists.

Both joins are ``USING`` joins on the exact station text: the key comes once and
first, unmatched and null keys keep their total with null details, duplicate
right keys multiply the row and right-only keys are left out.  No broadcast is
forced: both sides are per-station tables whose size grows with the network, so
the optimizer's size estimate and adaptive execution choose between a broadcast
and a sort-merge join at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_station_file(totals: DataFrame, attributes: DataFrame, key: str = "STATION") -> DataFrame:
    """Totals left-joined to the traffic file's attributes on the exact station name."""
    return totals.join(attributes, on=key, how="left")


def join_station_lookup(totals: DataFrame, records: DataFrame, key: str = "station") -> DataFrame:
    """Totals left-joined to the station records the lookup service returned."""
    return totals.join(records, on=key, how="left")


def correspondence_json(df: DataFrame, column: str = "listCorrespondance") -> DataFrame:
    """Replace a list of lines, in place, by JSON object text a CSV file can hold.

    ``["1","3bis"]`` becomes ``{"listCorrespondance":["1","3bis"]}``; a null list
    becomes ``{}``.  Applied after the join, unmatched stations also get ``{}``.
    """
    return df.withColumn(column, F.to_json(F.struct(F.col(column).alias(column))))
