"""Versioned tables for jobs that update stored results in place.

A table lives in a root folder as ``v=<n>-<token>`` sub-folders.  An update
writes version ``n + 1`` into a new folder and never touches an existing one;
the version counts once its write has returned and a commit record names it
(:func:`railtally.util.commit_attempt`).  A job that dies mid-write leaves the
previous version readable, and a rerun writes a fresh attempt of the same
version.  Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.util import attempt_name, commit_attempt, committed_attempts


class VersionedTable:
    """A Parquet table whose updates are new, atomically committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> dict[int, str]:
        return committed_attempts(self.spark, self.root, "v")

    def version(self) -> int | None:
        versions = self._versions()
        return max(versions) if versions else None

    def read(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(versions[max(versions)]) if versions else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return the stored rows."""
        name = attempt_name("v", (self.version() or 0) + 1)
        target = "{}/{}".format(self.root, name)
        df.write.mode("errorifexists").parquet(target)
        commit_attempt(self.spark, self.root, name)
        return self.spark.read.parquet(target)
