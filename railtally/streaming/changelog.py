"""An exactly-once sink for streaming aggregates: one changelog folder per epoch.

In ``update`` mode each micro-batch emits the groups whose value changed.  The
sink writes them to a new ``log/epoch=<id>-<token>`` folder.  A micro-batch
replayed after a failure or a restart produces the same rows, so a reader takes
one committed attempt per epoch and nothing is counted twice; no folder is ever
deleted.  The current table is the latest version of every key: the newest
snapshot plus the epochs after it.  Every ``compact_every`` epochs the sink
folds the log into a new snapshot, so reading the table never scans more than
that many epochs plus one snapshot, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.util import attempt_name, commit_attempt, committed_attempts


def epochs(spark: SparkSession, path: str) -> dict[int, str]:
    """Epoch id -> one committed ``epoch=<id>-<token>`` folder under ``path``."""
    return committed_attempts(spark, path, "epoch")


def has_epochs(spark: SparkSession, path: str) -> bool:
    return bool(epochs(spark, path))


def read_epochs(spark: SparkSession, chosen: dict[int, str]) -> DataFrame:
    """The rows of the chosen epoch folders in one scan, with their epoch id."""
    folders = [chosen[e] for e in sorted(chosen)]
    rows = spark.read.parquet(*folders)
    return rows.withColumn(
        "epoch", F.regexp_extract(F.col("_metadata.file_path"), r"epoch=(\d+)-", 1).cast("bigint")
    )


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write ``df`` as a new attempt of epoch ``epoch_id`` under ``path`` and commit it."""
    name = attempt_name("epoch", epoch_id)
    df.write.mode("errorifexists").parquet("{}/{}".format(path.rstrip("/"), name))
    commit_attempt(df.sparkSession, path, name)


def _latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + v).alias(v) for v in values])


def current_table(
    spark: SparkSession,
    root: str,
    keys: list[str],
    values: list[str],
    schema: str,
    upto: int | None = None,
) -> DataFrame:
    """Each key's latest value up to epoch ``upto`` (all when None); keys may be null."""
    root = root.rstrip("/")
    snaps = {e: p for e, p in epochs(spark, root + "/snapshot").items() if upto is None or e <= upto}
    base = max(snaps) if snaps else -1
    logged = {e: p for e, p in epochs(spark, root + "/log").items() if e > base and (upto is None or e <= upto)}
    parts = []
    if snaps:
        parts.append(read_epochs(spark, {base: snaps[base]}).select(*keys, *values, "epoch"))
    if logged:
        parts.append(read_epochs(spark, logged).select(*keys, *values, "epoch"))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(log, keys, values)


class EpochChangelog:
    """``foreachBatch`` callable writing each micro-batch to its own epoch folder."""

    def __init__(
        self,
        root: str,
        keys: list[str],
        values: list[str],
        schema: str,
        compact_every: int = 50,
    ):
        self.root = root.rstrip("/")
        self.keys, self.values, self.schema = keys, values, schema
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.append(batch, epoch_id)

    def append(self, rows: DataFrame, epoch_id: int) -> None:
        """Write ``rows`` as epoch ``epoch_id``, folding the log into a snapshot when due."""
        write_epoch(rows, self.root + "/log", epoch_id)
        if self.compact_every and (epoch_id + 1) % self.compact_every == 0:
            spark = rows.sparkSession
            snapshot = current_table(spark, self.root, self.keys, self.values, self.schema, upto=epoch_id)
            write_epoch(snapshot, self.root + "/snapshot", epoch_id)


def latest_by_key(spark: SparkSession, root: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The current table written by an :class:`EpochChangelog` at ``root``."""
    return current_table(spark, root, keys, values, schema)
