"""Streaming ingestion of lookup-service replies into the station registry.

Reply files are read as they arrive.  Each micro-batch sends unusable replies
(failed status, or a body that is not a well-formed reply) to an error table,
and upserts the records of the usable ones by id into the registry, keeping the
version from the latest reply.  The upsert is idempotent, so replaying a
micro-batch after a restart from the checkpoint leaves the same registry, and
its error rows go to a new attempt folder of which readers take one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions import replies as R
from railtally.operators import nested
from railtally.plans.store import LATEST_STATION_RECORDS_SQL, RECORD_COLUMNS, upsert_station_records
from railtally.sinks.store import VersionedTable
from railtally.streaming.changelog import epochs, read_epochs, write_epoch
from railtally.streaming.validations import run_to_end

REPLY_SCHEMA = "reply_id bigint, endpoint string, request string, status int, body string, received_at timestamp_ntz"
ERROR_SCHEMA = "reply_id bigint, endpoint string, status int, error string, received_at timestamp_ntz"


def reply_stream(spark: SparkSession, source: str, files_per_trigger: int = 4) -> DataFrame:
    """New Parquet reply files of ``source`` as a stream, oldest first."""
    return (
        spark.readStream.schema(REPLY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(source)
    )


class ReplyIngest:
    """``foreachBatch`` handler splitting replies into registry upserts and errors."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        usable_flag = (F.col("status") == 200) & F.coalesce(
            R.well_formed(F.col("body"), F.col("endpoint")), F.lit(False)
        )
        errors = batch.where(~usable_flag).select(
            "reply_id",
            "endpoint",
            "status",
            F.coalesce(
                F.when(F.col("status") == 200, R.parse_error(F.col("body"), F.col("endpoint"))),
                F.concat(F.lit("status_"), F.col("status").cast("string")),
            ).alias("error"),
            "received_at",
        )
        write_epoch(errors, self.root + "/errors", epoch_id)
        records = nested.reply_records(batch.where(usable_flag), ["reply_id", "received_at"])
        upsert_station_records(spark, self.root + "/registry", records)


def ingest_replies(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    root: str,
    files_per_trigger: int = 4,
    stop_after_batches: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run (or resume) reply ingestion; returns (registry, error table)."""
    query = (
        reply_stream(spark, source, files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ReplyIngest(root))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query, stop_after_batches)
    registry = VersionedTable(spark, root.rstrip("/") + "/registry").read()
    if registry is None:
        registry = spark.createDataFrame(
            [],
            "id bigint, station string, reseau string, ville string, arrondissement bigint, traffic bigint, "
            "listCorrespondance array<string>, received_at timestamp_ntz",
        )
    chosen = epochs(spark, root.rstrip("/") + "/errors")
    errors = read_epochs(spark, chosen).drop("epoch") if chosen else spark.createDataFrame([], ERROR_SCHEMA)
    return registry.select(*RECORD_COLUMNS), errors


# The registry after all replies are ingested equals the batch one built from the log.
REPLY_INGEST_SQL = LATEST_STATION_RECORDS_SQL
