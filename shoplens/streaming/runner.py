"""Running a streaming report until it has caught up, and reading its output.

Every running report has a small keyed aggregate (one row per stage, type,
device, day, week or channel) and writes the whole aggregate after each
micro-batch in place of its output table.
Readers always find the last complete one.  A rewrite is idempotent, so a batch
re-run after a stop leaves the same table;
the checkpoint records which files were taken, so a restart resumes without
losing or counting rows twice.  Event rows themselves are appended to a
Parquet table through the file sink, whose log makes appends exactly-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import store
from shoplens.paths import remove_own_folder

REPORT = "report"
#: Earlier outputs of a running stream that stay for readers who still use them.
KEPT_VERSIONS = 3


@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint of one running report under ``base``."""

    base: str

    @property
    def output(self) -> str:
        return f"{self.base.rstrip('/')}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.base.rstrip('/')}/_checkpoint"


def run_complete(spark: SparkSession, state: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> DataFrame:
    """Run ``state`` (a streaming aggregate) and return its latest complete output.

    ``trigger`` defaults to ``{"availableNow": True}``: take every file present,
    then stop.  Pass ``{"processingTime": "1 minute"}`` to keep it running; the
    call then returns once the query is stopped.
    """
    return _run_rewriting(spark, state, "complete", lambda batch, _: batch, state.schema, paths, trigger)


def run_distinct_users(spark: SparkSession, users: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> DataFrame:
    """Count the distinct ``user_id`` values of each group, as ``users``; the other columns name the group.

    Spark folds repeats inside each task before it shuffles them and looks them up in the state,
    so a busy user or a large group does not fill one partition.  The state keeps the first and
    the last micro-batch that had a user in a group, by the batch's time, which a re-run repeats.
    Where both are the same, the user is new to the group.

    The table has up to two rows for each group: the users counted before the last micro-batch,
    and those new in it.  A re-run of that batch replaces only the latter.
    """
    groups = [c for c in users.columns if c != "user_id"]
    seen = (
        users.withColumn("at", F.current_timestamp())
        .groupBy(*users.columns)
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    empty = spark.createDataFrame([], users.select(*groups, F.lit(0).cast("bigint").alias("users"), F.lit(0).cast("bigint").alias("batch")).schema)

    def add(batch: DataFrame, batch_id: int) -> DataFrame:
        new = batch.filter(F.col("first_at") == F.col("last_at")).groupBy(*groups).agg(F.count(F.lit(1)).alias("users"))
        before = store.read_tables(spark, paths.output).get(REPORT, empty).filter(F.col("batch") < batch_id)
        return new.withColumn("batch", F.lit(batch_id).cast("bigint")).unionByName(
            before.groupBy(*groups).agg(F.sum("users").alias("users")).withColumn("batch", F.lit(batch_id - 1).cast("bigint"))
        )

    counted = _run_rewriting(spark, seen, "update", add, empty.schema, paths, trigger)
    return counted.groupBy(*groups).agg(F.sum("users").alias("users"))


def _run_rewriting(spark: SparkSession, state: DataFrame, mode: str, table_of, schema, paths: StreamPaths, trigger: dict | None) -> DataFrame:
    """Run ``state``, replacing the output table by ``table_of(batch, batch_id)`` after each micro-batch."""
    earlier: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        earlier.append(store.write_tables(spark, paths.output, {REPORT: table_of(batch, batch_id)}))
        if len(earlier) > KEPT_VERSIONS:
            remove_own_folder(spark, earlier.pop(0))

    query = (
        state.writeStream.outputMode(mode)
        .foreachBatch(replace)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    if not store.catalogue(spark, paths.output):
        store.write_tables(spark, paths.output, {REPORT: spark.createDataFrame([], schema)})
    return store.read_tables(spark, paths.output)[REPORT]


def run_append(spark: SparkSession, rows: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``paths.output``; return the table."""
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(paths.output)
