"""Merging a delivery of changed and new rows into the loaded tables.

Per table, parents first, the latest delivered row of each key is compared with the loaded
one.  A row that breaks a declared rule, or whose parent the merged tables do not have, is
set aside and leaves the loaded row as it is.  Any other row replaces the loaded one or is
added.  Keys are unique on both sides, so one full join per table is enough and no key
gathers many rows.  Loaded rows whose key cannot be in the delivery stay out of that join
and are not shuffled.

The merged tables appear together in one step.  Merging the same delivery again changes
nothing, so a rerun after a stop gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import store
from shoplens.functions.labels import clean_labels
from shoplens.functions.membership import mark_possible_matches
from shoplens.plans.load import CHANGE, COPIES, LOADED, OUTCOME, loaded_rows, row_checks, waves
from shoplens.schemas import TABLE_ORDER, TABLES


def latest_rows(delivered: DataFrame, table: str) -> DataFrame:
    """The row of each key from the greatest file and line."""
    spec = TABLES[table]
    rows = clean_labels(delivered.where(F.col("table_name") == table), spec.label_columns)
    latest = rows.groupBy(F.col(spec.key).alias("_key")).agg(F.max_by(F.struct(*spec.column_names), F.struct("source_file", "line_no")).alias("_new"))
    return latest.select("_new", "_new.*")


def merged_table(stored: DataFrame, delivered: DataFrame, table: str, parents: DataFrame | None) -> DataFrame:
    """The merged rows with their ``CHANGE`` (kept, unchanged, changed or added), and those set aside with a reason as ``OUTCOME``."""
    spec = TABLES[table]
    latest = latest_rows(delivered, table)
    reason = row_checks(spec)
    if parents is not None:
        child_col, _, parent_col = spec.parent
        missing = latest.select(F.col(child_col).alias("_parent")).distinct().join(parents.select(F.col(parent_col).alias("_parent")), "_parent", "left_anti")
        latest = latest.join(missing.withColumn("_orphan", F.lit(True)), F.col(child_col) == F.col("_parent"), "left")
        reason = reason.when(F.col("_orphan"), "orphan")
    latest = latest.select(F.col(spec.key).alias("_key"), "_new", reason.alias("_reason"))
    delivered_keys = delivered.where(F.col("table_name") == table).select(spec.key)
    stored = mark_possible_matches(stored, spec.key, delivered_keys, "_delivered")
    untouched = stored.where(~F.col("_delivered")).select(
        *spec.column_names, F.lit(1).cast("bigint").alias(COPIES), F.lit("kept").alias(CHANGE), F.lit(LOADED).alias(OUTCOME)
    )
    old = stored.where("_delivered").select(F.col(spec.key).alias("_old_key"), F.struct(*spec.column_names).alias("_old"))
    replaces = F.col("_new").isNotNull() & F.col("_reason").isNull()
    change = (
        F.when(~replaces, "kept").when(F.col("_old").isNull(), "added").when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("changed")
    )
    results = F.array(
        F.struct(F.when(replaces, F.col("_new")).otherwise(F.col("_old")).alias("row"), change.alias(CHANGE), F.lit(LOADED).alias(OUTCOME)),
        F.struct(F.when(F.col("_reason").isNotNull(), F.col("_new")).alias("row"), F.lit(None).cast("string").alias(CHANGE), F.col("_reason").alias(OUTCOME)),
    )
    both = old.join(latest, F.col("_old_key") == F.col("_key"), "full")
    merged = both.select(F.inline(results)).where("row is not null").select("row.*", F.lit(1).cast("bigint").alias(COPIES), CHANGE, OUTCOME)
    return merged.unionByName(untouched)


def merge_delivery(spark: SparkSession, folder: str, delivered: DataFrame, tables=TABLE_ORDER) -> DataFrame:
    """Merge ``delivered`` (rows as the CSV load returns them) into the loaded tables of ``folder``; counts per table."""
    version, known, entries = store.new_version(folder), store.catalogue(spark, folder), {}

    def write(table: str) -> None:
        parent = TABLES[table].parent
        parents = loaded_rows(spark, entries.get(parent[1], known[parent[1]])) if parent else None
        rows = merged_table(loaded_rows(spark, known[table]), delivered, table, parents)
        rows.write.partitionBy(OUTCOME).parquet(f"{version}/{table}")
        entries[table] = store.entry(f"{version}/{table}", rows.schema)

    for ready in waves(tables):
        store.in_parallel([lambda t=t: write(t) for t in ready])
    store.publish(spark, folder, entries)
    return reduce(DataFrame.unionByName, [merge_counts(t, store.read_entry(spark, entries[t])) for t in tables])


def merge_counts(table: str, rows: DataFrame) -> DataFrame:
    loaded, of = F.col(OUTCOME) == LOADED, lambda change: F.count_if(F.col(CHANGE) == change)
    return rows.agg(
        F.count_if(loaded & (F.col(CHANGE) != "added")).alias("rows_before"), of("added").alias("rows_added"), of("changed").alias("rows_changed"),
        of("unchanged").alias("rows_unchanged"), F.count_if(~loaded).alias("rows_quarantined"), F.count_if(loaded).alias("rows_after"),
    ).select(F.lit(table).alias("table_name"), "*")
