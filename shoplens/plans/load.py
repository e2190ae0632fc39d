"""Loading the six shop tables.

Per table, parents first:

1. clean the label columns (carriage-return rule of :mod:`shoplens.functions.labels`);
2. rows equal in every column, NULL matching NULL, count once;
3. a remaining row is set aside with the first reason that applies:
   ``null`` (a declared NOT NULL column is NULL), ``too_long`` (a string longer
   than declared), ``key_conflict`` (another remaining row has the same
   first-column value), ``orphan`` (its parent key matches no loaded parent row);
4. the rest is loaded.

Plan shape.  Few rows are repeated or break a rule between rows, so these are found first,
from few columns: keys with several rows, which differ if the smallest and largest hash of
them do, and parent keys without a loaded parent from the distinct keys alone.  Both are
folded inside each task before they are shuffled, which keeps an automated client that owns
a large share of the click log to one row per task.  Only rows that can be in one of those
two lists are then shuffled, to count repeats and to meet the lists.  All others are written
as they are read.

The loaded tables of a folder are kept in the shared folder with a mark of the files they
came from.  Reports read them from there, and a table is loaded again only after its files,
or those of a parent, have changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import store
from shoplens.functions.labels import clean_labels
from shoplens.functions.membership import mark_possible_matches
from shoplens.schemas import TABLE_ORDER, TABLES, TableSpec
from shoplens.session import LOAD_CONF, session_beside, shared_dir
from shoplens.sources.tables import read_shop_tables, table_path

REASONS = ("null", "too_long", "key_conflict", "orphan")

COPIES = "_copies"
REASON = "_reason"
#: The rows of a written table are laid out by what became of them: loaded, or a reason.
OUTCOME = "_outcome"
LOADED = "loaded"
#: What a later merge did to a loaded row.
CHANGE = "_change"


def _any(conds) -> F.Column:
    conds = list(conds)
    if not conds:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def row_checks(spec: TableSpec) -> F.Column:
    """Reason from the row's own values, or NULL: 'null' first, then 'too_long'."""
    is_null = _any(F.col(c).isNull() for c in spec.not_null)
    too_long = _any(F.length(F.col(c)) > n for c, n in spec.bounded_strings)
    return F.when(is_null, "null").when(too_long, "too_long")


class ShopLoad:
    """Lazy plan of the load over raw tables.

    ``raw`` maps table names to DataFrames as delivered.  ``loaded_parents``
    may supply already loaded parent tables (for instance read back from where
    a previous step wrote them); otherwise parents are planned from ``raw``.
    Nothing runs until an action on one of the returned DataFrames.
    """

    def __init__(self, raw: dict[str, DataFrame], loaded_parents: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.loaded_parents = dict(loaded_parents or {})

    def columns(self, table: str) -> list[str]:
        return list(self.raw[table].columns)

    def cleaned(self, table: str) -> DataFrame:
        return clean_labels(self.raw[table], TABLES[table].label_columns)

    def repeated_keys(self, table: str) -> DataFrame:
        """Keys with several rows, as ``_key``, and whether those rows are not all equal, as ``_conflict``."""
        cols = self.columns(table)
        # A hash skips NULLs, so their places are hashed too.
        whole_row = F.xxhash64(*cols, *(F.col(c).isNull() for c in cols))
        rows = self.cleaned(table).select(F.col(TABLES[table].key).alias("_key"), whole_row.alias("_row"))
        spread = rows.groupBy("_key").agg(F.min("_row").alias("_least"), F.max("_row").alias("_most"), F.count(F.lit(1)).alias("_rows"))
        return spread.where("_rows > 1").select("_key", (F.col("_least") != F.col("_most")).alias("_conflict"))

    def orphan_keys(self, table: str) -> DataFrame:
        """Parent keys used by ``table`` that no loaded parent row has, as ``_parent``."""
        child_col, parent_table, parent_col = TABLES[table].parent
        used = self.raw[table].select(F.col(child_col).alias("_parent")).distinct()
        return used.join(self.loaded(parent_table).select(F.col(parent_col).alias("_parent")), "_parent", "left_anti")

    def resolved(self, table: str, found: dict[str, DataFrame] | None = None) -> DataFrame:
        """Every distinct row with its reason (NULL for loaded rows) and copy count.

        ``found`` may hold the stored results of :meth:`repeated_keys` and :meth:`orphan_keys`.
        Rows that are in neither are then told apart before anything is shuffled.
        """
        spec, rows = TABLES[table], self.cleaned(table)
        if found is None:
            return self._compared(table, rows, self.rule_breakers(table))
        rows = mark_possible_matches(rows, spec.key, found["repeats"].select("_key"), "_listed")
        listed = F.col("_listed")
        if spec.parent is not None:
            rows = mark_possible_matches(rows, spec.parent[0], found["orphans"], "_listed_parent")
            listed = listed | F.col("_listed_parent")
        single = rows.where(~listed).select(*self.columns(table), F.lit(1).cast("bigint").alias(COPIES), row_checks(spec).alias(REASON))
        return self._compared(table, rows.where(listed), found).unionByName(single)

    def _compared(self, table: str, rows: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
        """``rows`` with repeats counted and every check applied."""
        spec, cols = TABLES[table], self.columns(table)
        # Copies fold inside each task, so one row repeated across a third of the table moves as one row per task.
        rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
        rows = rows.join(found["repeats"].where("_conflict"), F.col(spec.key) == F.col("_key"), "left")
        reason = row_checks(spec).when(F.col("_conflict"), "key_conflict")
        if spec.parent is not None:
            rows = rows.join(found["orphans"].withColumn("_orphan", F.lit(True)), F.col(spec.parent[0]) == F.col("_parent"), "left")
            reason = reason.when(F.col("_orphan"), "orphan")
        return rows.select(*cols, COPIES, reason.alias(REASON))

    def rule_breakers(self, table: str) -> dict[str, DataFrame]:
        found = {"repeats": self.repeated_keys(table)}
        return found | ({"orphans": self.orphan_keys(table)} if TABLES[table].parent else {})

    def loaded(self, table: str) -> DataFrame:
        """The loaded rows of ``table``, with the input's columns and types."""
        if table in self.loaded_parents:
            return self.loaded_parents[table]
        return self.resolved(table).where(F.col(REASON).isNull()).select(*self.columns(table))

    def quarantined(self, table: str) -> DataFrame:
        """Rows set aside, with their full values and the reason."""
        return (
            self.resolved(table)
            .filter(F.col(REASON).isNotNull())
            .select(*self.columns(table), F.col(REASON).alias("reason"))
        )

    def counts(self, table: str) -> DataFrame:
        return load_counts(table, self.resolved(table))

    def all_counts(self, tables=TABLE_ORDER) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.counts(t) for t in tables])

    def quarantine_listing(self, tables=TABLE_ORDER) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [quarantine_listing(t, self.quarantined(t)) for t in tables],
        )


def load_counts(table: str, resolved: DataFrame) -> DataFrame:
    """One row of read, repeated, quarantined and loaded counts from a resolved table."""
    bad = F.col(REASON).isNotNull()
    agg = resolved.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(bad).alias("rows_quarantined"),
        F.count_if(~bad).alias("rows_loaded"),
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("rows_repeated"),
        "rows_quarantined",
        "rows_loaded",
    )


def quarantine_listing(table: str, quarantined: DataFrame) -> DataFrame:
    key = TABLES[table].key
    return quarantined.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        "reason",
    )


def waves(tables) -> Iterator[list[str]]:
    """``tables`` in groups that do not wait for each other, parents first."""
    waiting = list(tables)
    while waiting:
        ready = [t for t in waiting if not TABLES[t].parent or TABLES[t].parent[1] not in waiting]
        yield ready
        waiting = [t for t in waiting if t not in ready]


def _write_table(spark: SparkSession, plan: ShopLoad, table: str, version: str, notes: dict) -> dict:
    """Write one table's rows once, laid out by outcome, and return its catalogue entry."""
    found = {}
    for name, keys in plan.rule_breakers(table).items():
        # Stored, the short lists have a known size, by which Spark chooses how to join them.
        keys.write.parquet(f"{version}/_{name}/{table}")
        found[name] = spark.read.schema(keys.schema).parquet(f"{version}/_{name}/{table}")
    rows = plan.resolved(table, found).withColumn(OUTCOME, F.coalesce(REASON, F.lit(LOADED))).drop(REASON)
    rows.write.partitionBy(OUTCOME).parquet(f"{version}/{table}")
    return store.entry(f"{version}/{table}", rows.schema, **notes)


def write_loaded_tables(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, tables=TABLE_ORDER, inputs: dict[str, str] | None = None) -> None:
    """Run the load for ``tables`` and make the results the current tables of ``out_dir``.

    Parents come first, and tables that do not wait for each other are written together.
    Children are checked against their parent as written, among ``tables`` or already in
    ``out_dir``.  All tables appear at once when the last one is written, so a rerun after
    a stop replaces them and never appends.
    """
    out_dir = out_dir.rstrip("/")
    version, entries = store.new_version(out_dir), {}
    for ready in waves(tables):
        known = {**store.catalogue(spark, out_dir), **entries}
        parents = {t: loaded_rows(spark, known[t]) for t in {TABLES[t].parent[1] for t in ready if TABLES[t].parent}}
        plan = ShopLoad(raw, loaded_parents=parents)
        notes = [{"inputs": (inputs or {}).get(t)} for t in ready]
        written = store.in_parallel([lambda t=t, n=n: _write_table(spark, plan, t, version, n) for t, n in zip(ready, notes)])
        entries |= dict(zip(ready, written))
    store.publish(spark, out_dir, entries)


def raw_tables(spark: SparkSession, folder: str, tables=TABLE_ORDER) -> dict[str, DataFrame]:
    """The raw tables in ``folder``, read in pieces small enough for the load to fold in memory."""
    return read_shop_tables(session_beside(spark, LOAD_CONF), folder, tables=tables)


def loaded_rows(spark: SparkSession, entry: dict) -> DataFrame:
    """The loaded rows of a written table, without what the load noted about them."""
    rows = store.read_entry(spark, entry)
    if OUTCOME not in rows.columns:  # replaced since by a plain table
        return rows
    return rows.where(F.col(OUTCOME) == LOADED).drop(COPIES, CHANGE, OUTCOME)


def _written_rows(spark: SparkSession, out_dir: str, tables) -> dict[str, DataFrame]:
    """Written rows as :meth:`ShopLoad.resolved` gives them."""
    known = store.catalogue(spark, out_dir.rstrip("/"))
    return {t: store.read_entry(spark, known[t]).withColumn(REASON, F.nullif(F.col(OUTCOME), F.lit(LOADED))).drop(OUTCOME) for t in tables}


def written_counts(spark: SparkSession, out_dir: str, tables=TABLE_ORDER) -> DataFrame:
    return reduce(DataFrame.unionByName, [load_counts(t, rows) for t, rows in _written_rows(spark, out_dir, tables).items()])


def written_quarantine(spark: SparkSession, out_dir: str, tables=TABLE_ORDER) -> DataFrame:
    """Every row set aside, by table, key and reason; the full rows are in ``quarantined_tables``."""
    rows = quarantined_tables(spark, out_dir, tables)
    return reduce(DataFrame.unionByName, [quarantine_listing(t, df) for t, df in rows.items()])


def quarantined_tables(spark: SparkSession, out_dir: str, tables=TABLE_ORDER) -> dict[str, DataFrame]:
    rows = _written_rows(spark, out_dir, tables)
    return {t: df.where(F.col(REASON).isNotNull()).drop(COPIES, CHANGE).withColumnRenamed(REASON, "reason") for t, df in rows.items()}


def read_loaded_tables(spark: SparkSession, out_dir: str, tables=TABLE_ORDER) -> dict[str, DataFrame]:
    known = store.catalogue(spark, out_dir.rstrip("/"))
    return {t: loaded_rows(spark, known[t]) for t in tables}


def with_parents(tables) -> list[str]:
    """``tables`` and all tables their rows are checked against, parents first."""
    needed = set(tables)
    for t in reversed(TABLE_ORDER):
        if t in needed and TABLES[t].parent:
            needed.add(TABLES[t].parent[1])
    return [t for t in TABLE_ORDER if t in needed]


def kept_load(spark: SparkSession, folder: str, tables=TABLE_ORDER) -> str:
    """The folder that keeps the loaded tables of ``folder``, brought up to date for ``tables``."""
    home = f"{shared_dir(spark)}/shoplens/loaded-{sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    needed = with_parents(tables)
    inputs = store.inputs_of(spark, {t: table_path(folder, t) for t in needed})
    for t in needed:
        if TABLES[t].parent:
            inputs[t] += "/" + inputs[TABLES[t].parent[1]]
    known = store.catalogue(spark, home)
    stale = [t for t in needed if known.get(t, {}).get("inputs") != inputs[t]]
    if stale:
        write_loaded_tables(spark, raw_tables(spark, folder, stale), home, stale, inputs)
    return home


def kept_summary(spark: SparkSession, folder: str, name: str, table: str, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summary`` of a loaded table, computed once and kept beside the loaded tables until they change."""
    home = kept_load(spark, folder, [table])
    known = store.catalogue(spark, home)
    if known.get(name, {}).get("of") != known[table]["path"]:
        rows, path = summary(loaded_rows(spark, known[table])), f"{store.new_version(home)}/{name}"
        rows.write.parquet(path)
        store.publish(spark, home, {name: store.entry(path, rows.schema, of=known[table]["path"])})
        known = store.catalogue(spark, home)
    return store.read_entry(spark, known[name])
