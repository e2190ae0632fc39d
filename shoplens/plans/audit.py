"""Data-quality jobs over the tables as given: the constraint audit and the
label clean-up report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import clean_labels, has_carriage_return
from shoplens.schemas import TABLE_ORDER, TABLES

# Child column → parent key checked by the audit, on the tables as given.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("web_sessions", "user_id", "shoppers", "user_id"),
    ("shop_events", "user_id", "shoppers", "user_id"),
    ("shop_orders", "user_id", "shoppers", "user_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
)


def _table_checks(table: str, df: DataFrame) -> DataFrame:
    """Duplicate-key, NOT NULL and length violations of one table, from one aggregate pass."""
    spec = TABLES[table]
    checks: list[tuple[str, str, F.Column]] = [
        ("duplicate_key", spec.key, F.count(F.lit(1)) - F.count_distinct(spec.key)),
    ]
    checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.not_null]
    checks += [("max_length", c, F.count_if(F.length(F.col(c)) > n)) for c, n in spec.bounded_strings]
    names = [f"c{i}" for i in range(len(checks))]
    wide = df.agg(*[expr.cast("bigint").alias(n) for (_, _, expr), n in zip(checks, names)])
    labels = F.array(
        *[F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"), F.col(n).alias("violations"))
          for (check, col, _), n in zip(checks, names)]
    )
    return wide.select(F.inline(labels)).select(F.lit(table).alias("table_name"), "check_name", "column_name", "violations")


def _foreign_key_check(child: str, col: str, parent: str, parent_col: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key has no parent row.

    Child keys are first counted per value (partial aggregation collapses a
    hot key before the shuffle), then anti-joined with the distinct parent keys.
    """
    per_key = raw[child].filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    parents = raw[parent].select(F.col(parent_col).alias(col)).distinct()
    missing = per_key.join(parents, col, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check_name"), F.lit(col).alias("column_name"), "violations"
    )


def constraint_audit(raw: dict[str, DataFrame], tables=TABLE_ORDER) -> DataFrame:
    """One row per declared check, zeros included, on the tables as given."""
    parts = [_table_checks(t, raw[t]) for t in tables]
    parts += [_foreign_key_check(c, col, p, pc, raw) for c, col, p, pc in FOREIGN_KEYS if c in tables and p in raw]
    return reduce(DataFrame.unionByName, parts)


def cleaned_columns(tables=TABLE_ORDER) -> list[tuple[str, str]]:
    return [(t, c) for t in tables for c in TABLES[t].label_columns]


def clean_labels_report(raw: dict[str, DataFrame], tables=TABLE_ORDER) -> DataFrame:
    """Rows changed per cleaned label column: rows whose value contains a carriage return."""
    parts = []
    for t in tables:
        cols = TABLES[t].label_columns
        if not cols:
            continue
        wide = raw[t].agg(*[F.count_if(has_carriage_return(c)).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows_changed")) for c in cols])
        parts.append(wide.select(F.inline(rows)).select(F.lit(t).alias("table_name"), "column_name", "rows_changed"))
    return reduce(DataFrame.unionByName, parts)


def cleaned_tables(raw: dict[str, DataFrame], tables=TABLE_ORDER) -> dict[str, DataFrame]:
    """Every table with its label columns cleaned; rows and other columns unchanged."""
    return {t: clean_labels(raw[t], TABLES[t].label_columns) for t in tables if TABLES[t].label_columns}


def constraint_audit_sql() -> str:
    """DuckDB statement of the audit over the raw tables, one SELECT per check."""
    parts = []
    for t in TABLE_ORDER:
        spec = TABLES[t]
        parts.append(
            f"SELECT '{t}' AS table_name, 'duplicate_key' AS check_name, '{spec.key}' AS column_name, "
            f"count(*) - count(DISTINCT {spec.key}) AS violations FROM {t}"
        )
        for c in spec.not_null:
            parts.append(f"SELECT '{t}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}")
        for c, n in spec.bounded_strings:
            parts.append(f"SELECT '{t}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}")
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{col}', count(*) FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        )
    return "\nUNION ALL ".join(parts)


CLEAN_LABELS_SQL = """
SELECT 'shoppers' AS table_name, 'channel' AS column_name, count(*) FILTER (WHERE contains(channel, chr(13))) AS rows_changed FROM shoppers
UNION ALL SELECT 'web_sessions', 'channel', count(*) FILTER (WHERE contains(channel, chr(13))) FROM web_sessions
UNION ALL SELECT 'shop_events', 'event_type', count(*) FILTER (WHERE contains(event_type, chr(13))) FROM shop_events
UNION ALL SELECT 'shop_events', 'channel', count(*) FILTER (WHERE contains(channel, chr(13))) FROM shop_events
UNION ALL SELECT 'shop_events', 'device_type', count(*) FILTER (WHERE contains(device_type, chr(13))) FROM shop_events
UNION ALL SELECT 'shop_orders', 'channel', count(*) FILTER (WHERE contains(channel, chr(13))) FROM shop_orders
UNION ALL SELECT 'order_lines', 'category', count(*) FILTER (WHERE contains(category, chr(13))) FROM order_lines
"""
