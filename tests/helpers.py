"""Row comparison and DuckDB helpers for the tests."""

from __future__ import annotations

import decimal

from shoplens.schemas import TABLE_ORDER


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def as_bag(rows) -> list[tuple]:
    """Rows as sorted tuples of normalised values, so order does not matter."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def as_list(rows) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in rows]


def duck_views(folder: str):
    """A DuckDB connection with the shop tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    for t in [*TABLE_ORDER, "order_extract_lines", "shop_csv_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
