"""DuckDB statements of the reports, used to test the Spark jobs.

Each query's SQL is a constant beside its Spark code.  Those that read loaded
tables refer to ``l_<table>`` (and ``r_<table>`` for the resolved rows); this
module puts the load's common table expressions in front of them.  The raw
tables must be registered in DuckDB under their own names.
"""

from __future__ import annotations

from pathlib import Path

_LOAD_SQL_PATH = Path(__file__).parent / "plans" / "loaded_tables.sql"


def loaded_tables_sql() -> str:
    return _LOAD_SQL_PATH.read_text()


def over_loaded_tables(body: str) -> str:
    """A complete statement: the load's CTEs, then ``body`` as a derived table."""
    return f"{loaded_tables_sql()}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS result\n"
