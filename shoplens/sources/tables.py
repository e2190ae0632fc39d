"""Reading the shop tables.

Tables live in one folder, one dataset per table (``<folder>/<table>.parquet``
by default).  Reads are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan of whatever a query asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLE_ORDER


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(folder, table, fmt))


def read_shop_tables(spark: SparkSession, folder: str, fmt: str = "parquet", tables=TABLE_ORDER) -> dict[str, DataFrame]:
    """The raw shop tables in ``folder``, keyed by table name."""
    return {t: read_table(spark, folder, t, fmt) for t in tables}
