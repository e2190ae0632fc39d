"""Giving a delivered feed its declared columns and types.

Every declared column comes out in declared order and type.  A present column
is cast (a value that does not fit becomes NULL rather than failing the job,
and :func:`misfit_rows` lists the rows that lose one); an absent column gets its
declared default, or NULL where none is declared.  A present NULL stays NULL.

``spend_id`` is an auto-numbered key: when a spend feed arrives without it,
rows are numbered 1 to n in the order of (spend_date, channel, spend_usd).
The numbering does not put the table in one task: the feed is sorted with a
range-partitioned sort, each row gets its position inside its partition, and
a per-partition row count (one row per partition, so its size is bounded by
the partition count, not the data) gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schemas import TABLES, TableSpec
from shoplens.session import new_run_dir

# Sort order that numbers a spend feed delivered without its spend_id.
SPEND_ID_ORDER = ("spend_date", "channel", "spend_usd")

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position inside the partition below it.
_POSITION_BITS = 33


def declared_column(df: DataFrame, spec: TableSpec, name: str) -> SparkColumn:
    col = spec.column(name)
    if name in df.columns:
        return F.col(name).try_cast(col.dtype).alias(name)
    return F.lit(col.default).cast(col.dtype).alias(name)


def misfit_rows(df: DataFrame, table: str) -> DataFrame:
    """The rows of ``df`` holding a value that does not fit its declared type, with
    the names of those columns in ``misfits``.  Conforming turns these values into NULL."""
    spec = TABLES[table]
    present = [c for c in spec.column_names if c in df.columns]
    lost = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(spec.column(c).dtype).isNull(), F.lit(c)) for c in present]
    return df.withColumn("misfits", F.array_compact(F.array(*lost))).filter(F.size("misfits") > 0)


def number_rows(df: DataFrame, order_by, name: str) -> DataFrame:
    """``df`` with ``name`` = 1..n following ``order_by``; rows tied on it take consecutive numbers.

    The sorted rows are written once, to a new folder under the shared folder,
    so that the partition sizes and the positions come from the same data.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "numbering")
    (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS))
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition of the sort: small whatever the table's size.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1)).drop("_part", "_pos", "_offset")


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the declared columns of ``table``, typed and defaulted."""
    spec = TABLES[table]
    if table == "ad_spend" and "spend_id" not in df.columns:
        typed = df.select(*[declared_column(df, spec, c) for c in spec.column_names if c != "spend_id"])
        typed = number_rows(typed, list(SPEND_ID_ORDER), "spend_id")
        return typed.select(*spec.column_names)
    return df.select(*[declared_column(df, spec, c) for c in spec.column_names])
