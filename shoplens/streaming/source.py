"""The click log and the order feed read as streams.

A table arrives as Parquet files, either as a folder ``<folder>/<table>.parquet/``
that new files land in, or as a single file ``<folder>/<table>.parquet``.  Files
are taken in arrival order, under the declared schema (a stream cannot infer one),
and the label clean-up of the load is applied.

A micro-batch takes files up to a number of bytes, however many they are.  Each one
has a fixed cost, since all state is committed at its end; a backlog of many small
files would otherwise pay it once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.labels import clean_labels
from shoplens.paths import is_directory
from shoplens.schemas import TABLES

#: Size of the files that one micro-batch takes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """``table`` as a stream of its raw rows, labels cleaned."""
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(TABLES[table].schema).option("maxBytesPerTrigger", bytes_per_batch)
    path = f"{folder}/{table}.parquet"
    if is_directory(spark, path):
        raw = reader.parquet(path)
    else:
        raw = reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return clean_labels(raw, TABLES[table].label_columns)


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL matching NULL) count once, however late.

    No watermark: a repeat is recognised whenever it arrives, so the state
    holds every distinct row; keep it in the RocksDB state store, which spills
    to local disk and checkpoints to the shared folder.
    """
    return stream.dropDuplicates(stream.columns)
