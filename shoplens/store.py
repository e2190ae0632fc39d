"""Tables that change in one step.

A folder of tables has a small catalogue file that names where the rows of each table lie.
Writers put new rows into a folder of their own and then replace the catalogue by a rename.
Readers therefore see the tables as they were or as they are now, whole in both cases, and
a job that stops half-way leaves them as they were.  Earlier versions stay on disk for
readers that still use them; whoever owns the folder decides when they may go.

Only one job at a time should write to a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens import paths

CATALOGUE = "_tables.json"


def catalogue(spark: SparkSession, folder: str) -> dict[str, dict]:
    """What is known of each table in ``folder``: its rows' folder, its schema and what its writer noted."""
    return json.loads(paths.read_text(spark, f"{folder}/{CATALOGUE}") or "{}")


def new_version(folder: str) -> str:
    return f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def entry(path: str, schema: StructType, **notes) -> dict:
    return {"path": path, "schema": schema.jsonValue(), **notes}


def publish(spark: SparkSession, folder: str, entries: dict[str, dict]) -> None:
    """Make ``entries`` the current tables, beside those that ``folder`` already has."""
    paths.replace_text(spark, f"{folder}/{CATALOGUE}", json.dumps(catalogue(spark, folder) | entries))


def in_parallel(tasks: Iterable[Callable[[], object]], jobs: int = 8) -> list:
    """Submit independent Spark jobs at once, so that small ones share the cluster."""
    with ThreadPoolExecutor(max_workers=jobs) as pool:
        return [done.result() for done in [pool.submit(task) for task in tasks]]


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame], jobs: int = 8) -> str:
    """Write ``tables`` into ``folder``, where all of them appear at once; the folder of their rows."""
    version = new_version(folder)
    in_parallel([lambda name=name, df=df: df.write.parquet(f"{version}/{name}") for name, df in tables.items()], jobs)
    publish(spark, folder, {name: entry(f"{version}/{name}", df.schema) for name, df in tables.items()})
    return version


def read_entry(spark: SparkSession, found: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(found["schema"])).parquet(found["path"])


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_entry(spark, found) for name, found in catalogue(spark, folder).items()}


def inputs_of(spark: SparkSession, files: dict[str, str]) -> dict[str, str]:
    """A mark of each input's files by their names, sizes and times, without reading them."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(files.values()))
    names = "|".join(path.rsplit("/", 1)[-1].replace(".", "[.]") for path in files.values())
    found = (
        listed.select(F.regexp_extract("path", f".*/({names})(/|$)", 1).alias("input"), F.xxhash64("path", "length", "modificationTime").alias("mark"))
        .groupBy("input")
        .agg(F.concat_ws("-", F.count("*"), F.bit_xor("mark"), F.sum(F.col("mark").cast("decimal(38,0)"))).alias("mark"))
    )
    marks = {r.input: r.mark for r in found.collect()}
    return {name: marks.get(path.rsplit("/", 1)[-1], "") for name, path in files.items()}
