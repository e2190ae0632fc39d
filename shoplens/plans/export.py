"""Writing report results as single CSV files.

Each result is a small aggregate, so it is written through one task: the
ordered result is coalesced to one partition (keeping its order), written to a
staging folder of this run, and its one part file is renamed onto
``result_<name>.csv``.  The rename replaces an older file of the same name, so
a rerun after a stop leaves exactly one file per result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.paths import rename
from shoplens.store import in_parallel

# Exported results: report name → export name (file result_<export>.csv).
EXPORTS: dict[str, str] = {
    "funnel": "funnel",
    "cart_abandonment": "cart_abandonment",
    "funnel_by_device": "funnel_device",
    "revenue_summary": "revenue_summary",
    "monthly_active_users": "mau",
    "dau_mau": "dau_mau",
    "monthly_arpu": "arpu",
    "cohort_retention_wide": "cohort_wide",
    "cohort_retention_long": "cohort_long",
    "channel_performance": "channels",
    "channel_revenue_share": "channel_revenue",
    "category_performance": "categories",
    "top_products": "top_10_products",
    "buyer_segments": "buyer_segments",
    "weekly_revenue": "weekly_trend",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text (no exponent), other columns as they are."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            text = F.col(f.name).cast("decimal(38,10)").cast("string")
            text = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
            cols.append(text.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _hadoop(spark: SparkSession):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    return jvm, conf


def write_single_csv(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Write ``df`` in its row order as one CSV file with a header line at ``target``."""
    jvm, conf = _hadoop(spark)
    parent = target.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    (
        csv_ready(df)
        .coalesce(1)
        .write.option("header", True)
        # Labels are written as they are; the writer would trim them otherwise.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(staging)
    )
    stage_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = stage_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if not parts:
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{staging}/part-header.csv"), True)
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        out.close()
        parts = [jvm.org.apache.hadoop.fs.Path(f"{staging}/part-header.csv")]
    dst = jvm.org.apache.hadoop.fs.Path(target)
    rename(spark, parts[0], dst)
    fs.delete(stage_path, True)


def export_results(spark: SparkSession, results: dict[str, DataFrame], out_dir: str, parallel_jobs: int = 8) -> DataFrame:
    """Write each result as ``result_<export>.csv`` and report data lines per file.

    ``results`` maps report names to ordered result DataFrames; reports not in
    :data:`EXPORTS` are ignored.  The files are independent small jobs, so up
    to ``parallel_jobs`` are submitted at once.  Counts are read back from the
    written files.
    """
    out_dir = out_dir.rstrip("/")
    written = [(export, f"{out_dir}/result_{export}.csv") for report, export in EXPORTS.items() if report in results]
    by_export = {export: report for report, export in EXPORTS.items()}
    in_parallel([lambda e=e, t=t: write_single_csv(spark, results[by_export[e]], t) for e, t in written], parallel_jobs)
    counts = [
        spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(export).alias("result_name"), "rows_written"
        )
        for export, path in written
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
