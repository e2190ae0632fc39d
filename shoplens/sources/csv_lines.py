"""Loading delivered CSV files of the shop tables from their physical lines.

Input rows are lines: (source_file, table_name, line_no, line_text).  A file's first
line names its columns, in any order, so each file's header is read first and gives the
place of every column; it is then joined to the file's lines, which are parsed on their
own wherever they lie.  A file of any size spreads over the cluster.

A file loads only if its first line names exactly the columns of its table.  A line loads
if it has as many fields as the header and every value fits its column; an empty field is
NULL and text stays as written.  Everything else but empty lines and repeated headers is
set aside with its file, number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import store
from shoplens.schemas import TABLES
from shoplens.session import new_run_dir

BOM = "\ufeff"
#: Stands for a comma between fields while a line is split; Unicode keeps it free for such use.
_BETWEEN = "\uffff"

# ``$`` would also match before a final line break, so patterns end in ``\z``.
_PATTERNS = {
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    T.DecimalType: r"^[0-9]+(\.[0-9]{1,2})?\z",
    T.IntegerType: r"^-?[0-9]+\z",
    T.LongType: r"^-?[0-9]+\z",
    T.ByteType: r"^[01]\z",  # the coupon flag
}


def without_line_end(text: Column | str) -> Column:
    """The text without one trailing carriage return."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.endswith("\r"), F.substr(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def without_mark(text: Column) -> Column:
    """The text without a byte-order mark in front."""
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def split_fields(text: Column) -> Column:
    """The fields between commas outside double quotes, without the quotes that enclose them.

    Cut at its quotes, a line has every second piece inside quotes; only commas in the
    others separate fields.  The work grows in proportion to the line.
    """
    pieces = F.transform(F.split(text, '"'), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_BETWEEN))).otherwise(piece))
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.transform(F.split(F.array_join(pieces, '"'), _BETWEEN), lambda f: F.when(quoted(f), F.substr(f, F.lit(2), F.length(f) - 2)).otherwise(f))


def typed(field: str, dtype: T.DataType) -> str:
    """SQL for a text field's value, NULL where it does not fit."""
    pattern = _PATTERNS.get(type(dtype))
    return f"if({field} rlike r'{pattern}', try_cast({field} as {dtype.simpleString()}), null)" if pattern else field


#: The columns of all tables; those that share a name share a type.
COLUMNS = {c.name: c.dtype for spec in TABLES.values() for c in spec.columns}


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file whose first line names its table's columns: the line, their number and each column's place."""
    first = lines.where("line_no = 1").withColumn("header", without_mark(without_line_end("line_text"))).withColumn("names", split_fields(F.col("header")))
    declared = F.create_map(*(x for t, spec in TABLES.items() for x in (F.lit(t), F.array(*map(F.lit, sorted(spec.column_names))))))
    place = ", ".join(f"int(nullif(array_position(names, '{c}'), 0)) as {c}" for c in COLUMNS)
    return first.where(F.array_sort("names") == declared[F.col("table_name")]).select(
        F.col("source_file").alias("header_file"), F.col("table_name").alias("header_table"), "header",
        F.size("names").alias("width"), F.expr(f"struct({place})").alias("place"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Every line but empty ones and headers: its file, number, table and text, whether it
    ``loads``, and its values in the columns of all tables (NULL in those of other tables)."""
    text = without_line_end("line_text")
    text = F.when(F.col("line_no") == 1, without_mark(text)).otherwise(text)
    headers = file_headers(lines)
    same_file = (F.col("source_file") == F.col("header_file")) & (F.col("table_name") == F.col("header_table"))
    body = (
        lines.select("source_file", "line_no", "table_name", "line_text", text.alias("body"))
        .where("body <> ''")
        .join(headers, same_file, "left")
        .where("header is null or body <> header")
        .withColumn("fields", split_fields(F.col("body")))
    )
    texts = ", ".join(f"nullif(get(fields, place.{c} - 1), '') as {c}" for c in COLUMNS)
    values = [f"{typed(f'raw.{c}', dtype)} as {c}" for c, dtype in COLUMNS.items()]
    fits = " and ".join(["size(fields) = width", *(f"(raw.{c} is null or {c} is not null)" for c, dtype in COLUMNS.items() if type(dtype) in _PATTERNS)])
    return (
        body.selectExpr("source_file", "line_no", "table_name", "line_text", "fields", "width", f"struct({texts}) as raw")
        .selectExpr("*", *values)
        .selectExpr("source_file", "line_no", "table_name", "line_text", f"coalesce({fits}, false) as loads", *COLUMNS)
    )


def write_csv_tables(lines: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Parse ``lines`` into the new folder ``out_dir``; return the loaded ones, in the columns
    of all tables, and the catalogue entry of the lines set aside.

    Every line is parsed once, into ``lines``.  From there each table gets its own rows and
    columns, as ``<table>.parquet``.
    """
    rows = parse_csv_lines(lines)
    rows.write.partitionBy("loads", "table_name").parquet(f"{out_dir}/lines")
    parsed = lines.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/lines")
    own = {t: parsed.where(F.col("loads") & (F.col("table_name") == t)).select(*spec.column_names) for t, spec in TABLES.items()}
    rejected = parsed.where("not loads").select("source_file", "line_no", "line_text")
    store.in_parallel([lambda df=df, t=t: df.write.parquet(f"{out_dir}/{t}.parquet") for t, df in own.items()] + [lambda: rejected.write.parquet(f"{out_dir}/rejected")])
    return parsed.where("loads").select("source_file", "line_no", "table_name", *COLUMNS), store.entry(f"{out_dir}/rejected", rejected.schema)


def csv_file_lines(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """The numbered lines of CSV files, given the path or pattern of each table's files.

    Large files are read in blocks by many tasks.  The lines are stored once; a line's
    number is its place in its block after the lines of the file's earlier blocks.
    """
    path = new_run_dir(spark, "csv-lines")
    for table, files_of_table in files.items():
        (
            spark.read.option("lineSep", "\n").text(files_of_table)
            .select(F.lit(table).alias("table_name"), F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("at"), F.col("value").alias("line_text"))
            .write.mode("append").parquet(path)
        )
    lines = spark.read.parquet(path)
    earlier = Window.partitionBy("table_name", "source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("table_name", "source_file", "block").agg(F.min("at").alias("first"), F.count("*").alias("size")).select(
        "table_name", "source_file", "block", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    return lines.join(blocks, ["table_name", "source_file", "block"]).select("source_file", "table_name", (F.col("at") + F.col("shift")).alias("line_no"), "line_text")
