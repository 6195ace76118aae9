"""Readers for the text formats the reports are exchanged in.

* headered CSV part files, read by column name and typed by a schema;
* headerless CSV part files read by field position, where every part file
  may repeat the header line;
* Latin-1 CSV with quoted multi-line fields;
* text part files of ``((bucket, 'language'), n)`` count lines;
* wide report CSV files, kept in file order.

Fields that do not parse become NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 quoting: a quote inside a quoted field is doubled.
CSV_QUOTING = {"quote": '"', "escape": '"'}


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV part files; columns found by header name, typed by ``schema``.

    Every field is read as text first, so the header decides which column is
    which, whatever the order in the file.  Empty fields are NULL.
    """
    raw = spark.read.options(header=True, **CSV_QUOTING).csv(path)
    return _typed(raw, schema)


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType,
                        header_marker: str | None = None) -> DataFrame:
    """Headerless CSV read by field position; drops every line whose first field is the marker.

    Part files that each start with a header line are read correctly, because
    each header is dropped by value (``header_marker`` defaults to the first
    field's name).
    """
    names = [f.name for f in schema.fields]
    marker = names[0] if header_marker is None else header_marker
    raw = spark.read.options(header=False, **CSV_QUOTING).schema(
        T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)
    rows = raw.where(~F.col(names[0]).eqNullSafe(marker))
    return _typed(rows, schema)


def _quoted_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """The records of CSV files as ``text``, and whether each is the ``first`` of its file.

    Quoted fields may hold line breaks.  A large file is read in blocks, by many
    tasks: a line break ends a record if the quotes before it in the file are
    even in number.  Only records that lie across the edge of a block are put
    together apart.
    """
    text = F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), text.alias("text")) \
        .withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit(""))))

    def quotes_before(window):
        return F.coalesce(F.sum("quotes").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes")) \
        .select("file", "block", quotes_before(Window.partitionBy("file").orderBy("block")).alias("earlier"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    # Record 0 of a block is the rest of a record that began in an earlier one.
    numbered = lines.join(F.broadcast(blocks), ["file", "block"]) \
        .withColumn("starts", (F.col("earlier") + quotes_before(in_block)) % 2 == 0) \
        .where(~F.col("starts") | ~F.col("text").isin("", "\r")) \
        .withColumn("record", F.sum(F.col("starts").cast("long")).over(in_block))

    def joined(rows: DataFrame, keys: list[str], order: list[str], *more) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct(*order, "text")))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda part: part.text), "\n").alias("text"), *more)

    pieces = joined(numbered, ["file", "block", "record"], ["line"], F.sum("quotes").alias("quotes")) \
        .withColumn("first", (F.col("block") == 0) & (F.col("record") == 1))
    across = (F.col("record") == 0) | (F.col("quotes") % 2 == 1)
    begun = F.sum((F.col("record") > 0).cast("long")).over(Window.partitionBy("file").orderBy("block", "record"))
    mended = joined(pieces.where(across).withColumn("begun", begun), ["file", "begun"], ["block", "record"],
                    F.max("first").alias("first"))
    return pieces.where(~across).select("text", "first").unionByName(mended.select("text", "first"))


def read_latin1_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """ISO-8859-1 CSV with a header and quoted multi-line fields; selects columns by name.

    An unquoted empty field is NULL and a quoted one is empty text: no field
    can hold the control character that is named as the only text for NULL.
    Quotes stand around whole fields only, and doubled within them.
    """
    options = {"multiLine": True, "nullValue": "\u0001", **CSV_QUOTING}
    names = spark.read.options(header=True, encoding="ISO-8859-1", **options).csv(path).columns
    records = _quoted_records(spark, path, "ISO-8859-1").where(~F.col("first"))
    fields = F.from_csv(F.regexp_replace("text", r"\r\z", ""), ", ".join(f"_{i} string" for i in range(len(names))),
                        {**options, "multiLine": "true", "lineSep": "\n"})
    return records.select(fields.alias("fields")).select("fields.*").toDF(*names) \
        .select(*[F.col(f"`{c}`") for c in columns])


# ((bucket, 'language'), n): bucket is quoted text or a bare integer.
_QUOTED = r"'[^']*'|\"[^\"]*\""
TUPLE_LINE = rf"^\s*\(\(\s*({_QUOTED}|-?[0-9]+)\s*,\s*({_QUOTED})\s*\)\s*,\s*([0-9]+)\s*\)\s*$"


def _unquote(col):
    return F.regexp_replace(col, r"^['\"]|['\"]$", "")


def read_tuple_text(spark: SparkSession, path: str) -> DataFrame:
    """Count lines ``((bucket, 'language'), n)`` as ``(bucket STRING, language, n BIGINT)``.

    Blank lines are skipped; a line of any other shape gives a row of NULLs
    so that it can be found and counted rather than silently lost.
    """
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    v = F.col("value")
    return lines.select(
        _unquote(F.regexp_extract(v, TUPLE_LINE, 1)).alias("bucket"),
        _unquote(F.regexp_extract(v, TUPLE_LINE, 2)).alias("language"),
        F.regexp_extract(v, TUPLE_LINE, 3).try_cast("bigint").alias("n"),
    ).select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("bucket", "language")], "n")


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A wide report CSV with a header, all fields as text, plus its 0-based ``position``.

    ``monotonically_increasing_id`` grows with the file split and the line
    within it, so ordering by it restores file order; a report has one row per
    axis point, so numbering the rows in one task is bounded work.
    """
    raw = spark.read.options(header=True, **CSV_QUOTING).csv(path)
    order = F.monotonically_increasing_id()
    staged = raw.withColumn("_order", order)
    position = F.row_number().over(Window.orderBy("_order")) - 1
    return staged.withColumn("position", position.cast("int")).drop("_order")
