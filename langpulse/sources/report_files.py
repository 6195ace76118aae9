"""The published report files, read back into one long table.

Each source lays its wide reports out in its own way: dates as ``M/d/yy`` or
``MM/dd/yyyy``, weekdays as names or numbers, zones in either case, counts as
``16`` or ``16.0``, blanks for none, totals among the months and the date in the
last column.  Columns are therefore found by their headings and cells by what
they say.  A line that can't be read (an impossible date, a count that is no
number, a missing field) is set aside with its file and text, so that nothing
gets lost unseen.

A report has one row per axis point, so the files are small.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates
from langpulse.operators.reports import DIMENSIONS
from langpulse.sources.readers import CSV_QUOTING

# Headings of the column that names a row; a total report may have none, or one without a name.
KEY_HEADINGS = {"total": ("", "label"), "day": ("date",), "month": ("month",),
                "weekday": ("week", "weekday", "day of week", "day_name"), "timezone": ("timezone", "zone")}
UNTRACKED = ("nodejs",)  # a column of zeros in the commit reports
YEAR_ROW = "(?i)^$|^(total|number)\\b"  # a month row that totals the year may have no label


def report_paths(folder: str, suffix: str = "") -> dict[tuple[str, str], str]:
    """Where a folder holds each source's reports: ``<source>/<dimension><suffix>``."""
    return {(source, dimension): f"{folder.rstrip('/')}/{source}/{dimension}{suffix}"
            for source in rules.SOURCES for dimension in DIMENSIONS}


def language_of(heading: str) -> str:
    """The language that a heading names: ``C#``, `` c#`` and ``c_sharp`` are one."""
    name = heading.strip().lower()
    return {column: language for language, column in rules.COLUMN_NAMES.items()}.get(name, name)


def bucket_of(dimension: str, key: Column) -> Column:
    """The bucket that a row's key names, in the text form of the long reports; NULL if it names none."""
    key = F.trim(key)
    if dimension == "day":
        return F.date_format(dates.parse_report_date(key), "yyyy-MM-dd")
    if dimension == "month":
        month = key.try_cast("int")
        return F.when(month.between(1, 12), month.cast("string"))
    if dimension == "weekday":
        names = F.array(*map(F.lit, map(str.lower, rules.WEEKDAY_NAMES)))
        position = F.array_position(names, F.lower(key)) - 1
        return F.when(key.rlike("^[0-6]$"), key).when(position >= 0, position.cast("string"))
    return F.when(key.rlike("^[A-Za-z]{3,4}$"), F.upper(key))


def read_report_lines(spark: SparkSession, path: str, dimension: str) -> DataFrame:
    """Every line of a report but headings, blanks and year totals.

    ``file``, ``text``, ``bucket``, ``cells`` (language and ``n``, NULL for a
    blank) and ``readable``.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")) \
        .where(F.trim("value") != "")
    first = lines.first()
    if first is None:
        raise ValueError(f"no headings in {path}")
    headings = next(csv.reader([first.text]))
    keys = [i for i, heading in enumerate(headings) if heading.strip().lower() in KEY_HEADINGS[dimension]]
    if len(keys) != 1 and (dimension != "total" or keys):
        raise ValueError(f"{path} has no single column of {KEY_HEADINGS[dimension]}: {headings}")
    languages = {i: language_of(heading) for i, heading in enumerate(headings)
                 if i not in keys and heading.strip().lower() not in UNTRACKED}
    schema = ", ".join(f"c{i} string" for i in range(len(headings))) + ", malformed string"
    fields = F.from_csv("text", schema, {"columnNameOfCorruptRecord": "malformed", "mode": "PERMISSIVE", **CSV_QUOTING})
    rows = lines.where(F.col("text") != first.text).withColumn("fields", fields)
    cell = {i: F.trim(F.col(f"fields.c{i}")) for i in range(len(headings))}
    number = {i: cell[i].try_cast("decimal(20,1)") for i in languages}
    counts = F.array(*[F.struct(F.lit(language).alias("language"), number[i].cast("bigint").alias("n"))
                       for i, language in languages.items()])
    readable = F.col("fields.malformed").isNull()
    for i, n in number.items():
        blank = F.coalesce(cell[i], F.lit("")) == ""
        readable &= blank | F.coalesce((n >= 0) & (n == F.floor(n)), F.lit(False))
    bucket = F.lit(None).cast("string")
    if dimension != "total":
        bucket = bucket_of(dimension, cell[keys[0]])
        readable &= bucket.isNotNull()
    if dimension == "month":
        rows = rows.where(~F.coalesce(cell[keys[0]], F.lit("")).rlike(YEAR_ROW))
    return rows.select("file", "text", bucket.alias("bucket"), counts.alias("cells"), readable.alias("readable"))


def import_reports(spark: SparkSession, paths: Mapping[tuple[str, str], str], unreadable_path: str) -> DataFrame:
    """All reports as ``source, dimension, bucket, language, n``, without zeros.

    Buckets are ISO dates, month numbers, weekdays from 0 (Monday) and zones in
    capitals.  Lines that can't be read are written to ``unreadable_path`` as
    Parquet: ``source, dimension, file, text``.
    """
    lines = None
    for (source, dimension), path in paths.items():
        found = read_report_lines(spark, path, dimension).select(
            F.lit(source).alias("source"), F.lit(dimension).alias("dimension"), "*")
        lines = found if lines is None else lines.unionByName(found)
    lines.where("NOT readable").select("source", "dimension", "file", "text").write.parquet(unreadable_path)
    return lines.where("readable").select("source", "dimension", "bucket", F.inline("cells")).where("n > 0")
