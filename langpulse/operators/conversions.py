"""Conversions between exchanged report files and report tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates
from langpulse.operators import reports
from langpulse.sources import sinks


def day_report_from_lines(lines: DataFrame) -> DataFrame:
    """Parsed ``((MM/dd/yyyy, language), n)`` lines to the wide day report.

    One row per date, one column per tracked language (0 where the lines have
    none), ordered by date.  Repeated lines for a cell add up.  Languages count
    in any letter case.  A line that can't be read, or whose bucket is no date,
    stops the job: a report that lacks it would look complete.
    """
    line = F.concat_ws(", ", F.coalesce("bucket", F.lit("?")), F.coalesce("language", F.lit("?")))
    unreadable = F.raise_error(F.concat(F.lit("count line without a date, language or count: "), line))
    date = dates.parse_report_date(F.col("bucket"))
    readable = date.isNotNull() & F.col("language").isNotNull() & F.col("n").isNotNull()
    long = lines.select(F.when(readable, date).otherwise(unreadable.cast("date")).alias("date"),
                        F.lower(F.trim("language")).alias("language"), "n")
    return reports.pivot_report(long, "date").orderBy("date")


# Key columns of the wide reports and how their CSV text is typed in JSON.
KEY_TYPES = {"month": "int", "weekday": "int", "timezone": "string", "date": "string"}


def report_json_records(report: DataFrame, name: str,
                        key_types: Mapping[str, str] = KEY_TYPES) -> DataFrame:
    """A wide report read from CSV (with ``position``) as ``(report, position, record)``.

    Counts become JSON integers, key columns keep their CSV text (typed by
    ``key_types``), and language columns take the language names as keys.
    """
    columns = [c for c in report.columns if c != "position"]
    names = {rules.column_name(v) for v in rules.TRACKED_LANGUAGES}
    typed = report.select(
        "position",
        *[F.col(f"`{c}`").try_cast("bigint").alias(c) if rules.report_column(c) in names
          else F.col(f"`{c}`").try_cast(key_types.get(c, "string")).alias(c) for c in columns])
    return typed.select(F.lit(name).alias("report"), "position",
                        sinks.json_record(columns).alias("record"))
