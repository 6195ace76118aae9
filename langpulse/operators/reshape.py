"""Reshaping reports for charts and comparisons.

Axes (days, months, weekdays, zones) are tiny generated frames; series are
built per (source, language) as arrays aligned to an axis.  The language and
source grids come from generators over literal lists, never from a join of
everything with everything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, matching

# ------------------------------------------------------------------- axes


def _period_days(start: str, end: str) -> int:
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def day_axis(spark: SparkSession, start: str = rules.PERIOD_START,
             end: str = rules.PERIOD_END) -> DataFrame:
    """``(pos, date)`` for every day of the period, pos 0 = the first day."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return spark.range(1).select(F.posexplode(days).alias("pos", "date")).select(
        F.col("pos").cast("int").alias("pos"), "date"
    )


def labelled_axis(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """``(pos, label)`` for a fixed list of labels."""
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(x) for x in labels])).alias("pos", "label")
    ).select(F.col("pos").cast("int").alias("pos"), "label")


def zones_named(state_zones: DataFrame,
                zone_names: Mapping[str, str] = rules.STATE_ZONE_NAMES,
                order: Sequence[str] = rules.ZONE_ORDER) -> DataFrame:
    """``(pos, label)`` of the mainland zones named on at least one state line."""
    value = F.col("value")
    names = F.split(value.substr(F.lit(3), F.length(value)), ",")
    named = state_zones.select(F.explode(names).alias("raw")).select(
        matching.strip_ws(F.col("raw")).alias("name"))
    label = None
    for name, zone in zone_names.items():
        label = F.when(F.col("name") == name, zone) if label is None else label.when(F.col("name") == name, zone)
    pos = None
    for i, zone in enumerate(order):
        pos = F.when(F.col("label") == zone, i) if pos is None else pos.when(F.col("label") == zone, i)
    return (named.select(label.alias("label")).where(F.col("label").isNotNull()).distinct()
            .select(pos.cast("int").alias("pos"), "label"))


def calendar_axis(state_zones: DataFrame, start: str = rules.PERIOD_START,
                  end: str = rules.PERIOD_END) -> DataFrame:
    """All report axes as ``(axis, pos, label)``."""
    spark = state_zones.sparkSession
    days = day_axis(spark, start, end).select(
        F.lit("day").alias("axis"), "pos", dates.us_date_key(F.col("date")).alias("label"))
    months = labelled_axis(spark, rules.MONTH_NAMES).select(F.lit("month").alias("axis"), "pos", "label")
    weekdays = labelled_axis(spark, rules.WEEKDAY_NAMES).select(F.lit("weekday").alias("axis"), "pos", "label")
    zones = zones_named(state_zones).select(F.lit("zone").alias("axis"), "pos", "label")
    return days.unionByName(months).unionByName(weekdays).unionByName(zones)


def source_language_grid(spark: SparkSession, sources: Sequence[str] = rules.SOURCES,
                         vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Every (source, language) pair, generated from the two literal lists."""
    return (spark.range(1)
            .select(F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
            .select("source", F.explode(F.array(*[F.lit(v) for v in vocabulary])).alias("language")))


def language_list(spark: SparkSession, vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in vocabulary])).alias("language"))


# ----------------------------------------------------------------- series


def axis_position(axis: str, start: str = rules.PERIOD_START,
                  end: str = rules.PERIOD_END) -> tuple[Column, int]:
    """Position expression over ``event_date``/``timezone`` and the axis length."""
    d = F.col("event_date")
    if axis == "day":
        return F.datediff(d, F.lit(start).cast("date")), _period_days(start, end)
    if axis == "month":
        return dates.month_number(d) - 1, 12
    if axis == "weekday":
        return dates.weekday_number(d), 7
    if axis == "zone":
        pos = None
        for i, zone in enumerate(rules.ZONE_ORDER):
            test = F.col("timezone") == zone
            pos = F.when(test, i) if pos is None else pos.when(test, i)
        return pos, len(rules.ZONE_ORDER)
    raise ValueError(f"unknown axis {axis!r}")


def series(counts: DataFrame, axis: str, fill_zero: bool = False,
           start: str = rules.PERIOD_START, end: str = rules.PERIOD_END) -> DataFrame:
    """One axis-aligned array of counts per source and tracked language.

    ``counts`` is ``(source, event_date, timezone, language, n)``.  Points off
    the axis are ignored; empty points are NULL, or 0 with ``fill_zero``.
    The array per pair is bounded by the axis length.
    """
    pos, length = axis_position(axis, start, end)
    staged = counts.select("source", "language", pos.alias("pos"), "n")
    staged = staged.where(F.col("pos").isNotNull() & (F.col("pos") >= 0) & (F.col("pos") < length))
    cells = staged.groupBy("source", "language", "pos").agg(F.sum("n").cast("bigint").alias("n"))
    # Every (source, language) pair enters as an empty point, so pairs without
    # mentions still get a series; collect_list skips the NULL entries.
    grid = source_language_grid(counts.sparkSession).select(
        "source", "language", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("bigint").alias("n"))
    entry = F.when(F.col("pos").isNotNull(), F.struct(F.col("pos").cast("int").alias("pos"), "n"))
    points = cells.select("source", "language", F.col("pos").cast("int").alias("pos"), "n").unionByName(
        grid).groupBy("source", "language").agg(F.map_from_entries(F.collect_list(entry)).alias("points"))

    def cell(i: Column) -> Column:
        value = F.try_element_at(F.col("points"), i)
        return F.coalesce(value, F.lit(0).cast("bigint")) if fill_zero else value

    values = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), cell)
    return points.select("source", "language", values.cast("array<bigint>").alias("counts"))


# ------------------------------------------------------- shares and ranks


def source_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source", "language").agg(F.sum("n").cast("bigint").alias("n"))


def language_share(counts: DataFrame) -> DataFrame:
    totals = source_totals(counts)
    whole = F.sum("n").over(Window.partitionBy("source"))
    return totals.select("source", "language", "n", (F.col("n") / whole).cast("double").alias("share"))


def language_rank(counts: DataFrame) -> DataFrame:
    totals = source_totals(counts)
    rank = F.rank().over(Window.partitionBy("source").orderBy(F.desc("n")))
    return totals.select("source", "language", "n", rank.cast("int").alias("rank"))


def monthly_share(counts: DataFrame) -> DataFrame:
    monthly = counts.groupBy("source", dates.month_number(F.col("event_date")).alias("month"),
                             "language").agg(F.sum("n").cast("bigint").alias("n"))
    whole = F.sum("n").over(Window.partitionBy("source", "month"))
    return monthly.select("source", "month", "language", "n",
                          (F.col("n") / whole).cast("double").alias("share"))


def zone_share(counts: DataFrame) -> DataFrame:
    zoned = counts.where(F.col("timezone").isNotNull()).groupBy("source", "timezone").agg(
        F.sum("n").cast("bigint").alias("n"))
    whole = F.sum("n").over(Window.partitionBy("source"))
    return zoned.select("source", "timezone", "n", (F.col("n") / whole).cast("double").alias("share"))


def compare_sources(counts: DataFrame, sources: Sequence[str] = rules.SOURCES,
                    vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """The sources' language totals side by side; 0 where a source has none."""
    # Each tracked language enters as an empty row, so languages without mentions keep a row.
    languages = language_list(counts.sparkSession, vocabulary).select(
        F.lit(None).cast("string").alias("source"), "language", F.lit(None).cast("bigint").alias("n"))
    rows = counts.select("source", "language", F.col("n").cast("bigint").alias("n")).unionByName(languages)
    return rows.where(F.col("language").isin(list(vocabulary))).groupBy("language").agg(*[
        F.coalesce(F.sum(F.when(F.col("source") == s, F.col("n"))), F.lit(0)).cast("bigint").alias(s)
        for s in sources])


def ask_hire_ratio(counts: DataFrame,
                   vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    side = compare_sources(counts, ("questions", "jobs"), vocabulary)
    ratio = F.when(F.col("jobs") != 0, F.col("questions") / F.col("jobs"))
    return side.select("language", "questions", "jobs", ratio.cast("double").alias("questions_per_job"))


# ----------------------------------------------------------- wide <-> long


def unpivot_report(wide: DataFrame, key: str,
                   vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Wide report back to ``(key, language, n)`` rows, zeros included."""
    columns = [rules.column_name(v) for v in vocabulary]
    long = wide.unpivot([key], columns, "column", "n")
    language = None
    for v in vocabulary:
        test = F.col("column") == rules.column_name(v)
        language = F.when(test, v) if language is None else language.when(test, v)
    return long.select(key, language.alias("language"), F.col("n").cast("bigint").alias("n"))


WEEKDAY_NUMBER = {name: i for i, name in enumerate(rules.WEEKDAY_NAMES)}


def normalize_wide(wide: DataFrame, key: str | None, dimension: str,
                   vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                   drop: Sequence[str] = ("nodejs",)) -> DataFrame:
    """Bring one wide report to the common layout.

    Output: ``dimension, bucket, <tracked languages in vocabulary order>``.
    Languages are found under any heading that names them (``" ruby"``,
    ``C#``, ``c_sharp``), extra columns such as ``nodejs`` are dropped, zones
    become upper case, day names become weekday numbers, dates become
    ``yyyy-MM-dd`` and counts such as ``16.0`` whole numbers.  Rows of the month
    report that total the year, labelled or not, are left out.  A day that is
    no date keeps its row under a NULL bucket.
    """
    renamed = wide.select(*[F.col(f"`{c}`").alias(rules.report_column(c)) for c in wide.columns])
    wanted = {rules.column_name(v): v for v in vocabulary}
    present = {c for c in renamed.columns}
    if key is None:
        bucket = F.lit(None).cast("string")
    else:
        k = F.col(f"`{rules.report_column(key)}`")
        if dimension == "timezone":
            bucket = F.upper(F.trim(k))
        elif dimension == "weekday":
            number = None
            for name, i in WEEKDAY_NUMBER.items():
                test = k.cast("string") == name
                number = F.when(test, str(i)) if number is None else number.when(test, str(i))
            bucket = F.coalesce(number, k.cast("string"))
        elif dimension == "day":
            bucket = F.date_format(dates.parse_report_date(k), "yyyy-MM-dd")
        else:
            bucket = k.cast("string")
        if dimension == "month":
            renamed = renamed.where(k.cast("string").try_cast("int").isNotNull())
    cells = [
        (F.col(f"`{c}`") if c in present else F.lit(None)).cast("string").try_cast("decimal(20,0)")
        .cast("bigint").alias(c) for c in wanted if c not in drop
    ]
    return renamed.select(F.lit(dimension).alias("dimension"), bucket.alias("bucket"), *cells)
