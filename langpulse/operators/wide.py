"""Wide reports in each source's own layout.

* commits: one row per bucket that has a mention, 0 in empty cells;
* questions: the whole axis (366 days, 12 months plus a total row, 7 day
  names, 4 zones), NULL in empty cells, ruby before c;
* jobs: one row per bucket holding a dated advert, matched or not, 0 in
  empty cells; the day report puts the date last.

Each builder takes the source's counted mentions (or, for jobs, the advert
bucket counts), so several wide reports built from one counts DataFrame
share its computation inside one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates
from langpulse.operators import reports, reshape
from langpulse.scope import STUDY, Scope
from langpulse.sources.sinks import json_record

QUESTION_ZONE_ROWS = ("PST", "CST", "MST", "EST")
KEYS = {"total": None, "day": "date", "month": "month", "weekday": "weekday", "timezone": "timezone"}


def position_in(col: str, order) -> Column:
    pos = None
    for i, value in enumerate(order):
        test = F.col(col) == value
        pos = F.when(test, i) if pos is None else pos.when(test, i)
    return pos


def commit_wide(counts: DataFrame, dimension: str, scope: Scope = STUDY) -> DataFrame:
    def pivot(long, key):
        return reports.pivot_report(long, key, scope.languages)

    if dimension == "total":
        return pivot(reports.total(counts), None)
    if dimension == "day":
        long = reports.by_day(counts).withColumnRenamed("event_date", "date")
        return pivot(long, "date").orderBy("date")
    if dimension == "month":
        return pivot(reports.by_month(counts), "month").orderBy("month")
    if dimension == "weekday":
        return pivot(reports.by_weekday(counts), "weekday").orderBy("weekday")
    if dimension == "timezone":
        wide = pivot(reports.by_timezone(counts), "timezone")
        return wide.orderBy(position_in("timezone", rules.ZONE_ORDER))
    raise ValueError(dimension)


def question_wide(counts: DataFrame, dimension: str, scope: Scope = STUDY) -> DataFrame:
    spark = counts.sparkSession

    def pivot(long, key):
        return reports.pivot_report(long, key, scope.question_order, fill_zero=False)

    if dimension == "total":
        wide = pivot(reports.total(counts), None)
        return wide.select(F.lit("Number Per Year").alias("label"), *wide.columns)
    def with_axis(long, key, axis):
        """Add one empty row per axis point, so every point gets a report row."""
        empty = axis.select(F.col(key), F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("bigint").alias("n"))
        return long.select(key, "language", "n").unionByName(empty)

    if dimension == "day":
        long = reports.by_day(counts).withColumnRenamed("event_date", "date")
        return pivot(with_axis(long, "date", reshape.day_axis(spark, scope.start, scope.end)), "date").orderBy("date")
    if dimension == "month":
        # Empty rows for the twelve months put every month on the report; one
        # rollup then yields the month rows and the total row in a single aggregate.
        axis = reshape.labelled_axis(spark, rules.MONTH_NAMES).select(
            (F.col("pos") + 1).cast("int").alias("month"), F.lit(None).cast("string").alias("language"),
            F.lit(None).cast("bigint").alias("n"))
        rows = reports.by_month(counts).unionByName(axis)
        rolled = rows.rollup("month").agg(
            *reports.pivot_cells(rows, scope.question_order, fill_zero=False),
            F.grouping("month").alias("is_total"))
        return rolled.orderBy("is_total", "month").drop("is_total")
    if dimension == "weekday":
        axis = reshape.labelled_axis(spark, rules.WEEKDAY_NAMES).select(F.col("label").alias("day_name"))
        wide = pivot(with_axis(reports.by_day_name(counts), "day_name", axis), "day_name")
        return wide.orderBy(position_in("day_name", rules.WEEKDAY_NAMES))
    if dimension == "timezone":
        axis = reshape.labelled_axis(spark, QUESTION_ZONE_ROWS).select(F.col("label").alias("timezone"))
        wide = pivot(with_axis(reports.by_timezone(counts), "timezone", axis), "timezone")
        return wide.orderBy(position_in("timezone", QUESTION_ZONE_ROWS))
    raise ValueError(dimension)


def job_wide(buckets: DataFrame, dimension: str, scope: Scope = STUDY) -> DataFrame:
    cells = reports.flag_cells(scope.languages)
    names = [rules.column_name(v) for v in scope.languages]
    if dimension == "total":
        return buckets.agg(*cells)
    if dimension == "day":
        wide = buckets.groupBy(F.col("event_date").alias("date")).agg(*cells)
        return wide.select(*names, "date").orderBy("date")
    if dimension == "month":
        month = dates.month_number(F.col("event_date")).alias("month")
        return buckets.groupBy(month).agg(*cells).orderBy("month")
    if dimension == "weekday":
        weekday = dates.weekday_number(F.col("event_date")).alias("weekday")
        return buckets.groupBy(weekday).agg(*cells).orderBy("weekday")
    if dimension == "timezone":
        zoned = buckets.where(F.col("timezone").isNotNull())
        return zoned.groupBy("timezone").agg(*cells).orderBy("timezone")
    raise ValueError(dimension)


LANGUAGE_COLUMNS = tuple(rules.column_name(v) for v in rules.TRACKED_LANGUAGES)


def wide_by_day_zone(counts: DataFrame) -> DataFrame:
    """Counted mentions pivoted to one row per (day, zone): NULL where a language has none."""
    cells = reports.pivot_cells(counts, rules.TRACKED_LANGUAGES, fill_zero=False)
    return counts.groupBy("event_date", "timezone").agg(*cells)


def all_dimensions(day_zone: DataFrame) -> DataFrame:
    """Wide rows of all five dimensions from one grouping-sets aggregate.

    ``day_zone`` has one row per (event_date, timezone) and one column per
    language.  Output: ``dimension, bucket, <languages>``; buckets are ISO
    dates, month and weekday (Monday = 0) numbers, zone codes, NULL for the
    total.  Rows with no zone are left out of the zone dimension only.  A cell
    is NULL when every contributing cell is NULL.
    """
    d = F.col("event_date")
    staged = day_zone.select(
        F.date_format(d, "yyyy-MM-dd").alias("day"), dates.month_number(d).cast("string").alias("month"),
        dates.weekday_number(d).cast("string").alias("weekday"), "timezone", *LANGUAGE_COLUMNS)
    buckets = ["day", "month", "weekday", "timezone"]
    sets = [[]] + [[b] for b in buckets]
    grouped = staged.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(b) for b in buckets]).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in LANGUAGE_COLUMNS],
        *[F.grouping(b).alias(f"g_{b}") for b in buckets])
    dimension, bucket = F.lit("total"), F.lit(None).cast("string")
    for b, name in zip(buckets, ["day", "month", "weekday", "timezone"]):
        kept = F.col(f"g_{b}") == 0
        dimension = F.when(kept, name).otherwise(dimension)
        bucket = F.when(kept, F.col(b)).otherwise(bucket)
    out = grouped.select(dimension.alias("dimension"), bucket.alias("bucket"), *LANGUAGE_COLUMNS)
    return out.where(~((F.col("dimension") != "total") & F.col("bucket").isNull()))


def report_axes(spark) -> DataFrame:
    """Every (dimension, bucket) of the full report axes, in the normalized bucket text."""
    days = reshape.day_axis(spark).select(
        F.lit("day").alias("dimension"), F.date_format("date", "yyyy-MM-dd").alias("bucket"))
    months = reshape.labelled_axis(spark, rules.MONTH_NAMES).select(
        F.lit("month").alias("dimension"), (F.col("pos") + 1).cast("string").alias("bucket"))
    weekdays = reshape.labelled_axis(spark, rules.WEEKDAY_NAMES).select(
        F.lit("weekday").alias("dimension"), F.col("pos").cast("string").alias("bucket"))
    zones = reshape.labelled_axis(spark, rules.ZONE_ORDER).select(
        F.lit("timezone").alias("dimension"), F.col("label").alias("bucket"))
    total = spark.range(1).select(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("bucket"))
    return days.unionByName(months).unionByName(weekdays).unionByName(zones).unionByName(total)


def normalized_reports(commit_counts: DataFrame, question_counts: DataFrame,
                       job_buckets: DataFrame) -> DataFrame:
    """All fifteen wide reports in one layout, tagged by source and dimension.

    ``source, dimension, bucket, <tracked languages>``: lower-case language
    columns in tracked order, upper-case zones, weekday numbers (Monday = 0),
    ISO dates, no month total row and no extra columns.  Each source keeps its
    own rows and blanks: commits list the buckets with a mention and 0 in
    empty cells; questions list the whole axes with NULL in empty cells; jobs
    list every bucket holding a dated advert, matched or not, with 0.
    """
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in LANGUAGE_COLUMNS]
    commits = all_dimensions(wide_by_day_zone(commit_counts)).select("dimension", "bucket", *zero)
    question_rows = all_dimensions(wide_by_day_zone(question_counts))
    questions = report_axes(question_counts.sparkSession).join(
        question_rows, ["dimension", "bucket"], "left")
    questions = questions.where(F.col("dimension") != "total").unionByName(
        question_rows.where(F.col("dimension") == "total"))
    jobs = all_dimensions(job_buckets.select("event_date", "timezone", *LANGUAGE_COLUMNS)).select(
        "dimension", "bucket", *zero)
    tagged = [df.select(F.lit(source).alias("source"), "dimension", "bucket", *LANGUAGE_COLUMNS)
              for source, df in (("commits", commits), ("questions", questions), ("jobs", jobs))]
    return tagged[0].unionByName(tagged[1]).unionByName(tagged[2])


def chart_records(normalized: DataFrame) -> DataFrame:
    """Chart data sets from normalized reports: ``(source, chart, position, record)``.

    One JSON record per report row, keyed as the charts read them (``date`` as
    MM/dd/yyyy, ``month``, ``day`` for the weekday number, ``timezone``),
    followed by the language counts, NULL kept as ``null``.  The pie chart
    (total) is one record of counts.  Positions follow each chart's axis; a
    chart has at most one row per axis point, so numbering it is bounded work.
    """
    dim, bucket = F.col("dimension"), F.col("bucket")
    key = F.struct(
        F.when(dim == "day", F.date_format(bucket.cast("date"), "MM/dd/yyyy")).alias("date"),
        F.when(dim == "month", bucket.cast("int")).alias("month"),
        F.when(dim == "weekday", bucket.cast("int")).alias("day"),
        F.when(dim == "timezone", bucket).alias("timezone"),
    )
    # Only the chart's own key is non-NULL, so dropping NULL fields leaves {"<key>": value} or {}.
    key_json = F.to_json(key, {"ignoreNullFields": "true"})
    counts_json = json_record(LANGUAGE_COLUMNS)
    record = F.when(F.col("to_json_key") == "{}", F.col("to_json_counts")).otherwise(
        F.concat(F.expr("substring(to_json_key, 1, length(to_json_key) - 1)"), F.lit(","),
                 F.expr("substring(to_json_counts, 2)")))
    order = (F.when(dim == "timezone", position_in("bucket", rules.ZONE_ORDER))
             .when(dim == "day", F.datediff(bucket.cast("date"), F.lit(rules.PERIOD_START).cast("date")))
             .when(dim.isin("month", "weekday"), bucket.cast("int"))
             .otherwise(F.lit(0)))
    position = F.row_number().over(Window.partitionBy("source", "dimension").orderBy("_order")) - 1
    staged = normalized.select("source", "dimension", key_json.alias("to_json_key"),
                               counts_json.alias("to_json_counts"), order.alias("_order"))
    return staged.select("source", F.col("dimension").alias("chart"), position.cast("int").alias("position"),
                         record.alias("record"))
