"""Reports: mention counts by total, day, month, weekday and time zone.

Long reports are ``(bucket, language, n)`` with no zero rows.  Wide reports
pivot them over a fixed language list.  All of them aggregate the counted
mentions (``operators.mentions.*_mention_counts``), which hold at most one
row per day, zone and language, so every report here is a small final
aggregate over a compact input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates

DIMENSIONS = ("total", "day", "month", "weekday", "timezone")


def _sum_n() -> Column:
    return F.sum("n").cast("bigint").alias("n")


def total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language").agg(_sum_n())


def by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_date", "language").agg(_sum_n())


def by_month(counts: DataFrame) -> DataFrame:
    month = dates.month_number(F.col("event_date")).alias("month")
    return counts.groupBy(month, "language").agg(_sum_n())


def by_weekday(counts: DataFrame) -> DataFrame:
    weekday = dates.weekday_number(F.col("event_date")).alias("weekday")
    return counts.groupBy(weekday, "language").agg(_sum_n())


def by_day_name(counts: DataFrame) -> DataFrame:
    day_name = dates.weekday_name(F.col("event_date")).alias("day_name")
    return counts.groupBy(day_name, "language").agg(_sum_n())


def by_timezone(counts: DataFrame) -> DataFrame:
    """Only zoned mentions count."""
    return counts.where(F.col("timezone").isNotNull()).groupBy("timezone", "language").agg(_sum_n())


def month_with_year_total(counts: DataFrame) -> DataFrame:
    """Month report with each language's year total attached to its rows.

    The totals are computed with a window over the month report itself
    (at most twelve rows per language), so no second pass or join is needed.
    """
    monthly = by_month(counts)
    return monthly.withColumn(
        "year_total", F.sum("n").over(Window.partitionBy("language")).cast("bigint")
    )


def _bucket_columns(weekday_as_name: Column | bool) -> list[Column]:
    d = F.col("event_date")
    if isinstance(weekday_as_name, bool):
        weekday = dates.weekday_name(d) if weekday_as_name else dates.weekday_number(d).cast("string")
    else:
        weekday = F.when(weekday_as_name, dates.weekday_name(d)).otherwise(
            dates.weekday_number(d).cast("string"))
    return [
        F.date_format(d, "yyyy-MM-dd").alias("day"),
        dates.month_number(d).cast("string").alias("month"),
        weekday.alias("weekday"),
    ]


def all_reports(counts: DataFrame, weekday_as_name: bool = False,
                by: Sequence[str] = ()) -> DataFrame:
    """All five reports from one aggregate, tagged by ``dimension``.

    One grouping-sets aggregate replaces five scans; ``grouping()`` names the
    dimension of each output row, which also tells an unzoned mention (dropped
    from the zone set only) from a rolled-up row.  ``by`` adds grouping keys
    to every set (for instance ``source``); ``weekday_as_name`` may be a
    boolean column when sources differ.
    """
    keys = list(by)
    staged = counts.select(*keys, *_bucket_columns(weekday_as_name), "timezone", "language", "n")
    bucket_cols = ["day", "month", "weekday", "timezone"]
    sets = [keys + ["language"]] + [keys + [b, "language"] for b in bucket_cols]
    grouped = staged.groupingSets(
        [[F.col(c) for c in s] for s in sets], *[F.col(c) for c in keys + bucket_cols + ["language"]]
    ).agg(_sum_n(), *[F.grouping(c).alias(f"g_{c}") for c in bucket_cols])
    # Exactly one bucket column is kept (grouping = 0) in each non-total set.
    kept = {c: F.col(f"g_{c}") == 0 for c in bucket_cols}
    dimension = F.lit("total")
    bucket = F.lit(None).cast("string")
    for c, name in zip(bucket_cols, ["day", "month", "weekday", "timezone"]):
        dimension = F.when(kept[c], name).otherwise(dimension)
        bucket = F.when(kept[c], F.col(c)).otherwise(bucket)
    result = grouped.select(*keys, dimension.alias("dimension"), bucket.alias("bucket"), "language", "n")
    return result.where(~((F.col("dimension") == "timezone") & F.col("bucket").isNull()))


# ------------------------------------------------------------------- wide


def pivot_cells(long: DataFrame, vocabulary: Sequence[str], fill_zero: bool) -> list[Column]:
    """Aggregate expressions that pivot ``(language, n)`` into one column per language."""
    cells = []
    for lang in vocabulary:
        cell = F.sum(F.when(F.col("language") == lang, F.col("n")))
        if fill_zero:
            cell = F.coalesce(cell, F.lit(0))
        cells.append(cell.cast("bigint").alias(rules.column_name(lang)))
    return cells


def pivot_report(long: DataFrame, key: str | None,
                 vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                 fill_zero: bool = True) -> DataFrame:
    """Long report to wide: one row per bucket present (one row when ``key`` is None)."""
    cells = pivot_cells(long, vocabulary, fill_zero)
    if key is None:
        return long.agg(*cells)
    return long.groupBy(key).agg(*cells)


def flag_cells(vocabulary: Sequence[str]) -> list[Column]:
    """Sums of per-bucket advert flag counts; 0 when none, never NULL."""
    return [
        F.coalesce(F.sum(rules.column_name(lang)), F.lit(0)).cast("bigint").alias(rules.column_name(lang))
        for lang in vocabulary
    ]
