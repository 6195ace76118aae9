"""Drill-downs and distribution summaries over the commit and mention data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, places
from langpulse.operators import extracts, mentions, reports


def repo_activity_on_day(commit_log: DataFrame, day: str = rules.SPIKE_DAY) -> DataFrame:
    """Repositories ranked by commit rows on one calendar day.

    The day is a range on ``author.date`` and reaches the Parquet scan; the
    count is aggregated map-side, so a repository holding most of the day's
    commits is one partial row per task before the shuffle.
    """
    rows = commit_log.where(dates.on_day(F.col("author.date"), day))
    return (rows.select(F.explode("repo_name").alias("repo"))
            .groupBy("repo").agg(F.count("*").alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("repo")))


def commits_by_offset(commit_log: DataFrame, zones=rules.US_OFFSET_ZONES) -> DataFrame:
    """How the period's commit extract spreads over author UTC offsets."""
    extract = extracts.commit_extract(commit_log)
    return extract.groupBy(F.col("author_tz_offset").alias("tz_offset")).agg(
        F.count("*").alias("commits")
    ).select("tz_offset", places.offset_zone(F.col("tz_offset"), zones).alias("timezone"), "commits")


def spike_days(day_report: DataFrame, factor: float = 3.0) -> DataFrame:
    """Days on which a language's n exceeds ``factor`` times its median daily n.

    The median is exact (mean of the two middle values for an even count); it
    is computed per language over at most one value per day.
    """
    median = F.median("n").over(Window.partitionBy("language"))
    with_median = day_report.select("event_date", "language", "n", median.cast("double").alias("median_n"))
    return with_median.where(F.col("n") > F.lit(factor) * F.col("median_n"))


def strongest_spike(spikes: DataFrame) -> DataFrame:
    """The spike with the largest n / median_n; ties go to the earliest date, then language."""
    return spikes.orderBy(
        F.desc(F.col("n") / F.col("median_n")), F.asc("event_date"), F.asc("language")
    ).limit(1)


def spike_repo_drilldown(commit_log: DataFrame, repo_languages: DataFrame,
                         factor: float = 3.0) -> DataFrame:
    """Repositories behind the strongest commit spike, by mentions that day.

    The spike is a single row.  Its date is read back to Spark's driver as a
    scalar so that the drill-down scan is a pushed-down one-day range
    instead of a second pass over the whole commit table.
    """
    counts = mentions.commit_mention_counts(commit_log, repo_languages)
    top = strongest_spike(spike_days(reports.by_day(counts), factor)).first()
    spark = commit_log.sparkSession
    if top is None:
        return spark.createDataFrame(
            [], "event_date date, language string, repo string, cnt bigint")
    day = top["event_date"].isoformat()
    day_commits = commit_log.where(dates.on_day(F.col("author.date"), day))
    # One repository may hold most of the day's commits: count before the join.
    counted = (mentions.us_commit_rows(day_commits).select(F.explode("repo_name").alias("repo"))
               .groupBy("repo").agg(F.count("*").alias("cnt")))
    pairs = extracts.tracked_repo_language_pairs(repo_languages).where(F.col("language") == top["language"])
    return (counted.join(pairs, "repo")
            .select(F.lit(top["event_date"]).alias("event_date"), "language", "repo", "cnt")
            .orderBy(F.desc("cnt"), F.asc("repo")))


def daily_count_quantiles(day_counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each (source, language)'s daily n.

    ``day_counts`` is ``(source, event_date, language, n)`` with one row per
    day.  ``percentile_approx`` keeps a bounded summary per group, so a group
    never has to hold all of its values.
    """
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy)
    summary = day_counts.groupBy("source", "language").agg(
        F.count("*").alias("days"), q.alias("q"))
    return summary.select(
        "source", "language", F.col("days").cast("bigint").alias("days"),
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )
