"""Forecasts of daily mentions, and how far they miss."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.operators import reshape

HALF_LIFE_DAYS = 14  # the best of 14, 28, 56 and 112 in forecasts of September to November 2016
PROFILE_WEEKS = 26
PLAIN_WEEKS = 4


def _grid(counts: DataFrame, first: dt.date, last: dt.date, sources: Sequence[str],
          vocabulary: Sequence[str]) -> DataFrame:
    """Every source, language and day from ``first`` to ``last``, with its weekday."""
    days = F.sequence(F.lit(first), F.lit(last))
    return reshape.source_language_grid(counts.sparkSession, sources, vocabulary) \
        .select("source", "language", F.explode(days).alias("event_date")) \
        .withColumn("weekday", F.weekday("event_date"))


def forecast_mentions(counts: DataFrame, first: dt.date, last: dt.date, history_start: str = rules.PERIOD_START,
                      sources: Sequence[str] = rules.SOURCES,
                      vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Expected mentions per source, language and day from ``first`` to ``last``, from the days before alone.

    A forecast is the language's level times the weekday's part in the source.
    The level is a mean in which a day counts half as much as one
    ``HALF_LIFE_DAYS`` later.  Weekday parts come from all of a source's
    languages over the last ``PROFILE_WEEKS`` weeks, so small languages don't
    follow their own noise.  Without mentions the forecast is 0.
    """
    start = dt.date.fromisoformat(history_start)
    age = F.date_diff(F.lit(first), "event_date")
    past = counts.where(F.col("event_date").between(F.lit(start), F.lit(first - dt.timedelta(days=1)))) \
        .groupBy("source", "language", F.weekday("event_date").alias("weekday")).agg(
            F.sum(F.col("n") * F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)).alias("weighted"),
            F.sum(F.when(age <= 7 * PROFILE_WEEKS, F.col("n")).otherwise(0)).alias("recent"))
    # How much each weekday weighs in a level, by the calendar alone.
    weights = [0.0] * 7
    for days in range(1, (first - start).days + 1):
        weights[(first - dt.timedelta(days=days)).weekday()] += 0.5 ** (days / HALF_LIFE_DAYS)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("weekday") + 1)
    profile = past.groupBy("source", "weekday").agg(F.sum("recent").alias("part"))
    expected = profile.groupBy("source").agg(F.sum(F.col("part") * weight).alias("expected"))
    levels = past.groupBy("source", "language").agg(F.sum("weighted").alias("weighted")).join(expected, "source") \
        .select("source", "language", (F.col("weighted") / F.nullif("expected", F.lit(0.0))).alias("level"))
    return _grid(counts, first, last, sources, vocabulary).join(levels, ["source", "language"], "left") \
        .join(profile, ["source", "weekday"], "left").select(
            "source", "language", "event_date",
            F.coalesce(F.col("level") * F.col("part"), F.lit(0.0)).alias("forecast"))


def plain_forecast(counts: DataFrame, first: dt.date, last: dt.date, sources: Sequence[str] = rules.SOURCES,
                   vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """The mean of a language's last ``PLAIN_WEEKS`` same weekdays, as a yardstick."""
    recent = F.date_diff(F.lit(first), "event_date").between(1, 7 * PLAIN_WEEKS)
    means = counts.where(recent).groupBy("source", "language", F.weekday("event_date").alias("weekday")) \
        .agg((F.sum("n") / PLAIN_WEEKS).alias("mean"))
    return _grid(counts, first, last, sources, vocabulary).join(means, ["source", "language", "weekday"], "left") \
        .select("source", "language", "event_date", F.coalesce("mean", F.lit(0.0)).alias("forecast"))


def forecast_errors(counts: DataFrame, forecast: DataFrame, plain: DataFrame) -> DataFrame:
    """Per source, the squared errors of a forecast and of the plain one, summed over languages and days."""
    keys = ["source", "language", "event_date"]
    true = counts.groupBy(*keys).agg(F.sum("n").alias("n"))
    missed = lambda column: F.sum(F.pow(F.coalesce("n", F.lit(0)) - F.col(column), F.lit(2)))
    return forecast.join(plain.withColumnRenamed("forecast", "plain"), keys).join(true, keys, "left") \
        .groupBy("source").agg(F.sum(F.coalesce("n", F.lit(0))).alias("mentions"),
                               missed("forecast").alias("squared_error"), missed("plain").alias("plain_squared_error"))
