"""Forecasts of daily mentions on made-up and on whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

from langpulse.operators import forecast
from langpulse.plans import queries

MONTH = dt.date(2016, 12, 1), dt.date(2016, 12, 31)


@pytest.fixture(scope="module")
def counts(spark):
    """Ten mentions on workdays and none at weekends."""
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    return spark.createDataFrame([("jobs", "java", d, 10) for d in days if d.weekday() < 5],
                                 "source string, language string, event_date date, n long")


def values(df):
    return {r[:3]: r.forecast for r in df.collect()}


def test_a_steady_week_goes_on(spark, counts):
    found = values(forecast.forecast_mentions(counts, *MONTH))
    assert len(found) == 930
    for (source, language, day), n in found.items():
        steady = (source, language) == ("jobs", "java") and day.weekday() < 5
        assert n == pytest.approx(10 if steady else 0)


def test_later_mentions_change_nothing(spark, counts):
    known = counts.where("event_date < DATE'2016-12-01'")
    assert values(forecast.forecast_mentions(counts, *MONTH)) == pytest.approx(
        values(forecast.forecast_mentions(known, *MONTH)))
    assert set(values(forecast.forecast_mentions(counts.limit(0), *MONTH)).values()) == {0.0}


def test_the_plain_forecast_misses_by_more(spark, data_dir):
    errors = queries.mention_forecast_errors(spark, str(data_dir / "sf0.1")).collect()
    assert len(errors) == 3
    assert all(r.squared_error < r.plain_squared_error for r in errors)
