"""Date functions: period filters, bucket keys and tolerant date parsing.

Periods are expressed as ranges on the raw timestamp so that Parquet can skip
row groups; ``year(ts) = y`` would not be pushed down to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from langpulse import rules


def _next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def in_period(ts: Column, start: str = rules.PERIOD_START, end: str = rules.PERIOD_END) -> Column:
    """Calendar date of ``ts`` within [start, end], as a pushable timestamp range."""
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (
        ts < F.lit(_next_day(end)).cast("timestamp_ntz")
    )


def on_day(ts: Column, day: str) -> Column:
    """Calendar date of ``ts`` equals ``day``."""
    return in_period(ts, day, day)


def event_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp, with no offset applied."""
    return F.to_date(ts)


def month_number(d: Column) -> Column:
    return F.month(d).cast("int")


def weekday_number(d: Column) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(d).cast("int")


def weekday_name(d: Column) -> Column:
    """Full English day name, e.g. Sunday."""
    return F.date_format(d, "EEEE")


def us_date_key(d: Column) -> Column:
    """MM/dd/yyyy text of a date."""
    return F.date_format(d, "MM/dd/yyyy")


US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
SHORT_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"


def parse_us_date(text: Column) -> Column:
    """Read month/day/year text, one or two digits for month and day, four for the year.

    Anything else -- NULL, empty, another layout, or an impossible date such as
    13/45/2016 -- gives NULL instead of failing the job.
    """
    return F.when(text.rlike(US_DATE_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def parse_report_date(value: Column) -> Column:
    """A report file's date: ``M/d/yyyy``, ``M/d/yy`` or ISO text, or already a date; NULL if it is none."""
    text = F.trim(value.cast("string"))
    return F.coalesce(parse_us_date(text), F.when(text.rlike(SHORT_DATE_SHAPE), F.try_to_date(text, "M/d/yy")),
                      F.when(text.rlike("^[0-9]{4}-"), text.try_cast("date")))
