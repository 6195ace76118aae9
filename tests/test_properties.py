"""Spark rule expressions agree with plain-Python versions of the same rules on random text."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, matching, places

WS = " \t\n\x0b\f\r"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

fragments = st.sampled_from(
    ["java", "script", "JS", "c", "C", "#", "++", "sql", "my", "php", "python", "-3.x", "ruby",
     "objective-", "node", ".", " ", "\t", "x", "é", "|", ",", ";", "/"])
texts = st.lists(fragments, max_size=8).map("".join)
batches = st.lists(st.one_of(texts, st.none()), min_size=1, max_size=40)


def python_tag_hits(tags):
    hits = []
    for tag in (tags or "").split("|") if tags is not None else []:
        low = tag.lower()
        for keyword in rules.QUESTION_KEYWORDS:
            if keyword in low:
                hits.append(rules.QUESTION_ALIASES.get(keyword, keyword))
        if low.strip(WS) == "c":
            hits += ["c"] * rules.QUESTION_WHOLE_TAG_WEIGHT
    return Counter(hits)


def python_flags(sector):
    if sector is None:
        return set()
    tokens = {t.strip(WS).lower() for t in sector.split(",")}
    found = {v for v in rules.TRACKED_LANGUAGES if v in tokens}
    if "node.js" in tokens:
        found.add("javascript")
    return found


@SETTINGS
@given(batches)
def test_tag_hits_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, tags string")
    per_tag = F.transform(matching.split_tags(F.col("tags")),
                          lambda tag: matching.repeat_hits(matching.tag_hit_counts(tag)))
    got = {r.i: Counter(r.h or []) for r in df.select("i", F.flatten(per_tag).alias("h")).collect()}
    assert all(got[i] == python_tag_hits(v) for i, v in enumerate(values))


@SETTINGS
@given(batches)
def test_language_flags_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, sector string")
    flags = matching.language_flags(F.col("sector"))
    rows = df.select("i", *[f.alias(rules.column_name(v)) for v, f in flags.items()]).collect()
    for r in rows:
        got = {v for v in rules.TRACKED_LANGUAGES if r[rules.column_name(v)]}
        assert got == python_flags(values[r.i])


locations = st.lists(st.sampled_from(
    ["Austin", ", ", "TX", "tx", "Texas", "texas", "CA", "INDIA", "New York", "new york", "MSMO", "MO",
     "Idaho", "idaho", " ", "washington", "DC", "12345", "Pune", "é"]), max_size=5).map("".join)


@SETTINGS
@given(st.lists(st.one_of(locations, st.none()), min_size=1, max_size=40))
def test_location_rules_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, location string")
    rows = df.select("i", places.is_us_location(F.col("location")).alias("kept"),
                     places.location_zone(F.col("location")).alias("zone")).collect()
    for r in rows:
        loc = values[r.i]
        assert r.kept == (loc is not None and any(n in loc for n in rules.US_USER_NEEDLES))
        expected = None
        if loc is not None:
            expected = next((z for z, needles in rules.USER_ZONE_RULES if any(n in loc for n in needles)), None)
        assert r.zone == expected


date_texts = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(2014, 2017)),
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y}", st.integers(1, 12), st.integers(1, 31), st.integers(15, 2017)),
    st.sampled_from(["", " 1/2/2016", "2016-01-02", "1/2/16", "13/45/2016", "2/30/2016", "2/29/2016"]),
    st.none())


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_us_dates_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", dates.parse_us_date(F.col("t")).alias("d")).collect()
    assert all(r.d == python_date(values[r.i]) for r in rows)
