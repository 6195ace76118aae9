"""Laws between the reports, checked on the sf0.01 tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.operators import reshape
from langpulse.plans import queries as q

SOURCES = {
    "commits": (q.commits_total, q.commits_by_day, q.commits_by_month, q.commits_by_weekday,
                q.commits_by_timezone),
    "questions": (q.questions_total, q.questions_by_day, q.questions_by_month,
                  q.questions_by_weekday, q.questions_by_timezone),
    "jobs": (q.jobs_total, q.jobs_by_day, q.jobs_by_month, q.jobs_by_weekday, q.jobs_by_timezone),
}


def _sums(df):
    out = Counter()
    for r in df.select("language", "n").collect():
        out[r.language] += r.n
    return out


@pytest.mark.parametrize("source", sorted(SOURCES))
def test_dimensions_sum_to_total(spark, sf001, source):
    total, *dims = SOURCES[source]
    totals = {r.language: r.n for r in total(spark, sf001).collect()}
    assert totals
    for dim in dims[:3]:
        assert _sums(dim(spark, sf001)) == totals, dim.__name__
    zones = _sums(dims[3](spark, sf001))
    if source == "commits":
        assert zones == totals
    else:
        assert all(zones[k] <= totals[k] for k in zones)


def test_question_c_is_weighted_ten(spark, sf001):
    for r in q.questions_by_day(spark, sf001).where(F.col("language") == "c").collect():
        assert r.n % 10 == 0


@pytest.mark.parametrize("source,build", [
    ("commits", q.commit_all_reports), ("questions", q.question_all_reports), ("jobs", q.job_all_reports)])
def test_all_reports_equal_separate_reports(spark, sf001, source, build):
    combined = defaultdict(Counter)
    for r in build(spark, sf001).collect():
        combined[r.dimension][(r.bucket, r.language)] += r.n
    total, day, month, weekday, zone = SOURCES[source]
    assert combined["total"] == Counter({(None, r.language): r.n for r in total(spark, sf001).collect()})
    assert combined["day"] == Counter({(r.event_date.isoformat(), r.language): r.n
                                       for r in day(spark, sf001).collect()})
    assert combined["month"] == Counter({(str(r.month), r.language): r.n for r in month(spark, sf001).collect()})
    wk = weekday(spark, sf001)
    key = "day_name" if "day_name" in wk.columns else "weekday"
    assert combined["weekday"] == Counter({(str(r[key]), r.language): r.n for r in wk.collect()})
    assert combined["timezone"] == Counter({(r.timezone, r.language): r.n for r in zone(spark, sf001).collect()})


def test_all_source_reports_union_of_sources(spark, sf001):
    rows = q.all_source_reports(spark, sf001).collect()
    by_source = Counter(r.source for r in rows)
    for source, build in (("commits", q.commit_all_reports), ("questions", q.question_all_reports),
                          ("jobs", q.job_all_reports)):
        assert by_source[source] == build(spark, sf001).count()


def test_unpivot_undoes_pivot(spark, sf001):
    long = q.unpivot_report(spark, sf001)
    assert long.count() == 10 * q.commits_month_wide(spark, sf001).count()
    nonzero = Counter({(r.month, r.language): r.n for r in long.where("n > 0").collect()})
    assert nonzero == Counter({(r.month, r.language): r.n for r in q.commits_by_month(spark, sf001).collect()})


def test_wide_reports_are_ordered(spark, sf001):
    assert [r.date for r in q.commits_day_wide(spark, sf001).collect()] == sorted(
        r.date for r in q.commits_day_wide(spark, sf001).collect())
    assert [r.timezone for r in q.questions_zone_wide(spark, sf001).collect()] == ["PST", "CST", "MST", "EST"]
    assert [r.day_name for r in q.questions_weekday_wide(spark, sf001).collect()] == list(rules.WEEKDAY_NAMES)
    months = [r.month for r in q.questions_month_wide(spark, sf001).collect()]
    assert months == list(range(1, 13)) + [None]
    zones = [r.timezone for r in q.commits_zone_wide(spark, sf001).collect()]
    assert zones == [z for z in rules.ZONE_ORDER if z in zones]
    assert q.jobs_day_wide(spark, sf001).columns[-1] == "date"


def test_question_month_total_row_is_the_column_sum(spark, sf001):
    rows = q.questions_month_wide(spark, sf001).collect()
    total = rows[-1]
    for col in total.asDict():
        if col == "month":
            continue
        assert sum(r[col] or 0 for r in rows[:-1]) == (total[col] or 0)


def test_series_sum_to_totals(spark, sf001):
    totals = {(r.source, r.language): r.n for r in
              reshape.source_totals(q._all_counts(spark, sf001)).collect()}
    for build in (q.series_by_month, q.series_by_weekday):
        rows = build(spark, sf001).collect()
        assert len(rows) == 30
        for r in rows:
            assert sum(v for v in r.counts if v is not None) == totals.get((r.source, r.language), 0)
    bars = q.zone_bars(spark, sf001).collect()
    assert all(len(r.counts) == 4 and None not in r.counts for r in bars)


def test_shares_sum_to_one(spark, sf001):
    for build, keys in ((q.language_share, ["source"]), (q.monthly_share_by_source, ["source", "month"]),
                        (q.zone_share_by_source, ["source"])):
        sums = build(spark, sf001).groupBy(*keys).agg(F.sum("share").alias("s")).collect()
        assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_normalized_reports_equal_the_fifteen_wide_reports(spark, sf001):
    from duckdb_compare import bag_difference, spark_rows

    from langpulse.operators import reports as rp
    from langpulse.operators import wide

    builders = {"commits": (wide.commit_wide, q._counts(spark, sf001, "commits")),
                "questions": (wide.question_wide, q._counts(spark, sf001, "questions")),
                "jobs": (wide.job_wide, q._job_buckets(spark, sf001))}
    keys = {"commits": wide.KEYS, "questions": {**wide.KEYS, "weekday": "day_name"}, "jobs": wide.KEYS}
    separate = []
    for source, (build, data) in builders.items():
        for dimension in rp.DIMENSIONS:
            report = build(data, dimension)
            if "label" in report.columns:
                report = report.drop("label")
            norm = reshape.normalize_wide(report, keys[source][dimension], dimension)
            separate += spark_rows(norm.select(F.lit(source).alias("source"), *norm.columns))
    assert bag_difference(spark_rows(q.normalize_reports(spark, sf001)), separate) == ([], [])


def test_normalize_wide_fixes_layouts(spark):
    # Made-up wide report with the label quirks the three layouts show.
    df = spark.createDataFrame([("Sunday", 1, 2, 0), ("Monday", 3, None, 0)],
                               "`Day of Week` string, JavaScript long, ` ruby` long, nodejs long")
    out = reshape.normalize_wide(df.withColumnRenamed("Day of Week", "day"), "day", "weekday").collect()
    assert [(r.bucket, r.javascript, r.ruby) for r in out] == [("6", 1, 2), ("0", 3, None)]
    assert "nodejs" not in out[0].asDict()


def test_dashboard_records_match_normalized_rows(spark, sf001):
    import json

    norm = {(r.source, r.dimension, r.bucket): r for r in q.normalize_reports(spark, sf001).collect()}
    charts = defaultdict(list)
    for r in q.dashboard_data(spark, sf001).collect():
        charts[(r.source, r.chart)].append((r.position, json.loads(r.record)))
    assert len(charts) == 15
    keys = {"day": "date", "month": "month", "weekday": "day", "timezone": "timezone"}
    for (source, chart), records in charts.items():
        assert sorted(p for p, _ in records) == list(range(len(records)))
        for _, record in records:
            if chart == "total":
                bucket = None
            elif chart == "day":
                m, d, y = record["date"].split("/")
                bucket = f"{y}-{m}-{d}"
            else:
                bucket = str(record[keys[chart]])
            row = norm[(source, chart, bucket)]
            for lang in rules.TRACKED_LANGUAGES:
                assert record[lang] == row[rules.column_name(lang)]


def test_normalize_wide_reads_published_headings(spark):
    days = spark.createDataFrame([("12/23/16", "16.0", "2", "3"), ("13/45/16", "1", "1", "1")],
                                 "Date string, `C++` string, `c#` string, `Objective-C` string")
    good, bad = reshape.normalize_wide(days, "Date", "day").collect()
    assert (good.bucket, good.cpp, good.c_sharp, good.objective_c) == ("2016-12-23", 16, 2, 3)
    assert bad.bucket is None and bad.cpp == 1
    months = spark.createDataFrame([("1", 4), ("Total", 9), (None, 9)], "month string, ` Ruby` int")
    assert [(r.bucket, r.ruby) for r in reshape.normalize_wide(months, "month", "month").collect()] == [("1", 4)]


def test_series_covers_the_given_period(spark):
    counts = spark.sql("SELECT 'jobs' source, DATE'2017-01-02' event_date, 'PST' timezone, 'c' language, 3L n")
    rows = reshape.series(counts, "day", start="2017-01-01", end="2017-01-10").where("source = 'jobs'").collect()
    assert {len(r.counts) for r in rows} == {10}
    assert [r.counts[1] for r in rows if r.language == "c"] == [3]
