"""Drill-downs and summaries, checked against brute-force Python over the day reports."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

from langpulse.plans import queries as q


def test_spike_days_brute_force(spark, sf001):
    by_lang = defaultdict(list)
    day = q.commits_by_day(spark, sf001).collect()
    for r in day:
        by_lang[r.language].append(r.n)
    medians = {k: statistics.median(v) for k, v in by_lang.items()}
    expected = {(r.event_date, r.language) for r in day if r.n > 3 * medians[r.language]}
    got = q.spike_days(spark, sf001).collect()
    assert {(r.event_date, r.language) for r in got} == expected
    assert all(r.median_n == medians[r.language] for r in got)


def test_spike_drilldown_explains_the_spike(spark, sf001):
    spikes = q.spike_days(spark, sf001).collect()
    top = sorted(spikes, key=lambda r: (-r.n / r.median_n, r.event_date, r.language))[0]
    rows = q.spike_repo_drilldown(spark, sf001).collect()
    assert sum(r.cnt for r in rows) == top.n
    assert all((r.event_date, r.language) == (top.event_date, top.language) for r in rows)
    assert [(-r.cnt, r.repo) for r in rows] == sorted((-r.cnt, r.repo) for r in rows)


def test_repo_activity_order(spark, sf001):
    rows = q.repo_activity_on_day(spark, sf001).collect()
    assert rows and [(-r.cnt, r.repo) for r in rows] == sorted((-r.cnt, r.repo) for r in rows)


def test_daily_quantiles_within_rank_error(spark, sf001):
    days = defaultdict(list)
    for source, build in (("commits", q.commits_by_day), ("questions", q.questions_by_day),
                          ("jobs", q.jobs_by_day)):
        for r in build(spark, sf001).collect():
            days[(source, r.language)].append(r.n)
    for r in q.daily_count_quantiles(spark, sf001).collect():
        values = sorted(days[(r.source, r.language)])
        assert r.days == len(values)
        tolerance = max(1, 0.01 * len(values))
        for quantile, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            exact_rank = math.ceil(quantile * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tolerance


def test_compare_and_ratio(spark, sf001):
    side = {r.language: r for r in q.compare_sources(spark, sf001).collect()}
    assert len(side) == 10
    for r in q.ask_hire_ratio(spark, sf001).collect():
        assert r.questions == side[r.language].questions and r.jobs == side[r.language].jobs
        assert r.questions_per_job == (r.questions / r.jobs if r.jobs else None)


def test_rank_ties_share_rank(spark, sf001):
    rows = q.language_rank_by_source(spark, sf001).collect()
    for r in rows:
        assert r.rank == 1 + sum(1 for o in rows if o.source == r.source and o.n > r.n)
