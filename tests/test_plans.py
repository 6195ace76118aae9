"""Physical plans: no Python evaluation, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from langpulse.plans import queries as q

NAMES = ["commits_by_month", "questions_by_day", "jobs_by_timezone", "all_source_reports",
         "commit_mentions", "question_mentions", "job_mentions", "repo_activity_on_day",
         "question_tag_hits", "job_language_flags", "spike_days"]


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(q, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_commit_period_filter_reaches_scan(spark, sf0001):
    text = plan(q.commits_by_month(spark, sf0001))
    assert "PushedFilters: [IsNotNull(author.date), GreaterThanOrEqual(author.date" in text
    assert "In(author.tz_offset" in text
    assert "subject" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_question_scan_is_pruned(spark, sf0001):
    text = plan(q.questions_total(spark, sf0001))
    schemas = [s.split("\n")[0] for s in text.split("ReadSchema: ")[1:]]
    question_scan = [s for s in schemas if "tags" in s][0]
    assert "title" not in question_scan and "score" not in question_scan


def test_spike_day_scan_is_one_day(spark, sf0001):
    text = plan(q.repo_activity_on_day(spark, sf0001))
    assert "GreaterThanOrEqual(author.date,2016-01-03" in text and "LessThan(author.date,2016-01-04" in text


ALL_QUERIES = sorted(n for n in dir(q) if not n.startswith("_") and callable(getattr(q, n))
                     and getattr(getattr(q, n), "__module__", "") == q.__name__)


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_no_cross_products_or_python(spark, sf0001, name):
    text = plan(getattr(q, name)(spark, sf0001))
    for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text, (name, node)
