"""The publish job writes every report file, and the files hold the query results."""

from __future__ import annotations

import csv
import json

import pytest

from langpulse import cli
from langpulse.operators.joins import bounded_broadcast
from langpulse.plans import queries as q


def _csv_rows(folder):
    files = sorted(folder.glob("part-*.csv"))
    assert len(files) == 1
    with files[0].open() as fh:
        return list(csv.reader(fh))


def test_publish_writes_reports(spark, sf0001, tmp_path):
    out = tmp_path / "reports"
    cli.publish(spark, sf0001, str(out))
    for source in ("commits", "questions", "jobs"):
        for dimension in ("total", "day", "month", "weekday", "timezone"):
            assert list((out / source / f"{dimension}_wide").glob("part-*.csv")), (source, dimension)
    rows = _csv_rows(out / "commits" / "month_wide")
    expected = q.commits_month_wide(spark, sf0001).collect()
    assert rows[0] == q.commits_month_wide(spark, sf0001).columns
    assert [[int(x) for x in r] for r in rows[1:]] == [list(r) for r in expected]
    zone_rows = _csv_rows(out / "questions" / "timezone_wide")
    assert [r[0] for r in zone_rows[1:]] == ["PST", "CST", "MST", "EST"]
    pie = json.loads("".join(p.read_text() for p in (out / "jobs" / "pie_json").glob("part-*")))
    totals = {r.language: r.n for r in q.jobs_total(spark, sf0001).collect()}
    assert pie == [{lang: totals.get(lang, 0) for lang in pie[0]}]
    lines = "".join(p.read_text() for p in (out / "commits" / "day_lines").glob("part-*"))
    assert lines.startswith("(('") and lines.count("\n") == q.commits_by_day(spark, sf0001).count()


def test_main_runs_a_named_query(spark, sf0001, tmp_path):
    assert cli.main(["query", "commits_total", "--input", sf0001, "--output", str(tmp_path / "t"),
                     "--format", "csv"]) == 0
    assert len(_csv_rows(tmp_path / "t")) == 1 + q.commits_total(spark, sf0001).count()


def test_bounded_broadcast_falls_back_for_large_lookups(spark):
    small = spark.range(5)
    large = spark.range(50)
    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(small, max_rows=10))
    assert not hinted(bounded_broadcast(large, max_rows=10))


def test_conversion_commands(spark, sf0001, tmp_path):
    out = tmp_path / "reports"
    cli.publish(spark, sf0001, str(out), ["commits", "jobs"])
    cli.lines_to_wide(spark, str(out / "commits" / "day_lines"), str(tmp_path / "wide"))
    rows = _csv_rows(tmp_path / "wide")
    expected = q.commits_day_wide(spark, sf0001)
    assert rows[0] == expected.columns and len(rows) - 1 == expected.count()
    cli.report_to_json(spark, str(out / "jobs" / "month_wide"), str(tmp_path / "json"))
    parsed = json.loads("".join(p.read_text() for p in (tmp_path / "json").glob("part-*")))
    assert [r["month"] for r in parsed] == [r.month for r in q.jobs_month_wide(spark, sf0001).collect()]


def test_stream_command_resumes(spark, sf0001, tmp_path):
    from langpulse.sources.tables import Tables

    landing, report, checkpoint = (str(tmp_path / n) for n in ("landing", "report", "checkpoint"))
    adverts = Tables(spark, sf0001).job_adverts
    halves = adverts.randomSplit([0.5, 0.5], seed=3)
    for half in halves:
        half.write.mode("append").parquet(landing)
        assert cli.main(["stream", "jobs", "--landing", landing, "--tables", sf0001, "--report", report,
                         "--checkpoint", checkpoint, "--files-per-batch", "2"]) == 0
    from langpulse.streaming import day_counts

    got = sorted(tuple(r) for r in day_counts.read_day_counts(spark, report).collect())
    assert got == sorted(tuple(r) for r in q.jobs_by_day(spark, sf0001).collect())


def test_published_wide_files_normalize_back(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from langpulse.operators import reshape, wide
    from langpulse.sources import readers

    out = tmp_path / "reports"
    cli.publish(spark, sf0001, str(out))
    expected = {}
    for r in q.normalize_reports(spark, sf0001).collect():
        expected[(r.source, r.dimension, r.bucket)] = tuple(r)[3:]
    for source in ("commits", "questions", "jobs"):
        keys = {**wide.KEYS, "weekday": "day_name"} if source == "questions" else wide.KEYS
        for dimension in ("total", "day", "month", "weekday", "timezone"):
            report = readers.read_report_csv(spark, str(out / source / f"{dimension}_wide")).drop("position")
            if "label" in report.columns:
                report = report.drop("label")
            norm = reshape.normalize_wide(report, keys[dimension], dimension)
            if source == "questions" and dimension == "month":
                norm = norm.where(F.col("bucket").isNotNull())
            got = {(source, r.dimension, r.bucket): tuple(r)[2:] for r in norm.collect()}
            want = {k: v for k, v in expected.items() if k[0] == source and k[1] == dimension}
            assert got == want, (source, dimension)


def test_publish_reads_only_the_tables_of_its_sources(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("job_adverts", "state_zones"):
        (tables / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    cli.publish(spark, str(tables), str(tmp_path / "out"), ["jobs"])
    assert not (tmp_path / "out" / "extracts").exists()
    with pytest.raises(ValueError, match="adverts"):
        cli.publish(spark, str(tables), str(tmp_path / "other"), ["adverts"])
