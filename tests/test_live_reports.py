"""Reports kept by streams equal the batch reports, whatever is stopped, late or broken on the way."""

from __future__ import annotations

import pytest
from duckdb_compare import spark_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from langpulse import cli, rules
from langpulse.plans import queries as q
from langpulse.sources.tables import Tables
from langpulse.streaming import live_reports


def deliver(spark, folder, source, landing, part, parts):
    """Add one part of a raw table, in file order, to the landing folder as two files."""
    rows = getattr(Tables(spark, folder), live_reports.SOURCE_TABLES[source]).withColumn(
        "_pos", F.monotonically_increasing_id())
    edges = rows.agg(F.percentile_approx("_pos", [i / parts for i in range(1, parts)])).first()[0]
    low, high = [-1, *edges][part], [*edges, 1 << 62][part]
    rows.where((F.col("_pos") > low) & (F.col("_pos") <= high)).repartitionByRange(2, "_pos").drop("_pos") \
        .write.mode("append").parquet(landing)


def run(spark, folder, source, landing, store):
    assert cli.main(["live", source, "--landing", landing, "--tables", folder, "--store", store,
                     "--files-per-batch", "1"]) == 0


def assert_dimensions_agree(rows):
    sums = {}
    for source, dimension, _, language, n in rows:
        sums[source, dimension, language] = sums.get((source, dimension, language), 0) + n
    for source, dimension, language in list(sums):
        if dimension != "timezone":
            assert sums[source, dimension, language] == sums[source, "total", language]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_reports_equal_batch_reports_after_restarts(spark, data_dir, tmp_path, folder):
    tables, store = str(data_dir / folder), str(tmp_path / "store")
    assert live_reports.read_reports(spark, store).count() == 0
    for part in range(2):
        for source in rules.SOURCES:
            deliver(spark, tables, source, str(tmp_path / source), part, 2)
            run(spark, tables, source, str(tmp_path / source), store)
            assert_dimensions_agree(spark_rows(live_reports.read_reports(spark, store)))
    live = live_reports.read_reports(spark, store)
    want = q.all_source_reports(spark, tables)
    assert live.dtypes == want.dtypes
    assert sorted(spark_rows(live), key=str) == sorted(spark_rows(want), key=str)


@pytest.mark.parametrize("after_marker", [False, True])
def test_crash_in_a_batch_loses_and_repeats_nothing(spark, sf0001, tmp_path, monkeypatch, after_marker):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    deliver(spark, sf0001, "jobs", landing, 0, 2)
    run(spark, sf0001, "jobs", landing, store)
    before = sorted(spark_rows(live_reports.read_counts(spark, store, "jobs")), key=str)
    deliver(spark, sf0001, "jobs", landing, 1, 2)
    mark = live_reports.VersionStore.mark_whole

    def crash(self, path):
        if after_marker:
            mark(self, path)
        raise RuntimeError("the machine is gone")

    with monkeypatch.context() as broken:
        broken.setattr(live_reports.VersionStore, "mark_whole", crash)
        with pytest.raises(StreamingQueryException):
            run(spark, sf0001, "jobs", landing, store)
    seen = sorted(spark_rows(live_reports.read_counts(spark, store, "jobs")), key=str)
    assert (seen == before) != after_marker
    run(spark, sf0001, "jobs", landing, store)
    got = spark_rows(live_reports.reports.by_day(live_reports.read_counts(spark, store, "jobs")))
    assert sorted(got) == sorted(spark_rows(q.jobs_by_day(spark, sf0001)))


def test_only_own_old_versions_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_reports, "KEPT_VERSIONS", 2)
    one = spark.createDataFrame([(None, None, "java", 1)], live_reports.COUNTS)
    live_reports.VersionStore(spark, str(tmp_path)).add(one, 0)
    later = live_reports.VersionStore(spark, str(tmp_path))
    for batch in (1, 2, 2, 3, 4):
        later.add(one, batch)
    kept = sorted(int(p.name.split("-")[1]) for p in (tmp_path / "versions").iterdir())
    assert kept == [0, 3, 4]
    assert [tuple(r) for r in later.read().collect()] == [(None, None, "java", 5)]


def test_hot_repository_is_counted_before_the_join(spark, sf0001):
    """A batch whose commits all name one repository meets the lookup as one row per day and zone."""
    t = Tables(spark, sf0001)
    batch = live_reports._arriving(t.commit_log, "commits").withColumn("repo_name", F.array(F.lit("a/b")))
    counted = live_reports.mentions.us_repo_day_counts(batch)
    assert counted.count() == counted.select("event_date", "timezone").distinct().count()
