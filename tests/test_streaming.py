"""The per-day count streams end equal to the batch reports, across a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from duckdb_compare import spark_rows

from langpulse.plans import queries as q
from langpulse.sources.tables import Tables
from langpulse.streaming import day_counts

BATCH = {"commits": q.commits_by_day, "questions": q.questions_by_day, "jobs": q.jobs_by_day}


@pytest.mark.parametrize("source", sorted(BATCH))
def test_stream_matches_batch_after_restart(spark, sf0001, tmp_path, source):
    landing, report, checkpoint = (str(tmp_path / n) for n in ("landing", "report", "checkpoint"))
    raw = getattr(Tables(spark, sf0001), day_counts.SOURCE_TABLES[source])
    staged = raw.withColumn("_pos", F.monotonically_increasing_id())
    middle = staged.agg(F.percentile_approx("_pos", 0.5)).first()[0]
    for half in (staged.where(F.col("_pos") <= middle), staged.where(F.col("_pos") > middle)):
        half.repartitionByRange(2, "_pos").drop("_pos").write.mode("append").parquet(landing)
        query = day_counts.start_day_counts(spark, source, landing, sf0001, report, checkpoint,
                                            str(tmp_path / "lookups"), max_files_per_trigger=1)
        query.awaitTermination()
    streamed = day_counts.read_day_counts(spark, report)
    assert sorted(spark_rows(streamed)) == sorted(spark_rows(BATCH[source](spark, sf0001)))


def test_replayed_batch_reads_the_same(spark, tmp_path):
    report = str(tmp_path / "report")
    first = spark.createDataFrame([("2016-01-01", "java", 3)], "event_date string, language string, n long")
    day_counts.upsert_changed_counts(first, 0, report)
    later = spark.createDataFrame([("2016-01-01", "java", 5)], "event_date string, language string, n long")
    day_counts.upsert_changed_counts(later, 1, report)
    day_counts.upsert_changed_counts(later, 1, report)
    assert [tuple(r) for r in day_counts.read_day_counts(spark, report).collect()] == [("2016-01-01", "java", 5)]
