"""Per-day mention counts kept current while a raw table arrives as files.

The raw table (commits, questions or job adverts) is read as a file stream
with its explicit schema; the lookups it is joined with are static.  Each
micro-batch turns new rows into mentions with the same adapters as the batch
reports and adds them to a running count per (day, language) in Spark's
state store.

* No watermark: rows may arrive weeks late and none may be dropped.  The
  state holds one entry per day and language, so it is bounded by the
  calendar, not by the data volume.
* Exactly once: the checkpoint records which files each batch read and the
  counts so far.  Every batch appends the new absolute counts of the keys it
  changed to its own ``batch_id=<n>`` folder of the report table; a replay
  after a failure appends identical counts.  Reading the table takes, per
  key, the value of the latest batch -- an upsert.
* The static lookups (repository classification, asker zones) are computed
  once per start and written under the work folder, so micro-batches join a
  materialised table instead of re-deriving it.  Micro-batches run without
  adaptive execution, so a lookup is broadcast when its row count is under
  ``LOOKUP_BROADCAST_ROWS`` and joined by shuffle otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse.operators import extracts, mentions
from langpulse.operators.joins import bounded_broadcast
from langpulse.schemas import TABLE_SCHEMAS
from langpulse.sources.tables import Tables

SOURCE_TABLES = {"commits": "commit_log", "questions": "questions", "jobs": "job_adverts"}
# Largest static lookup a micro-batch join broadcasts.
LOOKUP_BROADCAST_ROWS = 2_000_000
KEYS = ("event_date", "language")


def _materialise(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a static lookup to a fresh folder of this start and read it back."""
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def day_mentions(spark: SparkSession, source: str, raw: DataFrame, static_folder: str,
                 work_folder: str) -> DataFrame:
    """Mentions ``(event_date, language)`` of a (streaming) raw table."""
    t = Tables(spark, static_folder)
    if source == "commits":
        pairs = _materialise(extracts.tracked_repo_language_pairs(t.repo_languages), work_folder,
                             "tracked_repo_languages")
        rows = mentions.commit_mentions(raw, None, pairs=bounded_broadcast(pairs, LOOKUP_BROADCAST_ROWS))
    elif source == "questions":
        askers = _materialise(extracts.user_zones(t.qa_users), work_folder, "asker_zones")
        rows = mentions.question_mentions(raw, None, askers=bounded_broadcast(askers, LOOKUP_BROADCAST_ROWS))
    elif source == "jobs":
        rows = mentions.job_mentions(raw, t.state_zones)
    else:
        raise ValueError(f"unknown source {source!r}")
    return rows.select(*KEYS)


def upsert_changed_counts(changed: DataFrame, batch_id: int, report_path: str) -> None:
    """Append one micro-batch's changed absolute counts under its batch id.

    A batch replayed after a failure reads the same input from the same
    checkpointed state, so it appends the same absolute counts again; the
    latest-batch read below returns the same value either way, and nothing
    is ever deleted.
    """
    changed.write.mode("append").parquet(f"{report_path}/batch_id={batch_id}")


def start_day_counts(spark: SparkSession, source: str, landing: str, static_folder: str,
                     report_path: str, checkpoint_path: str, work_folder: str,
                     max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) the per-day count stream of a source."""
    schema = TABLE_SCHEMAS[SOURCE_TABLES[source]]
    raw = (spark.readStream.schema(schema)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(landing))
    counts = day_mentions(spark, source, raw, static_folder, work_folder).groupBy(*KEYS).agg(
        F.count("*").alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: upsert_changed_counts(df, batch_id, report_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_day_counts(spark: SparkSession, report_path: str) -> DataFrame:
    """The current report: per (day, language), the count of the latest batch that changed it."""
    log = spark.read.parquet(report_path)
    return log.groupBy(*KEYS).agg(F.max_by("n", "batch_id").cast("bigint").alias("n"))
