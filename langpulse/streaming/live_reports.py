"""All reports kept current while commits, questions and adverts arrive as files.

Every source has a stream and a folder of its own in the store.  A micro-batch
counts its new rows by the rules of the batch reports, adds them to the counts
so far and writes the sum as a new *version*: one row per day, zone and
language, from which every report follows.

* Readers take the newest whole version of a source, so its reports always
  agree with each other, also while the next version is written or after a
  crash midway.  A version is whole once its marker file exists.
* Each version holds all earlier ones.  Its size is bounded by days, zones and
  languages, so reading takes the same time however many batches came before.
* Exactly once: the checkpoint says which files each batch read, and a batch
  that already has a whole version is not added again after a restart.  The
  checkpoint lies beside the versions, because one means nothing without the
  other.
* Nothing is dropped for being late, and no rows are kept waiting.
* Rows are counted per repository or asker and day before they are joined, so
  a repository in a third of a batch's rows is a few rows in the join.

A run removes versions that it wrote itself once ``KEPT_VERSIONS`` newer ones
exist; a reader has that many batches' time to finish.
"""

from __future__ import annotations

import uuid
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse import rules
from langpulse.operators import extracts, mentions, reports
from langpulse.schemas import TABLE_SCHEMAS
from langpulse.scope import STUDY, Scope
from langpulse.sources.tables import Tables

SOURCE_TABLES = {"commits": "commit_log", "questions": "questions", "jobs": "job_adverts"}
COUNTS = "event_date date, timezone string, language string, n bigint"
KEYS = ("event_date", "timezone", "language")
KEPT_VERSIONS = 20
MARKER = "_whole"  # Spark's readers pass over names with an underscore


class VersionStore:
    """The versions of one source's counts, in a folder that every machine reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder.rstrip('/')}/versions"
        self.written: list[str] = []

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def newest(self) -> tuple[int, str] | None:
        """Batch number and folder of the newest whole version."""
        files, folder = self._path(self.folder)
        if not files.exists(folder):
            return None
        for name in sorted((entry.getPath().getName() for entry in files.listStatus(folder)), reverse=True):
            if files.exists(self._path(f"{self.folder}/{name}/{MARKER}")[1]):
                return int(name.split("-")[1]), f"{self.folder}/{name}"
        return None

    def read(self) -> DataFrame:
        """The counts of the newest whole version; none before the first."""
        newest = self.newest()
        if newest is None:
            return self.spark.createDataFrame([], COUNTS)
        return self.spark.read.schema(COUNTS).parquet(newest[1])

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Write a version with ``counts`` added, unless the batch is already in one."""
        newest = self.newest()
        if newest is not None and newest[0] >= batch_id:
            return
        path = f"{self.folder}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        merged = self.read().unionByName(counts.select(*KEYS, "n")).groupBy(*KEYS).agg(F.sum("n").alias("n"))
        merged.coalesce(1).write.parquet(path)
        self.mark_whole(path)
        self.written.append(path)
        while len(self.written) > KEPT_VERSIONS:
            files, old = self._path(self.written.pop(0))
            files.delete(old, True)

    def mark_whole(self, path: str) -> None:
        files, marker = self._path(f"{path}/{MARKER}")
        files.create(marker).close()


def _arriving(raw: DataFrame, source: str) -> DataFrame:
    """The columns that the reports read; a micro-batch can't prune them later."""
    if source == "commits":
        return raw.select(F.struct("author.date", "author.tz_offset").alias("author"), "repo_name")
    if source == "questions":
        return raw.select("creation_date", "tags", "owner_user_id")
    return raw.select("uniq_id", "date_added", "location", "sector")


def _lookups(spark: SparkSession, source: str, static_folder: str, work_folder: str, scope: Scope) -> dict:
    """The static tables that a source is joined with, narrowed once per start to the rows that count."""
    tables = Tables(spark, static_folder)
    if source == "jobs":
        return {"state_zones": tables.state_zones}
    if source == "commits":
        tracked = extracts.tracked_repo_languages(tables.repo_languages, scope.languages)
        name, table = "repo_languages", tracked.select(
            F.col("repo").alias("repo_name"),
            F.transform("languages", lambda language: F.struct(language.alias("name"))).alias("language"))
    else:
        name, table = "qa_users", extracts.us_users(tables.qa_users, scope.asker_needles)
    path = f"{work_folder}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return {name: spark.read.schema(table.schema).parquet(path)}


def start_source(spark: SparkSession, source: str, landing: str, static_folder: str, store: str,
                 max_files_per_trigger: int = 100, available_now: bool = True,
                 scope: Scope = STUDY) -> StreamingQuery:
    """Start or resume the stream of ``source``, whose raw table arrives as Parquet files in ``landing``.

    With ``available_now`` it ends when the files present are counted.  A
    store holds counts by one scope, and one stream at a time writes a source.
    """
    folder = f"{store.rstrip('/')}/{source}"
    raw = (spark.readStream.schema(TABLE_SCHEMAS[SOURCE_TABLES[source]])
           .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    lookups = _lookups(spark, source, static_folder, f"{folder}/lookups", scope)
    versions = VersionStore(spark, folder)

    def count(batch: DataFrame, batch_id: int) -> None:
        arrived = SimpleNamespace(**{SOURCE_TABLES[source]: batch}, **lookups)
        versions.add(mentions.scoped_counts(arrived, source, scope), batch_id)

    writer = (_arriving(raw, source).writeStream.foreachBatch(count)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_counts(spark: SparkSession, store: str, source: str) -> DataFrame:
    """A source's mentions so far, counted per day, zone and language."""
    return VersionStore(spark, f"{store.rstrip('/')}/{source}").read()


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """All fifteen long reports as they stand now."""
    counts = mentions.tag_sources({source: read_counts(spark, store, source) for source in rules.SOURCES})
    return reports.all_reports(counts, weekday_as_name=F.col("source") == "questions", by=["source"])
