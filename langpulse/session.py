"""Spark session settings the reports rely on.

* Session time zone UTC: all timestamps are wall-clock ``TIMESTAMP_NTZ`` and
  dates are taken with no offset, so nothing may shift them.
* Adaptive execution on, with skew-join splitting: a single repository or
  asker can hold a large share of the rows.  Reports never join raw rows on
  such keys (they count per key and day first); the row-level exports do,
  and there a partition more than five times the median and over 256 MB is
  split into median-sized pieces, each joined with a copy of the matching
  rows of the other side.
* Broadcasts only on measured sizes: planning-time size estimates never turn
  a join into a broadcast (static threshold off); adaptive execution does so
  when a side's materialised size is under the runtime threshold.  Explicit
  broadcasts are reserved for lookups whose row count is checked
  (``operators.joins.bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "langpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings above (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None

