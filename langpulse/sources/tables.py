"""Reading the raw tables by name.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a single file or a directory of part files).  Tables are always read with
their explicit schema; callers select the columns they need and Catalyst
prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from langpulse.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).commit_log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, folder: str, names=None) -> list[str]:
    """Register raw tables as temporary views under their own names."""
    registered = []
    for name in names or TABLE_SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
