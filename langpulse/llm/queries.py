"""Text jobs by name: functions of (session, table folder) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm import (
    bpe,
    importance_sampling,
    licenses,
    mixing,
    near_duplicates,
    pii,
    secret_scan,
    toxicity,
    vector_search,
)
from langpulse.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.find_personal_data(read(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to.

    The rank file lies in the folder that TOKENIZER_DIR names.
    """
    return bpe.token_digests(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training, to judge the scores by."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.train(*toxicity.labelled_sample(docs, labels.where(~held_out())))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def held_out(remainder: int = 2, parts: int = 4):
    """Whether a document's id is one of those that no label is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.scan_licenses(read(spark, folder, "documents")).drop("evidence")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and which one stands for it."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors, by inner product."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mixture uses, how often and in which order, so that small sources count more."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that is drawn because it looks like the benchmark, and every document's score."""
    return importance_sampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of passwords, keys and tokens in every document."""
    return secret_scan.find_secrets(read(spark, folder, "documents"))
