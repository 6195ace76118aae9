"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (session, documents, table folder) and works on all that the
stage before it kept.  ``run`` applies them in order and writes every result to
the shared checkpoint folder, so a stage that fails can be run again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm import bpe, mixing, near_duplicates, pii, toxicity
from langpulse.llm.queries import RANK_FILE, read
from langpulse.llm.shared import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic; one without words can't be."""
    model = toxicity.train(*toxicity.labelled_sample(docs, read(spark, sf_dir, "labels")))
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"\S")
    return docs.where(wordless | (toxicity.score_column(model) < toxicity.THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return docs.withColumn("text", pii.redact_column()).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mixture uses them, in its order."""
    return mixing.repeat_documents(docs)


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, over the whole ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
