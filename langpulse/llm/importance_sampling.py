"""Documents that look like a target collection, by importance resampling of hashed n-grams.

A document's features are its runs of neighbouring words, each hashed into one
of a fixed number of buckets.  A bucket's gain is the logarithm of how much more
often the target holds it than the documents do, with one added to every count.
A document weighs the sum of its features' gains, and the documents with the
highest weight after random noise is added are drawn.  With noise of that
form (Gumbel's), this draws without replacement in proportion to the
exponential of the weights.

Words are found by scanning: separators become single spaces, and a regular
expression that looks around for word borders then finds every run of k words
where it stands, overlapping ones too.  A feature is hashed from the bytes of
its span, so none is ever built from parts.

Gains and noise are whole thousandths, so a weight doesn't depend on the order
in which it is summed up.  NULL and empty texts have no features and weigh 0.  A
row without an id gets no noise and is never drawn.  Rows that repeat an id are
drawn each for themselves and share their noise; their order among each other is
arbitrary where their scores agree as well.  Other columns are ignored.
"""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.llm.shared import saved

BUCKETS = 10_000
LONGEST = 1  # words in a feature
LEAST_WORDS = 20  # of a document that can be drawn
DRAWN_PERCENT = 10
SEED = 2024

# Separators are all ASCII characters but letters and digits; A-Z count as a-z.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 48 or 58 <= b <= 96 or 123 <= b <= 127 else b
                for b in range(256))


@cache
def runs_of_words(k: int) -> regex.Pattern:
    """Matches k neighbouring words where a space stands before and behind them."""
    return regex.compile(rb" \K[^ ]+" + rb" [^ ]+" * (k - 1) + rb"(?= )")


def feature_buckets(text: str, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every feature."""
    words = b" ".join([b"", *text.encode().translate(_NORMAL).split(), b""])
    found = [np.fromiter((crc32(m[0]) for m in runs_of_words(k).finditer(words, overlapped=True)), dtype=np.uint32)
             for k in range(1, longest + 1)]
    return len(found[0]), (np.concatenate(found) % buckets).astype(np.uint16)


def hashed_features(docs: DataFrame, id_col: str, text_col: str, buckets: int, longest: int) -> DataFrame:
    """``id``, ``n_words`` and ``features``, two bytes for the bucket of each."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            found = [feature_buckets(text or "", buckets, longest) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_words": [n for n, _ in found],
                                "features": [f.tobytes() for _, f in found]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scan, f"id {id_type}, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features lie in each bucket; the Spark driver sees one number per bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found in batch["features"]:
                total += np.bincount(np.frombuffer(found, dtype=np.uint16), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held.astype(np.int32), "n": total[held]})

    counted = features.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the source."""
    over = (target + 1.0) * (source.sum() + float(len(source)))
    under = (source + 1.0) * (target.sum() + float(len(target)))
    return np.floor(1000 * np.log(over / under)).astype(np.int64)


def weight_column(gains: np.ndarray):
    """Column expression: the summed gains of the ``features``."""
    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        return features.map(lambda f: int(gains[np.frombuffer(f, dtype=np.uint16)].sum())).astype("int64")

    return weight("features")


def noise_column(seed: int, id_col: str):
    """Thousandths of a Gumbel variable that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_ranks(scored: DataFrame, percent: int) -> DataFrame:
    """``rank`` (from 1) of the best ``percent`` of the rows that can be drawn (``open``), NULL for others.

    Rows are sorted into ranges of score and id, and each range is numbered for
    itself; only the ranges' sizes meet in one place.
    """
    spark = scored.sparkSession
    order = [F.col("open").desc(), F.col("score").desc(), F.col("id").asc()]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = saved(scored.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "sampling-order")
    part = F.shiftright("place", 33)
    before, total, sizes = 0, 0, []
    for row in placed.groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.count_if("open").alias("open")).orderBy("part").collect():
        sizes.append((row.part, before))
        before, total = before + row.n, total + row.open
    starts = F.broadcast(spark.createDataFrame(sizes, "part long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, part == F.col("part"), "left") \
        .withColumn("rank", F.when(rank <= percent * total // 100, rank))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank``.

    ``target`` holds texts in a column of the same name.  ``percent`` of the
    documents with ``least_words`` or more are drawn, rounded down.  At most
    65,536 ``buckets``.
    """
    features = saved(hashed_features(docs, id_col, text_col, buckets, longest), "features")
    wanted = hashed_features(target.select(F.lit(0).alias("id"), text_col), "id", text_col, buckets, longest)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(features, buckets))
    weighed = features.select("id", "n_words", (F.octet_length("features") / 2).cast("long").alias("n_features"),
                              weight_column(gains).alias("weight"))
    scored = weighed.withColumn("score", F.col("weight") + noise_column(seed, "id")) \
        .withColumn("open", (F.col("n_words") >= least_words) & F.col("id").isNotNull())
    return with_ranks(scored, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
