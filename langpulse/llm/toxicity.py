"""Toxicity scores from character n-grams, so that unseen spellings still count.

A text is a bag of the character n-grams of its words.  Each n-gram has a
small embedding; the bag's mean goes through a linear softmax with two
classes.  Embeddings and softmax are trained together with numpy on the Spark
driver, from a bounded, documented number of labelled texts.  A trained model
boils down to one number per n-gram bucket, which is what the executors get.

Only the text is an input.  NULL and empty texts have an empty bag and get the
score that the bias alone gives.  Repeated rows get the same score each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse.llm.shared import slices
from langpulse.operators.joins import bounded_broadcast

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
TRAINING_TEXTS = 8_000
THRESHOLD = 0.3
# Toxic words are few among many: means are scaled up so that they reach the softmax.
SCALE = 30.0

# Punctuation and control characters part words; letters, digits and non-ASCII bytes stay.
_WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint32)


def ngram_buckets(text: str | None, bits: int = BUCKET_BITS) -> np.ndarray:
    """Bucket of every n-gram that lies in one word; a word's edges count as characters."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode(), dtype=np.uint8)
    chars = _WORD_BYTES[raw]
    space = chars == 32
    out = []
    rolling = chars * np.uint32(0x9E3779B1)
    inside = np.ones(len(chars), dtype=bool)  # no edge between the first and the last character so far
    for size in range(2, NGRAM_SIZES[-1] + 1):
        if len(chars) < size:
            break
        rolling = (rolling[:-1] ^ (rolling[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + chars[size - 1:]
        inside = inside[:-1] & ~space[size - 2:-1] if size > 2 else inside[:-1]
        if size in NGRAM_SIZES:
            mixed = rolling[inside] * np.uint32(0xC2B2AE35)
            out.append(mixed >> np.uint32(32 - bits))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: each bucket's embedding times the softmax's class difference."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        buckets = ngram_buckets(text, int(len(self.weights)).bit_length() - 1)
        logit = self.bias + (float(self.weights[buckets].mean()) if len(buckets) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def train(texts: list[str], toxic: np.ndarray, bits: int = BUCKET_BITS, dim: int = 8, epochs: int = 12,
          batch: int = 64, rate: float = 0.5, least_texts: int = 5, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together by gradient descent on shuffled mini-batches.

    Buckets met in fewer than ``least_texts`` texts keep the weight 0: what one
    or two texts say about an n-gram is chance.  With no texts, or labels of
    one class, the bias alone carries the rate of toxic labels.

    Each text's step is damped by how far it would move the text's own score: a
    few words repeated throughout would otherwise throw the model off course.
    """
    toxic = np.asarray(toxic, dtype=np.float64)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(prior / (1 - prior)))
    weights = np.zeros(1 << bits, dtype=np.float32)
    met = np.zeros(1 << bits, dtype=np.int64)
    for text in texts:
        met[np.unique(ngram_buckets(text, bits))] += 1
    kept = np.flatnonzero(met >= least_texts)
    if len(kept) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(weights, bias)
    column = np.full(1 << bits, -1, dtype=np.int32)
    column[kept] = np.arange(len(kept))

    def bag(text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Kept buckets, how often each stands in the text, and the size of the whole bag; six bytes a bucket."""
        buckets = column[ngram_buckets(text, bits)]
        held, times = np.unique(buckets[buckets >= 0], return_counts=True)
        return held, times.clip(max=65_535).astype(np.uint16), max(len(buckets), 1)

    bags = [bag(text) for text in texts]
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.01, (len(kept), dim)).astype(np.float32)
    softmax = rng.normal(0, 1, (dim, 2)).astype(np.float32)
    for epoch in range(epochs):
        order, pace = rng.permutation(len(bags)), rate * (1 - epoch / epochs)
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            buckets = np.concatenate([bags[r][0] for r in rows])
            shares = np.concatenate([bags[r][1] * np.float32(SCALE / bags[r][2]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            vectors = embedding[buckets]
            means = np.stack([np.bincount(owner, shares * vectors[:, d], len(rows)) for d in range(dim)], axis=1)
            direction = softmax[:, 1] - softmax[:, 0]
            logits = np.clip(means @ direction + bias, -40, 40)
            power = np.bincount(owner, shares * shares, len(rows))
            miss = 1 / (1 + np.exp(-logits)) - toxic[rows]
            miss /= 1 + pace * power * (direction @ direction) / 4
            pull = np.bincount(buckets, shares * miss[owner], len(kept))
            embedding -= (pace * np.outer(pull, direction)).astype(np.float32)
            turn = (0.1 * pace * (means.T @ miss) / len(rows)).astype(np.float32)
            softmax[:, 1] -= turn
            softmax[:, 0] += turn
            bias -= 0.1 * pace * float(miss.mean())
    weights[kept] = embedding @ (softmax[:, 1] - softmax[:, 0]) * np.float32(SCALE)
    return ToxicityModel(weights, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = TRAINING_TEXTS, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> tuple[list[str], np.ndarray]:
    """About ``size`` labelled texts, chosen by a hash of their ids, or all if there are fewer.

    Rows without an id, a text or a label don't count.  Only the chosen ids, a
    bounded number, are broadcast to the scan of the texts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, size / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL") \
        .join(bounded_broadcast(chosen), "id").select("id", "label", "text").toArrow().to_pandas().sort_values("id", kind="stable")
    return list(rows["text"]), rows["label"].to_numpy()


def score_column(model: ToxicityModel, text: str = "text") -> Column:
    """Column expression: the model's score of each text, 0 to 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [pa.array(map(model.score, part.to_pylist()), pa.float64()) for part in slices(texts)]
        return pa.concat_arrays(parts or [pa.array([], pa.float64())])

    return score(F.coalesce(F.col(text), F.lit("")))
