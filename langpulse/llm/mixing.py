"""Mixing sources to target weights, by temperature.

A source's natural weight is its share of all tokens.  Raising the shares to a
power below one gives small sources more weight.  The power is found by
bisection: the weights shall reach a target entropy, but no source may be
repeated more often than a limit.

The mixture is then dealt out in whole documents.  Its budget is the number of
tokens at which every document is used at least once, unless the caller names
one.  A source is passed as often as its part of the budget asks for, each time
in another random order; that order is a permutation of blocks of bounded size
and of the documents within them, so no task ever orders a whole source.  A
document's ``place`` runs from 0 to 1 over its source's part of the budget:
documents sorted by place hold the sources at their weights all along.

A document has as many tokens as words, and one for its end.  NULL sources are
one source of their own.  NULL and empty texts count one token.  Rows that
repeat an id are dealt out each for themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langpulse.llm.shared import free_name, saved, with_row_keys
from langpulse.operators.joins import bounded_broadcast

ENTROPY_SHARE = 0.95  # of the entropy of equal weights
MAX_PASSES = 4.0
BLOCK_TOKENS = 250_000
RANGE_BLOCKS = 1000
MAX_BROADCAST_ROWS = 1_000_000


def bisect(holds: Callable[[float], bool], steps: int = 50) -> float:
    """The largest power in 0..1 for which ``holds``; it must hold for every lower one, else the result is 0."""
    low, high = 0.0, 1.0
    if holds(high):
        return high
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def tempering_power(tokens: list[int], entropy_share: float = ENTROPY_SHARE, max_passes: float = MAX_PASSES) -> float:
    """The power for token shares: flat enough for the entropy, but not flatter than the passes allow."""
    if len(tokens) < 2:
        return 1.0

    def entropy(power: float) -> float:
        raised = [(t / max(tokens)) ** power for t in tokens]
        total = sum(raised)
        return -sum(r / total * math.log(r / total) for r in raised if r > 0)

    spread = math.log(max(tokens) / min(tokens))
    flat = bisect(lambda power: entropy(power) >= entropy_share * math.log(len(tokens)))
    # The smallest source is passed (max/min)**(1 - power) times while the largest is passed once.
    repeated = 1 - bisect(lambda less: spread * less <= math.log(max_passes))
    return max(flat, repeated)


def source_weights(counted: DataFrame, entropy_share: float, max_passes: float, budget: int | None) -> DataFrame:
    """Per source its ``tokens``, target ``weight`` and ``quota`` of the budget.

    The Spark driver sees one number per source.
    """
    sources = saved(counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "sources")
    tokens = [row.tokens for row in sources.select("tokens").collect()]
    if not tokens:
        return sources.select("*", F.lit(1.0).alias("weight"), F.lit(0.0).alias("quota"))
    power = tempering_power(tokens, entropy_share, max_passes)
    total = sum((t / max(tokens)) ** power for t in tokens)
    # At this many tokens the source with the fewest passes is passed exactly once.
    budget = budget or max(tokens) * total
    weight = F.pow(F.col("tokens") / max(tokens), F.lit(power)) / total
    return sources.withColumn("weight", weight).withColumn("quota", F.round(F.col("weight") * budget))


def block_starts(blocks: DataFrame) -> DataFrame:
    """Each block's (source, pass, block, n) with ``start``, the tokens of its source's blocks before it.

    Blocks are summed in ranges first, so no source's blocks are all ordered in one task.
    """
    ranged = blocks.withColumn("range", F.floor(F.col("block") / RANGE_BLOCKS))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(*keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("source", "pass", "range").agg(F.sum("n").alias("n"))
    offsets = sums.select(F.col("source").alias("of"), F.col("pass").alias("in_pass"), F.col("range").alias("in_range"),
                          F.coalesce(F.sum("n").over(before("source", ("pass", "range"))), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n").over(before("source", "pass", "range", ("block",))), F.lit(0))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("pass") == F.col("in_pass")) \
        & (F.col("range") == F.col("in_range"))
    return ranged.withColumn("within", within).join(offsets, same) \
        .select("source", "pass", "block", "n", (F.col("offset") + F.col("within")).alias("start"))


def mix_sources(docs: DataFrame, entropy_share: float = ENTROPY_SHARE, max_passes: float = MAX_PASSES,
                budget: int | None = None, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """The mixture: a row for each use of a document.

    ``id_col``, ``source_col``, ``n_tokens``, the source's target ``weight``,
    ``pass`` (from 0) and ``place`` (0 to 1, order of the mixture).
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+"))
    counted = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        (words + 1).cast("long").alias("n_tokens")), "token-counts")
    weights = source_weights(counted, entropy_share, max_passes, budget).withColumnRenamed("source", "named")
    blocks = F.ceil(F.col("tokens") / BLOCK_TOKENS)
    used = counted.join(bounded_broadcast(weights), F.col("source").eqNullSafe(F.col("named"))).drop("named") \
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(
            F.ceil(F.col("quota") / F.col("tokens")) - 1, F.lit(0)).cast("int")))) \
        .withColumn("draw", F.xxhash64("row", "pass", F.lit(seed))) \
        .withColumn("block", F.pmod(F.col("draw"), blocks))
    keys = ["source", "pass", "block"]
    starts = block_starts(used.groupBy(keys).agg(F.sum("n_tokens").alias("n"))) \
        .select(*(F.col(k).alias(f"of_{k}") for k in keys), "start")
    within = Window.partitionBy(keys).orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = used.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    same: Column = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("pass") == F.col("of_pass")) \
        & (F.col("block") == F.col("of_block"))
    offset = F.col("start") + F.col("before")
    return placed.join(starts, same).where(offset < F.col("quota")).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "n_tokens", "weight", "pass",
        (offset / F.col("quota")).alias("place"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mixture uses it, in the order of the mixture."""
    rows, key = with_row_keys(docs, "keyed-documents")
    uses = mix_sources(rows, id_col=key, **options).groupBy(F.col(key).alias("used")) \
        .agg(F.collect_list("place").alias("places"))  # as many as passes
    place = free_name(docs, "place")
    used = rows.join(bounded_broadcast(saved(uses, "uses"), MAX_BROADCAST_ROWS), F.col(key) == F.col("used"))
    return used.select(*(rows[c] for c in docs.columns), F.explode("places").alias(place)) \
        .repartitionByRange(place).sortWithinPartitions(place).drop(place)
