"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its five-word shingles.  Its sketch has 128 registers:
each holds, for the smallest hash in its share of the hash space, the count of
leading zeros and ten further bits.  Four registers make a band.  Documents
that agree in a band are compared: first by the collision-corrected estimate
over all registers, then by the true overlap of their sets.  A pair with a
Jaccard similarity of 0.75 shares none of the 32 bands in 5 of a million cases.

Groups may be large, so work goes by what links them, not by pairs:

1. Documents with equal sets form a class, and only one of them is compared.
2. In every band bucket each class is compared with the one that meets most
   others over all buckets, as the original of edited copies does.  That joins
   nearly every group.
3. Where a bucket still holds classes of different groups, those that look like
   one of another group are compared with each other, in blocks of bounded
   size.  A block gives only as many links as hold its groups together.

Words are separated by ASCII white space; A-Z count as a-z.  With fewer than
five words the whole sequence is the only shingle.  NULL texts and texts
without words have no shingles and are linked with nothing.  A row without an
id is its own group.  Rows that repeat an id are looked at one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse.llm.shared import saved, slices, with_row_keys
from langpulse.llm.word_hashing import hash_words, lowered_chunks, mix
from langpulse.operators.components import components
from langpulse.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
REGISTERS = 128
MANTISSA_BITS = 10
BLOCK = 2048  # classes of one bucket that meet in one task at a time, twice
BLOCK_SHINGLES = 4_000_000  # and how many shingles they may have
MAX_BROADCAST_IDS = 1_000_000

# Two unlike sets agree in a register if leading zeros (1 in 3) and mantissas agree.
CHANCE = 1 / (3 * (1 << MANTISSA_BITS))
# Estimates spread by 0.04; pairs this far below the limit are not worth a look at their sets.
LEAST_ESTIMATE = 0.5

_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB], dtype=np.uint64)
_LENDERS = np.array([[j, *np.random.default_rng(j).permutation(np.delete(np.arange(REGISTERS), j))]
                     for j in range(REGISTERS)])


def _chunk_shingles(texts: list[bytes]) -> list[np.ndarray]:
    words, edges, _, _ = hash_words(texts)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    joined = mix(sum(padded[k:k + len(words)] * _PLACES[k] for k in range(SHINGLE_WORDS)))
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(joined[a:b - SHINGLE_WORDS + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            few = np.concatenate([words[a:b], np.zeros(SHINGLE_WORDS - (b - a), dtype=np.uint64)])
            out.append(mix(np.array([(few * _PLACES).sum()], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def shingle_sets(texts) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every text."""
    return [s for chunk in lowered_chunks(texts) for s in _chunk_shingles(chunk)]


_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 32 bands (four 16-bit registers each) for every non-empty set.

    An empty register borrows from the first filled one in an order of its own.
    """
    smallest = np.zeros((len(sets), REGISTERS), dtype=np.uint64)
    filled = np.zeros((len(sets), REGISTERS), dtype=bool)
    for i, found in enumerate(sets):
        at = np.searchsorted(found, _EDGES)
        first = found[np.minimum(at, len(found) - 1)]
        filled[i] = (at < len(found)) & (first >> np.uint64(57) == np.arange(REGISTERS, dtype=np.uint64))
        smallest[i] = first
    fraction, exponent = np.frexp((smallest << np.uint64(7)).astype(np.float64))
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).clip(0, (1 << MANTISSA_BITS) - 1).astype(np.uint16)
    registers = ((64 - exponent).clip(0, 63).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa
    for start in range(0, len(sets), 256):
        rows = start + np.flatnonzero(~filled[start:start + 256].all(axis=1))
        lender = filled[rows][:, _LENDERS].argmax(axis=2)
        registers[rows] = np.take_along_axis(registers[rows], _LENDERS[np.arange(REGISTERS), lender], axis=1)
    return np.ascontiguousarray(registers).view(np.int64)


def _sketch_batches(batches):
    for rows in (rows for batch in batches for rows in slices(batch)):
        sets = shingle_sets(rows.column("text").to_pylist())
        full = [s for s in sets if len(s)]
        bands = iter(sketches(full)) if full else iter(())
        yield pa.RecordBatch.from_pydict({
            "id": rows.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                               pa.binary()),
            "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))})


def estimate(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sketches from their equal registers, less what chance makes equal."""
    def equal_registers(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        for bits in (8, 4, 2, 1):  # gathers each register's bits in its lowest one
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, bits))
        return 4 - F.bit_count(differ.bitwiseAND(F.lit(0x0001000100010001)))

    equal = F.aggregate(F.zip_with(a, b, equal_registers), F.lit(0), lambda n, x: n + x)
    return (equal / REGISTERS - CHANCE) / (1 - CHANCE)


def _similar_sizes(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _full_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, shingles) of the documents with these distinct ids."""
    def sets(batches):
        for rows in (rows for batch in batches for rows in slices(batch)):
            found = [s.view(np.int64) for s in shingle_sets(rows.column("text").to_pylist())]
            yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "shingles": pa.array(found, pa.list_(pa.int64()))})

    texts = docs.join(bounded_broadcast(ids, MAX_BROADCAST_IDS), "id", "left_semi")
    return saved(texts.select("id", "text").mapInArrow(sets, "id long, shingles array<long>"),
                 "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    full = _full_sets(ids, docs)
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a") \
        .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = both.select("a", "b", (F.size("sa") + F.size("sb")).alias("n"),
                         F.size(F.array_intersect("sa", "sb")).alias("common"))
    return shared.where(100 * F.col("common") >= SIMILAR_PERCENT * (F.col("n") - F.col("common"))) \
        .select("a", "b").distinct()


def _mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of those buckets that hold classes of different groups, with their ``group``."""
    placed = members.join(groups.withColumnRenamed("node", "a"), "a", "left") \
        .withColumn("group", F.coalesce("component", "a")).drop("component")
    mixed = placed.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select("band", "key")
    return saved(placed.join(mixed, ["band", "key"]), "mixed-buckets")


def _pivot_pairs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of a class and the most connected one of its bucket that look similar."""
    pivots = members.groupBy("band", "key").agg(F.max_by("a", F.struct("near", "a")).alias("b"))
    side = lambda name: classes.select(F.col("rep").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                       F.col("bands").alias(f"bands_{name}"))
    return members.join(pivots, ["band", "key"]).where("a != b").select("a", "b").distinct() \
        .join(side("a"), "a").join(side("b"), "b") \
        .where(_similar_sizes(F.col("n_a"), F.col("n_b"))) \
        .where(estimate(F.col("bands_a"), F.col("bands_b")) >= LEAST_ESTIMATE).select("a", "b")


def _blocks(members: DataFrame) -> DataFrame:
    """Members of each bucket dealt by a hash into blocks (x, y), in which every two of them meet."""
    sizes = members.groupBy("band", "key").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    return members.join(sizes, ["band", "key"]).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other")) \
        .drop("blocks", "own", "other")


def resembling(band: int, groups: np.ndarray, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Which rows of a block look like one of another group that they meet in this band first."""
    registers, found = bands.view(np.uint16), np.zeros(len(groups), dtype=bool)
    least = REGISTERS * (LEAST_ESTIMATE * (1 - CHANCE) + CHANCE)
    step = max(1, 4_000_000 // registers.size)
    for start in range(0, len(groups), step):
        rows = slice(start, start + step)
        alike = groups[rows, None] != groups
        alike &= 100 * np.minimum(sizes[rows, None], sizes) >= SIMILAR_PERCENT * np.maximum(sizes[rows, None], sizes)
        alike &= (registers[rows, None] == registers).sum(axis=2) >= least
        alike &= ~(bands[rows, None, :band] == bands[:, :band]).any(axis=2)
        found[rows] = alike.any(axis=1)
    return found


def _resembling_batches(batches):
    for batch in batches:
        lists = batch.column("rows")
        rows, edges = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        ids, groups, sizes = (rows.field(name).to_numpy() for name in ("a", "group", "n_shingles"))
        bands = rows.field("bands").flatten().to_numpy().reshape(len(rows), -1)
        owner = np.repeat(np.arange(len(lists)), np.diff(edges))
        kept = np.concatenate([np.zeros(0, dtype=bool), *(
            resembling(band, groups[i:j], sizes[i:j], bands[i:j])
            for band, i, j in zip(batch.column("band").to_pylist(), edges[:-1], edges[1:], strict=True))])
        yield pa.RecordBatch.from_pydict({
            "band": batch.column("band").to_numpy()[owner[kept]], "key": batch.column("key").to_numpy()[owner[kept]],
            "a": ids[kept], "n_shingles": sizes[kept]})


def similar_sets(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Which of the sets are similar enough, as a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    column, owner = (np.cumsum(times > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int((times > 1).sum()), columns):
        i, j = np.searchsorted(column, [start, start + columns])
        holds = np.zeros((len(sets), columns), dtype=np.float32)
        holds[owner[i:j], column[i:j] - start] = 1
        common += holds @ holds.T
    return 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes - common)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the square of booleans connects, fewer than it has rows."""
    links, new = [], np.ones(len(linked), dtype=bool)
    for first in range(len(linked)):
        waiting = [first] if new[first] else []
        new[first] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(linked[at] & new)
            new[reached] = False
            links += [(at, int(i)) for i in reached]
            waiting += reached.tolist()
    return links


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    ids = block["a"].to_numpy()
    links = np.array(spanning_links(similar_sets(list(block["shingles"]))), dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def _links_across_groups(mixed: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that join different groups wherever members of one bucket are similar."""
    known = classes.select(F.col("rep").alias("a"), "n_shingles", "bands")
    blocks = _blocks(mixed.select("band", "key", "a", "group").join(known, "a")).groupBy("band", "key", "x", "y").agg(
        F.collect_list(F.struct("a", "group", "n_shingles", "bands")).alias("rows"))
    alike = saved(blocks.mapInArrow(_resembling_batches, "band int, key long, a long, n_shingles long").distinct(),
                  "resembling")
    full = _full_sets(saved(alike.select(F.col("a").alias("id")).distinct(), "compared-ids"), docs)
    return _blocks(alike).join(full.withColumnRenamed("id", "a"), "a").groupBy("band", "key", "x", "y") \
        .applyInPandas(_block_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``.

    ``kept`` is true for the document that stands for its group.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = saved(docs.mapInArrow(_sketch_batches, "id long, n_shingles long, digest binary, bands array<long>"),
                     "sketches")
    classes = saved(sketched.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("rep"), F.min("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")),
        "classes")
    banded = classes.select(F.col("rep").alias("a"), F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(banded.join(shared, ["band", "key"]), "buckets")
    near = members.groupBy("a").agg(F.sum("n").alias("near"))
    members = saved(members.drop("n").join(near, "a"), "buckets")

    links = saved(_confirmed(saved(_pivot_pairs(members, classes), "pairs"), docs), "links")
    groups = components(links)
    rest = saved(_links_across_groups(_mixed_buckets(members, groups), classes, docs), "links")
    if not rest.isEmpty():
        groups = components(links.unionByName(rest))

    placed = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left") \
        .select("digest", F.coalesce("component", "rep").alias("component_id"))
    linked = sketched.where("digest IS NOT NULL AND id IS NOT NULL").drop("bands").join(placed, "digest")
    alone = sketched.where("digest IS NULL OR id IS NULL").withColumn("component_id", F.col("id"))
    columns = [F.col("id").alias(id_col), "n_shingles", "component_id",
               F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")]
    return linked.select(columns).unionByName(alone.select(columns))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates.

    Rows are told apart by keys of their own: of repeated rows one stays, and
    different texts that share an id, or have none, are judged each for itself.
    """
    rows, key = with_row_keys(docs, "keyed-documents")
    dropped = saved(near_duplicates(rows, key, text_col).where("NOT kept").select(key), "dropped-rows")
    return rows.join(bounded_broadcast(dropped, MAX_BROADCAST_IDS), key, "left_anti").select(docs.columns)
