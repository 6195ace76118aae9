"""Document fingerprints that follow edit distance, by Order MinHash in SQL functions.

A text is a row of tokens: runs of up to twelve non-space characters, or single
characters in scripts written without spaces.  Its k-mers are numbered by
occurrence, so a repeated passage counts as often as it stands there.  The
numbered k-mers are hashed into 64 parts of the hash space, and each part keeps
its smallest.  Two parts make a slot, which hashes its two k-mers in the order
in which they stand in the text: moving a passage changes the fingerprint,
although the set of k-mers stays.

NULL and empty texts have the empty fingerprint, which is like itself alone.
Equal texts have equal fingerprints.  All work stays within the row, so copies
and long texts cost what they weigh and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai to Lao, Khmer, Kana and Han are written without spaces.
TOKEN = r"[\u0E00-\u0EFF\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]|\S{1,12}"
KMER_TOKENS = 3
SLOTS = 32
PART_BITS = 6  # two parts for each slot
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(values: Column, bits: int, later: bool = False) -> Column:
    """The first value of each run that agrees in all but the lowest ``bits``, or the later ones.

    ``values`` is sorted, and a name for an array, not an expression that makes one.
    """
    agrees = lambda x, i: (i > 0) & (F.shiftright(x, bits) == F.shiftright(F.get(values, i - 1), bits))
    return F.filter(values, agrees if later else lambda x, i: ~F.coalesce(agrees(x, i), F.lit(False)))


def _kmers(hashes: Column) -> Column:
    """Hash of each k-mer of hashed tokens, its place in the lowest bits; sorted.  Fewer tokens make one k-mer."""
    n = F.size(hashes)
    firsts = F.slice(hashes, 1, F.greatest(n - (KMER_TOKENS - 1), F.least(n, F.lit(1))))
    return F.sort_array(F.transform(firsts, lambda x, i: _placed(
        F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, KMER_TOKENS))), i.cast("long"))))


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.bitwiseAND(F.lit(PLACES)))


def _numbered(repeats: Column) -> Column:
    """Second and later occurrences of k-mers, hashed anew with their number; sorted input."""
    n = F.size(repeats)
    opens = lambda i: (i == 0) | (F.shiftright(F.get(repeats, i), PLACE_BITS)
                                  != F.shiftright(F.get(repeats, F.greatest(i - 1, F.lit(0))), PLACE_BITS))
    starts = F.concat(F.filter(F.sequence(F.lit(0), n - 1), opens), F.array(n))
    renumbered = lambda x, i: _placed(F.xxhash64(F.shiftright(x, PLACE_BITS), i + 1), x)
    return _with(starts, lambda s: F.flatten(F.transform(F.slice(s, 1, F.size(s) - 1), lambda a, k: F.transform(
        F.slice(repeats, a + 1, F.get(s, k + 1) - a), renumbered))))


def _with_repeats(kmers: Column) -> Column:
    """Occurrence-numbered k-mers, sorted: the first occurrence keeps its hash."""
    return _with(_runs(kmers, PLACE_BITS), lambda firsts: F.when(F.size(firsts) == F.size(kmers), kmers).otherwise(
        F.sort_array(F.concat(firsts, _with(_runs(kmers, PLACE_BITS, later=True), _numbered)))))


def _slots(smallest: Column) -> Column:
    """One hash per slot, the slot's number in its highest bits, from the smallest k-mer of each part.

    A slot with one empty part hashes the k-mer it has; one with two is left out.
    """
    slot = lambda x: F.shiftright(x, 65 - PART_BITS)
    place = lambda x: x.bitwiseAND(F.lit(PLACES))
    kmer = lambda x: F.shiftright(x, PLACE_BITS)

    def hashed(x: Column, i: Column) -> Column:
        after = F.get(smallest, i + 1)
        pair = F.when(place(x) <= place(after), F.xxhash64(kmer(x), kmer(after))) \
            .otherwise(F.xxhash64(kmer(after), kmer(x)))
        value = F.when(slot(x) == slot(after), pair).otherwise(F.xxhash64(kmer(x)))
        rest = F.lit((1 << (65 - PART_BITS)) - 1)
        return value.bitwiseAND(rest).bitwiseOR(x.bitwiseAND(F.bitwise_not(rest)))

    return _with(F.transform(smallest, hashed), lambda found: _runs(found, 65 - PART_BITS))


def signature(text: Column) -> Column:
    """The fingerprint as an array of up to 32 numbers; short texts fill fewer slots."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)
    hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    return _with(_with(_with(_with(hashes, _kmers), _with_repeats), lambda x: _runs(x, 64 - PART_BITS)), _slots)


def fingerprint_text(signature: Column) -> Column:
    """A signature as text: sixteen hexadecimal digits for each slot that is filled."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two signatures are, 0 to 1.

    A slot agrees when both its k-mers do, so the square root of the share of
    agreeing slots estimates the share of common k-mers.
    """
    slots = lambda x: F.transform(x, lambda y: F.shiftright(y, 65 - PART_BITS))
    filled = F.size(F.array_union(slots(a), slots(b)))
    return F.when(filled == 0, 1.0).otherwise(F.sqrt(F.size(F.array_intersect(a, b)) / filled))
