"""Passwords, keys and tokens in texts, by rules and by entropy, with SQL functions alone.

Three rules find what names itself: a value assigned to a word such as
"password" or "token", an access key id, and a long run of hexadecimal digits.

Other secrets only look random.  A candidate is a long run of letters, digits
and the signs of base 64, with letters and digits both.  A window of twenty
characters slides along it; the counts of its characters change by one that
enters and one that leaves, and the window's Shannon entropy follows from them.
A candidate whose best window reaches the limit of its character class is
reported, unless a rule has reported it or the allow-list knows it: identifiers
such as UUIDs, digests named as such, parts of web addresses, samples and
alphabets.

Offsets count code points; ends are exclusive.  A NULL or empty text has no
findings.  Repeated rows are searched each for themselves; columns other than
the two named are ignored.  Nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random_hex", "random_base64")
NAMES = r"(?i:password|passwd|secret|token|api_?key)"
IS = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = rf"{NAMES}{IS}([A-Za-z0-9+/_.=-]+)"
ASSIGNED_CHARS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"

SIGNS = "A-Za-z0-9+/_-"
CANDIDATE = rf"(?<![{SIGNS}])(?=[{SIGNS}]*[0-9])(?=[0-9+/_-]*[A-Za-z])[{SIGNS}]{{20,}}"
WINDOW = 20
# Character classes: kind, pattern of a whole candidate, symbols, bits a character that its best window must hold.
CLASSES = [
    ("random_hex", "^(?:[0-9A-F]+|[0-9a-f]+)$", "0123456789abcdef", 3.0),
    ("random_base64", "[A-Z].*[a-z]|[a-z].*[A-Z]",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.8),
]
# What looks random and isn't secret: the candidate itself, or the text right before it.
ALLOWED = ["^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
           "(?i)example|sample|dummy|placeholder|changeme|your[_-]|x{6}",
           "(?i)abcdefgh|12345678|87654321"]
ALLOWED_BEFORE = [r"(?i)(?:sha-?[0-9]{1,3}|md5|checksum|digest|integrity|commit|etag|fingerprint|uuid)[^A-Za-z0-9]{0,4}$",
                  r"(?i)(?:://|www\.)[^\x00-\x20\"'<>]*$"]
# A rule has reported a candidate that is all one key, or that stands in an assigned value.
REPORTED = ["^AKIA[A-Z0-9]{16,}$", "^[0-9a-f]{24,}$"]
REPORTED_BEFORE = rf"{NAMES}{IS}[A-Za-z0-9+/_.=-]*$"
# No finding without one of these: the end of a name before a sign, or a long run.
GATE = rf"""[dtnyDTNY]["']?\x20*[:=]|(?<![{SIGNS}])[{SIGNS}]{{20}}"""
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(sizes: Column) -> Column:
    """For each element the sum of all before it.

    Blocks are summed first, so that the array that grows never holds more than one.
    """
    blocks = F.when(F.size(sizes) > 0, F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))) \
        .otherwise(F.array().cast("array<int>"))
    block = lambda b: F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))
    add = lambda total, size: total + size
    sums = F.transform(blocks, lambda b: F.aggregate(block(b), F.lit(0), add))

    def totals(b: Column, before: Column) -> Column:
        grown = F.aggregate(block(b), F.array(before), lambda s, size: F.concat(s, F.array(F.element_at(s, -1) + size)))
        return F.slice(grown, F.lit(1), F.size(grown) - 1)

    return _with(sums, lambda s: F.flatten(F.transform(blocks, lambda b: totals(
        b, F.aggregate(F.slice(s, F.lit(1), b), F.lit(0), add)))))


def matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern: ``start``, ``end``, what was ``found`` and the text ``before`` it since the last one."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.transform(found, lambda f, i: F.struct(f.alias("found"), F.get(between, i).alias("before")))
    step = lambda p: F.length(p["before"]) + F.length(p["found"])
    return _with(pieces, lambda ps: _with(running_totals(F.transform(ps, step)), lambda at: F.transform(
        ps, lambda p, i: F.struct(
            (F.get(at, i) + F.length(p["before"])).alias("start"), (F.get(at, i) + step(p)).alias("end"),
            p["found"].alias("found"), p["before"].alias("before")))))


def best_window(candidate: Column, symbols: str) -> Column:
    """The highest entropy, in bits a character, of any window of the candidate."""
    # A character that stands c times takes c*log2(c) bits off; entering and leaving ones change that sum.
    bits = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 2))]
    less = F.array(*(F.lit(bits[c + 1] - bits[c]) for c in range(WINDOW + 1)))
    places = F.transform(F.filter(F.split(candidate, ""), lambda c: c != ""), lambda c: F.instr(F.lit(symbols), c) - 1)

    def slide(state: Column, entering: Column, leaving: Column) -> Column:
        there = state["counts"]
        freed = F.when(leaving >= 0, F.get(less, F.get(there, leaving) - 1)).otherwise(0.0)
        stays = F.get(there, entering) - F.when(entering == leaving, 1).otherwise(0)
        repeated = state["repeated"] - freed + F.get(less, stays)
        counts = F.transform(there, lambda n, k: n + F.when(k == entering, 1).otherwise(0)
                             - F.when(k == leaving, 1).otherwise(0))
        return F.struct(counts.alias("counts"), repeated.alias("repeated"), F.when(
            leaving >= -1, F.least(state["least"], repeated)).otherwise(state["least"]).alias("least"))

    # The first window fills before it counts: -2 while it does, -1 as its last character enters.
    steps = lambda p: F.transform(p, lambda entering, i: F.struct(entering.alias("entering"), F.when(
        i >= WINDOW, F.get(p, i - WINDOW)).when(i == WINDOW - 1, -1).otherwise(-2).alias("leaving")))
    start = F.struct(F.array_repeat(F.lit(0), len(symbols)).alias("counts"), F.lit(0.0).alias("repeated"),
                     F.lit(1e9).alias("least"))
    least = F.aggregate(_with(places, steps), start, lambda state, s: slide(state, s["entering"], s["leaving"]),
                        lambda state: state["least"])
    return math.log2(WINDOW) - least / WINDOW


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def _random(candidates: Column) -> Column:
    """Spans of the candidates that look random, by character class."""
    news = F.filter(candidates, lambda m: ~F.rlike(m["found"], F.lit("|".join(REPORTED + ALLOWED)))
                    & ~F.rlike(m["before"], F.lit("|".join([REPORTED_BEFORE, *ALLOWED_BEFORE]))))

    def of_class(found: Column, kind: str, pattern: str, symbols: str, limit: float) -> Column:
        text = F.lower if kind == "random_hex" else lambda c: c
        return _spans(F.filter(found, lambda m: F.rlike(m["found"], F.lit(pattern)) & (
            best_window(text(m["found"]), symbols) >= limit)), kind)

    return _with(news, lambda found: F.concat(*(of_class(found, *c) for c in CLASSES)))


def span_list(spans: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined, by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the counts and digest of what the rules find, and ``spans`` with all findings."""
    text = F.col("text")
    assigned = F.filter(matches(text, ASSIGNED), lambda m: F.length(
        F.regexp_extract(m["found"], ASSIGNED, 1)) >= ASSIGNED_CHARS)
    rows = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(GATE), F.col(text_col)).alias("text"))
    by_rule = {"assign": assigned, "access": matches(text, ACCESS), "hex": matches(text, HEX)}
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = rows.select("id", "text", *(
        F.when(text.isNotNull(), _spans(found, kind)).otherwise(none).alias(kind) for kind, found in by_rule.items()),
        F.when(text.isNotNull(), _random(matches(text, CANDIDATE))).otherwise(none).alias("random"))
    plain = F.concat(*by_rule)
    return spans.select(
        F.col("id").alias(id_col), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in by_rule),
        F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.concat(plain, F.col("random"))).alias("spans"))
