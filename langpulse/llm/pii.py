"""Personal data in texts, disguised or not, with offsets into the source text.

Plain identifiers are found in the text itself: e-mail addresses, dotted IPv4
addresses, payment card numbers that pass the Luhn check, and phone numbers
that begin with a plus sign.

Disguised ones are found in a normalised copy.  A transducer rewrites
look-alike letters, full-width characters, digits of other scripts, invisible
characters, spelled digits ("four two") and "at"/"dot" spellings, and keeps for
every rewritten piece where it came from.  The same detectors then run over the
copy, and each finding that touches a rewritten piece is mapped back to the
source characters, unless a plain finding of its kind already covers a part
that it doesn't.

A NULL or empty text has no findings.  Offsets count code points; ends are
exclusive.  Repeated rows are searched each for themselves.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.llm.shared import slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like the Latin letter below them.
LOOKALIKES = "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧνο"
LATIN = "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXvo"
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_HOMOGLYPHS = dict(zip(map(ord, LOOKALIKES), LATIN, strict=True))
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"(?i){_DIGIT}(?:[ -]+{_DIGIT}){{2,}}(?![A-Za-z])")
_PLUS = re.compile(r"(?i)(?<![A-Za-z])plus +$")
_DIGIT_WORD = re.compile(rf"(?i){_DIGIT}")
# Latin text up to U+024F holds no look-alikes, except for invisible and no-break characters.
_FOREIGN = re.compile(r"[ ­Ͱ-ϿЀ-ԯ؀-෿ -‏‐-―․ "
                      r"⁠-⁤−　。﹒﻿！-｡]")
# Spaces before a piece are only taken from where they begin, so that a long run of them is read once.
_BRACKETED = re.compile(r"(?i)(?:(?<! ) +)?[\[({<] *(?:(at|@)|dot|\.|punkt|punto|point) *[\])}>] *")
_HIDDEN_DOT = r"(?: +dot +| *[\[({<] *(?:dot|\.|punkt|punto|point) *[\])}>] *)"
_AT = r"(?:@| *[\[({<] *(?:at|@) *[\])}>] *)"
# A spoken "at" needs a disguised dot after it: "look at example.com" holds no address.
_SPOKEN = re.compile(rf"(?i)[A-Za-z0-9._%+-](?:{_AT}|( +at +)(?=[A-Za-z0-9.-]+{_HIDDEN_DOT}[A-Za-z0-9]))"
                     rf"[A-Za-z0-9-]+(?:(?:\.|{_HIDDEN_DOT})[A-Za-z0-9-]+)+")
_SPOKEN_IP = re.compile(rf"(?i)(?<![0-9])[0-9]+(?:(?:\.|{_HIDDEN_DOT})[0-9]+){{3}}")
_SPOKEN_DOT = re.compile(r"(?i)(?<! ) +dot +")
_DOT_WORD = re.compile(r"[ \[({<](?:dot|DOT|Dot)[ \])}>]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """An address holds one "@": look at each, leftwards for the name and rightwards for the host."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        host = _DOMAIN.match(text, at + 1)
        start = at
        if host:
            while start > free and _LOCAL.match(text[start - 1]):
                start -= 1
        if start < at:
            found.append((start, host.end()))
            free = host.end()
        at = text.find("@", max(at + 1, free))
    return found


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, index of the kind) of every undisguised identifier, in text order."""
    found = [(start, end, 0) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _plain_character(char: str) -> str:
    if char in "­﻿" or "​" <= char <= "‏" or "⁠" <= char <= "⁤":
        return ""
    if char in "  　" or " " <= char <= " ":
        return " "
    if char == "−" or "‐" <= char <= "―":
        return "-"
    if char in "․。﹒｡":
        return "."
    if "！" <= char <= "～":
        return chr(ord(char) - 0xFEE0)
    if char.isdecimal():
        return str(unicodedata.digit(char))
    return _HOMOGLYPHS.get(ord(char), char)


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """(start, end, replacement) of the disguised pieces of ``text``."""
    out = []
    if not text.isascii():
        out += [(m.start(), m.end(), plain) for m in _FOREIGN.finditer(text)
                if (plain := _plain_character(m[0])) != m[0]]
    for m in _SPELLED.finditer(text):
        if m.start() and text[m.start() - 1].isalpha():
            continue
        if plus := _PLUS.search(text, max(0, m.start() - 12), m.start()):
            out.append((plus.start(), plus.end(), "+"))
        out += [(w.start(), w.end(), str(DIGIT_WORDS.index(w[0].lower())))
                for w in _DIGIT_WORD.finditer(text, m.start(), m.end())]
    out += [(m.start(), m.end(), "@" if m[1] else ".") for m in _BRACKETED.finditer(text)]
    if _DOT_WORD.search(text):
        for m in _SPOKEN.finditer(text):
            if m[1]:
                out.append((m.start(1), m.end(1), "@"))
            out += [(d.start(), d.end(), ".") for d in _SPOKEN_DOT.finditer(text, m.start(), m.end())]
        for m in _SPOKEN_IP.finditer(text):
            out += [(d.start(), d.end(), ".") for d in _SPOKEN_DOT.finditer(text, m.start(), m.end())]
    out.sort()
    kept, free = [], 0
    for piece in out:
        if piece[0] >= free:
            kept.append(piece)
            free = piece[1]
    return kept


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Findings that only show in the normalised text, as source offsets."""
    pieces = _rewrites(text)
    if not pieces:
        return []
    parts, starts, ends, at, length = [], [], [], 0, 0
    for start, end, plain_text in pieces:
        parts += [text[at:start], plain_text]
        length += start - at
        starts.append(length)
        length += len(plain_text)
        ends.append(length)
        at = end
    normalised = "".join([*parts, text[at:]])

    def source(position: int) -> tuple[int, int]:
        """Where the normalised character at ``position`` came from."""
        k = bisect_right(ends, position)
        if k < len(pieces) and starts[k] <= position:
            return pieces[k][:2]
        at = position + (pieces[k - 1][1] - ends[k - 1] if k else 0)
        return at, at + 1

    out = []
    for start, end, kind in plain_spans(normalised):
        k = bisect_right(ends, start)
        if k == len(starts) or starts[k] >= end:
            continue  # nothing in it was rewritten
        a, b = source(start)[0], source(end - 1)[1]
        # A wider finding is news: the plain rules may have seen the undisguised rest of it.
        if not any(kind == other and a < y and x < b and not (a <= x and y <= b and b - a > y - x)
                   for x, y, other in plain):
            out.append((a, b, kind))
    return out


def find_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(plain findings, all findings) of a text, each in text order."""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain)
    return plain, sorted([*plain, *hidden], key=lambda s: (s[0], s[2], s[1])) if hidden else plain


def span_list(spans: list[tuple[int, int, int]]) -> str:
    """Findings as ``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each finding replaced by its kind in brackets; overlapping ones become one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the counts and digest of plain findings, and ``spans`` with all of them."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain, every = find_spans(text or "")
                counts = [sum(kind == k for _, _, kind in plain) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(span_list(plain).encode()).hexdigest(), span_list(every)))
            found = pd.DataFrame(rows, index=batch.index,
                                 columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            yield pd.concat([batch[["id"]].rename(columns={"id": id_col}), found], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(search, f"`{id_col}` {id_type}, n_email long, n_ip long, n_card long, n_phone long, "
                                    "base_sha256 string, spans string")


def redact_column(text: str = "text"):
    """Column expression: the text with every finding replaced by its kind."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        parts = [pa.array([None if t is None else redact(t, find_spans(t)[1]) for t in part.to_pylist()], pa.string())
                 for part in slices(texts)]
        return pa.concat_arrays(parts or [pa.array([], pa.string())])

    return redacted(F.col(text))
