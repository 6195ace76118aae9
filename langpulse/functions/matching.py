"""Column functions that find tracked languages in text.

The three sources match languages differently, and the differences shape the
counts:

* commits: a repository's listed language names, lower-cased but not trimmed,
  must equal a tracked name; each language at most once.
* questions: every tag is searched for every keyword as a lower-case
  substring, hits are not deduplicated, and a whole tag ``c`` weighs ten.
  Tags are exploded into rows first, so each test is a plain ``contains``.
* jobs: comma-separated skills, stripped and lower-cased, must equal a
  tracked name (or an alias); each language at most once.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation instead of a Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from langpulse import rules

# White space stripped from tokens: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
# The same set in Java regex syntax, for patterns that must match it.
_WS = r"\s"


def regex_literal(text: str) -> str:
    """Escape every non-alphanumeric character so a needle matches literally."""
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", text)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


# ---------------------------------------------------------------- commits


def is_tracked_name(name: Column, vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> Column:
    """True when a listed language name, lower-cased but not trimmed, is tracked."""
    return F.lower(name).isin(list(vocabulary))


def listed_languages(text: Column, vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                     delimiter: str = ",") -> Column:
    """Tracked languages named in a delimited list, each at most once, in vocabulary order.

    Names are lower-cased but not trimmed, so ``"Java, Ruby"`` names only java.
    """
    tokens = F.split(F.lower(text), regex_literal(delimiter))
    return F.array_intersect(F.array(*[F.lit(v) for v in vocabulary]), tokens)


def has_language_list(text: Column) -> Column:
    """A list is present: neither NULL nor the literal text ``null``."""
    return text.isNotNull() & (text != "null")


# -------------------------------------------------------------- questions


def split_tags(tags: Column, delimiter: str = "|") -> Column:
    """Lower-cased tags of a delimited tag string; NULL for NULL text."""
    return F.split(F.lower(tags), regex_literal(delimiter))


def tag_hit_counts(
    tag: Column,
    keywords: Sequence[str] = rules.QUESTION_KEYWORDS,
    aliases: Mapping[str, str] = rules.QUESTION_ALIASES,
    whole_tag: str | None = rules.QUESTION_WHOLE_TAG,
    whole_tag_weight: int = rules.QUESTION_WHOLE_TAG_WEIGHT,
) -> dict[str, Column]:
    """Hits per reported language in one lower-cased tag, as integer columns.

    Every keyword that is a substring of the tag is one hit for the language
    it reports as (so ``javascript`` also hits java, and ``mysql`` sql).  A
    tag equal to ``whole_tag`` once stripped of white space adds
    ``whole_tag_weight`` hits.  Hits over a question's tags are summed, never
    deduplicated.
    """
    counts: dict[str, Column] = {}
    for keyword in keywords:
        language = aliases.get(keyword, keyword)
        hit = tag.contains(keyword).cast("int")
        counts[language] = counts[language] + hit if language in counts else hit
    if whole_tag is not None:
        hit = F.when(strip_ws(tag) == whole_tag, whole_tag_weight).otherwise(0)
        counts[whole_tag] = counts[whole_tag] + hit if whole_tag in counts else hit
    return counts


def repeat_hits(counts: Mapping[str, Column]) -> Column:
    """Array with each language repeated as often as it was hit, sorted by code point."""
    parts = [F.array_repeat(F.lit(lang), counts[lang].cast("int")) for lang in sorted(counts)]
    return F.concat(*parts)


# ------------------------------------------------------------------- jobs


def skill_tokens(text: Column, delimiter: str = ",") -> Column:
    """Split on the delimiter; strip every token of white space and lower-case it."""
    d = regex_literal(delimiter)
    # White space before a delimiter is only taken from where it begins, so that a long run of it is read once.
    squeezed = F.regexp_replace(strip_ws(F.lower(text)), rf"(?:(?<!{_WS}){_WS}+)?{d}{_WS}*", delimiter)
    return F.split(squeezed, d)


def language_flags(
    text: Column,
    vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
    aliases: Mapping[str, str] = rules.JOB_ALIASES,
    delimiter: str = ",",
) -> dict[str, Column]:
    """One boolean per language: some token equals it or one of its aliases.

    Never NULL: a NULL text flags nothing.
    """
    tokens = skill_tokens(text, delimiter)
    flags: dict[str, Column] = {}
    for language in vocabulary:
        terms = [language] + [a for a, target in aliases.items() if target == language]
        hit = None
        for term in terms:
            test = F.array_contains(tokens, term)
            hit = test if hit is None else hit | test
        flags[language] = F.coalesce(hit, F.lit(False))
    return flags


def flag_slots(flags: Mapping[str, Column]) -> Column:
    """Array holding each flagged language, NULL in the slots of unflagged ones.

    Exploding it and dropping the NULL rows gives one row per flagged
    language without a higher-order function, so code generation is kept.
    """
    return F.array(*[F.when(flag, F.lit(lang)) for lang, flag in flags.items()])
