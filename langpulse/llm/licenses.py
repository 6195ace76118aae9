"""License notices in texts, by ordered signature rules and SQL functions alone.

A text is first reduced to its lower-case words, one space apart.  A rule is a
label, a keyword and a regular expression over those words.  Rules run from
the most specific to the least; a rule's expression is only tried where its
keyword occurs, and the interval it matches is masked, so that no later rule
reports a part of it ("gpl-3.0" suppresses "gpl" inside the same notice, but
not elsewhere in the text).

Only texts that hold a phrase or the keyword of a rule are reduced at all; the
rest cost one scan.  NULL and empty texts have no words and no labels.  Repeated
rows are scanned each for themselves, and columns other than the two named
are ignored.
"""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators are all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license, and the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label stem, names as word patterns, versions. "version" may stand as "version 2 0", "v2" or "2".
VERSIONED = [
    ("gpl", ["gnu general public licen[sc]e", "gnu gpl", "gpl"], ["1.0", "2.0", "3.0"]),
    ("lgpl", ["gnu (?:lesser|library) general public licen[sc]e", "gnu lgpl", "lgpl"], ["2.0", "2.1", "3.0"]),
    ("agpl", ["gnu affero general public licen[sc]e", "affero general public licen[sc]e", "agpl"], ["1.0", "3.0"]),
    ("gfdl", ["gnu free documentation licen[sc]e", "gfdl"], ["1.1", "1.2", "1.3"]),
    ("apache", ["apache software licen[sc]e", "apache licen[sc]e", "apache"], ["1.0", "1.1", "2.0"]),
    ("mpl", ["mozilla public licen[sc]e", "mpl"], ["1.0", "1.1", "2.0"]),
    ("epl", ["eclipse public licen[sc]e", "epl"], ["1.0", "2.0"]),
    ("eupl", ["european union public licen[sc]e", "eupl"], ["1.0", "1.1", "1.2"]),
    ("cddl", ["common development and distribution licen[sc]e", "cddl"], ["1.0", "1.1"]),
    ("cpl", ["common public licen[sc]e"], ["1.0"]),
    ("osl", ["open software licen[sc]e"], ["1.0", "1.1", "2.0", "2.1", "3.0"]),
    ("afl", ["academic free licen[sc]e"], ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("artistic", ["artistic licen[sc]e"], ["1.0", "2.0"]),
    ("bsl", ["boost software licen[sc]e"], ["1.0"]),
    ("busl", ["business source licen[sc]e", "busl"], ["1.1"]),
    ("ofl", ["sil open font licen[sc]e", "ofl"], ["1.0", "1.1"]),
    ("lppl", ["latex project public licen[sc]e", "lppl"], ["1.0", "1.1", "1.2", "1.3"]),
    ("zpl", ["zope public licen[sc]e", "zpl"], ["1.1", "2.0", "2.1"]),
    ("apsl", ["apple public source licen[sc]e", "apsl"], ["1.0", "1.1", "1.2", "2.0"]),
    ("odbl", ["open database licen[sc]e", "odbl"], ["1.0"]),
    ("odc-by", ["open data commons attribution licen[sc]e", "odc by"], ["1.0"]),
    ("python", ["python software foundation licen[sc]e", "psf licen[sc]e"], ["2.0"]),
    ("php", ["php licen[sc]e"], ["3.0", "3.01"]),
    ("sspl", ["server side public licen[sc]e", "sspl"], ["1.0"]),
    ("cecill", ["cecill(?: free software licen[sc]e)?(?: agreement)?"], ["1.0", "1.1", "2.0", "2.1"]),
]

# Short names that also mean other things, so they only count without a version where a text is put under them.
AMBIGUOUS = {"apache", "mpl", "epl", "ofl", "zpl"}
PUT_UNDER = "(?:licen[sc]ed|released|available|distributed|published) under (?:the )?"

# Creative Commons clauses: label, short words, long words.
CC_CLAUSES = [
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by", "by", "attribution"),
]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# Notices without a version: label, keyword, words.
NAMED = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd-3-clause", "neither the name of",
     "neither the name of (?:[^ ]+ ){1,12}(?:nor the names of its contributors )?may be used to endorse or promote"),
    ("bsd-2-clause", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2.0", "www apache org licenses license 2 0", "(?:https? )?www apache org licenses license 2 0"),
    ("zlib", "provided as is without any express or implied warranty",
     "this software is provided as is without any express or implied warranty"),
    ("unlicense", "released into the public domain",
     "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to", "do what the fuck you want to public licen[sc]e"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons zero", "creative commons zero(?: 1 0)?(?: universal)?"),
    ("bsd-3-clause", "bsd 3 clause", "bsd 3 clause"),
    ("bsd-3-clause", "3 clause bsd", "3 clause bsd"),
    ("bsd-2-clause", "bsd 2 clause", "bsd 2 clause"),
    ("bsd-2-clause", "2 clause bsd", "2 clause bsd"),
    ("bsd-4-clause", "bsd 4 clause", "bsd 4 clause"),
    ("mit-0", "mit no attribution", "mit no attribution"),
    ("mit", "spdx license identifier mit", "spdx license identifier mit"),
    ("mit", "mit licen", "(?:the )?mit licen[sc]ed?"),
    ("mit", "under mit", "(?:licen[sc]ed|released|available) under mit"),
    ("expat", "expat licen", "expat licen[sc]e"),
    ("isc", "isc licen", "isc licen[sc]e"),
    ("bsd", "bsd licen", "bsd licen[sc]ed?"),
    ("bsd", "bsd style licen", "bsd style licen[sc]e"),
    ("zlib", "zlib licen", "zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "the unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ms-pl", "microsoft public licen", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal licen", "microsoft reciprocal licen[sc]e"),
    ("beerware", "beer ware licen", "beer ware licen[sc]e"),
    ("openssl", "openssl licen", "openssl licen[sc]e"),
    ("ncsa", "university of illinois", "university of illinois ncsa open source licen[sc]e"),
    ("postgresql", "postgresql licen", "postgresql licen[sc]e"),
    ("ruby", "ruby licen", "ruby licen[sc]e"),
    ("vim", "vim licen", "vim licen[sc]e"),
    ("upl", "universal permissive licen", "universal permissive licen[sc]e"),
    ("pddl", "public domain dedication and licen", "public domain dedication and licen[sc]e"),
    ("elastic", "elastic licen", "elastic licen[sc]e"),
    ("proprietary", "all rights reserved", "all rights reserved"),
    ("public-domain", "public domain", "(?:released (?:in)?to|placed in|in) the public domain"),
]


def _version_words(version: str) -> str:
    """Word pattern of a version: "2.0" also stands as "2", with or without "version" or "v"."""
    major, minor = version.split(".")
    return f"(?:,? ?version |v)?{major}{'(?: 0)?' if minor == '0' else f' {minor}'}"


def _keyword(words: str) -> str:
    """The longest run of plain characters that every match of a word pattern holds."""
    plain, depth, runs = "", 0, []
    for i, char in enumerate(words):
        depth += (char in "([") - (char in ")]")
        if depth or char in ")]?" or words[i + 1:i + 2] == "?":
            runs, plain = [*runs, plain], ""
        else:
            plain += char
    return max([*runs, plain], key=len)


@cache
def rules() -> tuple[tuple[str, str, str], ...]:
    """(label, keyword, word pattern) of every rule, the most specific first."""
    out = [(label, keyword, words) for label, keyword, words in NAMED if len(words.split(" ")) >= 8]
    for label, short, long in CC_CLAUSES:
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            out.append((f"{label}-{version}", f"cc {short} {number}", f"cc {short} {number}"))
            out.append((f"{label}-{version}", "creative commons",
                        f"creative commons {long}(?: [^ ]+)?(?: licen[sc]e)? {number}"))
    for label, names, versions in VERSIONED:
        for version in sorted(versions, key=lambda v: v.endswith(".0")):  # "2 1" before "2", which it begins with
            out += [(f"{label}-{version}", _keyword(name), f"{name} ?{_version_words(version)}") for name in names]
    out += [(label, f"cc {short}", f"cc {short}") for label, short, _ in CC_CLAUSES]
    out += [(label, "creative commons", f"creative commons {long}") for label, _, long in CC_CLAUSES]
    out += [(label, _keyword(name), name) for label, names, _ in VERSIONED for name in names if " " in name]
    out += [(label, name, f"{PUT_UNDER if name in AMBIGUOUS else ''}{name}")
            for label, names, _ in VERSIONED for name in names if " " not in name]
    out += [rule for rule in NAMED if len(rule[2].split(" ")) < 8]
    return tuple(out)


@cache
def notice_pattern() -> str:
    """Matches every text in which a phrase or a rule's keyword stands, whatever separates the words."""
    keywords = {keyword.strip() for _, keyword, _ in rules()} | set(PHRASES)
    shortest = sorted(k for k in keywords if not any(f" {other}" in f" {k}" for other in keywords - {k}))
    return f"(?i)(?<!{WORD[:-1]})(?:{'|'.join(k.replace(' ', SEPARATORS) for k in shortest)})"


def _occurrences(words: Column, phrase: str, n_words: Column) -> Column:
    """How often ``phrase`` stands in the spaced words, and at which words it first and last starts."""
    parts = F.split(words, f" {phrase}(?= )", -1)
    spaces = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    last = n_words + 1 - spaces(F.element_at(parts, -1)) - len(phrase.split())
    found = F.size(parts) > 1
    return F.struct((F.size(parts) - 1).cast("long").alias("n"),
                    F.when(found, spaces(F.element_at(parts, 1))).cast("long").alias("first"),
                    F.when(found, last).cast("long").alias("last"))


def _matches(words: Column) -> Column:
    """Labels of the rules that match, most specific first, each with the words it first matched."""
    listed = json.dumps([{"label": a, "keyword": b, "words": f" {c}(?= )", "place": i}
                         for i, (a, b, c) in enumerate(rules())])
    table = F.from_json(F.lit(listed), "array<struct<label:string,keyword:string,words:string,place:int>>")
    none = F.array().cast("array<struct<label:string,evidence:string,place:int>>")

    def apply(state: Column, rule: Column) -> Column:
        evidence = F.regexp_substr(state["words"], rule["words"])
        hit = F.contains(state["words"], rule["keyword"]) & evidence.isNotNull()
        return F.when(hit, F.struct(
            F.regexp_replace(state["words"], rule["words"], F.lit(" #")).alias("words"),
            F.concat(state["found"], F.array(F.struct(
                rule["label"].alias("label"), F.trim(evidence).alias("evidence"), rule["place"].alias("place"))))
            .alias("found"))).otherwise(state)

    return F.aggregate(table, F.struct(words.alias("words"), none.alias("found")), apply, lambda s: s["found"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the phrase counts and places, all labels and a confidence.

    ``n_words``; ``n_base`` phrase places with the ``first_word`` and
    ``last_word`` at which one starts; ``base_labels`` of the phrases;
    ``labels`` of phrases and rules; ``score``, 0 without a label and nearer to
    1 the more specific the first rule is; ``evidence``, the label and words of
    each rule that matched.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(
        F.translate(text, UPPER, LOWER), SEPARATORS, " ")), F.lit(" "))
    rows = docs.select(F.col(id_col).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(notice_pattern()), spaced).alias("words"))
    rows = rows.select("id", "n_words", *(
        F.when(F.col("words").isNotNull(), _occurrences(F.col("words"), phrase, F.col("n_words"))).alias(label)
        for phrase, label in PHRASES.items()),
        F.when(F.col("words").isNotNull(), _matches(F.col("words"))).alias("found"))
    labels = list(PHRASES.values())
    base = F.array_compact(F.array(*(F.when(F.col(f"`{x}`.n") > 0, F.lit(x)) for x in labels)))
    found = F.coalesce("found", F.array().cast("array<struct<label:string,evidence:string,place:int>>"))
    first = F.array_min(F.transform(found, lambda m: m["place"]))
    return rows.select(
        F.col("id").alias(id_col), "n_words",
        sum((F.coalesce(F.col(f"`{x}`.n"), F.lit(0)) for x in labels), F.lit(0)).cast("long").alias("n_base"),
        F.least(*(F.col(f"`{x}`.first") for x in labels)).alias("first_word"),
        F.greatest(*(F.col(f"`{x}`.last") for x in labels)).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform(found, lambda m: m["label"]))), ",").alias("labels"),
        F.when(first.isNotNull(), 1.0 - 0.5 * first / len(rules())).when(F.size(base) > 0, 0.5).otherwise(0.0)
        .alias("score"),
        F.transform(found, lambda m: F.struct(m["label"].alias("label"), m["evidence"].alias("words")))
        .alias("evidence"))
