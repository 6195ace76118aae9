"""Language matching rules, one small made-up row per edge case."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import matching

TAG_CASES = [
    ("javascript|jquery", ["javascript", "java"]),
    ("java|spring", ["java"]),
    ("c|pointers", ["c"] * 10),
    ("python|python-3.x", ["python", "python"]),
    ("php|mysql", ["php", "sql"]),
    ("node.js|json", ["javascript", "javascript"]),
    ("C#|sql-server", ["c#", "sql"]),
    ("c++11", ["c++"]),
    ("objective-c++", ["c++", "objective-c"]),
    ("ruby|ruby-on-rails", ["ruby", "ruby"]),
    ("html|css", []),
    ("jsp", ["javascript"]),
    (None, []),
    ("", []),
    (" c |arrays", ["c"] * 10),
    ("c|c", ["c"] * 20),
    ("cc|objective-c", ["objective-c"]),
]


def test_tag_hits(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TAG_CASES)], "i int, tags string")
    per_tag = F.transform(matching.split_tags(F.col("tags")),
                          lambda tag: matching.repeat_hits(matching.tag_hit_counts(tag)))
    hits = F.coalesce(F.array_sort(F.flatten(per_tag)), F.array().cast("array<string>"))
    got = {r.i: r.hits for r in df.select("i", hits.alias("hits")).collect()}
    for i, (_, expected) in enumerate(TAG_CASES):
        assert Counter(got[i]) == Counter(expected), TAG_CASES[i]
        assert got[i] == sorted(got[i])


SECTOR_CASES = [
    ("Java, SQL, Python", {"java", "sql", "python"}),
    ("JavaScript, Node.js", {"javascript"}),
    ("node.js", {"javascript"}),
    (" C , C++ ", {"c", "c++"}),
    ("C/C++", set()),
    ("Java Developer", set()),
    ("c#,sql,SQL", {"c#", "sql"}),
    ("PHP, Ruby, MySQL", {"php", "ruby"}),
    ("Objective-C, iOS", {"objective-c"}),
    ("Python", {"python"}),
    (None, set()),
    ("Java; SQL", set()),
    ("\tRuby\t,\nphp", {"ruby", "php"}),
]


def test_language_flags(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SECTOR_CASES)], "i int, sector string")
    flags = matching.language_flags(F.col("sector"))
    rows = df.select("i", *[f.alias(rules.column_name(lang)) for lang, f in flags.items()]).collect()
    for row in rows:
        expected = SECTOR_CASES[row.i][1]
        got = {lang for lang in rules.TRACKED_LANGUAGES if row[rules.column_name(lang)]}
        assert got == expected, SECTOR_CASES[row.i]
        assert all(row[rules.column_name(lang)] is not None for lang in rules.TRACKED_LANGUAGES)


def test_listing_names_are_lowered_not_trimmed(spark):
    df = spark.createDataFrame([("Python",), ("python",), (" Ruby",), ("Objective-C++",), ("PLSQL",)], "n string")
    kept = [r.n for r in df.where(matching.is_tracked_name(F.col("n"))).collect()]
    assert kept == ["Python", "python"]


def test_regex_literal_escapes_symbols():
    assert matching.regex_literal("c++") == r"c\+\+"
    assert matching.regex_literal("node.js") == r"node\.js"


def test_listed_languages(spark):
    df = spark.createDataFrame([("Python,python",), ("Java, Ruby",), ("C++,Objective-C,C",), ("null",), (None,)],
                               "languages string")
    rows = df.select(matching.has_language_list(F.col("languages")).alias("has"),
                     matching.listed_languages(F.col("languages")).alias("l")).collect()
    assert [r.has for r in rows] == [True, True, True, False, False]
    assert [r.l for r in rows[:3]] == [["python"], ["java"], ["c++", "c", "objective-c"]]
