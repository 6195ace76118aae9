"""People behind mentions, moves between languages and families of forks, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from langpulse.operators import forks, people
from langpulse.plans import queries
from langpulse.schemas import TABLE_SCHEMAS
from langpulse.sources.tables import Tables


def commits(spark, *rows):
    """Commits from (id, address, day, repositories)."""
    return spark.createDataFrame(
        [(c, ("A", email, dt.datetime.fromisoformat(day) if day else None, -480), "x", repos)
         for c, email, day, repos in rows], TABLE_SCHEMAS["commit_log"])


def listings(spark, *rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["repo_languages"])


def test_authors_move_between_languages(spark):
    languages = listings(spark, ("r", [(" Rust ", 5), (None, 99)]), ("r", [("rust", 5), ("Go", 9), ("C", -50)]),
                         ("g", [("Go", 1)]), ("h", [("go", 2)]), ("none", None), ("tie", [("b", 3), ("a", 3)]))
    rows = [("1", " Ann@x ", "2016-02-01", ["r"]), ("2", "ann@X", "2016-03-01", ["r", "g"]),
            ("3", "ann@x", "2016-08-01", ["g", "h"]),  # one commit in two Go repositories
            ("4", "ben@x", "2016-12-31", ["tie"]), ("5", "cid@x", "2016-01-01", ["none"]),
            ("6", None, "2016-01-01", ["r"]), ("7", " ", "2016-01-01", ["r"]), ("8", "ann@x", "2015-12-31", ["tie"]),
            ("9", "dan@x", "2016-06-30", ["r", None]), ("10", "dan@x", None, ["g"])]
    moved = people.language_switches(commits(spark, *rows, *rows), languages).collect()
    assert {tuple(r) for r in moved} == {
        ("rust", "go", 1, 0.5), ("rust", "(none)", 1, 0.5), ("(none)", "a", 1, 1.0)}
    assert people.language_switches(commits(spark, *rows).limit(0), languages).count() == 0


def test_forks_form_families(spark):
    rows = [("1", "a", None, ["c", "b"]), ("2", "a", None, ["b"]), ("2", "a", None, ["a", "a", None]),
            ("3", "a", None, ["a"]), ("4", "a", None, ["Z"]), ("5", "a", None, None), ("6", "a", None, [])]
    found = forks.fork_families(commits(spark, *rows, *rows))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "a", 3, 2, 1), ("b", "a", 3, 2, 2), ("c", "a", 3, 1, 1), ("Z", "Z", 1, 1, 0)}
    assert forks.fork_families(commits(spark, *rows).limit(0)).count() == 0


def test_a_chain_of_forks_is_one_family(spark):
    chain = [(str(i), "a", None, [f"r{i:03}", f"r{i + 1:03}"]) for i in range(60)]
    assert {r.family for r in forks.fork_families(commits(spark, *chain)).collect()} == {"r000"}


def test_people_are_counted_once_per_period(spark, sf001):
    t = Tables(spark, sf001)
    found = {r[:3]: r.people for r in queries.people_by_language(spark, sf001).collect()}
    # The same numbers, counted exactly from the raw tables.
    tracked = t.repo_languages.select(F.col("repo_name").alias("repo"), F.explode("language.name").alias("name")) \
        .select("repo", F.lower("name").alias("language")).distinct()
    commits = t.commit_log.where("year(author.date) = 2016 AND author.tz_offset IN (-480, -420, -360, -300)") \
        .select(F.explode("repo_name").alias("repo"), F.lower(F.trim("author.email")).alias("person"),
                F.date_format("author.date", "yyyy-MM").alias("month")).join(tracked, "repo")
    for keys, period in ((["language", "month"], None), (["language"], "2016")):
        for row in commits.where("person != ''").groupBy(*keys).agg(F.countDistinct("person").alias("n")).collect():
            key = ("commits", row.language, period or row.month)
            if key in found:
                assert abs(found.pop(key) - row.n) <= 0.05 * row.n
    assert found and not [key for key in found if key[0] == "commits"]


def test_case_and_repeats_add_no_people(spark, sf0001):
    t = Tables(spark, sf0001)

    def counts(adverts):
        rows = people.mentions.job_mentions(adverts, t.state_zones,
                                            carry={"person": people.person_name(F.col("organization"))})
        return {tuple(r) for r in rows.groupBy("language").agg(F.countDistinct("person")).collect()}

    loud = t.job_adverts.withColumn("organization", F.concat(F.lit(" "), F.upper("organization")))
    assert counts(t.job_adverts) == counts(t.job_adverts.unionByName(loud))
