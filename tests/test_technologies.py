"""Pay texts and weights on edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from langpulse.operators import technologies


def test_yearly_pay(spark):
    pay = {"$60,000 - $80,000": 70000.0, "$35/hr": 72800.0, " $ 35.50 / HR": 73840.0, "$60000-$80000.50": 70000.25,
           "$6,00 - $8,00": None, "$60,000": None, "35/hr": None, "DOE": None, "": None, None: None}
    rows = spark.createDataFrame([(text,) for text in pay], "salary string").select(
        "salary", technologies.yearly_pay(F.col("salary")).alias("pay")).collect()
    assert {r.salary: r.pay for r in rows} == pay


def test_repeated_listings_keep_the_weights(spark, sf0001):
    commits = spark.read.parquet(f"{sf0001}/commit_log.parquet")
    listings = spark.read.parquet(f"{sf0001}/repo_languages.parquet")

    def weights(table):
        return {r[:3]: (r.mentions, round(r.weighted, 6))
                for r in technologies.commit_mentions_by_bytes(commits, table).collect()}

    once = weights(listings)
    assert once and once == weights(listings.unionByName(listings))
    assert all(0 <= weighted <= mentions + 1e-6 for mentions, weighted in once.values())


def test_languages_are_named_as_whole_words(spark):
    # Made-up adverts.
    adverts = spark.createDataFrame([
        ("1", "C/C++ Developer", "sql server", "Objective-C"), ("1", "C/C++ Developer", "sql server", "Objective-C"),
        ("2", "C2C only", " SQL ,x", "Objective-C++ and PYTHON."), ("3", None, None, None)],
        "uniq_id string, job_title string, sector string, job_description string")
    found = {r.language: tuple(r)[1:] for r in technologies.languages_named_in_adverts(adverts).collect()}
    assert len(found) == 10
    assert {language: n for language, n in found.items() if any(n)} == {
        "c": (1, 0, 0, 1, 1), "c++": (1, 0, 0, 1, 1), "sql": (0, 2, 0, 2, 1),
        "objective-c": (0, 0, 1, 1, 1), "python": (0, 0, 1, 1, 1)}
    assert technologies.languages_named_in_adverts(adverts.limit(0)).count() == 10
