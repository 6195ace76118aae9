"""The people behind commits, questions and adverts: how many there are, and which languages they move to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langpulse.functions import dates, matching
from langpulse.operators import extracts, mentions
from langpulse.sources.tables import Tables

# A sketch of 2^14 registers errs by 0.8 % (one standard deviation) and takes 8 KB at most.
SKETCH_BITS = 14
NO_LANGUAGE = "(none)"


def person_name(text: Column) -> Column:
    """An address or organization without surrounding white space and case; NULL if nothing is left."""
    return F.nullif(matching.strip_ws(F.lower(text)), F.lit(""))


def day_people(tables: Tables, year: int = 2016) -> DataFrame:
    """Per source, language and day of a year, a mergeable sketch of the people behind its mentions.

    Merging the sketches of any days gives the number of different people on
    them, without reading the events again.
    """
    events = {
        "commits": mentions.commit_mentions(
            tables.commit_log, tables.repo_languages, carry={"person": person_name(F.col("author.email"))}),
        "questions": mentions.question_mentions(
            tables.questions, tables.qa_users, carry={"person": F.col("owner_user_id").cast("string")}),
        "jobs": mentions.job_mentions(
            tables.job_adverts, tables.state_zones, carry={"person": person_name(F.col("organization"))}),
    }
    found = None
    for source, rows in events.items():
        rows = rows.where(F.col("person").isNotNull() & (F.year("event_date") == year)).select(
            F.lit(source).alias("source"), "language", "event_date", "person")
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("source", "language", "event_date").agg(
        F.hll_sketch_agg("person", SKETCH_BITS).alias("people"))


def people_by_period(day_sketches: DataFrame) -> DataFrame:
    """Different people per source and language in each month (``2016-01``) and year (``2016``)."""
    periods = F.array(F.date_format("event_date", "yyyy-MM"), F.date_format("event_date", "yyyy"))
    return day_sketches.select("source", "language", F.explode(periods).alias("period"), "people") \
        .groupBy("source", "language", "period") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("people"))


def main_languages(repo_languages: DataFrame) -> DataFrame:
    """(repo, language) with the most bytes over all listings; repositories without bytes are left out."""
    entries = repo_languages.select(F.col("repo_name").alias("repo"), F.explode("language").alias("entry")).select(
        "repo", matching.strip_ws(F.lower("entry.name")).alias("language"),
        F.col("entry.bytes").cast("decimal(28,0)").alias("bytes"))
    sizes = entries.where("language != '' AND bytes > 0").groupBy("repo", "language").agg(F.sum("bytes").alias("bytes"))
    return sizes.groupBy("repo").agg(F.min(F.struct(-F.col("bytes"), "language"))["language"].alias("language"))


def language_switches(commit_log: DataFrame, repo_languages: DataFrame, year: int = 2016) -> DataFrame:
    """How many authors went from one main language in a year's first half to another in its second.

    An author's language in a half is that of most of their commits.  A commit
    counts once for each different main language of its repositories.
    """
    commits = extracts.commit_rows(commit_log, f"{year}-01-01", f"{year}-12-31").select(
        "commit", person_name(F.col("author.email")).alias("author"),
        (F.month(dates.event_date(F.col("author.date"))) > 6).alias("later"), F.explode("repo_name").alias("repo"))
    per_language = commits.where("author IS NOT NULL").join(main_languages(repo_languages), "repo") \
        .select("commit", "author", "later", "language").distinct() \
        .groupBy("author", "later", "language").agg(F.count("*").alias("n"))
    most = lambda half: F.coalesce(
        F.min(F.when(half, F.struct(-F.col("n"), "language")))["language"], F.lit(NO_LANGUAGE))
    moves = per_language.groupBy("author").agg(
        most(~F.col("later")).alias("from_language"), most(F.col("later")).alias("to_language")) \
        .groupBy("from_language", "to_language").agg(F.count("*").alias("authors"))
    # One row for each pair of languages, so a window holds no more rows than there are languages.
    return moves.withColumn("share", F.col("authors") / F.sum("authors").over(Window.partitionBy("from_language")))
