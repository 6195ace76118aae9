"""Extracts and per-entity classifications of the raw tables.

Each function takes raw DataFrames and returns a DataFrame; nothing is
collected.  Classifications run once per repository, member or advert, not
once per event, so the event-side pipelines only join a compact result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, matching, places
from langpulse.operators.joins import bounded_broadcast

# ---------------------------------------------------------------- commits


def commit_rows(commit_log: DataFrame, start: str = rules.PERIOD_START,
                end: str = rules.PERIOD_END) -> DataFrame:
    """Commit rows authored in the period (calendar date of author.date, no offset)."""
    return commit_log.where(dates.in_period(F.col("author.date"), start, end))


def commit_extract(commit_log: DataFrame, start: str = rules.PERIOD_START,
                   end: str = rules.PERIOD_END) -> DataFrame:
    """One row per commit row and repository element in the period; a bag.

    NULL or empty repository lists give nothing; repeated rows and repeated
    elements each give their own row.
    """
    return commit_rows(commit_log, start, end).select(
        F.col("author.date").alias("author_date"),
        F.explode("repo_name").alias("repo_name_group"),
        F.col("author.tz_offset").alias("author_tz_offset"),
    )


def repo_language_extract(repo_languages: DataFrame) -> DataFrame:
    """One (repo, language) pair per listed language element, names as stored."""
    return repo_languages.select(
        F.col("repo_name").alias("repo"), F.explode("language").alias("entry")
    ).select("repo", F.col("entry.name").alias("language"))


def combine_repo_languages(repo_languages: DataFrame) -> DataFrame:
    """Every non-NULL language name of a repository, sorted and comma-joined.

    Repeats from repeated rows or lists are kept.  Names are counted per
    repository first (map-side), so a repository is collected as its distinct
    names with their counts -- bounded by the number of language names, not
    by how many listing rows repeat them -- and only then expanded.
    """
    names = repo_language_extract(repo_languages).where(F.col("language").isNotNull())
    counted = names.groupBy("repo", "language").agg(F.count("*").alias("times"))
    per_repo = counted.groupBy("repo").agg(
        F.array_sort(F.collect_list(F.struct("language", "times"))).alias("names"))
    repeated = F.transform("names", lambda n: F.array_repeat(n["language"], n["times"].cast("int")))
    return per_repo.select("repo", F.array_join(F.flatten(repeated), ",").alias("languages"))


def tracked_repo_language_pairs(repo_languages: DataFrame,
                                vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Distinct (repo, language) pairs of tracked languages named by a repository's listings."""
    names = repo_language_extract(repo_languages)
    tracked = names.where(matching.is_tracked_name(F.col("language"), vocabulary))
    return tracked.select("repo", F.lower("language").alias("language")).distinct()


def tracked_repo_languages(repo_languages: DataFrame,
                           vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Each repository once, with the distinct tracked languages its listing names.

    A name is lower-cased but not trimmed before the comparison.  Filtering
    to tracked names before grouping keeps the shuffle small.
    """
    names = repo_language_extract(repo_languages)
    tracked = names.where(matching.is_tracked_name(F.col("language"), vocabulary))
    return tracked.groupBy("repo").agg(
        F.array_sort(F.collect_set(F.lower("language"))).alias("languages")
    )


# -------------------------------------------------------------- questions


def question_rows(questions: DataFrame, start: str = rules.PERIOD_START,
                  end: str = rules.PERIOD_END) -> DataFrame:
    return questions.where(dates.in_period(F.col("creation_date"), start, end))


def question_extract(questions: DataFrame, start: str = rules.PERIOD_START,
                     end: str = rules.PERIOD_END) -> DataFrame:
    """Questions asked in the period, columns copied unchanged, repeats kept."""
    return question_rows(questions, start, end).select(
        "id", "creation_date", "tags", "owner_user_id"
    )


def user_extract(qa_users: DataFrame) -> DataFrame:
    return qa_users.select("id", "location")


def us_users(qa_users: DataFrame, needles: Sequence[str] = rules.US_USER_NEEDLES) -> DataFrame:
    """Members whose location contains a US needle, case-sensitively."""
    return qa_users.where(places.is_us_location(F.col("location"), needles)).select(
        "id", "location"
    )


def user_zones(qa_users: DataFrame, needles: Sequence[str] = rules.US_USER_NEEDLES,
               zone_rules=rules.USER_ZONE_RULES) -> DataFrame:
    """Kept members with the zone of their location (NULL when no rule hits)."""
    return us_users(qa_users, needles).select(
        "id", places.location_zone(F.col("location"), zone_rules).alias("timezone")
    )


# ------------------------------------------------------------------- jobs


def state_zone_lookup(state_zones: DataFrame,
                      zone_names: Mapping[str, str] = rules.STATE_ZONE_NAMES) -> DataFrame:
    """State code to zone label, from lines like ``FL  Eastern Time Zone, Central ...``.

    The first listed zone wins; lines whose first zone is not a mainland zone
    are dropped.
    """
    value = F.col("value")
    rest = value.substr(F.lit(3), F.length(value))
    first_zone = matching.strip_ws(F.substring_index(rest, ",", 1))
    label = None
    for name, zone in zone_names.items():
        label = F.when(first_zone == name, zone) if label is None else label.when(first_zone == name, zone)
    return state_zones.select(
        value.substr(1, 2).alias("state"), label.alias("timezone")
    ).where(F.col("timezone").isNotNull())


def distinct_adverts(job_adverts: DataFrame, *columns: str) -> DataFrame:
    """One row per uniq_id.  Repeated rows are identical, so any copy will do;
    projecting first keeps the deduplication shuffle narrow."""
    return job_adverts.select("uniq_id", *columns).dropDuplicates(["uniq_id"])


def with_advert_zone(adverts: DataFrame, state_zones: DataFrame) -> DataFrame:
    """Add ``state`` (last word of location, as is) and its ``timezone``."""
    lookup = bounded_broadcast(state_zone_lookup(state_zones))
    staged = adverts.withColumn("state", places.last_word(F.col("location")))
    return staged.join(lookup, "state", "left")


def advert_zones(job_adverts: DataFrame, state_zones: DataFrame) -> DataFrame:
    adverts = distinct_adverts(job_adverts, "location")
    return with_advert_zone(adverts, state_zones).select(
        "uniq_id", "location", "state", "timezone"
    )


def job_advert_dates(job_adverts: DataFrame) -> DataFrame:
    adverts = distinct_adverts(job_adverts, "date_added")
    event_date = dates.parse_us_date(F.col("date_added"))
    return adverts.select(
        "uniq_id", "date_added", event_date.alias("event_date"),
        event_date.isNotNull().alias("valid"),
    )


def job_language_flags(job_adverts: DataFrame,
                       vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                       aliases: Mapping[str, str] = rules.JOB_ALIASES) -> DataFrame:
    """One boolean column per tracked language for every distinct advert."""
    adverts = distinct_adverts(job_adverts, "sector")
    flags = matching.language_flags(F.col("sector"), vocabulary, aliases)
    return adverts.select(
        "uniq_id", *[flag.alias(rules.column_name(lang)) for lang, flag in flags.items()]
    )
