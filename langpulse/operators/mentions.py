"""The three source adapters.

Each source reduces to *mentions*: one row per (event, tracked language),
with the event's date and US time zone.  Every report is a count over them.

Two forms are offered per source:

* ``*_mentions`` -- the row-level bag, one row per mention, for drill-downs
  and exports.
* ``*_mention_counts`` -- ``(event_date, timezone, language, n)``, the same
  bag already counted.  Reports aggregate this form.  It is built by
  counting events per entity and day *before* the join with the entity's
  classification, so the aggregation runs map-side and a hot repository or
  prolific asker collapses to a few rows before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, matching, places
from langpulse.operators import extracts
from langpulse.scope import STUDY, Scope
from langpulse.sources.tables import Tables

MENTION_COUNT_COLUMNS = ("event_date", "timezone", "language", "n")


def unpivot_counts(df: DataFrame, keys: Sequence[str], counts: Mapping[str, str]) -> DataFrame:
    """Wide count columns to ``(keys..., language, n)`` rows, dropping zeros.

    ``counts`` maps language to the column holding its count.
    """
    long = df.unpivot(list(keys), list(counts.values()), "column", "n")
    language = None
    for lang, col_name in counts.items():
        test = F.col("column") == col_name
        language = F.when(test, lang) if language is None else language.when(test, lang)
    return long.where(F.col("n") > 0).select(
        *keys, language.alias("language"), F.col("n").cast("bigint").alias("n")
    )


def _named(columns: Mapping[str, Column] | None) -> list[Column]:
    return [column.alias(name) for name, column in (columns or {}).items()]


# ---------------------------------------------------------------- commits


def us_commit_rows(commit_log: DataFrame, offsets: Mapping[int, str] = rules.US_OFFSET_ZONES,
                   start: str = rules.PERIOD_START, end: str = rules.PERIOD_END) -> DataFrame:
    """Commit rows of the period whose author offset is one of the US offsets."""
    rows = extracts.commit_rows(commit_log, start, end)
    return rows.where(F.col("author.tz_offset").isin(list(offsets)))


def commit_mentions(commit_log: DataFrame, repo_languages: DataFrame | None,
                    offsets: Mapping[int, str] = rules.US_OFFSET_ZONES,
                    vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                    pairs: DataFrame | None = None, carry: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per tracked language of each (US commit row, repository element).

    The commit rows are joined with distinct (repository, language) pairs.
    Those are partitioned by both columns, so the join has its own shuffle
    on the repository on both sides -- the shape in which adaptive execution
    splits the partition of a repository holding a large share of the
    commit rows, instead of leaving it to one task.  ``pairs`` may pass
    already materialised pairs (see ``extracts.tracked_repo_language_pairs``)
    instead of ``repo_languages``, and ``carry`` further columns of the commit
    rows to keep, by name.
    """
    rows = us_commit_rows(commit_log, offsets).select(
        "commit", *_named(carry),
        F.explode("repo_name").alias("repo"),
        dates.event_date(F.col("author.date")).alias("event_date"),
        places.offset_zone(F.col("author.tz_offset"), offsets).alias("timezone"),
    )
    if pairs is None:
        pairs = extracts.tracked_repo_language_pairs(repo_languages, vocabulary)
    return rows.join(pairs, "repo").select("commit", "repo", "event_date", "timezone", "language", *(carry or ()))


def us_repo_day_counts(commit_log: DataFrame, offsets: Mapping[int, str] = rules.US_OFFSET_ZONES,
                       start: str = rules.PERIOD_START, end: str = rules.PERIOD_END) -> DataFrame:
    """US commits of the period per repository, day and zone."""
    rows = us_commit_rows(commit_log, offsets, start, end).select(
        F.explode("repo_name").alias("repo"),
        dates.event_date(F.col("author.date")).alias("event_date"),
        places.offset_zone(F.col("author.tz_offset"), offsets).alias("timezone"),
    )
    return rows.groupBy("repo", "event_date", "timezone").agg(F.count("*").alias("commits"))


def commit_mention_counts(commit_log: DataFrame, repo_languages: DataFrame,
                          offsets: Mapping[int, str] = rules.US_OFFSET_ZONES,
                          vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                          start: str = rules.PERIOD_START, end: str = rules.PERIOD_END) -> DataFrame:
    """Commit mentions counted per day, zone and language.

    Commits are first counted per (repository, day, zone); only those counts
    meet the repository classification.
    """
    per_repo_day = us_repo_day_counts(commit_log, offsets, start, end)
    tracked = extracts.tracked_repo_languages(repo_languages, vocabulary)
    return (
        per_repo_day.join(tracked, "repo")
        .select("event_date", "timezone", F.explode("languages").alias("language"), "commits")
        .groupBy("event_date", "timezone", "language")
        .agg(F.sum("commits").alias("n"))
    )


def commit_mention_counts_from_exports(extract: DataFrame, repos: DataFrame,
                                       offsets: Mapping[int, str] = rules.US_OFFSET_ZONES,
                                       vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Commit mentions counted per day, zone and language, from the exported files.

    ``extract`` is ``(author_date, repo_name_group, author_tz_offset)``, one row
    per commit and repository; ``repos`` is ``(repo, languages)`` with the
    repository's names comma-joined.  The lists are matched once per
    repository, and commits are counted per (repository, day, zone) before
    the join, as in ``commit_mention_counts``.
    """
    rows = extract.where(dates.in_period(F.col("author_date")) &
                         F.col("author_tz_offset").isin(list(offsets))).select(
        F.col("repo_name_group").alias("repo"),
        dates.event_date(F.col("author_date")).alias("event_date"),
        places.offset_zone(F.col("author_tz_offset"), offsets).alias("timezone"))
    per_repo_day = rows.groupBy("repo", "event_date", "timezone").agg(F.count("*").alias("commits"))
    tracked = repos.where(matching.has_language_list(F.col("languages"))).select(
        "repo", matching.listed_languages(F.col("languages"), vocabulary).alias("languages"))
    return (
        per_repo_day.join(tracked, "repo")
        .select("event_date", "timezone", F.explode("languages").alias("language"), "commits")
        .groupBy("event_date", "timezone", "language")
        .agg(F.sum("commits").alias("n"))
    )


# -------------------------------------------------------------- questions


def question_tag_hits(questions: DataFrame) -> DataFrame:
    """Each question once, with the sorted multiset of its tag hits."""
    distinct = questions.select("id", "tags").dropDuplicates(["id"])
    per_tag = F.transform(matching.split_tags(F.col("tags")),
                          lambda tag: matching.repeat_hits(matching.tag_hit_counts(tag)))
    hits = F.array_sort(F.flatten(per_tag))
    return distinct.select("id", hits.alias("hits")).where(F.size("hits") > 0)


def _question_tags(questions: DataFrame, *columns: str | Column, start: str = rules.PERIOD_START,
                   end: str = rules.PERIOD_END) -> DataFrame:
    """One row per tag of each period question with an asker (repeated rows kept)."""
    owned = extracts.question_rows(questions, start, end).where(F.col("owner_user_id").isNotNull())
    return owned.select(
        *columns, "owner_user_id",
        dates.event_date(F.col("creation_date")).alias("event_date"),
        F.explode(matching.split_tags(F.col("tags"))).alias("tag"),
    )


def question_mentions(questions: DataFrame, qa_users: DataFrame | None,
                      askers: DataFrame | None = None, carry: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per tag hit of a period question whose asker looks US-located.

    Hits are found before the join, and tags without any are dropped, so only
    matched tags are shuffled.  ``askers`` may pass an already materialised
    ``extracts.user_zones`` table instead of ``qa_users``, and ``carry`` further
    columns of the questions to keep, by name.
    """
    tags = _question_tags(questions, "id", *_named(carry))
    hits = matching.repeat_hits(matching.tag_hit_counts(F.col("tag")))
    matched = tags.select(F.col("id").alias("question_id"), "event_date", "owner_user_id",
                          hits.alias("hits"), *(carry or ())).where(F.size("hits") > 0)
    if askers is None:
        askers = extracts.user_zones(qa_users)
    askers = askers.withColumnRenamed("id", "owner_user_id")
    return matched.join(askers, "owner_user_id").select(
        "question_id", "event_date", "timezone", F.explode("hits").alias("language"), *(carry or ())
    )


def question_mention_counts(questions: DataFrame, qa_users: DataFrame, scope: Scope = STUDY) -> DataFrame:
    """Question mentions counted per day, zone and language.

    Tag hits are summed per (asker, day) before the asker join -- map-side,
    in the same stage as the scan -- so a prolific asker is a single row per
    day on the shuffle.
    """
    hit_cols = matching.tag_hit_counts(F.col("tag"), scope.tag_keywords, scope.tag_aliases, scope.whole_tag)
    names = {lang: rules.column_name(lang) for lang in hit_cols}
    total = None
    for name in names.values():
        total = F.col(name) if total is None else total + F.col(name)
    # Tags that hit nothing (most of them) are dropped before the aggregate.
    per_tag = _question_tags(questions, start=scope.start, end=scope.end).select(
        "owner_user_id", "event_date", *[c.alias(names[lang]) for lang, c in hit_cols.items()]
    ).where(total > 0)
    per_asker_day = per_tag.groupBy("owner_user_id", "event_date").agg(
        *[F.sum(name).alias(name) for name in names.values()])
    askers = extracts.user_zones(qa_users, scope.asker_needles, scope.asker_zones) \
        .withColumnRenamed("id", "owner_user_id")
    per_zone_day = per_asker_day.join(askers, "owner_user_id").groupBy(
        "event_date", "timezone"
    ).agg(*[F.sum(name).alias(name) for name in names.values()])
    return unpivot_counts(per_zone_day, ["event_date", "timezone"], names)


# ------------------------------------------------------------------- jobs


def job_rows(job_adverts: DataFrame, state_zones: DataFrame,
             vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
             aliases: Mapping[str, str] = rules.JOB_ALIASES, period: tuple[str, str] | None = None,
             carry: Mapping[str, Column] | None = None) -> DataFrame:
    """Every advert row with a valid date, in the period if one is given (repeats kept): date, zone and flags."""
    flags = matching.language_flags(F.col("sector"), vocabulary, aliases)
    parsed = job_adverts.select(
        "uniq_id", "location", *_named(carry),
        dates.parse_us_date(F.col("date_added")).alias("event_date"),
        *[flag.alias(rules.column_name(lang)) for lang, flag in flags.items()],
    ).where(F.col("event_date").between(*map(F.lit, period)) if period else F.col("event_date").isNotNull())
    return extracts.with_advert_zone(parsed, state_zones).drop("state", "location")


def job_mentions(job_adverts: DataFrame, state_zones: DataFrame,
                 vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                 aliases: Mapping[str, str] = rules.JOB_ALIASES,
                 carry: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per tracked language named in an advert's skills (at most once each).

    ``carry`` names further columns of the adverts to keep.
    """
    rows = job_rows(job_adverts, state_zones, vocabulary, aliases, carry=carry)
    flags = {lang: F.col(rules.column_name(lang)) for lang in vocabulary}
    return rows.select(
        "uniq_id", "event_date", "timezone",
        F.explode(matching.flag_slots(flags)).alias("language"), *(carry or ()),
    ).where(F.col("language").isNotNull())


def job_bucket_counts(job_adverts: DataFrame, state_zones: DataFrame,
                      vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                      aliases: Mapping[str, str] = rules.JOB_ALIASES,
                      period: tuple[str, str] | None = None) -> DataFrame:
    """Per (day, zone): the number of adverts and of adverts flagged per language.

    Days whose adverts match nothing keep a row, which the wide job reports
    need.
    """
    rows = job_rows(job_adverts, state_zones, vocabulary, aliases, period)
    names = [rules.column_name(lang) for lang in vocabulary]
    return rows.groupBy("event_date", "timezone").agg(
        F.count("*").alias("adverts"),
        *[F.count_if(F.col(name)).alias(name) for name in names],
    )


def job_mention_counts(job_adverts: DataFrame, state_zones: DataFrame,
                       vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES,
                       aliases: Mapping[str, str] = rules.JOB_ALIASES) -> DataFrame:
    return bucket_mention_counts(job_bucket_counts(job_adverts, state_zones, vocabulary, aliases), vocabulary)


def bucket_mention_counts(buckets: DataFrame, vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """The mention counts that counts per (day, zone) bucket hold."""
    return unpivot_counts(buckets, ["event_date", "timezone"],
                          {lang: rules.column_name(lang) for lang in vocabulary})


# ------------------------------------------------------------ all sources


def scoped_advert_buckets(tables: Tables, scope: Scope = STUDY) -> DataFrame:
    """Advert counts per (day, zone) under a scope's rules."""
    period = (scope.start, scope.end) if scope.adverts_in_period else None
    return job_bucket_counts(tables.job_adverts, tables.state_zones, scope.languages, scope.skill_aliases, period)


def scoped_counts(tables: Tables, source: str, scope: Scope = STUDY) -> DataFrame:
    """A source's mentions under a scope's rules, counted per day, zone and language."""
    if source == "commits":
        return commit_mention_counts(tables.commit_log, tables.repo_languages, scope.offset_zones, scope.languages,
                                     scope.start, scope.end)
    if source == "questions":
        return question_mention_counts(tables.questions, tables.qa_users, scope)
    if source == "jobs":
        return bucket_mention_counts(scoped_advert_buckets(tables, scope), scope.languages)
    raise ValueError(source)


def all_mentions(commits: DataFrame, questions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Bag union of the three row-level mention tables, tagged by source."""
    cols = ["event_date", "timezone", "language"]
    return (
        commits.select(F.lit("commits").alias("source"), *cols)
        .unionByName(questions.select(F.lit("questions").alias("source"), *cols))
        .unionByName(jobs.select(F.lit("jobs").alias("source"), *cols))
    )


def tag_sources(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Union of counted forms keyed by source name, with a ``source`` column."""
    cols = list(MENTION_COUNT_COLUMNS)
    tagged = [df.select(F.lit(name).alias("source"), *cols) for name, df in counts.items()]
    result = tagged[0]
    for df in tagged[1:]:
        result = result.unionByName(df)
    return result

