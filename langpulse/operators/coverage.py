"""How much of the raw events the reports rest on, and where in the US it comes from."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, matching, places
from langpulse.operators import extracts, mentions
from langpulse.scope import STUDY, Scope
from langpulse.sources.tables import Tables


def _passed(events: str, *tests: Column) -> Column:
    """Sum of the column ``events`` over the rows that pass every test; 0 if there are none."""
    passes = reduce(Column.__and__, tests, F.lit(True))
    return F.coalesce(F.sum(F.when(passes, F.col(events))), F.lit(0)).cast("bigint")


def _funnel(source: str, counted: DataFrame, steps: dict[str, Column]) -> DataFrame:
    """One row per rule from one aggregate: a table of one row becomes a row for each of its columns."""
    row = counted.agg(*[events.alias(rule) for rule, events in steps.items()])
    first = F.col(next(iter(steps)))
    entries = [F.struct(F.lit(source).alias("source"), F.lit(i).alias("step"), F.lit(rule).alias("rule"),
                        F.col(rule).alias("events"), F.when(first > 0, F.col(rule) / first).alias("share"))
               for i, rule in enumerate(steps, 1)]
    return row.select(F.inline(F.array(*entries)))


def commit_coverage(commit_log: DataFrame, repo_languages: DataFrame, scope: Scope = STUDY) -> DataFrame:
    """Commit events (a row's repositories) left after each rule.

    Commits are counted per repository first, once for each rule of their own,
    so a busy repository meets its listing as one row.
    """
    in_period = F.coalesce(dates.in_period(F.col("author.date"), scope.start, scope.end), F.lit(False))
    placed = F.coalesce(F.col("author.tz_offset").isin(list(scope.offset_zones)), F.lit(False))
    per_repo = commit_log.select(F.explode("repo_name").alias("repo"), in_period.alias("dated"),
                                 (in_period & placed).alias("placed")) \
        .groupBy("repo").agg(F.count("*").alias("all"), F.count_if("dated").alias("period"),
                             F.count_if("placed").alias("place"))
    tracked = F.exists("language", lambda entry: matching.is_tracked_name(entry["name"], scope.languages))
    listed = repo_languages.groupBy(F.col("repo_name").alias("listed")).agg(
        F.max(F.coalesce(tracked, F.lit(False))).alias("tracked"))
    joined = per_repo.join(listed, F.col("repo") == F.col("listed"), "left")
    return _funnel("commits", joined, {
        "all": _passed("all"), "period": _passed("period"), "place": _passed("place"),
        "listing": _passed("place", F.col("listed").isNotNull()), "language": _passed("place", F.col("tracked"))})


def question_coverage(questions: DataFrame, qa_users: DataFrame, scope: Scope = STUDY) -> DataFrame:
    """Question rows left after each rule; counted per asker first."""
    in_period = dates.in_period(F.col("creation_date"), scope.start, scope.end)
    hit = F.exists(matching.split_tags(F.col("tags")), lambda tag: reduce(add, matching.tag_hit_counts(
        tag, scope.tag_keywords, scope.tag_aliases, scope.whole_tag).values()) > 0)
    per_asker = questions.select("owner_user_id", in_period.alias("dated"),
                                 (in_period & F.coalesce(hit, F.lit(False))).alias("hit")) \
        .groupBy("owner_user_id").agg(F.count("*").alias("all"), F.count_if("dated").alias("period"),
                                      F.count_if("hit").alias("language"))
    askers = extracts.user_zones(qa_users, scope.asker_needles, scope.asker_zones)
    joined = per_asker.join(askers, F.col("owner_user_id") == F.col("id"), "left")
    kept = F.col("id").isNotNull()
    return _funnel("questions", joined, {
        "all": _passed("all"), "period": _passed("period"), "place": _passed("period", kept),
        "language": _passed("language", kept), "zone": _passed("language", kept, F.col("timezone").isNotNull())})


def advert_coverage(job_adverts: DataFrame, state_zones: DataFrame, scope: Scope = STUDY) -> DataFrame:
    """Advert rows left after each rule."""
    day = dates.parse_us_date(F.col("date_added"))
    dated = day.between(F.lit(scope.start), F.lit(scope.end)) if scope.adverts_in_period else day.isNotNull()
    flags = matching.language_flags(F.col("sector"), scope.languages, scope.skill_aliases)
    rows = job_adverts.select("location", dated.alias("dated"), reduce(Column.__or__, flags.values()).alias("hit"),
                              F.lit(1).alias("advert"))
    dated, hit = F.col("dated"), F.col("hit")
    return _funnel("jobs", extracts.with_advert_zone(rows, state_zones), {
        "all": _passed("advert"), "date": _passed("advert", dated), "language": _passed("advert", dated, hit),
        "zone": _passed("advert", dated, hit, F.col("timezone").isNotNull())})


def study_coverage(tables: Tables, scope: Scope = STUDY) -> DataFrame:
    """Per source and rule, the events that pass it and all before it, and their share of the source's events.

    An event counts once, however many languages it mentions; repeated rows
    count each.
    """
    return commit_coverage(tables.commit_log, tables.repo_languages, scope) \
        .unionByName(question_coverage(tables.questions, tables.qa_users, scope)) \
        .unionByName(advert_coverage(tables.job_adverts, tables.state_zones, scope))


def languages_by_state(questions: DataFrame, qa_users: DataFrame, job_adverts: DataFrame,
                       scope: Scope = STUDY) -> DataFrame:
    """Per state and language, the questions of its members and the adverts for it.

    Both are matched by whole names, at most once per row, and placed by the
    same parser.  Questions are counted per asker before they meet the places.
    """
    names = {lang: rules.column_name(lang) for lang in scope.languages}

    def flagged(text: str, delimiter: str) -> list[Column]:
        flags = matching.language_flags(F.col(text), scope.languages, scope.skill_aliases, delimiter)
        return [flag.alias(names[lang]) for lang, flag in flags.items()]

    state = places.us_state(F.col("location")).alias("state")
    per_asker = extracts.question_rows(questions, scope.start, scope.end) \
        .select(F.col("owner_user_id").alias("id"), *flagged("tags", "|")) \
        .groupBy("id").agg(*[F.count_if(F.col(n)).alias(n) for n in names.values()])
    askers = qa_users.select("id", state).where("state IS NOT NULL")
    asked = per_asker.join(askers, "id").groupBy("state").agg(*[F.sum(n).alias(n) for n in names.values()])
    day = dates.parse_us_date(F.col("date_added"))
    dated = day.between(F.lit(scope.start), F.lit(scope.end)) if scope.adverts_in_period else day.isNotNull()
    hired = job_adverts.where(dated).select(state, *flagged("sector", ",")).where("state IS NOT NULL") \
        .groupBy("state").agg(*[F.count_if(F.col(n)).alias(n) for n in names.values()])
    zero = F.lit(0).cast("bigint")
    both = mentions.unpivot_counts(asked, ["state"], names).select(
        "state", "language", F.col("n").alias("questions"), zero.alias("jobs")).unionByName(
        mentions.unpivot_counts(hired, ["state"], names).select(
            "state", "language", zero.alias("questions"), F.col("n").alias("jobs")))
    return both.groupBy("state", "language").agg(F.sum("questions").alias("questions"), F.sum("jobs").alias("jobs"))
