"""Named queries: each takes ``(spark, folder)`` and returns a lazy DataFrame.

``folder`` holds the raw tables (``<folder>/<table>.parquet``).  These are the
user-facing reports and extracts; they compose the operators and add the
final column layout and row order.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, matching, places
from langpulse.operators import (
    analysis,
    coverage,
    extracts,
    forecast,
    forks,
    mentions,
    people,
    reports,
    reshape,
    technologies,
    wide,
)
from langpulse.operators.joins import bounded_broadcast
from langpulse.scope import STUDY, Scope, plain_scope
from langpulse.sources.intermediate import saved
from langpulse.sources.tables import Tables


def _counts(spark: SparkSession, folder: str, source: str, scope: Scope = STUDY) -> DataFrame:
    return mentions.scoped_counts(Tables(spark, folder), source, scope)


def _all_counts(spark: SparkSession, folder: str, sources=rules.SOURCES, scope: Scope = STUDY) -> DataFrame:
    """Counted mentions of the given sources, tagged by ``source``."""
    return mentions.tag_sources({s: _counts(spark, folder, s, scope) for s in sources})


# ------------------------------------------------------------- extracts


def commit_extract(spark, folder):
    return extracts.commit_extract(Tables(spark, folder).commit_log)


def repo_language_extract(spark, folder):
    return extracts.repo_language_extract(Tables(spark, folder).repo_languages)


def combine_repo_languages(spark, folder):
    return extracts.combine_repo_languages(Tables(spark, folder).repo_languages)


def tracked_repo_languages(spark, folder):
    return extracts.tracked_repo_languages(Tables(spark, folder).repo_languages)


def question_extract(spark, folder):
    return extracts.question_extract(Tables(spark, folder).questions)


def user_extract(spark, folder):
    return extracts.user_extract(Tables(spark, folder).qa_users)


def us_users(spark, folder):
    return extracts.us_users(Tables(spark, folder).qa_users)


def user_zones(spark, folder):
    return extracts.user_zones(Tables(spark, folder).qa_users)


def state_zone_lookup(spark, folder):
    return extracts.state_zone_lookup(Tables(spark, folder).state_zones)


def advert_zones(spark, folder):
    t = Tables(spark, folder)
    return extracts.advert_zones(t.job_adverts, t.state_zones)


def job_advert_dates(spark, folder):
    return extracts.job_advert_dates(Tables(spark, folder).job_adverts)


def job_language_flags(spark, folder):
    return extracts.job_language_flags(Tables(spark, folder).job_adverts)


def question_tag_hits(spark, folder):
    return mentions.question_tag_hits(Tables(spark, folder).questions)


# ------------------------------------------------------------- mentions


def commit_mentions(spark, folder):
    t = Tables(spark, folder)
    return mentions.commit_mentions(t.commit_log, t.repo_languages)


def question_mentions(spark, folder):
    t = Tables(spark, folder)
    return mentions.question_mentions(t.questions, t.qa_users)


def job_mentions(spark, folder):
    t = Tables(spark, folder)
    return mentions.job_mentions(t.job_adverts, t.state_zones)


def all_mentions(spark, folder):
    return mentions.all_mentions(
        commit_mentions(spark, folder), question_mentions(spark, folder), job_mentions(spark, folder))


# ------------------------------------------------------ commit reports


def commits_total(spark, folder):
    return reports.total(_counts(spark, folder, "commits"))


def commits_by_day(spark, folder):
    return reports.by_day(_counts(spark, folder, "commits"))


def commits_by_month(spark, folder):
    return reports.by_month(_counts(spark, folder, "commits"))


def commits_by_weekday(spark, folder):
    return reports.by_weekday(_counts(spark, folder, "commits"))


def commits_by_timezone(spark, folder):
    return reports.by_timezone(_counts(spark, folder, "commits"))


def commit_all_reports(spark, folder):
    return reports.all_reports(_counts(spark, folder, "commits"))


def commits_total_wide(spark, folder):
    return wide.commit_wide(_counts(spark, folder, "commits"), "total")


def commits_day_wide(spark, folder):
    return wide.commit_wide(_counts(spark, folder, "commits"), "day")


def commits_month_wide(spark, folder):
    return wide.commit_wide(_counts(spark, folder, "commits"), "month")


def commits_weekday_wide(spark, folder):
    return wide.commit_wide(_counts(spark, folder, "commits"), "weekday")


def commits_zone_wide(spark, folder):
    return wide.commit_wide(_counts(spark, folder, "commits"), "timezone")


def repo_activity_on_day(spark, folder, day: str = rules.SPIKE_DAY):
    return analysis.repo_activity_on_day(Tables(spark, folder).commit_log, day)


def commits_by_offset(spark, folder):
    return analysis.commits_by_offset(Tables(spark, folder).commit_log)


def spike_days(spark, folder, factor: float = 3.0):
    return analysis.spike_days(commits_by_day(spark, folder), factor)


def spike_repo_drilldown(spark, folder, factor: float = 3.0):
    t = Tables(spark, folder)
    return analysis.spike_repo_drilldown(t.commit_log, t.repo_languages, factor)


# ---------------------------------------------------- question reports


def questions_total(spark, folder):
    return reports.total(_counts(spark, folder, "questions"))


def questions_by_day(spark, folder):
    return reports.by_day(_counts(spark, folder, "questions"))


def questions_by_month(spark, folder):
    return reports.month_with_year_total(_counts(spark, folder, "questions"))


def questions_by_weekday(spark, folder):
    return reports.by_day_name(_counts(spark, folder, "questions"))


def questions_by_timezone(spark, folder):
    return reports.by_timezone(_counts(spark, folder, "questions"))


def question_all_reports(spark, folder):
    return reports.all_reports(_counts(spark, folder, "questions"), weekday_as_name=True)


def question_nested_counts(spark, folder):
    """Per language, its daily counts as one list sorted by date (at most one entry per day)."""
    day = questions_by_day(spark, folder)
    return day.groupBy("language").agg(
        F.array_sort(F.collect_list(F.struct("event_date", "n"))).alias("by_day"))


def questions_total_wide(spark, folder):
    return wide.question_wide(_counts(spark, folder, "questions"), "total")


def questions_day_wide(spark, folder):
    return wide.question_wide(_counts(spark, folder, "questions"), "day")


def questions_month_wide(spark, folder):
    return wide.question_wide(_counts(spark, folder, "questions"), "month")


def questions_weekday_wide(spark, folder):
    return wide.question_wide(_counts(spark, folder, "questions"), "weekday")


def questions_zone_wide(spark, folder):
    return wide.question_wide(_counts(spark, folder, "questions"), "timezone")


def questions_by_timezone_clean(spark, folder):
    """Question zone report with the job-advert rules: whole stripped tags, state-code zones."""
    t = Tables(spark, folder)
    flags = matching.language_flags(F.col("tags"), delimiter="|")
    rows = extracts.question_rows(t.questions).where(F.col("owner_user_id").isNotNull()).select(
        "owner_user_id", *[flag.alias(rules.column_name(lang)) for lang, flag in flags.items()])
    names = [rules.column_name(lang) for lang in flags]
    per_asker = rows.groupBy("owner_user_id").agg(*[F.count_if(F.col(n)).alias(n) for n in names])
    askers = t.qa_users.select(F.col("id").alias("owner_user_id"),
                               places.last_word(F.col("location")).alias("state"))
    lookup = extracts.state_zone_lookup(t.state_zones)
    zoned = askers.join(bounded_broadcast(lookup), "state")
    per_zone = per_asker.join(zoned, "owner_user_id").groupBy("timezone").agg(
        *[F.sum(n).alias(n) for n in names])
    return mentions.unpivot_counts(per_zone, ["timezone"],
                                   {lang: rules.column_name(lang) for lang in flags})


# --------------------------------------------------------- job reports


def jobs_total(spark, folder):
    return reports.total(_counts(spark, folder, "jobs"))


def jobs_by_day(spark, folder):
    return reports.by_day(_counts(spark, folder, "jobs"))


def jobs_by_month(spark, folder):
    return reports.by_month(_counts(spark, folder, "jobs"))


def jobs_by_weekday(spark, folder):
    return reports.by_weekday(_counts(spark, folder, "jobs"))


def jobs_by_timezone(spark, folder):
    return reports.by_timezone(_counts(spark, folder, "jobs"))


def job_all_reports(spark, folder):
    return reports.all_reports(_counts(spark, folder, "jobs"))


def _job_buckets(spark, folder):
    t = Tables(spark, folder)
    return mentions.job_bucket_counts(t.job_adverts, t.state_zones)


def jobs_total_wide(spark, folder):
    return wide.job_wide(_job_buckets(spark, folder), "total")


def jobs_day_wide(spark, folder):
    return wide.job_wide(_job_buckets(spark, folder), "day")


def jobs_month_wide(spark, folder):
    return wide.job_wide(_job_buckets(spark, folder), "month")


def jobs_weekday_wide(spark, folder):
    return wide.job_wide(_job_buckets(spark, folder), "weekday")


def jobs_zone_wide(spark, folder):
    return wide.job_wide(_job_buckets(spark, folder), "timezone")


# ------------------------------------------------------- cross-source


def all_source_reports(spark, folder, scope: Scope = STUDY):
    """All fifteen long reports, under the study's rules or those of another scope."""
    counts = _all_counts(spark, folder, scope=scope)
    return reports.all_reports(counts, weekday_as_name=F.col("source") == "questions", by=["source"])


# A year across two calendar years, with languages that the study didn't track and few, plain place rules.
NEWER_LANGUAGES = plain_scope(
    "2015-07-01", "2016-06-30", ("python", "ruby", "swift", "typescript"),
    {-480: "PST", -420: "MST", -360: "CST", -300: "EST", -240: "EST"},
    [("CA", "PST"), ("WA", "PST"), ("CO", "MST"), ("TX", "CST"), ("NY", "EST")])


def reports_for_chosen_scope(spark, folder, scope: Scope = NEWER_LANGUAGES):
    """All fifteen reports for a period, languages and places of choice; see ``langpulse.scope``."""
    return all_source_reports(spark, folder, scope)


def study_coverage(spark, folder):
    """How many events of each source pass each of the study's rules."""
    return coverage.study_coverage(Tables(spark, folder))


def languages_by_state(spark, folder):
    """Per state, the questions asked about and the adverts that ask for each language."""
    t = Tables(spark, folder)
    return coverage.languages_by_state(t.questions, t.qa_users, t.job_adverts)


def languages_named_in_adverts(spark, folder):
    """How many adverts name each language, and how many of them whole-skill matching misses."""
    return technologies.languages_named_in_adverts(Tables(spark, folder).job_adverts)


def compare_sources(spark, folder):
    return reshape.compare_sources(_all_counts(spark, folder))


def language_share(spark, folder):
    return reshape.language_share(_all_counts(spark, folder))


def language_rank_by_source(spark, folder):
    return reshape.language_rank(_all_counts(spark, folder))


def monthly_share_by_source(spark, folder):
    return reshape.monthly_share(_all_counts(spark, folder))


def zone_share_by_source(spark, folder):
    return reshape.zone_share(_all_counts(spark, folder))


def ask_hire_ratio(spark, folder):
    return reshape.ask_hire_ratio(_all_counts(spark, folder, ("questions", "jobs")))


def series_by_day(spark, folder):
    return reshape.series(_all_counts(spark, folder), "day")


def series_by_month(spark, folder):
    return reshape.series(_all_counts(spark, folder), "month")


def series_by_weekday(spark, folder):
    return reshape.series(_all_counts(spark, folder), "weekday")


def zone_bars(spark, folder):
    return reshape.series(_all_counts(spark, folder), "zone", fill_zero=True)


def daily_count_quantiles(spark, folder):
    per_day = _all_counts(spark, folder).groupBy("source", "event_date", "language").agg(
        F.sum("n").alias("n"))
    return analysis.daily_count_quantiles(per_day)


def calendar_axis(spark, folder):
    return reshape.calendar_axis(Tables(spark, folder).state_zones)


def unpivot_report(spark, folder):
    return reshape.unpivot_report(commits_month_wide(spark, folder), "month")


def normalize_reports(spark, folder):
    """The fifteen wide reports brought to one layout (see ``wide.normalized_reports``)."""
    return wide.normalized_reports(_counts(spark, folder, "commits"), _counts(spark, folder, "questions"),
                                   _job_buckets(spark, folder))


def dashboard_data(spark, folder):
    """The fifteen chart data sets as JSON records, three sources by five dimensions."""
    return wide.chart_records(normalize_reports(spark, folder))


# ------------------------------------------- around the tracked languages


def pay_by_language(spark, folder):
    t = Tables(spark, folder)
    return technologies.pay_by_language(t.job_adverts, t.state_zones)


def technologies_beside_languages(spark, folder):
    t = Tables(spark, folder)
    return technologies.technologies_beside_languages(t.questions, t.job_adverts)


def commit_mentions_by_repository_language_bytes(spark, folder):
    t = Tables(spark, folder)
    return technologies.commit_mentions_by_bytes(t.commit_log, t.repo_languages)


def question_tag_hits_clean_by_day(spark, folder):
    t = Tables(spark, folder)
    return technologies.question_tag_hits_clean_by_day(t.questions, t.qa_users)


def technology_growth(spark, folder):
    t = Tables(spark, folder)
    return technologies.technology_growth(t.commit_log, t.repo_languages, t.questions, t.job_adverts)


# ------------------------------------------------- people, forks and outlook


def people_by_language(spark, folder):
    """People and employers behind each language, from day summaries that are written first.

    The summaries stay in the shared folder; ``people.people_by_period`` reads them again.
    """
    return people.people_by_period(saved(people.day_people(Tables(spark, folder)), "day-people"))


def language_switches(spark, folder):
    t = Tables(spark, folder)
    return people.language_switches(t.commit_log, t.repo_languages)


def fork_families(spark, folder):
    return forks.fork_families(Tables(spark, folder).commit_log)


def _december(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The forecast of December 2016 and its errors by source."""
    month = dt.date(2016, 12, 1), dt.date(2016, 12, 31)
    counts = saved(_all_counts(spark, folder).groupBy("source", "language", "event_date").agg(F.sum("n").alias("n")),
                   "day-counts")
    expected = forecast.forecast_mentions(counts, *month)
    return expected, forecast.forecast_errors(counts, expected, forecast.plain_forecast(counts, *month))


def mention_forecast(spark, folder):
    """Each language's expected mentions per day of December 2016; logs how far they miss, by source."""
    expected, errors = _december(spark, folder)
    for row in errors.orderBy("source").collect():  # one row for each source
        logging.getLogger(__name__).info("%s: squared error %.0f, plain forecast %.0f", row.source,
                                         row.squared_error, row.plain_squared_error)
    return expected


def mention_forecast_errors(spark, folder):
    """The squared errors of the December forecast and of a plain one, by source."""
    return _december(spark, folder)[1]
