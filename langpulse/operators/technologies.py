"""What surrounds the tracked languages: pay, neighbouring technologies and shares of code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions import dates, matching
from langpulse.operators import extracts, mentions
from langpulse.scope import STUDY, Scope

HOURS_PER_YEAR = 2080
_AMOUNT = r"\$((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)"
PAY_RANGE = f"^{_AMOUNT}-{_AMOUNT}$"
HOURLY_RATE = f"^{_AMOUNT}/hr$"


def yearly_pay(salary: Column) -> Column:
    """Yearly pay that a salary text states: the mean of a range, or an hourly rate times 2080; else NULL."""
    text = F.lower(F.regexp_replace(salary, r"\s+", ""))

    def amount(pattern: str, group: int) -> Column:
        return F.regexp_replace(F.regexp_extract(text, pattern, group), ",", "").try_cast("double")

    return F.when(text.rlike(PAY_RANGE), (amount(PAY_RANGE, 1) + amount(PAY_RANGE, 2)) / 2) \
        .when(text.rlike(HOURLY_RATE), amount(HOURLY_RATE, 1) * HOURS_PER_YEAR)


def pay_by_language(job_adverts: DataFrame, state_zones: DataFrame) -> DataFrame:
    """Adverts and median yearly pay per language and time zone, and over all zones as ``ALL``.

    Repeated adverts count once.  The median is exact: it is kept as counts of
    distinct amounts, of which there are few.
    """
    adverts = extracts.distinct_adverts(job_adverts, "date_added", "location", "sector", "salary") \
        .where(dates.parse_us_date(F.col("date_added")).isNotNull())
    rows = extracts.with_advert_zone(adverts, state_zones).select(
        F.explode(matching.flag_slots(matching.language_flags(F.col("sector")))).alias("language"),
        "timezone", yearly_pay(F.col("salary")).alias("pay")).where("language IS NOT NULL")
    zones = rows.withColumn("timezone", F.explode(F.array("timezone", F.lit("ALL")))).where("timezone IS NOT NULL")
    return zones.groupBy("language", "timezone").agg(
        F.count("*").alias("adverts"), F.count("pay").alias("with_pay"), F.median("pay").alias("median_pay"))


def distinct_terms(text: Column, delimiter: str) -> Column:
    """Each stripped, lower-cased, non-empty term of a delimited list once; NULL for NULL text."""
    return F.array_distinct(F.filter(matching.skill_tokens(text, delimiter), lambda term: term != ""))


def technologies_beside_languages(questions: DataFrame, job_adverts: DataFrame,
                                  vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Terms that questions and adverts name together with each tracked language.

    ``share`` is the part of the language's events that also have the term;
    ``lift`` compares it with the term's part of all events that have terms.
    Repeated rows count once.
    """
    asked = questions.select("id", "tags").distinct().select(
        F.lit("questions").alias("source"), distinct_terms(F.col("tags"), "|").alias("terms"))
    hired = job_adverts.select("uniq_id", "sector").distinct().select(
        F.lit("jobs").alias("source"), distinct_terms(F.col("sector"), ",").alias("terms"))
    events = asked.unionByName(hired).where(F.size("terms") > 0)
    languages = F.array_intersect("terms", F.array(*[F.lit(v) for v in vocabulary]))
    # A NULL language counts the term itself, and a NULL term the events.
    pairs = events.select("source", F.explode(F.concat("terms", F.array(F.lit(None).cast("string")))).alias("term"),
                          languages.alias("languages"))
    counts = pairs.select("source", "term", F.explode(
        F.concat("languages", F.array(F.lit(None).cast("string")))).alias("language")) \
        .groupBy("source", "term", "language").agg(F.count("*").alias("n"))
    together = counts.where("term != language").withColumnRenamed("n", "together")
    terms = counts.where("term IS NOT NULL AND language IS NULL").select("source", "term", F.col("n").alias("with_term"))
    known = counts.where("term IS NULL AND language IS NOT NULL").select(
        "source", "language", F.col("n").alias("with_language"))
    events = counts.where("term IS NULL AND language IS NULL").select("source", F.col("n").alias("events"))
    both = F.col("with_language").cast("double") * F.col("with_term")
    return together.join(terms, ["source", "term"]).join(known, ["source", "language"]).join(events, "source").select(
        "source", "language", "term", "together", (F.col("together") / F.col("with_language")).alias("share"),
        (F.col("together").cast("double") * F.col("events") / both).alias("lift"))


def commit_mentions_by_bytes(commit_log: DataFrame, repo_languages: DataFrame,
                             vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Commit mentions per day, zone and language, plain and weighted by the language's part of the code.

    Commits are counted per repository, day and zone before they meet the
    weights.  Missing and negative byte counts are 0.
    """
    entries = repo_languages.select(F.col("repo_name").alias("repo"), F.explode("language").alias("entry"))
    name = F.lower("entry.name")
    size = F.greatest(F.coalesce("entry.bytes", F.lit(0)), F.lit(0)).cast("decimal(28,0)")
    per_language = entries.select("repo", F.when(name.isin(list(vocabulary)), name).alias("language"),
                                  size.alias("bytes")).groupBy("repo", "language").agg(F.sum("bytes").alias("bytes"))
    listed = per_language.groupBy("repo").agg(
        F.sum(F.col("bytes").cast("double")).alias("total"),
        F.collect_list(F.when(F.col("language").isNotNull(), F.struct("language", "bytes"))).alias("languages"))
    commits = mentions.us_repo_day_counts(commit_log)
    weight = F.when(F.col("total") > 0, F.col("entry.bytes").cast("double") / F.col("total")).otherwise(0.0)
    return commits.join(listed, "repo").select(
        "event_date", "timezone", "commits", "total", F.explode("languages").alias("entry")) \
        .groupBy("event_date", "timezone", F.col("entry.language").alias("language")).agg(
            F.sum("commits").alias("mentions"), F.sum(F.col("commits") * weight).alias("weighted"))


def question_tag_hits_clean_by_day(questions: DataFrame, qa_users: DataFrame, scope: Scope = STUDY) -> DataFrame:
    """Questions of US members per day and language, by whole tags and at most once each."""
    flags = {rules.column_name(lang): flag
             for lang, flag in matching.language_flags(
                 F.col("tags"), scope.languages, scope.skill_aliases, "|").items()}
    per_asker = extracts.question_rows(questions, scope.start, scope.end).where(F.col("owner_user_id").isNotNull()).select(
        F.col("owner_user_id").alias("id"), dates.event_date(F.col("creation_date")).alias("event_date"),
        *[flag.alias(name) for name, flag in flags.items()]) \
        .groupBy("id", "event_date").agg(*[F.count_if(F.col(name)).alias(name) for name in flags])
    per_day = per_asker.join(extracts.us_users(qa_users, scope.asker_needles).select("id"), "id").groupBy("event_date").agg(
        *[F.sum(name).alias(name) for name in flags])
    return mentions.unpivot_counts(per_day, ["event_date"],
                                   {lang: rules.column_name(lang) for lang in scope.languages})


def technology_growth(commit_log: DataFrame, repo_languages: DataFrame, questions: DataFrame,
                      job_adverts: DataFrame, year: int = 2016) -> DataFrame:
    """Each term's share of a source's events in the first and second half of a year.

    A commit's terms are the languages of its repository, a question's its tags
    and an advert's its skills.  Events without terms don't count.  Commits are
    counted per repository and half before they meet the terms.
    """
    start, end = f"{year}-01-01", f"{year}-12-31"
    half = lambda day: F.when(F.month(day) <= 6, 1).otherwise(2).alias("half")
    name = matching.strip_ws(F.lower("language"))
    listed = extracts.repo_language_extract(repo_languages).select("repo", name.alias("name")).where("name != ''") \
        .groupBy("repo").agg(F.collect_set("name").alias("terms"))
    commits = extracts.commit_extract(commit_log, start, end) \
        .groupBy(F.col("repo_name_group").alias("repo"), half(F.col("author_date"))).agg(F.count("*").alias("n")) \
        .join(listed, "repo").select(F.lit("commits").alias("source"), "half", "terms", "n")
    one = F.lit(1).cast("long").alias("n")
    asked = extracts.question_rows(questions, start, end).select(
        F.lit("questions").alias("source"), half(F.col("creation_date")),
        distinct_terms(F.col("tags"), "|").alias("terms"), one)
    day = dates.parse_us_date(F.col("date_added"))
    hired = job_adverts.where(F.year(day) == year).select(
        F.lit("jobs").alias("source"), half(day), distinct_terms(F.col("sector"), ",").alias("terms"), one)

    # A NULL term counts the events.
    counts = commits.unionByName(asked).unionByName(hired).where(F.size("terms") > 0).select(
        "source", "half", "n", F.explode(F.concat("terms", F.array(F.lit(None).cast("string")))).alias("term")) \
        .groupBy("source", "term").agg(*[F.sum(F.when(F.col("half") == i, F.col("n")).otherwise(0)).alias(name)
                                         for i, name in ((1, "first_n"), (2, "second_n"))])
    events = counts.where("term IS NULL").select("source", F.col("first_n").alias("first_all"),
                                                 F.col("second_n").alias("second_all"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return counts.where("term IS NOT NULL").join(events, "source").select(
        "source", "term", "first_n", "second_n", share("first_n", "first_all").alias("first_share"),
        share("second_n", "second_all").alias("second_share")).withColumn(
        "growth", F.when(F.col("first_share") > 0, F.col("second_share") / F.col("first_share")))


def names_language(text: Column, language: str) -> Column:
    """Whether a text names a language, in any case and as a word of its own; NULL names none.

    ``+`` and ``#`` after a name and ``-`` before it belong to another language's name.
    """
    return F.coalesce(text.rlike(
        rf"(?i)(?<![\p{{L}}\p{{Nd}}-]){matching.regex_literal(language)}(?![\p{{L}}\p{{Nd}}+#])"), F.lit(False))


def languages_named_in_adverts(job_adverts: DataFrame,
                               vocabulary: Sequence[str] = rules.TRACKED_LANGUAGES) -> DataFrame:
    """Per language, the adverts that name it in title, skills or description, and those that skill matching misses.

    Texts are searched before repeated adverts are dropped, so only flags are
    shuffled and not the descriptions.
    """
    listed = matching.language_flags(F.col("sector"), vocabulary, {})
    texts = {"in_title": "job_title", "in_skills": "sector", "in_description": "job_description"}
    found = {language: F.struct(*[names_language(F.col(column), language).alias(name)
                                  for name, column in texts.items()], listed[language].alias("listed"))
             for language in vocabulary}
    adverts = job_adverts.select("uniq_id", *[flags.alias(rules.column_name(lang)) for lang, flags in found.items()]) \
        .dropDuplicates(["uniq_id"])

    def counts(language: str) -> Column:
        flags = F.col(rules.column_name(language))
        anywhere = flags["in_title"] | flags["in_skills"] | flags["in_description"]
        return F.struct(F.lit(language).alias("language"), *[F.count_if(flags[name]).alias(name) for name in texts],
                        F.count_if(anywhere).alias("anywhere"),
                        F.count_if(anywhere & ~flags["listed"]).alias("missed"))

    return adverts.agg(F.array(*map(counts, vocabulary)).alias("counts")).select(F.inline("counts"))
