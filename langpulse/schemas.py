"""Explicit schemas of the raw tables and of the intermediate extracts.

Readers never infer types: inference costs an extra pass over the input and
can turn text timestamps into session-zone values.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMIT_LOG = T.StructType([
    T.StructField("commit", T.StringType()),
    T.StructField("author", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("tz_offset", T.IntegerType()),
    ])),
    T.StructField("subject", T.StringType()),
    T.StructField("repo_name", T.ArrayType(T.StringType())),
])

REPO_LANGUAGES = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("language", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]))),
])

QUESTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("creation_date", T.TimestampNTZType()),
    T.StructField("tags", T.StringType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
])

QA_USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("reputation", T.LongType()),
    T.StructField("creation_date", T.TimestampNTZType()),
])

JOB_ADVERTS = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "uniq_id", "date_added", "job_title", "organization", "location", "sector",
        "job_type", "salary", "job_description", "page_url", "country_code",
    )
])

STATE_ZONES = T.StructType([T.StructField("value", T.StringType())])

TABLE_SCHEMAS = {
    "commit_log": COMMIT_LOG,
    "repo_languages": REPO_LANGUAGES,
    "questions": QUESTIONS,
    "qa_users": QA_USERS,
    "job_adverts": JOB_ADVERTS,
    "state_zones": STATE_ZONES,
}

# The commit extract as exported to CSV: one row per commit and repository.
COMMIT_EXTRACT = T.StructType([
    T.StructField("author_date", T.TimestampNTZType()),
    T.StructField("repo_name_group", T.StringType()),
    T.StructField("author_tz_offset", T.IntegerType()),
])

# The question extract, read back from CSV by field position.
QUESTION_EXTRACT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("creation_date", T.TimestampNTZType()),
    T.StructField("tags", T.StringType()),
    T.StructField("owner_user_id", T.LongType()),
])

# Combined repository language lists as exported: one row per repository,
# the names comma-joined.
REPO_LIST = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("languages", T.StringType()),
])
