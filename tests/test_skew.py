"""A repository holding a third of all commits: results stay exact and the hot key
collapses before any shuffle."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from langpulse.operators import mentions, reports
from langpulse.schemas import COMMIT_LOG, REPO_LANGUAGES


def _made_up_tables(spark, rows=3000):
    # Made-up commits: repository "hot/repo" is in a third of the rows, and some rows repeat.
    rng = random.Random(7)
    repos = [f"tail/{i}" for i in range(200)]
    commits = []
    for i in range(rows):
        repo = "hot/repo" if i % 3 == 0 else rng.choice(repos)
        day = dt.datetime(2016, 1, 1) + dt.timedelta(days=rng.randrange(366), hours=rng.randrange(24))
        offset = rng.choice([-480, -420, -360, -300, -240, 60, None])
        names = [repo] if rng.random() < 0.9 else [repo, rng.choice(repos)]
        row = (f"c{i}", ("a", "a@x", day, offset), "msg", names)
        commits.append(row)
        if i % 50 == 0:
            commits.append(row)
    listings = [("hot/repo", [("Ruby", 10), ("JavaScript", 5), ("Shell", 1)])]
    listings += [(r, [(rng.choice(["Python", "C", "C++", "PLSQL", "java"]), 1)]) for r in repos]
    return spark.createDataFrame(commits, COMMIT_LOG), spark.createDataFrame(listings, REPO_LANGUAGES)


def _brute_force(commit_rows, listings):
    tracked = {}
    for repo, langs in listings:
        tracked.setdefault(repo, set()).update(
            n.lower() for n, _ in langs if n and n.lower() in {"javascript", "sql", "java", "c#", "php", "python",
                                                                "c++", "c", "ruby", "objective-c"})
    out = Counter()
    for _, author, _, names in commit_rows:
        if author[3] not in (-480, -420, -360, -300):
            continue
        for repo in names:
            for lang in tracked.get(repo, ()):
                out[(author[2].date(), lang)] += 1
    return out


def test_hot_repository_counts_are_exact(spark):
    commit_log, repo_languages = _made_up_tables(spark)
    counts = mentions.commit_mention_counts(commit_log, repo_languages)
    got = Counter({(r.event_date, r.language): r.n for r in reports.by_day(counts).collect()})
    assert got == _brute_force(commit_log.collect(), repo_languages.collect())


def test_hot_repository_collapses_before_the_join(spark):
    commit_log, repo_languages = _made_up_tables(spark)
    counts = mentions.commit_mention_counts(commit_log, repo_languages)
    text = spark._jvm.PythonSQLUtils.explainString(counts._jdf.queryExecution(), "formatted")
    nodes = text.split("\n\n")
    partial = [n for n in nodes if "HashAggregate" in n and "partial_count(1)" in n]
    assert len(partial) == 1
    keys = partial[0].split("Keys [3]: [")[1].split("]")[0]
    assert [k.split("#")[0] for k in keys.split(", ")] == ["repo", "event_date", "timezone"]
    exchanges = [n for n in nodes if n.lstrip("( 0123456789)").startswith("Exchange")
                 and "hashpartitioning(repo" in n]
    assert exchanges and "event_date" in exchanges[0] and "count" in exchanges[0]


SKEW_SPLIT = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class small_skew_thresholds:
    """Lower the skew thresholds so that the test's small tables count as skewed."""

    def __init__(self, spark):
        self.spark = spark

    def __enter__(self):
        self.saved = {k: self.spark.conf.get(k, None) for k in SKEW_SPLIT}
        for k, v in SKEW_SPLIT.items():
            self.spark.conf.set(k, v)

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)


def _final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]


def test_hot_repository_partition_is_split_in_the_row_join(spark):
    commit_log, repo_languages = _made_up_tables(spark, rows=30000)
    with small_skew_thresholds(spark):
        df = mentions.commit_mentions(commit_log, repo_languages)
        rows = df.collect()
        assert "SortMergeJoin(skew=true)" in _final_plan(df)
    got = Counter((r.event_date, r.language) for r in rows)
    assert got == _brute_force(commit_log.collect(), repo_languages.collect())


def test_hot_asker_partition_is_split_in_the_row_join(spark):
    # Made-up questions: asker 7 asks a third of them.
    questions = spark.createDataFrame(
        [(i, "t", dt.datetime(2016, 1, 1 + i % 28), "python|c" if i % 2 else "java", 7 if i % 3 == 0 else i, 0)
         for i in range(30000)],
        "id long, title string, creation_date timestamp_ntz, tags string, owner_user_id long, score int")
    users = spark.createDataFrame(
        [(i, "u", "Austin, TX" if i % 2 else "Denver, CO", 1, dt.datetime(2010, 1, 1)) for i in range(30000)],
        "id long, display_name string, location string, reputation long, creation_date timestamp_ntz")
    with small_skew_thresholds(spark):
        df = mentions.question_mentions(questions, users)
        rows = df.collect()
        assert "SortMergeJoin(skew=true)" in _final_plan(df)
    expected = Counter()
    for i in range(30000):
        hits = ["python"] + ["c"] * 10 if i % 2 else ["java"]
        for h in hits:
            expected[h] += 1
    assert Counter(r.language for r in rows) == expected
