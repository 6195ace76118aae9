"""Families of repositories that share commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.operators.components import components
from langpulse.sources.intermediate import saved


def fork_families(commit_log: DataFrame) -> DataFrame:
    """Every repository with its family, the family's size, its commits and those that others hold too.

    Holding the same commit relates repositories, also through others; a family
    bears the first of its names.  Each holder of a shared commit is linked
    with the commit's first holder only, so a commit that thousands of forks
    hold gives thousands of links and not their square.
    """
    held = commit_log.select("commit", F.explode("repo_name").alias("repo")).where("repo IS NOT NULL").distinct()
    shared = held.groupBy("commit").agg(F.min("repo").alias("first"), F.count("*").alias("holders")) \
        .where("holders > 1").select("commit", "first")
    links = saved(held.join(shared, "commit", "left").groupBy("repo", "first").agg(F.count("*").alias("n")),
                  "repository-links")
    families = components(links.select(F.col("repo").alias("a"), F.col("first").alias("b")))
    repos = links.groupBy("repo").agg(
        F.sum("n").alias("commits"), F.sum(F.when(F.col("first").isNotNull(), F.col("n")).otherwise(0)).alias("shared_commits"))
    members = repos.join(families.withColumnRenamed("node", "repo"), "repo", "left") \
        .withColumn("family", F.coalesce("component", "repo"))
    sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    return members.join(sizes, "family").select("repo", "family", "family_size", "commits", "shared_commits")
