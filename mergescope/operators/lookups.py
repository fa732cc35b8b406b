"""Lookups of dimension rows by key: task type, repository and author.

No broadcast hints are given: repository and account tables grow with the data, so
the join strategy is left to adaptive execution, which broadcasts a side only after
measuring it below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergescope.functions.columns import log_size, ratio

UNKNOWN_TASK = "unknown"


def task_type_rows(pr: DataFrame, task: DataFrame, pr_key: str = "id", task_key: str = "id",
                   type_col: str = "type", out: str = "task_type") -> DataFrame:
    """Left match of pull requests to task rows, one output row per match.

    A pull request with two task rows appears twice; a missing row or NULL type
    gives 'unknown'. The text is kept exactly as stored.
    """
    t = task.select(F.col(task_key).alias("_tk"), F.col(type_col).alias("_tt"))
    joined = pr.join(t, pr[pr_key] == t["_tk"], "left")
    return joined.drop("_tk").withColumn(out, F.coalesce(F.col("_tt"), F.lit(UNKNOWN_TASK))).drop("_tt")


def task_type_per_key(task: DataFrame, key: str = "id", type_col: str = "type", out: str = "task_type") -> DataFrame:
    """One task type per key: the smallest non-null type in binary order."""
    return task.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(type_col).alias(out))


def attach_task_type(pr: DataFrame, task: DataFrame, pr_key: str = "id", out: str = "task_type") -> DataFrame:
    """Give each pull request exactly one task type (see ``task_type_per_key``)."""
    per = task_type_per_key(task, out=out).withColumnRenamed("id", "_tk")
    joined = pr.join(per, pr[pr_key] == per["_tk"], "left").drop("_tk")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(UNKNOWN_TASK)))


def repository_lookup(pr: DataFrame, repo: DataFrame, key: str = "repo_id") -> DataFrame:
    """Attach stars and forks (0 when missing) and their log sizes."""
    r = repo.select(F.col("id").alias("_rid"), F.col("stars").alias("_stars"), F.col("forks").alias("_forks"))
    j = pr.join(r, pr[key] == r["_rid"], "left").drop("_rid")
    return (j.withColumn("stars", F.coalesce(F.col("_stars").cast("bigint"), F.lit(0).cast("bigint")))
            .withColumn("forks", F.coalesce(F.col("_forks").cast("bigint"), F.lit(0).cast("bigint")))
            .drop("_stars", "_forks")
            .withColumn("repo_log_stars", log_size("stars"))
            .withColumn("repo_log_forks", log_size("forks")))


def author_lookup(pr: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Attach follower counts (0 when missing) and followers / (following + 1)."""
    u = users.select(F.col("id").alias("_uid"), F.col("followers").alias("_fr"), F.col("following").alias("_fg"))
    j = pr.join(u, pr[key] == u["_uid"], "left").drop("_uid")
    return (j.withColumn("user_followers", F.coalesce(F.col("_fr").cast("bigint"), F.lit(0).cast("bigint")))
            .withColumn("user_following", F.coalesce(F.col("_fg").cast("bigint"), F.lit(0).cast("bigint")))
            .drop("_fr", "_fg")
            .withColumn("follower_ratio", ratio("user_followers", F.col("user_following") + 1)))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that occur on more than one row, with how many distinct rows share them.

    ``n_distinct_rows`` of 1 means exact copies; more means conflicting rows. NULL
    keys are not reported.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("bigint").alias("key"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(table_name).alias("table_name"), "key", "n_rows", "n_distinct_rows"))
