"""Descriptive reports over pull requests: merge rates by agent, task, repository,
reviewer, weekday and hour, linked issues, merge latency, time to first review,
timeline events and bot comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergescope.operators import lookups, rollups
from mergescope.sources.catalog import MissingInputError, check_columns, load_table
from mergescope.plans.activity import ISSUE_LINK_IDS_SQL
from mergescope.plans.features import FeatureBuilder, label_of


def agent_task_merge_matrix(spark: SparkSession, root: str) -> DataFrame:
    """PR counts and merge rates per (agent, task type), with the agent's overall rate."""
    fb = FeatureBuilder(spark, root)
    pr = lookups.attach_task_type(fb.pull_requests.select("id", "agent", "is_merged"), fb.table("pr_task_type"))
    pairs = pr.groupBy("agent", "task_type").agg(F.count(F.lit(1)).alias("n_prs"),
                                                 F.sum("is_merged").cast("bigint").alias("n_merged"))
    agents = pairs.groupBy("agent").agg((F.sum("n_merged") / F.sum("n_prs")).cast("double").alias("agent_merge_rate"))
    j = pairs.join(agents.withColumnRenamed("agent", "_a"), pairs["agent"].eqNullSafe(F.col("_a")), "left")
    return j.select("agent", "task_type", "n_prs", "n_merged",
                    (F.col("n_merged") / F.col("n_prs")).cast("double").alias("merge_rate"), "agent_merge_rate")


def repository_merge_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: PR volume, merge rate, agents, popularity and review activity."""
    fb = FeatureBuilder(spark, root)
    pr = fb.pull_requests.where(F.col("repo_id").isNotNull())
    reviews = fb.table("pr_reviews").where(F.col("pr_id").isNotNull()).groupBy("pr_id").agg(
        F.count(F.lit(1)).alias("_rev"), F.count_if(F.col("state") == "APPROVED").alias("_appr"))
    pr = rollups.attach(pr, reviews, {"_rev": 0, "_appr": 0})
    per_repo = pr.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.sum("is_merged").cast("bigint").alias("n_merged"),
        F.count_distinct("agent").alias("n_agents"),
        F.sum("_rev").cast("bigint").alias("n_reviews"),
        F.sum("_appr").cast("bigint").alias("n_approved"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    repo = fb.table("repository").select(F.col("id").alias("_rid"), "stars", "forks")
    j = per_repo.join(repo, per_repo["repo_id"] == repo["_rid"], "left")
    return j.select("repo_id", "n_prs", "n_merged", (F.col("n_merged") / F.col("n_prs")).cast("double").alias("merge_rate"),
                    "n_agents", F.col("stars").cast("bigint").alias("stars"), F.col("forks").cast("bigint").alias("forks"),
                    "n_reviews", "n_approved", "first_created", "last_created")


def top_repositories_by_merge_rate(spark: SparkSession, root: str, top: int = 20, min_prs: int = 20) -> DataFrame:
    """The 20 repositories with at least 20 PRs and the highest merge rates."""
    pr = FeatureBuilder(spark, root).pull_requests.where(F.col("repo_id").isNotNull())
    per = (pr.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_prs"), F.avg("is_merged").cast("double").alias("merge_rate"))
           .where(F.col("n_prs") >= min_prs))
    order = [F.desc("merge_rate"), F.desc("n_prs"), F.asc("repo_id")]
    # A top-k: each partition keeps its best ``top`` rows before one small merge, and
    # the ranking window then runs over at most ``top`` rows.
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "repo_id", "n_prs", "merge_rate")


def review_outcome_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: how often PRs get reviewers, approvals and change requests, and merge."""
    fb = FeatureBuilder(spark, root)
    pr = fb.with_rollups(fb.pull_requests.select("id", "agent", "is_merged"), reviews=True)
    return pr.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.avg("reviewer_count").cast("double").alias("mean_reviewers"),
        F.avg("has_approval").cast("double").alias("approval_share"),
        F.avg("was_revised").cast("double").alias("revision_share"),
        F.avg("is_merged").cast("double").alias("merge_rate"),
        F.avg(F.when(F.col("has_approval") == 1, F.col("is_merged"))).cast("double").alias("merge_rate_approved"),
    )


def churn_by_task_type(spark: SparkSession, root: str) -> DataFrame:
    """Churn, files touched and merge rate per task type (one type per PR)."""
    fb = FeatureBuilder(spark, root)
    pr = fb.with_rollups(fb.pull_requests.select("id", "is_merged"), churn=True)
    pr = lookups.attach_task_type(pr, fb.table("pr_task_type"))
    return pr.groupBy("task_type").agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.avg("total_changes").cast("double").alias("mean_total_changes"),
        F.avg("num_files").cast("double").alias("mean_num_files"),
        F.max("num_files").cast("bigint").alias("max_num_files"),
        F.avg("is_merged").cast("double").alias("merge_rate"),
    )


def weekday_hour_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    """Merge rate by the UTC weekday and hour a PR was opened."""
    pr = FeatureBuilder(spark, root).pull_requests.where(F.col("created_at").isNotNull())
    return pr.groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_prs"), F.avg("is_merged").cast("double").alias("merge_rate"))


def linked_issue_effect(spark: SparkSession, root: str) -> DataFrame:
    """Merge rate per agent for PRs with and without linked issues."""
    fb = FeatureBuilder(spark, root)
    pr = fb.with_rollups(fb.pull_requests.select("id", "agent", "is_merged"), links=True)
    return pr.groupBy("agent", "has_linked_issue").agg(
        F.count(F.lit(1)).alias("n_prs"), F.avg("is_merged").cast("double").alias("merge_rate"))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: reviews, approvals, change requests, PRs reviewed and merged."""
    fb = FeatureBuilder(spark, root)
    rv = fb.table("pr_reviews").where(F.col("user").isNotNull())
    per_pair = rv.groupBy("user", "pr_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("state") == "APPROVED").alias("_a"),
        F.count_if(F.col("state") == "CHANGES_REQUESTED").alias("_c"))
    merged = fb.table("pull_request").where(F.col("merged_at").isNotNull() & F.col("id").isNotNull()).select(
        F.col("id").alias("_mid")).distinct()
    j = per_pair.join(merged, per_pair["pr_id"] == merged["_mid"], "left")
    return j.groupBy("user").agg(
        F.sum("_n").cast("bigint").alias("n_reviews"),
        F.sum("_a").cast("bigint").alias("n_approved"),
        F.sum("_c").cast("bigint").alias("n_changes_requested"),
        F.count("pr_id").cast("bigint").alias("n_prs"),
        F.count("_mid").cast("bigint").alias("n_prs_merged"),
    )


def merge_latency_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: merged PRs and hours from opening to merge (mean, min, max)."""
    pr = FeatureBuilder(spark, root).table("pull_request").where(
        F.col("merged_at").isNotNull() & F.col("created_at").isNotNull())
    hours = (F.unix_micros("merged_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    return pr.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_merged"),
        F.avg(hours).cast("double").alias("mean_hours"),
        F.min(hours).cast("double").alias("min_hours"),
        F.max(hours).cast("double").alias("max_hours"),
    )



def first_review_latency_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: how many PRs get a submitted review, how soon, and merge rates with and without one.

    A review counts once it has a submission time; the first review overall and the
    first by a human account (``user_type = 'User'``) are taken per PR. Hours run from
    the PR's creation to that first submission (a review dated before its PR gives a
    negative value, kept as data); PRs without a creation time have no latency.
    ``share_within_day`` is the share of PRs with a latency whose first review came
    within 24 hours. Reviews are reduced to one row per PR before meeting the PR rows,
    and the per-agent totals combine map-side, so a hot agent does not gather its
    rows in one task.
    """
    fb = FeatureBuilder(spark, root)
    raw = fb.table("pr_reviews")
    missing = check_columns(raw, "pr_reviews", ("submitted_at", "user_type"))
    if missing:
        raise MissingInputError(f"table 'pr_reviews' lacks column(s) for review latency: {', '.join(missing)}")
    reviews = (raw.where(F.col("pr_id").isNotNull() & F.col("submitted_at").isNotNull())
               .groupBy("pr_id").agg(F.min("submitted_at").alias("first_review_at"),
                                     F.min(F.when(F.col("user_type") == "User", F.col("submitted_at")))
                                     .alias("first_human_review_at")))
    pr = fb.pull_requests.select("id", "agent", "created_at", "is_merged")
    j = pr.join(reviews, pr["id"] == reviews["pr_id"], "left")
    hours = (F.unix_micros("first_review_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    human_hours = (F.unix_micros("first_human_review_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    reviewed = F.col("first_review_at").isNotNull()
    per = j.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.count_if(reviewed).alias("n_reviewed"),
        F.avg(hours).cast("double").alias("mean_hours_to_first_review"),
        F.avg(F.when(hours.isNotNull(), (hours <= 24).cast("int"))).cast("double").alias("share_within_day"),
        F.count_if(F.col("first_human_review_at").isNotNull()).alias("n_human_reviewed"),
        F.avg(human_hours).cast("double").alias("mean_hours_to_first_human_review"),
        F.avg(F.when(reviewed, F.col("is_merged"))).cast("double").alias("merge_rate_reviewed"),
        F.avg(F.when(~reviewed, F.col("is_merged"))).cast("double").alias("merge_rate_unreviewed"),
    )
    return per.select("agent", "n_prs", "n_reviewed", "mean_hours_to_first_review", "share_within_day",
                      "n_human_reviewed", "mean_hours_to_first_human_review", "merge_rate_reviewed",
                      "merge_rate_unreviewed")


def event_mix_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Per timeline event type: how often it occurs and how PRs that have it fare.

    Event text is taken exactly (variants and NULL are their own types). ``n_events``
    counts rows, repeats included; ``n_prs`` the distinct pull requests with the
    event; ``merge_rate_with`` and ``mean_events_per_pr`` cover those of them found in
    the pull-request table (``dataset_summary`` gives the overall rate to compare
    with). Rows are reduced to one per (pr_id, event) before the
    label join, and the final grouping by event type combines map-side.
    """
    fb = FeatureBuilder(spark, root)
    pairs = (fb.table("pr_timeline").groupBy("pr_id", "event").agg(F.count(F.lit(1)).alias("n")))
    pr = fb.pull_requests.select(F.col("id").alias("_id"), "is_merged")
    j = pairs.join(pr, pairs["pr_id"] == pr["_id"], "left")
    found = F.col("_id").isNotNull()
    return j.groupBy("event").agg(
        F.sum("n").cast("bigint").alias("n_events"),
        F.count("pr_id").alias("n_prs"),
        F.count_if(found).alias("n_known_prs"),
        F.avg(F.when(found, F.col("is_merged"))).cast("double").alias("merge_rate_with"),
        F.avg(F.when(found, F.col("n"))).cast("double").alias("mean_events_per_pr"),
    )


def bot_comment_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: PRs with bot and with human conversation comments, and merge rates with and without bots.

    A comment is a bot's when ``user_type`` is exactly ``Bot`` and a human's when it is
    exactly ``User``; blank bodies count, as in ``comment_count``. Comments are reduced
    to one row per PR before meeting the PR rows, and the per-agent totals combine
    map-side.
    """
    fb = FeatureBuilder(spark, root)
    comments = fb.table("pr_comments")
    missing = check_columns(comments, "pr_comments", ("user_type",))
    if missing:
        raise MissingInputError("table 'pr_comments' lacks column(s) for bot comments: user_type")
    per_pr = (comments.where(F.col("pr_id").isNotNull()).groupBy("pr_id")
              .agg(F.count_if(F.col("user_type") == "Bot").alias("_bot"),
                   F.count_if(F.col("user_type") == "User").alias("_human")))
    pr = rollups.attach(fb.pull_requests.select("id", "agent", "is_merged"), per_pr, {"_bot": 0, "_human": 0})
    bot = F.col("_bot") > 0
    return pr.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.count_if(bot).alias("n_with_bot_comment"),
        F.count_if(F.col("_human") > 0).alias("n_with_human_comment"),
        F.sum("_bot").cast("bigint").alias("n_bot_comments"),
        F.sum("_human").cast("bigint").alias("n_human_comments"),
        F.avg(F.when(bot, F.col("is_merged"))).cast("double").alias("merge_rate_with_bot"),
        F.avg(F.when(~bot, F.col("is_merged"))).cast("double").alias("merge_rate_without_bot"),
    )


def agent_rate_given_repository(spark: SparkSession, root: str) -> DataFrame:
    """Per agent, its merge rate against what its repositories would lead one to expect (indirect standardisation).

    Rows are summed up per repository and agent before anything is joined, so neither a hot
    repository nor a hot agent gathers in one task.
    """
    pr = load_table(spark, root, "pull_request").where("repo_id IS NOT NULL")
    pairs = pr.groupBy("repo_id", "agent").agg(F.count(F.lit(1)).alias("n"), F.sum(label_of()).alias("merged"))
    repositories = pairs.groupBy("repo_id").agg((F.sum("merged") / F.sum("n")).alias("expected"))
    per_agent = pairs.join(repositories, "repo_id").groupBy("agent").agg(
        F.sum("n").alias("n_prs"), (F.sum("merged") / F.sum("n")).alias("merge_rate"),
        (F.sum(F.col("n") * F.col("expected")) / F.sum("n")).alias("expected_merge_rate"))
    return per_agent.select("*", F.try_divide("merge_rate", "expected_merge_rate").alias("merge_ratio"))



# Reference SQL (DuckDB dialect) stating what each report returns.
_ONE_TASK_TYPE = """(SELECT p.*, (p.merged_at IS NOT NULL)::INT AS y, COALESCE(t.tt, 'unknown') AS task_type
  FROM pull_request p LEFT JOIN (SELECT id, MIN(type COLLATE "C") AS tt FROM pr_task_type GROUP BY id) t
  ON p.id = t.id)"""

AGENT_TASK_MERGE_MATRIX_SQL = """
SELECT agent, task_type, COUNT(*)::BIGINT AS n_prs, SUM(y)::BIGINT AS n_merged, AVG(y) AS merge_rate,
  (SELECT AVG((q.merged_at IS NOT NULL)::INT) FROM pull_request q WHERE q.agent IS NOT DISTINCT FROM x.agent)
    AS agent_merge_rate
FROM """ + _ONE_TASK_TYPE + """ x GROUP BY agent, task_type
"""

REPOSITORY_PROFILE_SQL = """
WITH rv AS (SELECT pr_id, COUNT(*) n, COUNT(*) FILTER (WHERE state = 'APPROVED') a FROM pr_reviews GROUP BY pr_id)
SELECT p.repo_id, COUNT(*)::BIGINT AS n_prs, SUM((p.merged_at IS NOT NULL)::INT)::BIGINT AS n_merged,
  AVG((p.merged_at IS NOT NULL)::INT) AS merge_rate, COUNT(DISTINCT p.agent)::BIGINT AS n_agents,
  ANY_VALUE(r.stars)::BIGINT AS stars, ANY_VALUE(r.forks)::BIGINT AS forks,
  COALESCE(SUM(rv.n), 0)::BIGINT AS n_reviews, COALESCE(SUM(rv.a), 0)::BIGINT AS n_approved,
  MIN(p.created_at) AS first_created, MAX(p.created_at) AS last_created
FROM pull_request p LEFT JOIN repository r ON p.repo_id = r.id LEFT JOIN rv ON p.id = rv.pr_id
WHERE p.repo_id IS NOT NULL GROUP BY p.repo_id
"""

TOP_REPOSITORIES_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY merge_rate DESC, n_prs DESC, repo_id)::INT AS rank, repo_id, n_prs, merge_rate
FROM (SELECT repo_id, COUNT(*)::BIGINT n_prs, AVG((merged_at IS NOT NULL)::INT) merge_rate
      FROM pull_request WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING COUNT(*) >= 20)
ORDER BY rank LIMIT 20
"""

REVIEW_OUTCOME_BY_AGENT_SQL = """
WITH r AS (SELECT pr_id, COUNT(DISTINCT "user") rc, COUNT(*) FILTER (WHERE state = 'APPROVED') ac,
             COUNT(*) FILTER (WHERE state = 'CHANGES_REQUESTED') cc FROM pr_reviews GROUP BY pr_id),
     b AS (SELECT p.agent, (p.merged_at IS NOT NULL)::INT y, COALESCE(r.rc, 0) rc, (COALESCE(r.ac, 0) > 0)::INT ha,
             (COALESCE(r.cc, 0) > 0)::INT wr FROM pull_request p LEFT JOIN r ON p.id = r.pr_id)
SELECT agent, COUNT(*)::BIGINT AS n_prs, AVG(rc) AS mean_reviewers, AVG(ha) AS approval_share,
  AVG(wr) AS revision_share, AVG(y) AS merge_rate, AVG(y) FILTER (WHERE ha = 1) AS merge_rate_approved
FROM b GROUP BY agent
"""

CHURN_BY_TASK_TYPE_SQL = """
WITH c AS (SELECT pr_id, SUM(commit_stats_total) t, COUNT(DISTINCT filename) f FROM pr_commit_details GROUP BY pr_id)
SELECT task_type, COUNT(*)::BIGINT AS n_prs, AVG(COALESCE(c.t, 0)) AS mean_total_changes,
  AVG(COALESCE(c.f, 0)) AS mean_num_files, MAX(COALESCE(c.f, 0))::BIGINT AS max_num_files, AVG(y) AS merge_rate
FROM """ + _ONE_TASK_TYPE + """ x LEFT JOIN c ON x.id = c.pr_id GROUP BY task_type
"""

WEEKDAY_HOUR_MERGE_RATE_SQL = """
SELECT (isodow(created_at) - 1)::INT AS day_of_week, hour(created_at)::INT AS hour_of_day, COUNT(*)::BIGINT AS n_prs,
  AVG((merged_at IS NOT NULL)::INT) AS merge_rate
FROM pull_request WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

LINKED_ISSUE_EFFECT_SQL = """
WITH l AS (SELECT DISTINCT pr_id FROM (""" + ISSUE_LINK_IDS_SQL + """) WHERE pr_id IS NOT NULL)
SELECT p.agent, (l.pr_id IS NOT NULL)::INT AS has_linked_issue, COUNT(*)::BIGINT AS n_prs,
  AVG((p.merged_at IS NOT NULL)::INT) AS merge_rate
FROM pull_request p LEFT JOIN l ON p.id = l.pr_id GROUP BY 1, 2
"""

REVIEWER_ACTIVITY_SQL = """
SELECT r."user", COUNT(*)::BIGINT AS n_reviews, COUNT(*) FILTER (WHERE state = 'APPROVED')::BIGINT AS n_approved,
  COUNT(*) FILTER (WHERE state = 'CHANGES_REQUESTED')::BIGINT AS n_changes_requested,
  COUNT(DISTINCT r.pr_id)::BIGINT AS n_prs,
  COUNT(DISTINCT r.pr_id) FILTER (WHERE r.pr_id IN (SELECT id FROM pull_request WHERE merged_at IS NOT NULL))::BIGINT
    AS n_prs_merged
FROM pr_reviews r WHERE r."user" IS NOT NULL GROUP BY r."user"
"""

MERGE_LATENCY_SQL = """
SELECT agent, COUNT(*)::BIGINT AS n_merged,
  AVG((epoch_us(merged_at) - epoch_us(created_at)) / 3.6e9) AS mean_hours,
  MIN((epoch_us(merged_at) - epoch_us(created_at)) / 3.6e9) AS min_hours,
  MAX((epoch_us(merged_at) - epoch_us(created_at)) / 3.6e9) AS max_hours
FROM pull_request WHERE merged_at IS NOT NULL AND created_at IS NOT NULL GROUP BY agent
"""

FIRST_REVIEW_LATENCY_SQL = """
WITH rv AS (
  SELECT pr_id, MIN(submitted_at) AS first_review_at,
    MIN(submitted_at) FILTER (WHERE user_type = 'User') AS first_human_review_at
  FROM pr_reviews WHERE pr_id IS NOT NULL AND submitted_at IS NOT NULL GROUP BY pr_id),
j AS (
  SELECT p.agent, (p.merged_at IS NOT NULL)::INT AS y, rv.first_review_at IS NOT NULL AS reviewed,
    (epoch_us(rv.first_review_at) - epoch_us(p.created_at)) / 3.6e9 AS h,
    rv.first_human_review_at IS NOT NULL AS human,
    (epoch_us(rv.first_human_review_at) - epoch_us(p.created_at)) / 3.6e9 AS hh
  FROM pull_request p LEFT JOIN rv ON p.id = rv.pr_id)
SELECT agent, COUNT(*)::BIGINT AS n_prs, COUNT(*) FILTER (WHERE reviewed)::BIGINT AS n_reviewed,
  AVG(h) AS mean_hours_to_first_review, AVG(CASE WHEN h IS NOT NULL THEN (h <= 24)::INT END) AS share_within_day,
  COUNT(*) FILTER (WHERE human)::BIGINT AS n_human_reviewed, AVG(hh) AS mean_hours_to_first_human_review,
  AVG(CASE WHEN reviewed THEN y END) AS merge_rate_reviewed, AVG(CASE WHEN NOT reviewed THEN y END) AS merge_rate_unreviewed
FROM j GROUP BY agent
"""

EVENT_MIX_SQL = """
WITH pairs AS (SELECT pr_id, event, COUNT(*) AS n FROM pr_timeline GROUP BY pr_id, event),
j AS (SELECT pairs.*, p.id AS pid, (p.merged_at IS NOT NULL)::INT AS y
      FROM pairs LEFT JOIN pull_request p ON pairs.pr_id = p.id)
SELECT event, SUM(n)::BIGINT AS n_events, COUNT(pr_id)::BIGINT AS n_prs,
  COUNT(*) FILTER (WHERE pid IS NOT NULL)::BIGINT AS n_known_prs,
  AVG(CASE WHEN pid IS NOT NULL THEN y END) AS merge_rate_with,
  AVG(CASE WHEN pid IS NOT NULL THEN n END) AS mean_events_per_pr
FROM j GROUP BY event
"""

BOT_COMMENT_EFFECT_SQL = """
WITH c AS (SELECT pr_id, COUNT(*) FILTER (WHERE user_type = 'Bot') AS b, COUNT(*) FILTER (WHERE user_type = 'User') AS h
           FROM pr_comments WHERE pr_id IS NOT NULL GROUP BY pr_id),
j AS (SELECT p.agent, (p.merged_at IS NOT NULL)::INT AS y, COALESCE(c.b, 0) AS b, COALESCE(c.h, 0) AS h
      FROM pull_request p LEFT JOIN c ON p.id = c.pr_id)
SELECT agent, COUNT(*)::BIGINT AS n_prs, COUNT(*) FILTER (WHERE b > 0)::BIGINT AS n_with_bot_comment,
  COUNT(*) FILTER (WHERE h > 0)::BIGINT AS n_with_human_comment, SUM(b)::BIGINT AS n_bot_comments,
  SUM(h)::BIGINT AS n_human_comments, AVG(CASE WHEN b > 0 THEN y END) AS merge_rate_with_bot,
  AVG(CASE WHEN b = 0 THEN y END) AS merge_rate_without_bot
FROM j GROUP BY agent
"""

AGENT_RATE_GIVEN_REPOSITORY_SQL = """
WITH p AS (SELECT agent, (merged_at IS NOT NULL)::DOUBLE AS merged, AVG((merged_at IS NOT NULL)::DOUBLE) OVER (PARTITION BY repo_id) AS expected
           FROM pull_request WHERE repo_id IS NOT NULL)
SELECT agent, COUNT(*)::BIGINT AS n_prs, AVG(merged) AS merge_rate, AVG(expected) AS expected_merge_rate,
  AVG(merged) / NULLIF(AVG(expected), 0) AS merge_ratio
FROM p GROUP BY agent
"""
