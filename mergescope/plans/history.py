"""Jobs over the within-repository history of pull requests.

History follows the study order: within a repository, creation time ascending with
NULLs last, then id. A pull request's own label or comments never affect its own
history values, and rows with a NULL repository get 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.operators.track_record import known_outcomes
from mergescope.plans.features import PR_HISTORY_SQL, FeatureBuilder, label_of
from mergescope.sources.catalog import load_table


def history_lag(spark: SparkSession, root: str) -> DataFrame:
    """Previous PR's label, reviewer count and review-request count in the same repository."""
    h = FeatureBuilder(spark, root).history(reviews=True, requests=True)
    return h.select("id", "repo_id", F.col("prev_is_merged").cast("int").alias("prev_is_merged"),
                    F.col("prev_reviewer_cnt").cast("bigint").alias("prev_reviewer_cnt"),
                    F.col("event_review_requested").cast("bigint").alias("event_review_requested"))


def history_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Mean label of up to three earlier PRs of the same repository."""
    h = FeatureBuilder(spark, root).history()
    return h.select("id", "repo_id", "created_at", "is_merged", "roll_merge_rate")


def size_features(spark: SparkSession, root: str) -> DataFrame:
    """Log churn sizes, complexity, and its change since the repository's previous PR."""
    h = FeatureBuilder(spark, root).history(churn=True)
    return h.select("id", "log_additions", "log_deletions", "log_changes", "log_num_files",
                    "complexity_score", "delta_complexity")


def agent_history(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: PRs, merge rate, and mean recent repository merge rate at opening."""
    h = FeatureBuilder(spark, root).history()
    return h.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.avg("is_merged").cast("double").alias("merge_rate"),
        F.avg("roll_merge_rate").cast("double").alias("mean_roll_merge_rate"),
    )


def known_outcomes_of(pull_requests: DataFrame) -> DataFrame:
    """Add what repository, agent and author were known for when each pull request was opened."""
    decided = pull_requests.withColumns({"_decided": F.coalesce("merged_at", "closed_at"), "_merged": label_of()})
    keys = {"repo": "repo_id", "agent": "agent", "author": "user_id"}
    return known_outcomes(decided, keys, "created_at", "_decided", "_merged").drop("_decided", "_merged")


def known_outcome_history(spark: SparkSession, root: str) -> DataFrame:
    """Each PR's repository, agent and author record from PRs decided before it was opened, free of later outcomes."""
    pr = load_table(spark, root, "pull_request").select("id", "repo_id", "agent", "user_id", "created_at", "merged_at", "closed_at")
    return known_outcomes_of(pr).drop("repo_id", "agent", "user_id", "created_at", "merged_at", "closed_at")


def sentiment_history(spark: SparkSession, root: str) -> DataFrame:
    """Each PR's mean comment polarity with the previous and trailing values of its repository."""
    h = FeatureBuilder(spark, root).history(sentiment=True)
    return h.select("id", "repo_id", "sent_rb", F.col("prev_sentiment").cast("double").alias("prev_sentiment"),
                    "roll_sentiment")


# Reference SQL (DuckDB dialect) stating what each job returns.
ROLLING_MERGE_RATE_SQL = ("SELECT id, repo_id, created_at, is_merged, roll_merge_rate FROM ("
                          + PR_HISTORY_SQL + ")")

PREVIOUS_PR_VALUES_SQL = """
WITH r AS (SELECT pr_id, COUNT(DISTINCT "user") rc FROM pr_reviews GROUP BY pr_id),
     t AS (SELECT pr_id, COUNT(*) n FROM pr_timeline WHERE event = 'review_requested' GROUP BY pr_id),
     b AS (SELECT p.id, p.repo_id, p.created_at, (p.merged_at IS NOT NULL)::INT y, COALESCE(r.rc, 0) rc,
             COALESCE(t.n, 0) rq
           FROM pull_request p LEFT JOIN r ON p.id = r.pr_id LEFT JOIN t ON p.id = t.pr_id)
SELECT id, repo_id,
  CASE WHEN repo_id IS NULL THEN 0 ELSE COALESCE(LAG(y) OVER w, 0) END::INT AS prev_is_merged,
  CASE WHEN repo_id IS NULL THEN 0 ELSE COALESCE(LAG(rc) OVER w, 0) END::BIGINT AS prev_reviewer_cnt,
  CASE WHEN repo_id IS NULL THEN 0 ELSE COALESCE(LAG(rq) OVER w, 0) END::BIGINT AS event_review_requested
FROM b WINDOW w AS (PARTITION BY repo_id ORDER BY created_at NULLS LAST, id)
"""

CHURN_SIZE_FEATURES_SQL = """
WITH c AS (SELECT pr_id, SUM(commit_stats_additions) a, SUM(commit_stats_deletions) d,
             SUM(commit_stats_total) t, COUNT(DISTINCT filename) f FROM pr_commit_details GROUP BY pr_id),
     b AS (SELECT p.id, p.repo_id, p.created_at, ln(1 + COALESCE(c.a, 0)) la, ln(1 + COALESCE(c.d, 0)) ld,
             ln(1 + COALESCE(c.t, 0)) lc, ln(1 + COALESCE(c.f, 0)) lf
           FROM pull_request p LEFT JOIN c ON p.id = c.pr_id)
SELECT id, la AS log_additions, ld AS log_deletions, lc AS log_changes, lf AS log_num_files,
  lc * lf AS complexity_score,
  CASE WHEN repo_id IS NULL THEN 0 ELSE COALESCE(lc * lf - LAG(lc * lf) OVER (
    PARTITION BY repo_id ORDER BY created_at NULLS LAST, id), 0) END AS delta_complexity
FROM b
"""

AGENT_MERGE_HISTORY_SQL = """
SELECT agent, COUNT(*)::BIGINT AS n_prs, AVG(is_merged) AS merge_rate, AVG(roll_merge_rate) AS mean_roll_merge_rate
FROM (""" + PR_HISTORY_SQL + """) GROUP BY agent
"""

# For every PR row, the other rows with the same key that were decided strictly before it was opened.
KNOWN_OUTCOMES_SQL = """
WITH pr AS MATERIALIZED (SELECT *, row_number() OVER () AS n, COALESCE(merged_at, closed_at) AS decided_at FROM pull_request),
""" + ",\n".join(f"""{name} AS (SELECT a.n, COUNT(b.n)::BIGINT AS prs, AVG((b.merged_at IS NOT NULL)::DOUBLE) FILTER (WHERE b.n IS NOT NULL) AS rate
  FROM pr a LEFT JOIN pr b ON a.{key} = b.{key} AND b.decided_at < a.created_at AND a.n <> b.n GROUP BY a.n)"""
                 for name, key in (("repo", "repo_id"), ("agent_record", "agent"), ("author", "user_id"))) + """
SELECT pr.id, repo.prs AS repo_known_prs, repo.rate AS repo_known_merge_rate, agent_record.prs AS agent_known_prs,
  agent_record.rate AS agent_known_merge_rate, author.prs AS author_known_prs, author.rate AS author_known_merge_rate
FROM pr JOIN repo USING (n) JOIN agent_record USING (n) JOIN author USING (n)
"""
