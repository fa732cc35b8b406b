"""Jobs over single pull-request facts: labels, roll-ups, lookups and text fields.

Each job has the form ``job(spark, root) -> DataFrame`` where ``root`` is the
folder holding the activity tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.operators import lookups, rollups
from mergescope.plans.features import SQL_WORD_CHAR, FeatureBuilder, label_of
from mergescope.sources import catalog
from mergescope.functions.columns import lenient_long


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the eleven activity tables, check required columns, and count rows per table."""
    tables = catalog.load_tables(spark, root)
    return catalog.table_row_counts(tables)


def outcome_label(spark: SparkSession, root: str) -> DataFrame:
    """Label each pull request 1 when its merge time holds a valid time, else 0."""
    pr = catalog.load_table(spark, root, "pull_request")
    return pr.select("id", "created_at", label_of().alias("is_merged"))


def coerce_issue_links(spark: SparkSession, root: str) -> DataFrame:
    """Issue links with their text pull-request id converted leniently to BIGINT."""
    raw = catalog.read_raw(spark, root, "related_issue")
    dtype = raw.schema["pr_id"].dataType
    return raw.select(F.col("pr_id").cast("string").alias("pr_id_text"),
                      lenient_long(F.col("pr_id"), dtype).alias("pr_id"),
                      F.col("issue_id").cast("bigint").alias("issue_id"), "source")


def _per_pr(spark: SparkSession, root: str, **rollup_flags) -> tuple[FeatureBuilder, DataFrame]:
    fb = FeatureBuilder(spark, root)
    base = fb.table("pull_request").select("id")
    return fb, fb.with_rollups(base, **rollup_flags)


def linked_issue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Issue links per pull request (repeats count) and whether it has any."""
    _, df = _per_pr(spark, root, links=True)
    return df.select("id", "linked_issue_count", "has_linked_issue")


def churn_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Summed commit churn and distinct changed files per pull request."""
    _, df = _per_pr(spark, root, churn=True)
    return df.select("id", "total_additions", "total_deletions", "total_changes", "num_files")


def commit_count(spark: SparkSession, root: str) -> DataFrame:
    """Commit rows per pull request."""
    _, df = _per_pr(spark, root, commits=True)
    return df.select("id", "commit_count")


def review_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviewers, approvals and change requests per pull request."""
    _, df = _per_pr(spark, root, reviews=True)
    return df.select("id", "reviewer_count", "approved_count", "changes_requested_count",
                     "has_approval", "was_revised")


def review_request_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Review-request timeline events per pull request."""
    _, df = _per_pr(spark, root, requests=True)
    return df.select("id", "event_review_requested_current")


def comment_count(spark: SparkSession, root: str) -> DataFrame:
    """Conversation comments per pull request, blank ones included."""
    _, df = _per_pr(spark, root, comments=True)
    return df.select("id", "pr_comment_count")


def task_type_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each pull request's task type(s), 'unknown' when missing; one row per match."""
    fb = FeatureBuilder(spark, root)
    return fb.task_rows.select("id", "task_type")


def task_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Task indicator features one-hot encoding creates, with row counts and collisions."""
    return FeatureBuilder(spark, root).task_vocabulary


def repository_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Repository stars and forks (0 when missing) and their log sizes per pull request."""
    fb = FeatureBuilder(spark, root)
    pr = fb.table("pull_request").select("id", "repo_id")
    return lookups.repository_lookup(pr, fb.table("repository")).select(
        "id", "repo_id", "stars", "forks", "repo_log_stars", "repo_log_forks")


def author_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Author follower counts and follower ratio per pull request."""
    fb = FeatureBuilder(spark, root)
    pr = fb.table("pull_request").select("id", "user_id")
    return lookups.author_lookup(pr, fb.table("user_profile")).select(
        "id", "user_id", "user_followers", "user_following", "follower_ratio")


def text_features(spark: SparkSession, root: str) -> DataFrame:
    """Title and body lengths, title words, body presence and emoji presence."""
    return FeatureBuilder(spark, root).pull_requests.select(
        "id", "title_len", "title_words", "body_len", "has_body", "has_emoji")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Day of week (Monday 0), hour and weekend flag of the creation time, in UTC."""
    return FeatureBuilder(spark, root).pull_requests.select("id", "day_of_week", "hour_of_day", "is_weekend")


def lookup_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys that occur on more than one row of the task, repository or account table."""
    parts = [lookups.duplicate_keys(catalog.load_table(spark, root, t), t, "id")
             for t in ("pr_task_type", "repository", "user_profile")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_distinct_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate (HyperLogLog++, 1% standard error) of distinct files per PR."""
    details = catalog.load_table(spark, root, "pr_commit_details")
    return rollups.approx_distinct_files(details)


def target_rates(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed merge rate per agent and per (agent, task type)."""
    return FeatureBuilder(spark, root).target_rates


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pull requests, overall merge rate, distinct repositories and agents."""
    pr = catalog.load_table(spark, root, "pull_request")
    return pr.agg(
        F.count(F.lit(1)).alias("n_pull_requests"),
        F.avg(label_of()).cast("double").alias("merge_rate"),
        F.count_distinct("repo_id").alias("n_repositories"),
        F.count_distinct("agent").alias("n_agents"),
    )


def segment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per agent with both outcomes: PR count and merge rate."""
    pr = catalog.load_table(spark, root, "pull_request").where(F.col("agent").isNotNull())
    y = label_of()
    return (pr.groupBy("agent")
            .agg(F.count(F.lit(1)).alias("n_prs"), F.avg(y).cast("double").alias("merge_rate"),
                 F.min(y).alias("_lo"), F.max(y).alias("_hi"))
            .where(F.col("_lo") < F.col("_hi"))
            .select("agent", "n_prs", "merge_rate"))



# Reference SQL (DuckDB dialect) stating what each job returns.
OUTCOME_LABEL_SQL = "SELECT id, created_at, (merged_at IS NOT NULL)::INT AS is_merged FROM pull_request"

CHURN_PER_PR_SQL = """
SELECT p.id, COALESCE(c.a, 0)::BIGINT AS total_additions, COALESCE(c.d, 0)::BIGINT AS total_deletions,
  COALESCE(c.t, 0)::BIGINT AS total_changes, COALESCE(c.f, 0)::BIGINT AS num_files
FROM pull_request p LEFT JOIN (
  SELECT pr_id, SUM(commit_stats_additions) a, SUM(commit_stats_deletions) d, SUM(commit_stats_total) t,
    COUNT(DISTINCT filename) f
  FROM pr_commit_details GROUP BY pr_id) c ON p.id = c.pr_id
"""

COMMITS_PER_PR_SQL = """
SELECT p.id, COALESCE(c.n, 0)::BIGINT AS commit_count
FROM pull_request p LEFT JOIN (SELECT pr_id, COUNT(*) n FROM pr_commits GROUP BY pr_id) c ON p.id = c.pr_id
"""

REVIEWS_PER_PR_SQL = """
SELECT p.id, COALESCE(r.rc, 0)::BIGINT AS reviewer_count, COALESCE(r.ac, 0)::BIGINT AS approved_count,
  COALESCE(r.cc, 0)::BIGINT AS changes_requested_count,
  (COALESCE(r.ac, 0) > 0)::INT AS has_approval, (COALESCE(r.cc, 0) > 0)::INT AS was_revised
FROM pull_request p LEFT JOIN (
  SELECT pr_id, COUNT(DISTINCT "user") rc, COUNT(*) FILTER (WHERE state = 'APPROVED') ac,
    COUNT(*) FILTER (WHERE state = 'CHANGES_REQUESTED') cc
  FROM pr_reviews GROUP BY pr_id) r ON p.id = r.pr_id
"""

REVIEW_REQUESTS_PER_PR_SQL = """
SELECT p.id, COALESCE(t.n, 0)::BIGINT AS event_review_requested_current
FROM pull_request p LEFT JOIN (
  SELECT pr_id, COUNT(*) n FROM pr_timeline WHERE event = 'review_requested' GROUP BY pr_id) t ON p.id = t.pr_id
"""

COMMENTS_PER_PR_SQL = """
SELECT p.id, COALESCE(c.n, 0)::BIGINT AS pr_comment_count
FROM pull_request p LEFT JOIN (SELECT pr_id, COUNT(*) n FROM pr_comments GROUP BY pr_id) c ON p.id = c.pr_id
"""

# Lenient id conversion: a trimmed decimal text that is a whole number in range.
ISSUE_LINK_IDS_SQL = r"""
SELECT pr_id AS pr_id_text,
  CASE WHEN TRY_CAST(regexp_replace(pr_id, '^[\s\x{0B}\x{85}\x{A0}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{3000}]+$', '', 'g')
         AS DECIMAL(38, 18)) IS NOT NULL
        AND TRY_CAST(regexp_replace(pr_id, '^[\s\x{0B}\x{85}\x{A0}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{3000}]+$', '', 'g')
         AS DECIMAL(38, 18)) = floor(TRY_CAST(regexp_replace(pr_id, '^[\s\x{0B}\x{85}\x{A0}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{3000}]+$', '', 'g') AS DECIMAL(38, 18)))
       THEN TRY_CAST(TRY_CAST(regexp_replace(pr_id, '^[\s\x{0B}\x{85}\x{A0}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{3000}]+$', '', 'g')
         AS DECIMAL(38, 18)) AS BIGINT) END AS pr_id,
  issue_id, source
FROM related_issue
"""

ISSUE_LINKS_PER_PR_SQL = """
WITH links AS (SELECT pr_id FROM (""" + ISSUE_LINK_IDS_SQL + """) WHERE pr_id IS NOT NULL)
SELECT p.id, COALESCE(l.n, 0)::BIGINT AS linked_issue_count, (COALESCE(l.n, 0) > 0)::INT AS has_linked_issue
FROM pull_request p LEFT JOIN (SELECT pr_id, COUNT(*) n FROM links GROUP BY pr_id) l ON p.id = l.pr_id
"""

TASK_TYPE_ROWS_SQL = """
SELECT p.id, COALESCE(t.type, 'unknown') AS task_type FROM pull_request p LEFT JOIN pr_task_type t ON p.id = t.id
"""

TASK_VOCABULARY_SQL = """
WITH v AS (SELECT task_type, COUNT(*)::BIGINT n_rows FROM (""" + TASK_TYPE_ROWS_SQL + """) GROUP BY task_type)
SELECT 'task_' || task_type AS feature, task_type, n_rows,
  (ROW_NUMBER() OVER (ORDER BY ('task_' || task_type) COLLATE "C") - 1)::INT AS position,
  (COUNT(*) OVER (PARTITION BY lower('task_' || task_type)) > 1 OR lower('task_' || task_type) = 'task_type') AS collides
FROM v
"""

REPOSITORY_POPULARITY_SQL = """
SELECT p.id, p.repo_id, COALESCE(r.stars, 0)::BIGINT AS stars, COALESCE(r.forks, 0)::BIGINT AS forks,
  ln(1 + COALESCE(r.stars, 0)) AS repo_log_stars, ln(1 + COALESCE(r.forks, 0)) AS repo_log_forks
FROM pull_request p LEFT JOIN repository r ON p.repo_id = r.id
"""

AUTHOR_FOLLOWERS_SQL = """
SELECT p.id, p.user_id, COALESCE(u.followers, 0)::BIGINT AS user_followers,
  COALESCE(u.following, 0)::BIGINT AS user_following,
  COALESCE(u.followers, 0) / (COALESCE(u.following, 0) + 1.0) AS follower_ratio
FROM pull_request p LEFT JOIN user_profile u ON p.user_id = u.id
"""

TEXT_STATISTICS_SQL = """
SELECT id, length(COALESCE(title, ''))::INT AS title_len,
  length(regexp_extract_all(COALESCE(title, ''), '""" + SQL_WORD_CHAR + """+'))::INT AS title_words,
  length(COALESCE(body, ''))::INT AS body_len, (body IS NOT NULL)::INT AS has_body,
  regexp_matches(COALESCE(title, '') || COALESCE(body, ''), '[\\x{1F300}-\\x{1FAFF}]')::INT AS has_emoji
FROM pull_request
"""

CALENDAR_FIELDS_SQL = """
SELECT id, (isodow(created_at) - 1)::INT AS day_of_week, hour(created_at)::INT AS hour_of_day,
  COALESCE(isodow(created_at) >= 6, false)::INT AS is_weekend
FROM pull_request
"""

DUPLICATE_LOOKUP_KEYS_SQL = """
SELECT 'pr_task_type' AS table_name, id AS key, COUNT(*)::BIGINT AS n_rows,
  COUNT(DISTINCT (id, agent, title, reason, type, confidence))::BIGINT AS n_distinct_rows
FROM pr_task_type WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'repository', id, COUNT(*), COUNT(DISTINCT (id, url, license, full_name, language, forks, stars))
FROM repository WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'user_profile', id, COUNT(*), COUNT(DISTINCT (id, login, followers, following, created_at))
FROM user_profile WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

AGENT_TASK_RATES_SQL = """
WITH r AS (SELECT p.agent, COALESCE(t.type, 'unknown') AS task_type, (p.merged_at IS NOT NULL)::INT AS y
           FROM pull_request p LEFT JOIN pr_task_type t ON p.id = t.id WHERE p.agent IS NOT NULL)
SELECT agent, task_type, COUNT(*)::BIGINT AS n_rows,
  (SELECT AVG(y) FROM r r2 WHERE r2.agent = r.agent) AS agent_global_rate, AVG(y) AS agent_task_rate
FROM r GROUP BY agent, task_type
"""

DATASET_SUMMARY_SQL = """
SELECT COUNT(*)::BIGINT AS n_pull_requests, AVG((merged_at IS NOT NULL)::INT) AS merge_rate,
  COUNT(DISTINCT repo_id)::BIGINT AS n_repositories, COUNT(DISTINCT agent)::BIGINT AS n_agents
FROM pull_request
"""

AGENTS_WITH_BOTH_OUTCOMES_SQL = """
SELECT agent, COUNT(*)::BIGINT AS n_prs, AVG((merged_at IS NOT NULL)::INT) AS merge_rate
FROM pull_request WHERE agent IS NOT NULL GROUP BY agent
HAVING MIN((merged_at IS NOT NULL)::INT) < MAX((merged_at IS NOT NULL)::INT)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'pull_request' AS table_name, COUNT(*)::BIGINT AS row_count FROM pull_request
UNION ALL SELECT 'pr_commit_details', COUNT(*) FROM pr_commit_details
UNION ALL SELECT 'pr_commits', COUNT(*) FROM pr_commits
UNION ALL SELECT 'pr_task_type', COUNT(*) FROM pr_task_type
UNION ALL SELECT 'repository', COUNT(*) FROM repository
UNION ALL SELECT 'user_profile', COUNT(*) FROM user_profile
UNION ALL SELECT 'pr_reviews', COUNT(*) FROM pr_reviews
UNION ALL SELECT 'pr_timeline', COUNT(*) FROM pr_timeline
UNION ALL SELECT 'related_issue', COUNT(*) FROM related_issue
UNION ALL SELECT 'pr_comments', COUNT(*) FROM pr_comments
UNION ALL SELECT 'pr_review_comments_v2', COUNT(*) FROM pr_review_comments_v2
"""
