"""Checks of the activity tables before the study joins them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from mergescope.operators.links import Link, audit_link
from mergescope.plans.activity import ISSUE_LINK_IDS_SQL
from mergescope.session import scratch_path
from mergescope.sources.catalog import read_raw

# Every join that the study makes.
LINKS = (
    Link("pull_request", "repo_id", "repository"),
    Link("pull_request", "user_id", "user_profile"),
    Link("pr_task_type", "id", "pull_request"),
    Link("pr_commits", "pr_id", "pull_request"),
    Link("pr_commit_details", "pr_id", "pull_request"),
    Link("pr_reviews", "pr_id", "pull_request"),
    Link("pr_review_comments_v2", "pr_id", "pull_request"),
    Link("pr_comments", "pr_id", "pull_request"),
    Link("pr_timeline", "pr_id", "pull_request"),
    Link("related_issue", "pr_id", "pull_request"),
)


def audit_joins(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Audit all links; rows without a parent go to ``<quarantine>/<child table>.<column>``, a new folder each."""
    tables = {name: read_raw(spark, root, name) for link in LINKS for name in (link.child, link.parent)}
    return reduce(DataFrame.unionByName, [
        audit_link(tables[link.child], tables[link.parent], link, f"{quarantine.rstrip('/')}/{link.child}.{link.column}") for link in LINKS])


def expected_join_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per link of the tables: rows, null keys, rows and keys without a parent, and parents without rows."""
    return audit_joins(spark, root, scratch_path(spark, "quarantine"))


def _link_sql(link: Link) -> str:
    child = f"({ISSUE_LINK_IDS_SQL})" if link.child == "related_issue" else link.child
    return f"""
SELECT '{link.child}' AS child_table, '{link.column}' AS child_column, '{link.parent}' AS parent_table,
  COUNT(*)::BIGINT AS n_rows, COUNT(*) FILTER (WHERE c.{link.column} IS NULL)::BIGINT AS n_null_key,
  COUNT(*) FILTER (WHERE c.{link.column} IS NOT NULL AND p.id IS NULL)::BIGINT AS n_orphan,
  COUNT(DISTINCT c.{link.column}) FILTER (WHERE p.id IS NULL)::BIGINT AS n_orphan_keys,
  (SELECT COUNT(DISTINCT id) FROM {link.parent} WHERE id NOT IN (SELECT {link.column} FROM {child} WHERE {link.column} IS NOT NULL))::BIGINT AS n_childless
FROM {child} c LEFT JOIN (SELECT DISTINCT id FROM {link.parent}) p ON c.{link.column} = p.id
"""


JOIN_AUDIT_SQL = "UNION ALL".join(_link_sql(link) for link in LINKS)
