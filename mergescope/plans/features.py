"""The per-pull-request feature frame and the named feature sets.

``FeatureBuilder`` holds the activity tables of one root folder and builds the
pieces lazily, so each job only computes what it needs:

* ``spine``: one row per pull request with its label and its position in the
  study's order (repository, then creation time with NULLs last, then id), plus
  the number of merged pull requests before it. It is checkpointed once; history
  features and stratified folds both read it.
* roll-ups of the child tables by pull request id, aggregated before any join;
* ``history``: previous-PR and trailing-mean features within a repository, taken
  along the spine's positions so a very large repository is not one task;
* lookups, rate encodings and task indicators.

All joins onto the pull request rows use the id (or the repository / account id
for lookups), so Spark keeps one partitioning by id across the roll-up joins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.functions.columns import (code_point_length, day_of_week, flag, has_emoji, hour_of_day,
                                          is_weekend, log_size, word_count)
from mergescope.functions.scorers import LengthScorer
from mergescope.operators import encoding, lookups, rollups, scoring
from mergescope.operators.ordering import assign_positions, ordered_history
from mergescope.plans.config import DEFAULT_CONFIG, StudyConfig
from mergescope.sources.catalog import load_table, optional_table
from mergescope.sources.sinks import write_feature_table

TASK_PREFIX = "task_"

# Feature blocks, in the order the models list them.
COMPLEXITY = ["complexity_score"]
HISTORY = ["roll_merge_rate", "prev_is_merged"]
SENTIMENT = ["prev_sentiment", "roll_sentiment"]
CHURN = ["log_additions", "log_deletions", "log_changes", "log_num_files", "delta_complexity", "commit_count"]
AGENT_REPO = ["agent_global_rate", "agent_task_rate", "repo_log_stars", "repo_log_forks"]
CONTEXT = ["user_followers", "follower_ratio", "has_linked_issue", "title_len", "body_len", "title_words",
           "has_body", "has_emoji", "prev_reviewer_cnt", "day_of_week", "hour_of_day", "is_weekend",
           "event_review_requested"]
REVIEW_OUTCOME = ["approved_count", "has_approval", "reviewer_count", "was_revised", "pr_comment_count"]

TIME_SPLIT = "time"
GROUP_SPLIT = "agst"
MODEL_NAMES = ["A_baseline_time", "B_history_time", "C_sentiment_time", "D_real_churn_time",
               "E_agent_repo_agst", "F_context_user_agst", "G_oracle_agst"]


def feature_sets(task_features: list[str]) -> dict[str, tuple[list[str], str]]:
    """Named models: (ordered feature columns, split kind). Task indicators come last."""
    d = CHURN + COMPLEXITY + HISTORY + SENTIMENT
    e = d + AGENT_REPO
    f = e + CONTEXT
    g = f + REVIEW_OUTCOME
    return {
        "A_baseline_time": (list(COMPLEXITY), TIME_SPLIT),
        "B_history_time": (COMPLEXITY + HISTORY, TIME_SPLIT),
        "C_sentiment_time": (COMPLEXITY + HISTORY + ["prev_sentiment", "delta_complexity"], TIME_SPLIT),
        "D_real_churn_time": (d + task_features, TIME_SPLIT),
        "E_agent_repo_agst": (e + task_features, GROUP_SPLIT),
        "F_context_user_agst": (f + task_features, GROUP_SPLIT),
        "G_oracle_agst": (g + task_features, GROUP_SPLIT),
    }


def study_order() -> list[Column]:
    """Repository ascending (NULLs last), creation time ascending (NULLs last), then id."""
    return [F.col("repo_id").asc_nulls_last(), F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last()]


def label_of(merged_at: str = "merged_at") -> Column:
    """1 when the merge time is set (open and closed-unmerged PRs are both 0)."""
    return F.col(merged_at).isNotNull().cast("int")


class FeatureBuilder:
    """Lazily built features over the activity tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, config: StudyConfig = DEFAULT_CONFIG, scorer=None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.config = config
        self.scorer = scorer if scorer is not None else LengthScorer()
        self._tables: dict[str, DataFrame] = dict(tables or {})

    # -- inputs -------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = load_table(self.spark, self.root, name)
        return self._tables[name]

    def comment_sources(self) -> dict[str, DataFrame]:
        sources = {"pr_comments": self.table("pr_comments")}
        if "pr_review_comments_v2" not in self._tables:
            inline = optional_table(self.spark, self.root, "pr_review_comments_v2")
            if inline is not None:
                self._tables["pr_review_comments_v2"] = inline
        if "pr_review_comments_v2" in self._tables:
            sources["pr_review_comments_v2"] = self._tables["pr_review_comments_v2"]
        return sources

    @cached_property
    def pull_requests(self) -> DataFrame:
        """Pull request rows with the label and the per-row text and calendar fields."""
        pr = self.table("pull_request")
        return pr.select(
            "id", "repo_id", "user_id", "agent", "created_at", "merged_at",
            label_of().alias("is_merged"),
            code_point_length("title").alias("title_len"),
            word_count("title").alias("title_words"),
            code_point_length("body").alias("body_len"),
            F.col("body").isNotNull().cast("int").alias("has_body"),
            has_emoji("title", "body").alias("has_emoji"),
            day_of_week("created_at").alias("day_of_week"),
            hour_of_day("created_at").alias("hour_of_day"),
            is_weekend("created_at").alias("is_weekend"),
        )

    @cached_property
    def spine(self) -> DataFrame:
        """Pull requests positioned in study order, with merged PRs before each row.

        Only keys, times and the label are read and kept, never titles or bodies.
        """
        return self._positioned(self.pull_requests.select("id", "repo_id", "agent", "created_at", "is_merged"))

    @cached_property
    def full_spine(self) -> DataFrame:
        """The spine with the author and the text and calendar fields of every pull request."""
        return self._positioned(self.pull_requests.drop("merged_at"))

    def _positioned(self, pull_requests: DataFrame) -> DataFrame:
        return assign_positions(pull_requests, study_order(), pos_col="pos",
                                prefix_sums={"merged_before": F.col("is_merged")})

    # -- roll-ups -----------------------------------------------------------------
    @cached_property
    def churn(self) -> DataFrame:
        return rollups.churn_rollup(self.table("pr_commit_details"))

    @cached_property
    def commits(self) -> DataFrame:
        return rollups.commit_count(self.table("pr_commits"))

    @cached_property
    def reviews(self) -> DataFrame:
        return rollups.review_rollup(self.table("pr_reviews"))

    @cached_property
    def review_requests(self) -> DataFrame:
        return rollups.event_count(self.table("pr_timeline"), "review_requested", "event_review_requested_current")

    @cached_property
    def issue_links(self) -> DataFrame:
        return rollups.row_count(self.table("related_issue"), "linked_issue_count")

    @cached_property
    def comment_counts(self) -> DataFrame:
        return rollups.row_count(self.table("pr_comments"), "pr_comment_count")

    # -- comment sentiment -----------------------------------------------------------
    @cached_property
    def corpus(self) -> DataFrame:
        return scoring.comment_corpus(self.comment_sources())

    @cached_property
    def text_scores(self) -> DataFrame:
        """Each distinct comment text scored once, kept for reuse by later steps."""
        scored = scoring.score_texts(scoring.texts_to_score(self.corpus), self.scorer)
        return scored.persist()

    @cached_property
    def sentiment(self) -> DataFrame:
        """(id, sent_rb, n_comments) for every non-null pr_id of the corpus."""
        return scoring.comment_polarity(self.corpus, self.text_scores)

    # -- assembled frames ---------------------------------------------------------
    def with_rollups(self, base: DataFrame, churn=False, commits=False, reviews=False, requests=False,
                     links=False, comments=False, sentiment=False) -> DataFrame:
        out = base
        if churn:
            out = rollups.attach(out, self.churn, {"total_additions": 0, "total_deletions": 0,
                                                    "total_changes": 0, "num_files": 0})
            out = out.select(
                "*",
                log_size("total_additions").alias("log_additions"),
                log_size("total_deletions").alias("log_deletions"),
                log_size("total_changes").alias("log_changes"),
                log_size("num_files").alias("log_num_files"),
            ).withColumn("complexity_score", F.col("log_changes") * F.col("log_num_files"))
        if commits:
            out = rollups.attach(out, self.commits, {"commit_count": 0})
        if reviews:
            out = rollups.attach(out, self.reviews, {"reviewer_count": 0, "approved_count": 0,
                                                      "changes_requested_count": 0})
            out = (out.withColumnRenamed("reviewer_count", "reviewer_count_current")
                   .withColumn("has_approval", flag(F.col("approved_count") > 0))
                   .withColumn("was_revised", flag(F.col("changes_requested_count") > 0))
                   .withColumn("reviewer_count", F.col("reviewer_count_current")))
        if requests:
            out = rollups.attach(out, self.review_requests, {"event_review_requested_current": 0})
        if links:
            out = rollups.attach(out, self.issue_links, {"linked_issue_count": 0})
            out = out.withColumn("has_linked_issue", flag(F.col("linked_issue_count") > 0))
        if comments:
            out = rollups.attach(out, self.comment_counts, {"pr_comment_count": 0})
        if sentiment:
            s = self.sentiment.select("id", "sent_rb")
            out = rollups.attach(out, s, {"sent_rb": 0.0}, rollup_key="id")
        return out

    def history(self, churn=False, reviews=False, requests=False, sentiment=False, full=False,
                **more) -> DataFrame:
        """Spine (``full_spine`` if ``full``) plus roll-ups plus the within-repository history columns.

        Always adds prev_is_merged and roll_merge_rate; with the matching roll-ups,
        also delta_complexity, prev_reviewer_cnt, event_review_requested,
        prev_sentiment and roll_sentiment.
        """
        w = self.config.rolling_window
        base = self.with_rollups(self.full_spine if full else self.spine, churn=churn, reviews=reviews, requests=requests,
                                 sentiment=sentiment, **more)
        lags = {"prev_is_merged": "is_merged"}
        rolling = {"roll_merge_rate": ("is_merged", w)}
        if churn:
            lags["_prev_complexity"] = "complexity_score"
        if reviews:
            lags["prev_reviewer_cnt"] = "reviewer_count_current"
        if requests:
            lags["event_review_requested"] = "event_review_requested_current"
        if sentiment:
            lags["prev_sentiment"] = "sent_rb"
            rolling["roll_sentiment"] = ("sent_rb", w)
        keep = [c for c in base.columns if c not in ("pos", self.config.repo_col)]
        hist = ordered_history(base, "pos", self.config.repo_col, lags=lags, rolling=rolling, keep=keep)
        if churn:
            hist = hist.withColumn(
                "delta_complexity",
                F.when(F.col("_has_prev"), F.col("complexity_score") - F.col("_prev_complexity")).otherwise(F.lit(0.0)),
            ).drop("_prev_complexity")
        return hist.drop("_has_prev")

    # -- task types and rates --------------------------------------------------------
    @cached_property
    def task_rows(self) -> DataFrame:
        """One row per (pull request, matching task row); missing types are 'unknown'."""
        pr = self.table("pull_request").select("id", "agent", label_of().alias("is_merged"))
        return lookups.task_type_rows(pr, self.table("pr_task_type"))

    @cached_property
    def task_vocabulary(self) -> DataFrame:
        reserved = ("task_type",)
        return encoding.vocabulary(self.task_rows, "task_type", TASK_PREFIX, reserved)

    @cached_property
    def task_pairs(self) -> list[tuple[str, str]]:
        return encoding.collect_vocabulary(self.task_vocabulary, "task_type")

    @property
    def task_features(self) -> list[str]:
        return [f for f, _ in self.task_pairs]

    @cached_property
    def column_names(self) -> dict[str, str]:
        """Physical column of each task feature.

        Spark resolves column names ignoring case, so an indicator whose name equals
        an earlier one ignoring case (``task_Fix`` after ``task_fix``), or a frame
        column such as ``task_type``, is stored under its name plus ``__`` and its
        vocabulary position. The feature keeps its own name in every report.
        """
        taken = {"task_type"}
        out = {}
        for i, (feature, _) in enumerate(self.task_pairs):
            name = feature if feature.lower() not in taken else f"{feature}__{i}"
            taken.add(name.lower())
            out[feature] = name
        return out

    def column_of(self, feature: str) -> str:
        return self.column_names.get(feature, feature)

    @cached_property
    def target_rates(self) -> DataFrame:
        return encoding.fit_target_rates(self.task_rows, "is_merged", "agent", "task_type")

    # -- full frames ----------------------------------------------------------------
    def feature_frame(self) -> DataFrame:
        """One wide row per pull request, which takes its smallest non-null task type ('unknown' if none)."""
        hist = self.history(churn=True, commits=True, reviews=True, requests=True, links=True,
                            comments=True, sentiment=True, full=True)
        framed = lookups.repository_lookup(hist, self.table("repository"))
        framed = lookups.author_lookup(framed, self.table("user_profile"))
        framed = lookups.attach_task_type(framed, self.table("pr_task_type"))
        framed = encoding.apply_target_rates(framed, self.target_rates, "agent", "task_type")
        return encoding.one_hot(framed, "task_type", [(self.column_of(f), v) for f, v in self.task_pairs])

    def store(self, path: str) -> None:
        """Write the feature frame as the newest version of the feature table at ``path``."""
        write_feature_table(self.feature_frame(), path, self.column_names)

    def model_sets(self) -> dict[str, tuple[list[str], str]]:
        return feature_sets(self.task_features)


# Reference SQL (DuckDB dialect) shared by the checks of the jobs: the label and
# history columns of every pull request, and the white-space class of NON_SPACE
# spelled for RE2, which has no Unicode white-space flag.
SQL_WORD_CHAR = r"[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"

PR_HISTORY_SQL = """
SELECT p.*, (p.merged_at IS NOT NULL)::INT AS is_merged,
  CASE WHEN p.repo_id IS NULL THEN 0 ELSE COALESCE(AVG((p.merged_at IS NOT NULL)::INT) OVER (
    PARTITION BY p.repo_id ORDER BY p.created_at NULLS LAST, p.id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) END
    AS roll_merge_rate,
  CASE WHEN p.repo_id IS NULL THEN 0 ELSE COALESCE(LAG((p.merged_at IS NOT NULL)::INT) OVER (
    PARTITION BY p.repo_id ORDER BY p.created_at NULLS LAST, p.id), 0) END AS prev_is_merged
FROM pull_request p
"""
