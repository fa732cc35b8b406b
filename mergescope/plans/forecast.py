"""Merge forecasts that only use what was known at the time: month by month, and for pull requests that are open now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.functions.columns import utc_date
from mergescope.operators import learners, lookups
from mergescope.operators.boosting import fit_each, fit_on_all_rows, load_model, save_model, score_each
from mergescope.operators.metrics import exact_auc
from mergescope.operators.ordering import assign_positions
from mergescope.operators.rollups import broadcast_if_small
from mergescope.plans.config import DEFAULT_CONFIG, StudyConfig
from mergescope.plans.features import FeatureBuilder, label_of
from mergescope.plans.history import known_outcomes_of
from mergescope.plans.models import primary_learner
from mergescope.session import scratch_path

SIZE = ["log_additions", "log_deletions", "log_changes", "log_num_files", "complexity_score"]
TEXT = ["title_len", "body_len", "title_words", "has_body", "has_emoji"]
CALENDAR = ["day_of_week", "hour_of_day", "is_weekend"]
POPULARITY = ["stars", "forks", "repo_log_stars", "repo_log_forks", "user_followers", "user_following", "follower_ratio"]
RECORDS = {name: [f"{name}_known_prs", f"{name}_known_merge_rate"] for name in ("repo", "agent", "author")}

# What each validation model knows.
HISTORY_SETS = {"size": SIZE, "repository": SIZE + RECORDS["repo"], "agent": SIZE + RECORDS["agent"], "author": SIZE + RECORDS["author"]}
FORECAST_FEATURES = SIZE + ["delta_complexity"] + TEXT + CALENDAR + POPULARITY + [c for columns in RECORDS.values() for c in columns]


def _known_records(builder: FeatureBuilder) -> DataFrame:
    """Every PR's id, times and state, and what was known of its repository, agent and author."""
    pr = builder.table("pull_request").select("id", "repo_id", "agent", "user_id", "created_at", "merged_at", "closed_at", "state")
    return known_outcomes_of(pr).drop("repo_id", "agent", "user_id")


def _month(time: Column) -> Column:
    """Months since year 0, in UTC."""
    return F.year(utc_date(time)) * 12 + F.month(utc_date(time)) - 1


def forward_validation(prs: DataFrame, settings: dict, feature_sets: dict[str, list[str]]) -> DataFrame:
    """Test on each month but the first what was learned from PRs created and decided before it.

    ``prs`` has id, created_at, decided_at (null if open), label and the features, whose
    nulls count as 0. Returns month, feature_set, n_train, n_test, test_merge_rate and auc,
    which is null if the PRs trained or tested on lack a label.
    """
    features = [F.struct(F.lit(name).alias("task"), F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]).alias("features"))
                for name, columns in feature_sets.items()]
    rows = prs.where("created_at IS NOT NULL").select(
        F.col("id").cast("string").alias("id"), F.col("label").cast("double").alias("label"), _month(F.col("created_at")).alias("created"),
        _month(F.col("decided_at")).alias("decided"), F.array(*features).alias("sets")).persist()
    months = sorted(r[0] for r in rows.select("created").distinct().collect())[1:]  # as many as there are months
    if not months:
        rows.unpersist()
        return prs.sparkSession.createDataFrame([], "month date, feature_set string, n_train bigint, n_test bigint, test_merge_rate double, auc double")
    training = (rows.where("decided IS NOT NULL").withColumn("fit", F.explode(F.array(*[F.lit(m) for m in months])))
                .where("created < fit AND decided < fit"))
    test = rows.where(F.col("created").isin(months)).withColumn("fit", F.col("created"))
    spread = lambda some: some.select("fit", "id", "label", F.inline("sets"))
    fits = fit_each(spread(training), {name: settings for name in feature_sets})
    auc = exact_auc(score_each(spread(test), fits), "label", "score", ["task", "fit"]).select("task", "fit", "auc")
    trained = training.groupBy("fit").agg(F.count(F.lit(1)).alias("n_train"), (F.min("label") < F.max("label")).alias("both"))
    tested = test.groupBy("fit").agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("test_merge_rate"))
    found = (tested.join(trained, "fit", "left").withColumn("task", F.explode(F.array(*[F.lit(name) for name in feature_sets])))
             .join(auc, ["task", "fit"], "left"))
    report = found.select(
        F.make_date(F.floor(F.col("fit") / 12).cast("int"), F.col("fit") % 12 + 1, F.lit(1)).alias("month"), F.col("task").alias("feature_set"),
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_test", "test_merge_rate", F.when(F.col("both"), F.col("auc")).alias("auc"))
    kept = prs.sparkSession.createDataFrame(report.collect(), report.schema)  # a row per month and feature set
    rows.unpersist()
    return kept


def forward_month_validation(spark: SparkSession, root: str, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month, how well size alone and with repository, agent or author history predicts merges, trained on the past only."""
    builder = FeatureBuilder(spark, root, config)
    known = _known_records(builder)
    sized = builder.with_rollups(known, churn=True)
    prs = sized.withColumns({"decided_at": F.coalesce("merged_at", "closed_at"), "label": label_of()})
    return forward_validation(prs, primary_learner(config).tree_settings(), HISTORY_SETS)


def forecast_frame(builder: FeatureBuilder) -> DataFrame:
    """One row per PR with the features of the forecast, its label and whether it is open."""
    framed = builder.history(churn=True, full=True)
    framed = lookups.author_lookup(lookups.repository_lookup(framed, builder.table("repository")), builder.table("user_profile"))
    known = _known_records(builder)
    is_open = (F.col("state") == "open") & F.col("merged_at").isNull()
    known = known.select("id", is_open.alias("is_open"), *[c for columns in RECORDS.values() for c in columns])
    return framed.select("id", "repo_id", "is_merged", *[c for c in FORECAST_FEATURES if c not in known.columns]).join(known, "id")


def fit_forecast(frame: DataFrame, path: str, config: StudyConfig = DEFAULT_CONFIG) -> None:
    """Fit the merge model on all PRs that aren't open, and store it with its feature list in a new folder."""
    matrix = learners.design_matrix(frame.where("NOT is_open"), FORECAST_FEATURES, "is_merged", ["id"])
    fits = fit_on_all_rows({"forecast": (matrix, primary_learner(config).tree_settings())})
    if not fits:
        raise ValueError("no decided pull request to learn from")
    save_model(fits["forecast"], FORECAST_FEATURES, frame.sparkSession, path)


def rank_open(frame: DataFrame, path: str) -> DataFrame:
    """Score the open PRs with a stored model and rank them within their repository: id, repo_id, score, rank."""
    model, features = load_model(frame.sparkSession, path)
    scored = model.score(learners.design_matrix(frame.where("is_open"), features, "is_merged", ["id", "repo_id"])).select("id", "repo_id", "score")
    # Positions in one order of all, less the repository's first: no repository gathers in one task.
    placed = assign_positions(scored, [F.col("repo_id").asc_nulls_last(), F.col("score").desc(), F.col("id")])
    first, hint = broadcast_if_small(placed.groupBy(F.col("repo_id").alias("of")).agg(F.min("pos").alias("first")))
    return placed.join(hint(first), F.col("repo_id").eqNullSafe(F.col("of"))).select(
        "id", "repo_id", "score", (F.col("pos") - F.col("first") + 1).cast("int").alias("rank"))


def open_pr_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's open PRs by their chance of being merged, from a model fitted on the decided ones and stored."""
    frame, path = forecast_frame(FeatureBuilder(spark, root)).persist(), scratch_path(spark, "merge-forecast")
    fit_forecast(frame, path)
    return rank_open(frame, path)
