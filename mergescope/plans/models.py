"""Model jobs: fitted scores, cross-validated ablation over feature sets, baselines,
feature importance and per-agent AUC.

The per-PR feature table is stored once per root, and every model reads the columns it
needs from there. Fitted models are kept with it within the session, so the set D booster
serves scores, importances, per-agent AUC and attributions from one fit. When the files
under the root change, all of it is built anew.
"""

from __future__ import annotations

import importlib.util
import logging
import threading
from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergescope.operators import explain, learners
from mergescope.operators import folds as fold_ops
from mergescope.operators.boosting import fit_on_all_rows
from mergescope.operators.metrics import exact_auc, summarize_folds
from mergescope.plans.config import DEFAULT_CONFIG, StudyConfig
from mergescope.plans.evaluation import seeded_sample
from mergescope.plans.features import MODEL_NAMES, TIME_SPLIT, FeatureBuilder, feature_sets
from mergescope.session import scratch_path
from mergescope.sources.catalog import folder_state
from mergescope.sources.sinks import read_feature_table, write_csv

PRIMARY = "gb"
# What boosted trees are fitted with, one fit per executor task.
BOOSTER = "histogram_boosted_trees"
MODEL_SET = "D_real_churn_time"
BASELINE_MODELS = {
    "majority_class": ["complexity_score"],
    "logistic_complexity": ["log_changes", "log_num_files", "complexity_score"],
    "logistic_with_roll_merge_rate": ["log_changes", "log_num_files", "complexity_score", "roll_merge_rate"],
}

log = logging.getLogger(__name__)

_LOCK = threading.RLock()
# Per kind of data, application, root and settings: the state of the files, and what was built from them.
_KEPT: dict[tuple, tuple] = {}


def _kept(kind: str, spark: SparkSession, root: str, config: StudyConfig, build: Callable | None):
    """What was built from the files as they are now; else what ``build`` gives, or None without it."""
    key, state = (kind, spark.sparkContext.applicationId, root, config), folder_state(spark, root)
    with _LOCK:
        if key not in _KEPT or _KEPT[key][0] != state:
            if build is None:
                return None
            _KEPT[key] = (state, build())
        return _KEPT[key][1]


def second_learner_name() -> str:
    """The deeper booster actually used: XGBoost's Spark estimator if installed, else the library's own."""
    return BOOSTER if importlib.util.find_spec("xgboost") is None else "xgboost"


class ModelData:
    """The stored feature table of one root with its folds, feature sets and fitted models.

    ``features`` names a feature table written earlier; without it, one is written to a
    new folder beside the checkpoints. ``scorer`` rates the comments' sentiment.
    """

    def __init__(self, spark: SparkSession, root: str, config: StudyConfig, scorer=None, features: str | None = None):
        self.spark = spark
        self.root = root
        self.config = config
        self.builder = FeatureBuilder(spark, root, config, scorer)
        if features is None:
            features = scratch_path(spark, "features")
            self.builder.store(features)
        table, self.task_columns = read_feature_table(spark, features)
        self.sets = feature_sets(list(self.task_columns))
        groups = fold_ops.group_fold_table(table, "agent", "is_merged", config.folds)
        table = fold_ops.stratified_folds(table, "is_merged", "pos", "merged_before", config.folds).withColumnRenamed("fold", "fold_time")
        self.frame = fold_ops.attach_group_folds(table, groups, "agent").withColumnRenamed("fold", "fold_agst")
        self.fits: dict[tuple, object] = {}

    def features(self, model: str) -> list[str]:
        """Feature names of a model, in order."""
        return self.sets[model][0]

    def matrix(self, cols: list[str]) -> DataFrame:
        stored = [self.task_columns.get(c, c) for c in cols]
        return learners.design_matrix(self.frame, stored, "is_merged", ["id", "agent", "fold_time", "fold_agst"])

    def fitted(self, pairs: list[tuple[str, learners.Learner]]) -> list:
        """Models of (feature set, learner) pairs on every row, each fitted once and all new ones at once."""
        with _LOCK:
            new = {f"{model}/{learner.name}": (model, learner) for model, learner in pairs if (model, learner) not in self.fits}
            boosted = {name: (self.matrix(self.features(model)), learner.tree_settings())
                       for name, (model, learner) in new.items() if learner.kind == "gbt"}
            found = fit_on_all_rows(boosted) if boosted else {}
            for name, (model, learner) in new.items():
                self.fits[model, learner] = found[name] if name in boosted else learner.fit(self.matrix(self.features(model)))
            return [self.fits[pair] for pair in pairs]

    @cached_property
    def ablation(self) -> DataFrame:
        return _ablation(self)


def model_data(spark: SparkSession, root: str, config: StudyConfig = DEFAULT_CONFIG) -> ModelData:
    return _kept("features", spark, root, config, lambda: ModelData(spark, root, config))


class BaselineData:
    """The narrow per-PR frame the baselines read: churn sizes, repository history and
    the stratified fold, without the sentiment, lookup and task columns of the full
    feature table. Rows, positions and folds are those of ``ModelData``."""

    def __init__(self, spark: SparkSession, root: str, config: StudyConfig):
        self.config = config
        fb = FeatureBuilder(spark, root, config)
        framed = fold_ops.stratified_folds(fb.history(churn=True), "is_merged", "pos", "merged_before", config.folds)
        self.frame = framed.withColumnRenamed("fold", "fold_time").persist(StorageLevel.MEMORY_AND_DISK)

    def matrix(self, cols: list[str]) -> DataFrame:
        return learners.design_matrix(self.frame, cols, "is_merged", ["id", "fold_time"])


def baseline_data(spark: SparkSession, root: str, config: StudyConfig = DEFAULT_CONFIG) -> "ModelData | BaselineData":
    """The full feature table if this session already built it, else the narrow baseline frame."""
    return _kept("features", spark, root, config, None) or _kept(
        "baselines", spark, root, config, lambda: BaselineData(spark, root, config))


def primary_learner(config: StudyConfig) -> learners.Learner:
    return learners.gbt_from(config.primary, PRIMARY)


def second_learner(config: StudyConfig) -> learners.Learner:
    name = second_learner_name()
    return learners.gbt_from(config.second, name, kind="xgboost" if name == "xgboost" else "gbt")


def _scores(data: ModelData, model: str, learner: learners.Learner) -> DataFrame:
    fit, = data.fitted([(model, learner)])
    return learners.score(fit, data.matrix(data.features(model))).select(
        "id", "agent", F.col("label").cast("int").alias("is_merged"), "score")


def boosted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Merge probability of every PR from the primary booster fitted on set D."""
    data = model_data(spark, root)
    return _scores(data, MODEL_SET, primary_learner(data.config)).select("id", "is_merged", "score")


def second_booster_scores(spark: SparkSession, root: str) -> DataFrame:
    """Merge probability of every PR from the deeper second booster fitted on set D."""
    data = model_data(spark, root)
    learner = second_learner(data.config)
    return _scores(data, MODEL_SET, learner).select("id", F.lit(learner.name).alias("learner"), "is_merged", "score")


def logistic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Merge probability from L2 logistic regression on complexity and recent merge rate."""
    data = baseline_data(spark, root)
    cols = BASELINE_MODELS["logistic_with_roll_merge_rate"]
    m = data.matrix(cols)
    learner = learners.Learner(name="logistic", kind="logistic", max_iter=data.config.logistic_max_iter)
    fit = learner.fit(m)
    return learners.score(fit, m).select("id", F.col("label").cast("int").alias("is_merged"), "score")


def ablation_cv(spark: SparkSession, root: str) -> DataFrame:
    """Fold ROC-AUC of both boosters over the seven nested feature sets (55 rows)."""
    return model_data(spark, root).ablation


def _ablation(data: ModelData) -> DataFrame:
    tasks, meta = {}, {}
    for model in MODEL_NAMES:
        _, kind = data.sets[model]
        fold_col = "fold_time" if kind == TIME_SPLIT else "fold_agst"
        m = data.matrix(data.features(model)).persist(StorageLevel.MEMORY_AND_DISK)
        chosen = [primary_learner(data.config)] + ([second_learner(data.config)] if kind == TIME_SPLIT else [])
        for learner in chosen:
            name = f"{model}/{learner.name}"
            tasks[name] = (m, fold_col, learner)
            role, used = (PRIMARY, BOOSTER) if learner.name == PRIMARY else ("xgb", learner.name)
            meta[name] = (model, kind, role, used)
    res = learners.cross_validate_many(tasks, data.config.folds, data.config.parallel_fits)
    labels = data.spark.createDataFrame([(k, *v) for k, v in meta.items()], "task string, model string, cv_type string, learner string, fitted_with string")
    out = _materialize(res.join(labels, "task").select("model", "cv_type", "learner", "fitted_with", F.col("fold").cast("int").alias("fold"), "auc"))
    _release(tasks)
    return out


def _release(tasks: dict) -> None:
    """Unpersist the design matrices of finished cross-validation tasks."""
    for m in {id(t[0]): t[0] for t in tasks.values()}.values():
        m.unpersist()


def _materialize(df: DataFrame) -> DataFrame:
    """Collect a small result (a few rows per fold) and rebuild it, ending its lineage."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


def _reported(table: DataFrame, name: str) -> DataFrame:
    """Write a small report as CSV with a header to a new folder beside the checkpoints; return its rows."""
    table = _materialize(table)
    path = write_csv(table, scratch_path(table.sparkSession, name))
    log.info("wrote %s", path)
    return table


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of fold AUCs per feature set, one column pair per booster."""
    return _reported(model_comparison_for(model_data(spark, root)), "model-comparison")


def model_comparison_for(data: ModelData) -> DataFrame:
    summary = summarize_folds(data.ablation, keys=["model", "cv_type", "learner"])
    gb = summary.where(F.col("learner") == PRIMARY).select("model", "cv_type", F.col("auc_mean").alias("gb_auc_mean"),
                                                           F.col("auc_std").alias("gb_auc_std"))
    xg = summary.where(F.col("learner") == "xgb").select("model", F.col("auc_mean").alias("xgb_auc_mean"),
                                                          F.col("auc_std").alias("xgb_auc_std"))
    return gb.join(xg, "model", "left").select("model", "cv_type", "gb_auc_mean", "gb_auc_std", "xgb_auc_mean",
                                               "xgb_auc_std")


def baseline_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Majority class and two logistic regressions on the stratified folds: AUC mean and std."""
    return _reported(baseline_comparison_for(baseline_data(spark, root)), "baseline-comparison")


def baseline_comparison_for(data: "ModelData | BaselineData") -> DataFrame:
    parts = {}
    for name, cols in BASELINE_MODELS.items():
        kind = "majority" if name == "majority_class" else "logistic"
        learner = learners.Learner(name=name, kind=kind, max_iter=data.config.logistic_max_iter)
        m = data.matrix(cols).persist(StorageLevel.MEMORY_AND_DISK)
        parts[name] = (m, "fold_time", learner)
    res = learners.cross_validate_many(parts, data.config.folds, data.config.parallel_fits)
    out = _materialize(res.withColumnRenamed("task", "model"))
    _release(parts)
    return summarize_folds(out, keys=["model"]).select("model", "auc_mean", "auc_std")


IMPORTANCE_SETS = ["D_real_churn_time", "F_context_user_agst", "G_oracle_agst"]


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance in percent of every feature of sets D, F and G, ranked per set."""
    found = feature_importance_for(model_data(spark, root))
    for model in IMPORTANCE_SETS:
        _reported(found.where(F.col("model") == model), f"feature-importance-{model}")
    return found


def feature_importance_for(data: ModelData) -> DataFrame:
    fits = data.fitted([(model, primary_learner(data.config)) for model in IMPORTANCE_SETS])
    rows = []
    for model, fit in zip(IMPORTANCE_SETS, fits):
        cols = data.features(model)
        pct = [100.0 * float(share) for share in fit.importance(len(cols))]
        ranked = sorted(zip(cols, pct), key=lambda t: (-t[1], t[0]))
        rows += [(model, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return data.spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def per_agent_auc(spark: SparkSession, root: str) -> DataFrame:
    """In-sample ROC-AUC, merge rate and size per agent from the set D booster, by agent."""
    return _reported(per_agent_auc_for(model_data(spark, root)), "per-agent-auc")


def per_agent_auc_for(data: ModelData) -> DataFrame:
    s = _scores(data, MODEL_SET, primary_learner(data.config)).where(F.col("agent").isNotNull())
    auc = exact_auc(s, "is_merged", "score", ["agent"]).where(F.col("auc").isNotNull())
    return auc.select("agent", "auc", (F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))).cast("double").alias("merge_rate"),
                      (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_prs")).orderBy("agent")


ATTRIBUTION_SETS = ["D_real_churn_time", "F_context_user_agst"]


def attribution_rows_for(data: ModelData) -> DataFrame:
    fits = data.fitted([(model, primary_learner(data.config)) for model in ATTRIBUTION_SETS])
    sample = seeded_sample(data.spark, data.root, n=data.config.sample_size, seed=data.config.seed)
    # The sample holds at most sample_size ids, a fixed bound, so it is broadcast.
    ids = F.broadcast(sample)
    parts = []
    for model, fit in zip(ATTRIBUTION_SETS, fits):
        cols = data.features(model)
        rows = data.matrix(cols).join(ids, "id", "left_semi")
        found = explain.attributions(fit, rows, partitions=max(1, min(64, data.config.sample_size // 250)))
        names = F.array(*[F.lit(c) for c in cols])
        parts.append(found.select("*", F.posexplode("attributions").alias("_i", "attribution")).select(
            F.lit(model).alias("model"), "id", names[F.col("_i")].alias("feature"),
            F.col("feature_values")[F.col("_i")].alias("feature_value"), "attribution", "base_value", "log_odds"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tree_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Per-row, per-feature log-odds attributions of the set D and F boosters on a seeded sample.

    For each (model, id) the attributions plus ``base_value`` add up to ``log_odds``.
    """
    return attribution_rows_for(model_data(spark, root))


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 features per booster (sets D and F) by mean absolute attribution over the sample."""
    return summarize_attributions(attribution_rows_for(model_data(spark, root)))


def summarize_attributions(att: DataFrame, top: int = DEFAULT_CONFIG.top_attributions) -> DataFrame:
    """(model, feature, mean_abs_attribution, rank) for the top features of each model."""
    per = att.groupBy("model", "feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    # One row per (model, feature): a small table, so a window per model is bounded.
    w = Window.partitionBy("model").orderBy(F.desc("mean_abs_attribution"), F.asc("feature"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
