"""Jobs for folds, score-based ROC-AUC, baselines, rate encodings and sampling.

The recent repository merge rate (``roll_merge_rate``) used directly as a score is
the study's reference signal; these jobs measure it on the same folds the learners
use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergescope.operators import encoding, folds, lookups, metrics
from mergescope.plans.config import DEFAULT_CONFIG
from mergescope.plans.features import PR_HISTORY_SQL, FeatureBuilder


def _fold_ids(spark: SparkSession, k: int) -> DataFrame:
    return spark.range(k).select(F.col("id").cast("int").alias("fold"))


def stratified_frame(fb: FeatureBuilder, **history_flags) -> DataFrame:
    """History frame with the stratified fold of every pull request."""
    h = fb.history(**history_flags)
    return folds.stratified_folds(h, "is_merged", "pos", "merged_before", fb.config.folds)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Unshuffled stratified 5-fold assignment in repository-then-time order (not chronological)."""
    fb = FeatureBuilder(spark, root)
    return folds.stratified_folds(fb.spine, "is_merged", "pos", "merged_before", fb.config.folds).select(
        "id", "is_merged", "fold")


def group_folds(spark: SparkSession, root: str) -> DataFrame:
    """Agent-to-fold assignment that never splits an agent and balances label shares."""
    fb = FeatureBuilder(spark, root)
    return folds.group_fold_table(fb.pull_requests, "agent", "is_merged", fb.config.folds)


def fold_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per stratified fold: rows, labels and ROC-AUC of roll_merge_rate as the score."""
    fb = FeatureBuilder(spark, root)
    framed = stratified_frame(fb)
    auc = metrics.exact_auc(framed, "is_merged", "roll_merge_rate", ["fold"])
    out = _fold_ids(spark, fb.config.folds).join(auc, "fold", "left")
    return out.select(
        "fold",
        (F.coalesce(F.col("n_pos"), F.lit(0)) + F.coalesce(F.col("n_neg"), F.lit(0))).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        "auc",
    )


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of the stratified fold AUCs; NULL if any fold has none."""
    return metrics.summarize_folds(fold_auc(spark, root))


def group_fold_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per agent-grouped fold: rows, agent groups and ROC-AUC of roll_merge_rate."""
    fb = FeatureBuilder(spark, root)
    h = fb.history()
    table = folds.group_fold_table(fb.pull_requests, "agent", "is_merged", fb.config.folds)
    framed = folds.attach_group_folds(h, table, "agent")
    auc = metrics.exact_auc(framed, "is_merged", "roll_merge_rate", ["fold"])
    sizes = framed.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("agent") + F.max(F.col("agent").isNull().cast("int"))).cast("bigint").alias("n_agents"))
    out = _fold_ids(spark, fb.config.folds).join(sizes, "fold", "left").join(auc.select("fold", "auc"), "fold", "left")
    return out.select("fold", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce("n_agents", F.lit(0)).cast("bigint").alias("n_agents"), "auc")


def history_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC of roll_merge_rate as a score over all pull requests."""
    h = FeatureBuilder(spark, root).history()
    auc = metrics.exact_auc(h, "is_merged", "roll_merge_rate")
    # A global exact AUC has one row; an empty input gives none, so report 0 and NULL.
    return auc.unionByName(
        h.sparkSession.createDataFrame([(0, 0, None)], "n_pos bigint, n_neg bigint, auc double")
    ).agg(F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"), F.max("auc").alias("auc"))


def binned_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC of roll_merge_rate from at most 1000 score bins, for very large inputs."""
    h = FeatureBuilder(spark, root).history()
    return metrics.binned_auc(h, "is_merged", "roll_merge_rate", bins=1000)


def agent_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per agent with both outcomes: ROC-AUC of roll_merge_rate, merge rate and size."""
    h = FeatureBuilder(spark, root).history().where(F.col("agent").isNotNull())
    auc = metrics.exact_auc(h, "is_merged", "roll_merge_rate", ["agent"])
    return auc.where(F.col("auc").isNotNull()).select(
        "agent", "auc",
        (F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))).cast("double").alias("merge_rate"),
        (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_prs"))


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per stratified fold: the training folds' majority label and its held-out AUC (0.5)."""
    fb = FeatureBuilder(spark, root)
    framed = folds.stratified_folds(fb.spine, "is_merged", "pos", "merged_before", fb.config.folds)
    per = framed.groupBy("fold").agg(F.count_if(F.col("is_merged") == 1).alias("p"),
                                     F.count_if(F.col("is_merged") == 0).alias("n"))
    per = _fold_ids(spark, fb.config.folds).join(per, "fold", "left").na.fill(0, ["p", "n"])
    # Label totals over all folds, read as one scalar subquery.
    tot = per.select(F.struct(F.sum("p").alias("tp"), F.sum("n").alias("tn"))).scalar()
    train_p, train_n = tot.getField("tp") - F.col("p"), tot.getField("tn") - F.col("n")
    return per.select(
        "fold",
        F.when(train_p > train_n, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("majority_class"),
        (F.col("p") + F.col("n")).cast("bigint").alias("n_test"),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.lit(0.5)).cast("double").alias("auc"),
    )


def out_of_fold_target_rates(spark: SparkSession, root: str) -> DataFrame:
    """Agent and agent-by-task merge rates for each PR fitted on the other folds only."""
    fb = FeatureBuilder(spark, root)
    framed = folds.stratified_folds(fb.spine, "is_merged", "pos", "merged_before", fb.config.folds)
    rows = lookups.attach_task_type(framed.select("id", "agent", "is_merged", "fold"), fb.table("pr_task_type"))
    enc = encoding.out_of_fold_rates(rows, "is_merged", "agent", "task_type", "fold")
    return enc.select("id", "fold", "agent_global_rate", "agent_task_rate")


def seeded_sample(spark: SparkSession, root: str, n: int = DEFAULT_CONFIG.sample_size,
                  seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """A reproducible uniform sample of min(n, rows) distinct pull request ids.

    Ids are ranked by a seeded hash and the first ``n`` kept; Spark plans this as a
    per-partition top-n followed by one merge of n rows per partition, so the
    result is independent of partitioning and file order.
    """
    ids = FeatureBuilder(spark, root).table("pull_request").select("id").where(F.col("id").isNotNull())
    ranked = ids.distinct().withColumn("_h", F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256))
    return ranked.orderBy("_h", "id").limit(n).select("id")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Features [log_changes, log_num_files, complexity_score, roll_merge_rate] and label."""
    h = FeatureBuilder(spark, root).history(churn=True)
    cols = ["log_changes", "log_num_files", "complexity_score", "roll_merge_rate"]
    return h.select("id", assemble_array(h, cols).alias("features"), F.col("is_merged").alias("label"))


def assemble_array(df: DataFrame, cols: list[str]):
    """array<double> of the given columns with NULL and NaN set to 0.

    A requested column that does not exist is skipped; a non-numeric one is an error.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols:
        if c not in fields:
            continue
        if not isinstance(fields[c], T.NumericType) and not isinstance(fields[c], T.BooleanType):
            raise TypeError(f"feature column {c!r} is not numeric")
        v = F.col(c).cast("double")
        parts.append(F.when(F.isnan(v) | v.isNull(), F.lit(0.0)).otherwise(v))
    return F.array(*parts)


def feature_sets(spark: SparkSession, root: str) -> DataFrame:
    """Ordered feature columns and split kind of each named model."""
    fb = FeatureBuilder(spark, root)
    rows = [(name, kind, i, feat) for name, (cols, kind) in fb.model_sets().items() for i, feat in enumerate(cols)]
    return spark.createDataFrame(rows, "model string, cv_type string, position int, feature string")


# Reference SQL (DuckDB dialect) stating what each job returns.
STRATIFIED_FOLDS_SQL = """
WITH o AS (SELECT id, (merged_at IS NOT NULL)::INT AS y,
             ROW_NUMBER() OVER (ORDER BY repo_id NULLS LAST, created_at NULLS LAST, id) - 1 AS pos
           FROM pull_request),
     s AS (SELECT (SELECT y FROM o WHERE pos = 0) AS first_y, SUM(y) AS n1, SUM(1 - y) AS n0 FROM o),
     r AS (SELECT o.*, ROW_NUMBER() OVER (PARTITION BY y ORDER BY pos) - 1 AS rk,
             CASE WHEN o.y = s.first_y THEN 0 WHEN s.first_y = 1 THEN s.n1 ELSE s.n0 END AS off,
             CASE WHEN o.y = 1 THEN s.n1 ELSE s.n0 END AS n
           FROM o, s),
     z AS (SELECT r.*, floor((off + n - 1 - 0) / 5.0) - floor((off - 1 - 0) / 5.0) AS s0,
             floor((off + n - 1 - 1) / 5.0) - floor((off - 1 - 1) / 5.0) AS s1,
             floor((off + n - 1 - 2) / 5.0) - floor((off - 1 - 2) / 5.0) AS s2,
             floor((off + n - 1 - 3) / 5.0) - floor((off - 1 - 3) / 5.0) AS s3 FROM r)
SELECT id, y AS is_merged,
  (CASE WHEN rk < s0 THEN 0 WHEN rk < s0 + s1 THEN 1 WHEN rk < s0 + s1 + s2 THEN 2
        WHEN rk < s0 + s1 + s2 + s3 THEN 3 ELSE 4 END)::INT AS fold
FROM z
"""

STRATIFIED_FOLD_AUC_SQL = """
WITH h AS (""" + PR_HISTORY_SQL + """),
     f AS (SELECT h.roll_merge_rate AS score, h.is_merged AS y, sf.fold
           FROM h JOIN (""" + STRATIFIED_FOLDS_SQL + """) sf ON h.id = sf.id),
     g AS (SELECT fold, score, SUM(y) p, SUM(1 - y) n FROM f GROUP BY fold, score),
     c AS (SELECT *, COALESCE(SUM(n) OVER (PARTITION BY fold ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cn FROM g)
SELECT fold::INT AS fold, (SUM(p) + SUM(n))::BIGINT AS n_rows, SUM(p)::BIGINT AS n_pos, SUM(n)::BIGINT AS n_neg,
  CASE WHEN SUM(p) > 0 AND SUM(n) > 0 THEN SUM(p * (cn + 0.5 * n)) / (SUM(p) * SUM(n)) END AS auc
FROM c GROUP BY fold
"""

FOLD_AUC_SUMMARY_SQL = """
SELECT COUNT(*)::INT AS n_folds,
  CASE WHEN COUNT(auc) = COUNT(*) THEN AVG(auc) END AS auc_mean,
  CASE WHEN COUNT(auc) = COUNT(*) THEN STDDEV_POP(auc) END AS auc_std
FROM (""" + STRATIFIED_FOLD_AUC_SQL + """)
"""

_SCORE_AUC_BY = """
WITH h AS ({history}),
     g AS (SELECT {key} AS k, roll_merge_rate AS score, SUM(is_merged) p, SUM(1 - is_merged) n FROM h {where}
           GROUP BY 1, 2),
     c AS (SELECT *, COALESCE(SUM(n) OVER (PARTITION BY k ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cn FROM g)
SELECT k, SUM(p)::BIGINT AS n_pos, SUM(n)::BIGINT AS n_neg,
  CASE WHEN SUM(p) > 0 AND SUM(n) > 0 THEN SUM(p * (cn + 0.5 * n)) / (SUM(p) * SUM(n)) END AS auc
FROM c GROUP BY k
"""

HISTORY_SCORE_AUC_SQL = ("SELECT n_pos, n_neg, auc FROM ("
                         + _SCORE_AUC_BY.format(history=PR_HISTORY_SQL, key="1", where="") + ")")

BINNED_HISTORY_SCORE_AUC_SQL = HISTORY_SCORE_AUC_SQL

AGENT_SCORE_AUC_SQL = ("SELECT k AS agent, auc, n_pos / (n_pos + n_neg) AS merge_rate, "
                       "(n_pos + n_neg)::BIGINT AS n_prs FROM ("
                       + _SCORE_AUC_BY.format(history=PR_HISTORY_SQL, key="agent", where="WHERE agent IS NOT NULL")
                       + ") WHERE auc IS NOT NULL")

MAJORITY_BASELINE_SQL = """
WITH f AS (""" + STRATIFIED_FOLDS_SQL + """),
     per AS (SELECT fold, SUM(is_merged) p, SUM(1 - is_merged) n FROM f GROUP BY fold),
     tot AS (SELECT SUM(p) tp, SUM(n) tn FROM per)
SELECT fold, (CASE WHEN tp - p > tn - n THEN 1 ELSE 0 END)::INT AS majority_class, (p + n)::BIGINT AS n_test,
  CASE WHEN p > 0 AND n > 0 THEN 0.5 END AS auc
FROM per, tot
"""

OUT_OF_FOLD_RATES_SQL = """
WITH f AS (""" + STRATIFIED_FOLDS_SQL + """),
     r AS (SELECT p.id, p.agent, f.fold, f.is_merged AS y, COALESCE(t.tt, 'unknown') AS task_type
           FROM pull_request p JOIN f ON p.id = f.id
           LEFT JOIN (SELECT id, MIN(type COLLATE "C") AS tt FROM pr_task_type GROUP BY id) t ON p.id = t.id)
SELECT a.id, a.fold::INT AS fold,
  (SELECT AVG(b.y) FROM r b WHERE b.agent = a.agent AND b.fold <> a.fold) AS agent_global_rate,
  COALESCE((SELECT AVG(b.y) FROM r b WHERE b.agent = a.agent AND b.task_type = a.task_type AND b.fold <> a.fold),
           (SELECT AVG(b.y) FROM r b WHERE b.agent = a.agent AND b.fold <> a.fold)) AS agent_task_rate
FROM r a
"""
