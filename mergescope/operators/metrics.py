"""Ranking metrics over scored rows: exact and binned ROC-AUC, fold summaries.

Exact AUC per key: for each (key, score) count positives p and negatives n; with c
the negatives of the same key at lower scores, AUC = sum(p * (c + n / 2)) / (P * N).
The running count c comes from ``assign_positions`` over (key, score), so neither a
single key with most rows nor a global order is handled by one task. Products are
taken in doubles to avoid overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergescope.operators.ordering import assign_positions


def exact_auc(df: DataFrame, label: str, score: str, keys: list[str] | None = None) -> DataFrame:
    """Exact ROC-AUC per key, ties counted half; NULL when a key lacks a label.

    Returns the key columns with ``n_pos``, ``n_neg`` and ``auc``. Rows with a NULL
    score are left out.
    """
    keys = list(keys or [])
    tally = (df.where(F.col(score).isNotNull())
             .groupBy(*keys, F.col(score).cast("double").alias("_score"))
             .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")))
    order = [F.col(k).asc_nulls_last() for k in keys] + [F.col("_score").asc()]
    ranked = assign_positions(tally, order, prefix_sums={"_cneg": F.col("_n")})
    per_key = ranked.groupBy(*keys).agg(
        F.sum("_p").alias("n_pos"),
        F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p").cast("double") * F.col("_cneg")).alias("_spc"),
        F.min("_cneg").alias("_start"),
        F.sum(F.col("_p").cast("double") * F.col("_n").cast("double")).alias("_tie"),
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = (F.col("_spc") - F.col("n_pos").cast("double") * F.col("_start") + 0.5 * F.col("_tie")) / pairs
    return per_key.select(*keys, F.col("n_pos").cast("bigint").alias("n_pos"),
                          F.col("n_neg").cast("bigint").alias("n_neg"),
                          F.when(pairs > 0, auc).cast("double").alias("auc"))


def binned_auc(df: DataFrame, label: str, score: str, bins: int = 1000) -> DataFrame:
    """ROC-AUC from at most ``bins`` equal-width score bins; pairs within a bin count half.

    Two passes over the rows: the score range, then per-bin label counts. Everything
    after that runs on the bin table, whose size is bounded by ``bins``. When
    distinct scores never share a bin (for example a rate over a few earlier rows)
    the value is exact; otherwise the error is at most half the share of pairs that
    share a bin.
    """
    scored = df.where(F.col(score).isNotNull())
    rng = scored.agg(F.min(score).cast("double").alias("lo"), F.max(score).cast("double").alias("hi")).collect()[0]
    lo = rng["lo"] if rng["lo"] is not None else 0.0
    hi = rng["hi"] if rng["hi"] is not None else 0.0
    width = max(hi - lo, 1e-300)
    b = F.least(F.floor((F.col(score).cast("double") - F.lit(lo)) / F.lit(width) * bins), F.lit(bins - 1)).cast("int")
    tally = (scored.groupBy(b.alias("_bin"))
             .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")))
    # At most ``bins`` rows: a global window over the bin table is bounded.
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = tally.withColumn("_c", F.coalesce(F.sum("_n").over(below), F.lit(0)))
    out = cum.agg(F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
                  F.sum(F.col("_p").cast("double") * (F.col("_c").cast("double") + 0.5 * F.col("_n"))).alias("_num"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return out.select(F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when(pairs > 0, F.col("_num") / pairs).cast("double").alias("auc"))


def summarize_folds(aucs: DataFrame, auc: str = "auc", keys: list[str] | None = None) -> DataFrame:
    """Unweighted mean and population std of fold AUCs; both NULL if any fold's AUC is NULL."""
    keys = list(keys or [])
    complete = F.count(F.col(auc)) == F.count(F.lit(1))
    return aucs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.when(complete, F.avg(auc)).cast("double").alias("auc_mean"),
        F.when(complete, F.stddev_pop(auc)).cast("double").alias("auc_std"),
    )
