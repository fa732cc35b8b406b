"""Category encodings: one-hot indicators and merge-rate (target) encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergescope.operators.rollups import broadcast_if_small

# Upper bound on the number of one-hot indicator columns. The vocabulary is
# collected to the driver to name columns, so its size is checked first.
MAX_CATEGORIES = 1000


class VocabularyTooLarge(ValueError):
    """More distinct categories than a one-hot encoding should create."""


def vocabulary(rows: DataFrame, col: str, prefix: str, reserved: tuple[str, ...] = ()) -> DataFrame:
    """Indicator features one-hot encoding of ``col`` creates, with row counts.

    ``feature`` = prefix + value, numbered by ``position`` in ascending binary order
    of the feature name. ``collides`` flags a feature equal to another one ignoring
    case, or to a ``reserved`` column name (compared ignoring case, as Spark resolves
    column names); such names must be reported, never silently merged.
    """
    counts = rows.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    counts = counts.select(F.concat(F.lit(prefix), F.col("value")).alias("feature"),
                           F.col("value").alias(col), "n_rows")
    # The vocabulary is a small per-category table, so a global window over it is fine.
    by_name = Window.orderBy(F.col("feature").asc())
    folded = Window.partitionBy(F.lower("feature"))
    reserved_lower = [r.lower() for r in reserved] or [""]
    return counts.select(
        "feature", col, "n_rows",
        (F.row_number().over(by_name) - 1).cast("int").alias("position"),
        ((F.count(F.lit(1)).over(folded) > 1) | F.lower("feature").isin(reserved_lower)).alias("collides"),
    )


def collect_vocabulary(vocab: DataFrame, col: str, limit: int = MAX_CATEGORIES) -> list[tuple[str, str]]:
    """(feature, value) pairs in position order, after checking the vocabulary size."""
    head = vocab.orderBy("position").select("feature", col).limit(limit + 1).collect()
    if len(head) > limit:
        raise VocabularyTooLarge(f"more than {limit} distinct values of {col}")
    return [(r["feature"], r[col]) for r in head]


def one_hot(df: DataFrame, col: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Add a 0/1 INT column per (feature, value) pair; none is dropped."""
    return df.select("*", *[(F.col(col) == F.lit(v)).cast("int").alias(f) for f, v in pairs])


def fit_target_rates(rows: DataFrame, label: str, group: str, sub: str,
                     group_rate: str = "agent_global_rate", sub_rate: str = "agent_task_rate") -> DataFrame:
    """Unsmoothed mean label per group and per (group, sub), NULL groups left out.

    One row per (group, sub) present, with ``n_rows``, the group's rate and the
    pair's rate. Every row counts, including the row later encoded with it.
    """
    valid = rows.where(F.col(group).isNotNull())
    pairs = valid.groupBy(group, sub).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(label).alias("_s"))
    totals = pairs.groupBy(group).agg(F.sum("n_rows").alias("_gn"), F.sum("_s").alias("_gs"))
    return pairs.join(totals, group).select(
        group, sub, "n_rows",
        (F.col("_gs") / F.col("_gn")).cast("double").alias(group_rate),
        (F.col("_s") / F.col("n_rows")).cast("double").alias(sub_rate),
    )


def apply_target_rates(df: DataFrame, rates: DataFrame, group: str, sub: str,
                       group_rate: str = "agent_global_rate", sub_rate: str = "agent_task_rate") -> DataFrame:
    """Encode rows with fitted rates; an unseen (group, sub) takes the group's rate.

    The rate table has a row per group and category, a handful of keys, so it is
    broadcast after a size check rather than shuffling the encoded rows by group.
    """
    rates, hint = broadcast_if_small(rates)
    g = hint(rates.select(group, group_rate).distinct().withColumnRenamed(group, "_g"))
    p = hint(rates.select(F.col(group).alias("_pg"), F.col(sub).alias("_ps"), F.col(sub_rate).alias("_pr")))
    out = df.join(g, df[group] == g["_g"], "left").drop("_g")
    out = out.join(p, (out[group] == p["_pg"]) & (out[sub] == p["_ps"]), "left").drop("_pg", "_ps")
    return out.withColumn(sub_rate, F.coalesce(F.col("_pr"), F.col(group_rate))).drop("_pr")


def out_of_fold_rates(rows: DataFrame, label: str, group: str, sub: str, fold: str,
                      group_rate: str = "agent_global_rate", sub_rate: str = "agent_task_rate") -> DataFrame:
    """Rates for each row fitted only on rows of the other folds.

    Totals per (group, fold) and (group, sub, fold) are subtracted from the group
    and pair totals, so a held-out row never sees its own label. A row whose group
    has no rows outside its fold, or whose group is NULL, gets NULL rates; a pair
    unseen outside the fold falls back to the group rate.
    """
    valid = rows.where(F.col(group).isNotNull())
    gf = valid.groupBy(group, fold).agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_s"))
    g = gf.groupBy(group).agg(F.sum("_n").alias("_gn"), F.sum("_s").alias("_gs"))
    gf = gf.join(g, group).select(
        F.col(group).alias("_g1"), F.col(fold).alias("_f1"),
        F.try_divide((F.col("_gs") - F.col("_s")).cast("double"), (F.col("_gn") - F.col("_n")).cast("double")).alias("_grate"))
    pf = valid.groupBy(group, sub, fold).agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_s"))
    p = pf.groupBy(group, sub).agg(F.sum("_n").alias("_pn"), F.sum("_s").alias("_ps"))
    pf = pf.join(p, [group, sub]).select(
        F.col(group).alias("_g2"), F.col(sub).alias("_t2"), F.col(fold).alias("_f2"),
        F.try_divide((F.col("_ps") - F.col("_s")).cast("double"), (F.col("_pn") - F.col("_n")).cast("double")).alias("_prate"))
    gf, hint_g = broadcast_if_small(gf)
    pf, hint_p = broadcast_if_small(pf)
    out = rows.join(hint_g(gf), (rows[group] == gf["_g1"]) & (rows[fold] == gf["_f1"]), "left")
    out = out.join(hint_p(pf), (out[group] == pf["_g2"]) & (out[sub] == pf["_t2"]) & (out[fold] == pf["_f2"]), "left")
    return (out.withColumn(group_rate, F.col("_grate"))
            .withColumn(sub_rate, F.coalesce(F.col("_prate"), F.col("_grate")))
            .drop("_g1", "_f1", "_grate", "_g2", "_t2", "_f2", "_prate"))
