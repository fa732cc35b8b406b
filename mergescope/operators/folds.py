"""Cross-validation fold assignment as DataFrame columns.

* ``stratified_folds``: unshuffled stratified k-fold in a given frame order. Each
  label's rows, in frame order, fill fold 0 first, then 1, and so on; fold sizes
  follow from numbering the labels' positions consecutively (the label seen first
  takes positions 0..n1-1, the other n1..n1+n2-1) and dealing positions j to fold
  j mod k. Computed from each row's position and the count of earlier rows of its
  label, both of which come from ``assign_positions`` without a single-task window.
* ``group_folds``: stratified group k-fold. Rows are counted per (group, label) in
  Spark. Placing groups is sequential by nature: each choice depends on the ones
  before. One task reads the sorted counts as a stream and keeps only the folds'
  totals, so any number of groups fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergescope.operators.rollups import broadcast_if_small


def stratified_fold_column(label: Column, pos: Column, ones_before: Column, first_label: int,
                           n_first: int, counts: dict[int, int], k: int) -> Column:
    """Fold column for unshuffled stratified k-fold over a positioned frame.

    ``pos`` is the row's 0-based frame position and ``ones_before`` the number of
    earlier rows with label 1, so the rank within the label is ``ones_before`` for
    label 1 and ``pos - ones_before`` for label 0.
    """
    rank = F.when(label == 1, ones_before).otherwise(pos - ones_before)
    exprs = []
    for lab in (0, 1):
        n = counts.get(lab, 0)
        off = 0 if lab == first_label else n_first
        sizes = [(math.floor((off + n - 1 - i) / k) - math.floor((off - 1 - i) / k)) for i in range(k)]
        bounds, acc = [], 0
        for s in sizes:
            acc += s
            bounds.append(acc)
        expr = None
        for f in range(k - 1, -1, -1):
            expr = F.when(rank < F.lit(bounds[f]), F.lit(f)) if expr is None else F.when(rank < F.lit(bounds[f]), F.lit(f)).otherwise(expr)
        exprs.append((lab, expr))
    return F.when(label == 1, exprs[1][1]).otherwise(exprs[0][1]).cast("int")


def stratified_folds(positioned: DataFrame, label: str, pos: str, ones_before: str, k: int = 5) -> DataFrame:
    """Add ``fold`` to a frame positioned in its fold order (see module docstring)."""
    stats = positioned.agg(
        F.min_by(F.col(label), F.col(pos)).alias("first"),
        F.count_if(F.col(label) == 1).alias("n1"),
        F.count_if(F.col(label) == 0).alias("n0"),
    ).collect()[0]
    if stats["first"] is None:
        return positioned.withColumn("fold", F.lit(None).cast("int"))
    counts = {0: int(stats["n0"]), 1: int(stats["n1"])}
    first = int(stats["first"])
    fold = stratified_fold_column(F.col(label), F.col(pos), F.col(ones_before).cast("bigint"),
                                  first, counts[first], counts, k)
    return positioned.withColumn("fold", fold)


class GroupPlacement:
    """Places groups one after the other into ``k`` folds, balancing the folds' label shares.

    ``totals`` are all groups' rows of label 0 and 1. Only the folds' totals are kept.
    """

    def __init__(self, totals: tuple[int, int], k: int):
        self.totals = totals
        self.folds = [[0, 0] for _ in range(k)]

    def _spread(self) -> float:
        """Mean over labels of the population std, across folds, of the fold's share of that label.

        Labels that no row has are left out.
        """
        parts = []
        for label in (0, 1):
            if self.totals[label]:
                shares = [counts[label] / self.totals[label] for counts in self.folds]
                mean = sum(shares) / len(shares)
                parts.append(math.sqrt(sum((s - mean) ** 2 for s in shares) / len(shares)))
        return sum(parts) / max(1, len(parts))

    def place(self, c0: int, c1: int) -> int:
        """The fold that leaves the least spread; near-ties (1e-8 + 1e-5 x best) go to the one with fewer rows."""
        best, best_val, best_rows = 0, math.inf, math.inf
        for fold, counts in enumerate(self.folds):
            before = counts[:]
            counts[:] = before[0] + c0, before[1] + c1
            val = self._spread()
            counts[:] = before
            close = math.isfinite(best_val) and abs(val - best_val) <= 1e-8 + 1e-5 * abs(best_val)
            if val < best_val or (close and sum(before) < best_rows):
                best, best_val, best_rows = fold, val, sum(before)
        self.folds[best][0] += c0
        self.folds[best][1] += c1
        return best


def group_fold_table(df: DataFrame, group: str, label: str, k: int = 5) -> DataFrame:
    """One row per group (NULL is one group) with its fold and row count.

    Groups are placed by descending spread of their two label counts, ties by name
    with a NULL name last.
    """
    counts = df.groupBy(group).agg(F.count_if(F.col(label) == 0).alias("c0"), F.count_if(F.col(label) == 1).alias("c1"))
    size = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("c0").alias("t0"), F.sum("c1").alias("t1")).first()
    if size["n"] < k:
        raise ValueError(f"group folds need at least {k} groups, found {size['n']}")
    totals = (size["t0"], size["t1"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        placement = GroupPlacement(totals, k)
        for batch in batches:
            found = [placement.place(int(c0), int(c1)) for c0, c1 in zip(batch["c0"], batch["c1"])]
            yield pd.DataFrame({group: batch[group], "fold": found, "n_prs": batch["c0"] + batch["c1"]})

    ordered = counts.repartition(1).sortWithinPartitions(F.abs(F.col("c0") - F.col("c1")).desc(), F.col(group).asc_nulls_last())
    schema = T.StructType([df.schema[group], T.StructField("fold", T.IntegerType()), T.StructField("n_prs", T.LongType())])
    return ordered.mapInPandas(place, schema)


def attach_group_folds(df: DataFrame, table: DataFrame, group: str) -> DataFrame:
    """Give every row its group's fold (NULL-safe match, so a NULL group is kept)."""
    t, hint = broadcast_if_small(table.select(F.col(group).alias("_g"), F.col("fold")))
    return df.join(hint(t), df[group].eqNullSafe(t["_g"]), "left").drop("_g")
