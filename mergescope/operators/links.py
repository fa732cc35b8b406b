"""Auditing joins before they are made: which rows of a child table have no parent, and keeping copies of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergescope.functions.columns import lenient_long
from mergescope.operators.rollups import broadcast_if_small


@dataclass(frozen=True)
class Link:
    """A column of a child table that names rows of a parent table by their ``id``."""

    child: str
    column: str
    parent: str


def audit_link(child: DataFrame, parent: DataFrame, link: Link, quarantine: str) -> DataFrame:
    """One row of counts for a link; child rows that match nothing are written unchanged to ``quarantine``.

    Child keys are counted before they meet the parent's ids, so repeated keys cost little,
    and the child's rows are only filtered: they stay where they are as long as the orphan
    keys are few enough to be broadcast.
    """
    key = lenient_long(F.col(link.column), child.schema[link.column].dataType)
    ids = parent.select(lenient_long(F.col("id"), parent.schema["id"].dataType).alias("id")).where("id IS NOT NULL").distinct()
    counts = child.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    matched = counts.join(ids, F.col("key") == F.col("id"), "full_outer").persist()
    orphan = F.col("key").isNotNull() & F.col("id").isNull()
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("bigint")
    found = matched.agg(
        total(F.col("n").isNotNull()).alias("n_rows"), total(F.col("n").isNotNull() & F.col("key").isNull()).alias("n_null_key"),
        total(orphan).alias("n_orphan"), F.count_if(orphan).alias("n_orphan_keys"), F.count_if(F.col("n").isNull()).alias("n_childless"))
    counted = found.first()

    orphans, hint = broadcast_if_small(matched.where(orphan).select("key"))
    rows = child.select(F.struct("*").alias("row"), key.alias("key"))
    without_parent = rows.where("key IS NULL").unionByName(rows.join(hint(orphans), "key", "left_semi").select("row", "key"))
    without_parent.select("row.*").write.parquet(quarantine)
    orphans.unpersist()
    matched.unpersist()
    return child.sparkSession.createDataFrame([(link.child, link.column, link.parent, *counted)],
                                              "child_table string, child_column string, parent_table string, n_rows bigint, n_null_key bigint, "
                                              "n_orphan bigint, n_orphan_keys bigint, n_childless bigint")
