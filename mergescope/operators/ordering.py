"""Whole-frame order without a single-task window.

``Window.orderBy(...)`` with no partition key, or a window partitioned by a key
that holds a large share of the rows (one big repository, one label), runs in one
task. The helpers here give every row its position in a total order, and running
sums along it, with work split evenly over range partitions:

1. range-partition on the order (a hot key is split across partitions because the
   order also has time and id), sort within partitions;
2. tag rows with their partition and in-partition index, and checkpoint so the
   tagging is fixed even if executors are lost and tasks rerun;
3. total each partition (one small row per partition), turn the totals into
   offsets, broadcast them (their size is the partition count, a known bound);
4. position = partition offset + index in partition.

Reliable checkpoints go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergescope.session import ensure_checkpoint_dir, shuffle_partitions

_PART = "_part"
_RID = "_rid"


def _row_hash(df: DataFrame) -> Column:
    """A hash of the whole row, used as the last tie-breaker of an order."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def _tag(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    ranged = df.withColumn("_tiebreak", _row_hash(df))
    full_order = order + [F.col("_tiebreak").asc()]
    ranged = ranged.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_RID),
    ).drop("_tiebreak")
    return tagged.checkpoint(eager=True)


def _local_index(rid: Column, part: Column) -> Column:
    # monotonically_increasing_id puts the partition index in the upper 31 bits and
    # the record number within the partition in the lower 33 bits.
    return rid - F.shiftleft(part.cast("bigint"), 33)


def assign_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                     prefix_sums: dict[str, Column] | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``, the 0-based position of each row in ``order``.

    ``order`` should already be a total order up to exact duplicate rows (those get
    consecutive positions in a fixed order). For each ``name -> value`` of
    ``prefix_sums``, also add ``name``: the sum of ``value`` over all strictly earlier
    rows (0 for the first row).
    """
    sums = prefix_sums or {}
    base = df.select("*", *[v.cast("double").alias(f"_v_{k}") for k, v in sums.items()]) if sums else df
    tagged = _tag(base, order, num_partitions)

    totals = tagged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums]
    )
    # One row per range partition: a bounded table, so a single-task window and a
    # broadcast join are safe here.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0.0)).alias(f"_o_{k}") for k in sums],
    )
    out = tagged.join(F.broadcast(offsets), _PART)
    out = out.withColumn(pos_col, (F.col("_off") + _local_index(F.col(_RID), F.col(_PART))).cast("bigint"))
    if sums:
        within = Window.partitionBy(_PART).orderBy(_RID).rowsBetween(Window.unboundedPreceding, -1)
        for k in sums:
            out = out.withColumn(k, F.col(f"_o_{k}") + F.coalesce(F.sum(f"_v_{k}").over(within), F.lit(0.0)))
    drop = [_PART, _RID, "_off"] + [f"_v_{k}" for k in sums] + [f"_o_{k}" for k in sums]
    return out.drop(*drop)


# Rows per stretch of positions that one window task may hold.
STRETCH = 100_000


def ordered_history(df: DataFrame, pos_col: str, group_col: str,
                    lags: dict[str, str] | None = None,
                    rolling: dict[str, tuple[str, int]] | None = None,
                    keep: list[str] | None = None, stretch: int = STRETCH) -> DataFrame:
    """Values of the preceding rows of the same group, along a position column.

    Rows of a group must occupy consecutive positions (the order starts with the
    group). ``lags`` maps an output name to a column whose value on the previous row
    of the group is wanted; ``rolling`` maps an output name to ``(column, w)``, the
    mean of that column over up to ``w`` previous rows of the group, excluding the
    row itself. Rows without a predecessor, and rows whose group is NULL, get 0.
    ``_has_prev`` tells whether a previous row of the group exists.

    A window over a whole group would put a large group in one task. Here positions
    are cut into stretches, and the last few rows of each stretch are also sent to
    the next one, so that its first rows see their predecessors; windows then run
    per stretch and group, and every other row is moved once.
    """
    lags = lags or {}
    rolling = rolling or {}
    keep = [c for c in (keep or []) if c not in (pos_col, group_col)]
    depth = max([1] + [w for _, w in rolling.values()])
    own = F.floor(F.col(pos_col) / F.lit(stretch))
    near_end = F.col(pos_col) % F.lit(stretch) >= F.lit(stretch - depth)
    spread = df.withColumn("_stretch", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))

    along = Window.partitionBy("_stretch", group_col).orderBy(pos_col)
    known = F.col(group_col).isNotNull()
    out_cols = [F.col(pos_col), F.col(group_col), *[F.col(c) for c in keep], F.col("_stretch")]
    out_cols.append((known & F.lag(F.lit(1)).over(along).isNotNull()).alias("_has_prev"))
    out_cols += [F.when(known, F.coalesce(F.lag(c).over(along), F.lit(0))).otherwise(F.lit(0)).alias(name)
                 for name, c in lags.items()]
    out_cols += [F.when(known, F.coalesce(F.avg(c).over(along.rowsBetween(-w, -1)), F.lit(0.0))).otherwise(F.lit(0.0))
                 .cast("double").alias(name) for name, (c, w) in rolling.items()]
    return spread.select(*out_cols).where(F.col("_stretch") == own).drop("_stretch")
