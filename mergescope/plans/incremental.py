"""Incremental history: merge arriving pull requests into a stored history table.

The table is stored in parts, one per batch of arrivals, in folders by a hash bucket of the
repository. A batch reads only the buckets of the repositories that it touches, recomputes
their history in the same positional way as the batch job, so that a large repository is
spread over all tasks, and writes only rows that are new or whose history changed: what it
writes grows with the batch, not with the table. Readers take the newest row of each pull
request. Applying a batch again leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.operators.ordering import assign_positions, ordered_history
from mergescope.operators.rollups import broadcast_if_small
from mergescope.plans.config import DEFAULT_CONFIG
from mergescope.plans.features import label_of, study_order
from mergescope.session import ensure_checkpoint_dir
from mergescope.sources import tables

HISTORY_COLUMNS = ["id", "repo_id", "created_at", "is_merged", "prev_is_merged", "roll_merge_rate"]
# ``gone`` marks a pull request that left the repository; ``batch`` is the part's number.
STORED_SCHEMA = ("id bigint, repo_id bigint, created_at timestamp, is_merged int, prev_is_merged int, "
                 "roll_merge_rate double, gone boolean, batch int, bucket int")
BUCKETS = 64


def bucket_of(repo_id: str) -> Column:
    """The folder that holds a repository's rows."""
    return F.pmod(F.xxhash64(repo_id), F.lit(BUCKETS)).cast("int")


def _newest(parts: DataFrame) -> DataFrame:
    """The newest row of each pull request in each repository that it was ever in."""
    rest = F.struct("created_at", "is_merged", "prev_is_merged", "roll_merge_rate", "gone", "batch")
    rows = parts.groupBy("bucket", "repo_id", "id").agg(F.max_by(rest, "batch").alias("row"))
    return rows.select("id", "repo_id", "row.*", "bucket")


def read_history(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The history table at ``path`` (optionally as it was before batch ``below``), or None without batches."""
    rows = tables.read_parts(spark, path, _newest, below, STORED_SCHEMA)
    return None if rows is None else rows.where(~F.col("gone")).select(*HISTORY_COLUMNS)


def apply_arrivals(spark: SparkSession, path: str, arrivals: DataFrame, batch_no: int,
                   window: int = DEFAULT_CONFIG.rolling_window) -> DataFrame:
    """Merge ``arrivals`` (pull request rows) as batch ``batch_no``; return the history table.

    A pull request that is stored already is replaced, also if it moved to another time or
    repository. Rows without an id are left out; of several rows of one id in a batch, the one
    merged last counts, then the one created last.
    """
    if batch_no not in tables.complete_batches(spark, path):
        tables.add_part(_changes(spark, path, arrivals, batch_no, window), path, batch_no, _newest, ("bucket",))
    return read_history(spark, path, below=batch_no + 1)


def _changes(spark: SparkSession, path: str, arrivals: DataFrame, batch_no: int, window: int) -> DataFrame:
    """The rows that a batch adds or changes, in the stored form."""
    ensure_checkpoint_dir(spark)
    newest = F.max(F.struct("merged_at", "created_at", "repo_id")).alias("row")
    incoming = arrivals.where(F.col("id").isNotNull()).groupBy("id").agg(newest).select("id", "row.*").select(
        "id", "repo_id", "created_at", label_of().alias("is_merged"))
    incoming, hint = broadcast_if_small(incoming)
    no_history = F.lit(None).cast("struct<prev_is_merged:int,roll_merge_rate:double>").alias("before")
    rows, left = incoming.select("*", no_history), None

    def stored(keep) -> DataFrame | None:
        found = tables.read_parts(spark, path, lambda parts: _newest(keep(parts)), batch_no, STORED_SCHEMA)
        return None if found is None else found.where(~F.col("gone"))

    replaced = stored(lambda parts: parts.join(hint(incoming.select("id")), "id", "left_semi"))
    if replaced is not None:
        replaced = replaced.select("id", "repo_id").checkpoint()
        touched, small = broadcast_if_small(
            incoming.select("repo_id").union(replaced.select("repo_id")).where("repo_id is not null").distinct())
        buckets = [r[0] for r in touched.select(bucket_of("repo_id")).distinct().collect()]  # at most BUCKETS numbers
        others = stored(lambda parts: parts.where(F.col("bucket").isin(buckets)).join(small(touched), "repo_id", "left_semi"))
        others = others.join(hint(incoming.select("id")), "id", "left_anti")
        rows = rows.unionByName(others.select("id", "repo_id", "created_at", "is_merged",
                                              F.struct("prev_is_merged", "roll_merge_rate").alias("before")))
        now = incoming.select("id", F.col("repo_id").alias("new_repo"))
        left = replaced.join(hint(now), "id").where(~F.col("repo_id").eqNullSafe(F.col("new_repo"))).select("id", "repo_id")

    history = ordered_history(assign_positions(rows, study_order()), "pos", "repo_id", lags={"prev_is_merged": "is_merged"},
                              rolling={"roll_merge_rate": ("is_merged", window)}, keep=["id", "created_at", "is_merged", "before"])
    after = F.struct(F.col("prev_is_merged").cast("int").alias("prev_is_merged"), "roll_merge_rate")
    changed = history.where(~F.col("before").eqNullSafe(after)).select(*HISTORY_COLUMNS, F.lit(False).alias("gone"))
    if left is not None:
        changed = changed.unionByName(left.select("*", F.lit(True).alias("gone")), allowMissingColumns=True)
    full = changed.select("*", F.lit(batch_no).alias("batch"), bucket_of("repo_id").alias("bucket"))
    return full.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in STORED_SCHEMA.split(", ")]).hint("rebalance", "bucket")
