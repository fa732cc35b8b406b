"""Per-pull-request roll-ups of the child tables, and attaching them.

Every child table is aggregated by its pull-request key *before* it meets the pull
request table (Catalyst does not push aggregates below joins), so each join sees
one small row per key. Partial aggregation runs map-side, so a pull request with
millions of rows is combined within each task before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergescope.functions.columns import flag


def churn_rollup(details: DataFrame, key: str = "pr_id") -> DataFrame:
    """Churn per pull request: summed commit totals and distinct non-null file names.

    Commit totals repeat on every file row of a commit and are summed as stored,
    with no removal of repeated rows.

    The exact distinct count is planned as a two-level aggregate, (key, filename)
    then key, so a pull request touching millions of files is not held in one
    task's hash set; see ``approx_distinct_files`` for the sketch version.
    """
    sums = details.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("commit_stats_additions").alias("total_additions"),
        F.sum("commit_stats_deletions").alias("total_deletions"),
        F.sum("commit_stats_total").alias("total_changes"),
        F.count_distinct("filename").alias("num_files"),
    )
    return sums


def commit_count(commits: DataFrame, key: str = "pr_id") -> DataFrame:
    """Commit rows per pull request, repeated rows counting each time."""
    return commits.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("commit_count"))


def review_rollup(reviews: DataFrame, key: str = "pr_id", user: str = "user", state: str = "state") -> DataFrame:
    """Distinct reviewers, approvals and change requests per pull request, in one pass.

    States match exactly (case and spaces matter); repeated rows each count.
    """
    return reviews.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_distinct(F.col(user)).alias("reviewer_count"),
        F.count_if(F.col(state) == F.lit("APPROVED")).alias("approved_count"),
        F.count_if(F.col(state) == F.lit("CHANGES_REQUESTED")).alias("changes_requested_count"),
    )


def event_count(timeline: DataFrame, event_value: str, out: str, key: str = "pr_id", event: str = "event") -> DataFrame:
    """Timeline rows per pull request whose event equals ``event_value`` exactly."""
    return (timeline.where(F.col(key).isNotNull() & (F.col(event) == F.lit(event_value)))
            .groupBy(key).agg(F.count(F.lit(1)).alias(out)))


def row_count(df: DataFrame, out: str, key: str = "pr_id") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


# Most rows a keyed side table may have to be broadcast to the rows it is joined to.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
    """Cache a side table and return it with a function that hints its joins.

    Side tables keyed by a few groups (rates per agent, the repositories a batch
    touched) are tiny next to the rows they meet, and a shuffle join on such keys
    would send a hot group's rows to one task. Measured at most ``max_rows`` rows,
    the table is broadcast and the big side never shuffles; above that a plain join
    is left to adaptive execution, which splits hot keys. The count also fills the
    cache, so the table is computed once.
    """
    cached = table.persist(StorageLevel.MEMORY_AND_DISK)
    small = cached.count() <= max_rows
    return cached, (F.broadcast if small else (lambda side: side))


def attach(base: DataFrame, rollup: DataFrame, fill: dict[str, object], base_key: str = "id",
           rollup_key: str = "pr_id") -> DataFrame:
    """Left-join a per-key roll-up onto ``base`` and fill misses.

    The roll-up has one row per key, so the join never multiplies base rows.
    """
    r = rollup.withColumnRenamed(rollup_key, "_rk") if rollup_key != base_key else rollup.withColumnRenamed(base_key, "_rk")
    joined = base.join(r, base[base_key] == r["_rk"], "left").drop("_rk")
    return joined.select(*[
        F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in joined.columns
    ])


def approx_distinct_files(details: DataFrame, log2_registers: int = 14, key: str = "pr_id",
                          filename: str = "filename") -> DataFrame:
    """Row count and a HyperLogLog estimate of distinct file names per pull request.

    Small sets are counted exactly by the sketch; at 2**14 registers the relative
    standard deviation of large ones is under 1%, so 5% is over five of them.
    Sketches merge map-side, so one huge pull request costs one small sketch per task.
    """
    return details.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(filename), log2_registers)), F.lit(0)).cast("double").alias("num_files_estimate"),
    )
