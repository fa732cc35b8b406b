"""Connected components of a graph too large for one machine.

Links are rewritten into stars in alternating steps: every node tells its larger
neighbours of the least node it knows, then its smaller ones. The number of rounds grows
with the logarithm of the longest path. Each step is an aggregation, which combines
before it shuffles, and a join, whose large keys adaptive execution splits; no node's
neighbours are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergescope.session import ensure_checkpoint_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), component being its least node."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        # How the links look now; the sum of hashes tells whether a round changed any.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).select("node", F.least("node", "least").alias("least"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _least_neighbour(large)
        small = large.join(least, F.col("a") == F.col("node"))
        # A node keeps its least neighbour; the others get linked to that one.
        target = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        links = small.select(target.alias("a"), F.col("least").alias("b")).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
