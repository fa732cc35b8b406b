"""Streaming comment sentiment: score new comments as they arrive.

Both comment tables are read as file streams with their declared schemas. Each
micro-batch keeps the scoreable bodies, scores only texts that no earlier batch
scored, and stores those scores and its own polarity sums per pull request as parts
of two tables (``mergescope.sources.tables``). Parts carry the micro-batch id, which
makes a rerun batch after a restart count once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.functions.columns import has_non_space, lenient_long
from mergescope.functions.scorers import LengthScorer
from mergescope.operators import scoring
from mergescope.operators.rollups import broadcast_if_small
from mergescope.plans.sentiment import MEAN_COMMENT_POLARITY_SQL
from mergescope.session import scratch_path
from mergescope.sources import tables
from mergescope.sources.catalog import optional_table, table_path
from mergescope.streaming.timeline import current, run_batches, stream_source


def _all_scores(parts: DataFrame) -> DataFrame:
    """Every text is scored in one batch only, so there is nothing to combine."""
    return parts


def _add_polarity(parts: DataFrame) -> DataFrame:
    return parts.groupBy("id").agg(F.sum("pol_sum").alias("pol_sum"), F.sum("n_scored").cast("bigint").alias("n_scored"),
                                   F.sum("n_comments").cast("bigint").alias("n_comments"))


def comment_sentiment_stream(spark: SparkSession, sources: list[str], table: str, checkpoint: str,
                             scorer=None) -> DataFrame:
    """Run the stream over the comment tables at ``sources`` until input is consumed.

    Returns (id, sent_rb, n_comments) for every non-null pr_id seen.
    """
    scorer = scorer or LengthScorer()
    rows = None
    for path in sources:
        schema = spark.read.parquet(path).schema
        stream = stream_source(spark, path, schema).select(
            lenient_long("pr_id", schema["pr_id"].dataType).alias("pr_id"), "body").where(has_non_space("body"))
        rows = stream if rows is None else rows.unionByName(stream)
    scores_path = f"{table.rstrip('/')}/text_scores"
    per_pr_path = f"{table.rstrip('/')}/per_pr"

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        keyed = batch.select("pr_id", "body", scoring.text_key("body").alias("text_key")).persist(StorageLevel.MEMORY_AND_DISK)
        # Of the stored scores, only those of this batch's texts are taken on: what is moved grows with the batch, not with the table.
        texts, hint = broadcast_if_small(keyed.select("text_key").distinct())
        known = tables.read_parts(s, scores_path, _all_scores, below=batch_id)
        known = None if known is None else known.join(hint(texts), "text_key", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        fresh = keyed if known is None else keyed.join(hint(known.select("text_key")), "text_key", "left_anti")
        fresh = fresh.groupBy("text_key").agg(F.first("body").alias("body"))
        new = tables.add_part(scoring.score_texts(fresh, scorer).select("text_key", "polarity"), scores_path, batch_id, _all_scores)
        scores = hint(new if known is None else known.unionByName(new))
        sums = (keyed.where(F.col("pr_id").isNotNull()).groupBy("pr_id", "text_key").agg(F.count(F.lit(1)).alias("n"))
                .join(scores, "text_key", "left").groupBy(F.col("pr_id").alias("id"))
                .agg(F.sum(F.col("polarity") * F.col("n")).alias("pol_sum"),
                     F.sum(F.when(F.col("polarity").isNotNull(), F.col("n"))).alias("n_scored"),
                     F.sum("n").alias("n_comments")))
        tables.add_part(sums, per_pr_path, batch_id, _add_polarity)
        for kept in (keyed, texts, known):
            if kept is not None:
                kept.unpersist()

    run_batches(rows, checkpoint, write)
    out = current(spark, per_pr_path, _add_polarity, "id bigint, pol_sum double, n_scored bigint, n_comments bigint")
    return out.select("id", F.try_divide("pol_sum", "n_scored").cast("double").alias("sent_rb"), "n_comments")


def streaming_comment_sentiment(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Mean comment polarity per pr_id, kept current while both comment tables stream in."""
    base = scratch_path(spark, "comment-sentiment")
    sources = [table_path(spark, root, "pr_comments")]
    if optional_table(spark, root, "pr_review_comments_v2") is not None:
        sources.append(table_path(spark, root, "pr_review_comments_v2"))
    return comment_sentiment_stream(spark, sources, f"{base}/table", f"{base}/checkpoint", scorer)


# Reference SQL (DuckDB dialect): the batch result the stream must reach.
STREAMED_COMMENT_POLARITY_SQL = MEAN_COMMENT_POLARITY_SQL
