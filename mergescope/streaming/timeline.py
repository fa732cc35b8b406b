"""Structured Streaming over the pull-request timeline.

Both jobs read the table as a file stream with its declared schema. Each micro-batch is
aggregated by itself and stored as one part of a table (``mergescope.sources.tables``)
under its batch id, so writing costs as much as the batch is large, and a restart from the
checkpoint neither loses nor double-counts rows. Readers combine the parts. Rows that
arrive days late, or carry a time before their pull request, count like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.functions.columns import utc_date
from mergescope.session import scratch_path
from mergescope.sources import tables
from mergescope.sources.catalog import table_path


# A micro-batch takes so many bytes of waiting files, one file at least: a backlog of small files isn't worked off one by one.
BATCH_BYTES = 64 * 2**20


def stream_source(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder, a glob, or one Parquet file)."""
    pattern = path
    if path.rstrip("/").endswith(".parquet") and "*" not in path and "[" not in path:
        # A file stream lists its path as a glob; bracketing the last character turns a
        # single file (or a folder) into a pattern that matches exactly that entry.
        p = path.rstrip("/")
        pattern = p[:-1] + "[" + p[-1] + "]"
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(pattern)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(rows: DataFrame, checkpoint: str, write) -> None:
    """Hand every micro-batch to ``write`` until the available input is consumed."""
    run_to_end(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def _add_requests(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pr_id").agg(F.sum("n_requests").cast("bigint").alias("n_requests"),
                                      F.max("last_requested_at").alias("last_requested_at"))


def review_request_counts(spark: SparkSession, source: str, table: str, checkpoint: str, schema=None) -> DataFrame:
    """Per pr_id: review-request events (exactly ``review_requested``) and the latest time.

    Runs until the available input is consumed and returns the table.
    """
    events = stream_source(spark, source, schema or spark.read.parquet(source).schema)
    requests = events.where((F.col("event") == "review_requested") & F.col("pr_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("pr_id").agg(F.count(F.lit(1)).alias("n_requests"), F.max("created_at").alias("last_requested_at"))
        tables.add_part(counts, table, batch_id, _add_requests)

    run_batches(requests, checkpoint, write)
    return current(spark, table, _add_requests, "pr_id bigint, n_requests bigint, last_requested_at timestamp")


def _add_events(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "event", "pr_id").agg(F.sum("n").cast("bigint").alias("n"))


def daily_event_counts(spark: SparkSession, source: str, table: str, checkpoint: str, schema=None) -> DataFrame:
    """Per (UTC day, event): events and distinct pull requests, late rows included.

    Distinct counts of batches can't be added up, so the table keeps row counts per
    (day, event, pr_id), from which the daily rows are read.
    """
    events = stream_source(spark, source, schema or spark.read.parquet(source).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_date("created_at").alias("day"), "event", "pr_id").agg(F.count(F.lit(1)).alias("n"))
        tables.add_part(counts, table, batch_id, _add_events)

    run_batches(events, checkpoint, write)
    stored = current(spark, table, _add_events, "day date, event string, pr_id bigint, n bigint")
    return stored.groupBy("day", "event").agg(F.sum("n").cast("bigint").alias("n_events"), F.count_distinct("pr_id").alias("n_prs"))


def current(spark: SparkSession, table: str, combine, ddl: str) -> DataFrame:
    """A stored table of parts as it stands, or an empty frame of ``ddl`` columns."""
    df = tables.read_parts(spark, table, combine)
    return spark.createDataFrame([], ddl) if df is None else df


def streaming_review_requests(spark: SparkSession, root: str) -> DataFrame:
    """Review-request counts per pr_id, kept current while the timeline streams in."""
    base = scratch_path(spark, "review-requests")
    return review_request_counts(spark, table_path(spark, root, "pr_timeline"), f"{base}/table", f"{base}/checkpoint")


def streaming_daily_events(spark: SparkSession, root: str) -> DataFrame:
    """Timeline events per UTC day and event type, kept current while rows stream in."""
    base = scratch_path(spark, "daily-events")
    return daily_event_counts(spark, table_path(spark, root, "pr_timeline"), f"{base}/table", f"{base}/checkpoint")


# Reference SQL (DuckDB dialect): the batch results the streams must reach.
REVIEW_REQUESTS_BY_PR_SQL = """
SELECT pr_id, COUNT(*)::BIGINT AS n_requests, MAX(created_at) AS last_requested_at
FROM pr_timeline WHERE event = 'review_requested' AND pr_id IS NOT NULL GROUP BY pr_id
"""

DAILY_EVENTS_SQL = """
SELECT created_at::DATE AS day, event, COUNT(*)::BIGINT AS n_events, COUNT(DISTINCT pr_id)::BIGINT AS n_prs
FROM pr_timeline GROUP BY 1, 2
"""
