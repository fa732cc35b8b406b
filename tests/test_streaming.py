"""Streaming jobs reach the batch result, including across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mergescope.sources import tables
from mergescope.streaming import comments, timeline
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_requests_stream(spark, folder):
    root = data_dir(folder)
    assert_same(timeline.streaming_review_requests(spark, root), duck(root), timeline.REVIEW_REQUESTS_BY_PR_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_events_stream(spark, folder):
    root = data_dir(folder)
    assert_same(timeline.streaming_daily_events(spark, root), duck(root), timeline.DAILY_EVENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comment_sentiment_stream(spark, folder):
    root = data_dir(folder)
    assert_same(comments.streaming_comment_sentiment(spark, root), duck(root), comments.STREAMED_COMMENT_POLARITY_SQL)


def _split_into_files(spark, src: str, dest: str, parts: int) -> list[str]:
    """Write the table's rows as ``parts`` files, in their stored order, under ``dest``."""
    # A small test table, so one ordered window over it is fine here.
    df = spark.read.parquet(src).withColumn("_i", F.monotonically_increasing_id())
    df = df.withColumn("_r", F.row_number().over(Window.orderBy("_i")) - 1).drop("_i")
    n = df.count()
    paths = []
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        chunk = df.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r")
        p = os.path.join(dest, f"part-{k:03d}")
        chunk.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_restart_neither_loses_nor_double_counts(spark):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    staged = os.path.join(work, "staged")
    files = _split_into_files(spark, os.path.join(root, "pr_timeline.parquet"), staged, 3)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    schema = spark.read.parquet(os.path.join(root, "pr_timeline.parquet")).schema

    def arrive(i):
        for name in os.listdir(files[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(files[i], name), os.path.join(incoming, f"{i}-{name}"))

    arrive(0)
    timeline.review_request_counts(spark, incoming, table, ckpt, schema)
    arrive(1)
    arrive(2)
    # A second run with the same checkpoint resumes after the files already read.
    out = timeline.review_request_counts(spark, incoming, table, ckpt, schema)
    # Running again with no new input changes nothing.
    again = timeline.review_request_counts(spark, incoming, table, ckpt, schema)
    con = duck(root)
    assert_same(out, con, timeline.REVIEW_REQUESTS_BY_PR_SQL)
    assert_same(again, con, timeline.REVIEW_REQUESTS_BY_PR_SQL)


def test_waiting_files_share_a_batch_and_texts_are_scored_once(spark, tmp_path):
    source, table, checkpoint = [str(tmp_path / name) for name in ("comments", "table", "checkpoint")]

    def arrive(rows):  # comments made up for this test, a file each
        for row in rows:
            spark.createDataFrame([row], "pr_id bigint, body string").coalesce(1).write.mode("append").parquet(source)
        found = comments.comment_sentiment_stream(spark, [source], table, checkpoint).collect()
        return {r["id"]: (r["n_comments"], round(r["sent_rb"], 9)) for r in found}

    first = arrive([(1, "looks good"), (2, "needs work here"), (1, " ")])
    assert len(tables.complete_batches(spark, f"{table}/per_pr")) == 1
    second = arrive([(3, "looks good"), (2, "needs work here"), (4, "new")])
    assert first[1] == (1, second[3][1]) and second == {**first, 2: (2, first[2][1]), 3: (1, first[1][1]), 4: second[4]}
    stored = tables.read_parts(spark, f"{table}/text_scores", lambda parts: parts)
    assert stored.count() == stored.select("text_key").distinct().count() == 3
