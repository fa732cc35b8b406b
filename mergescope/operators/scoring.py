"""Comment corpus, distinct-text scoring and per-pull-request polarity.

Every distinct text is scored once: texts are keyed by a SHA-256 digest, reduced
to one row per digest (the text crosses the network once per map task after
partial aggregation), scored, and the small (digest, polarity) table is joined back
to comment rows that carry only the digest. Repeated bot texts make that join
skewed on a few digests, so the comment side is first reduced to (pr_id, digest)
counts and hot digests are split off: a digest on at least ``HOT_SHARE`` of those
rows is hot, at most ``1 / HOT_SHARE`` digests can be, and their scores are
broadcast; the other rows shuffle on digests that are not hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergescope.functions.columns import has_non_space, polarity_from_logits
from mergescope.functions.scorers import polarity_of_logits

SCORE_SCHEMA = T.StructType([
    T.StructField("text_key", T.BinaryType(), False),
    T.StructField("logit_neg", T.DoubleType(), True),
    T.StructField("logit_neu", T.DoubleType(), True),
    T.StructField("logit_pos", T.DoubleType(), True),
    T.StructField("polarity", T.DoubleType(), True),
])


# Share of (pr_id, digest) rows that makes a digest hot. At most 1 / HOT_SHARE
# digests reach it, which bounds the broadcast table of their scores.
HOT_SHARE = 1e-4


def text_key(col: str = "body"):
    """SHA-256 digest of a text, used as its join key."""
    return F.unhex(F.sha2(F.col(col), 256))


def comment_corpus(sources: dict[str, DataFrame], key: str = "pr_id", body: str = "body") -> DataFrame:
    """Union of (source, pr_id, body) over the comment tables, scoreable bodies only.

    A body is kept when it is not NULL and has a character that is not Unicode
    white space; it is kept untrimmed. Repeated rows stay.
    """
    if not sources:
        raise ValueError("no comment table has both pr_id and body")
    parts = [df.select(F.lit(name).alias("source"), F.col(key).cast("bigint").alias("pr_id"), F.col(body).alias("body"))
             for name, df in sources.items()]
    corpus = parts[0]
    for p in parts[1:]:
        corpus = corpus.unionByName(p)
    return corpus.where(has_non_space("body"))


def distinct_texts(corpus: DataFrame) -> DataFrame:
    """One row per distinct body (exact match) with its row count and distinct PRs."""
    return corpus.groupBy("body").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("pr_id").alias("n_prs"),
    )


def texts_to_score(corpus: DataFrame) -> DataFrame:
    """One (text_key, body) row per distinct body."""
    return corpus.select(text_key("body").alias("text_key"), "body").groupBy("text_key").agg(F.first("body").alias("body"))


def _arrow_scorer(scorer):
    batch = max(1, int(getattr(scorer, "batch_size", 64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            keys = rb.column(0)
            texts = rb.column(1).to_pylist()
            for start in range(0, len(texts), batch):
                chunk = texts[start:start + batch]
                logits = np.asarray(scorer.score_batch(chunk), dtype=np.float64).reshape(len(chunk), 3)
                pol = polarity_of_logits(logits)
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(start, len(chunk)), pa.array(logits[:, 0]), pa.array(logits[:, 1]),
                     pa.array(logits[:, 2]), pa.array(pol)],
                    schema=pa.schema([("text_key", pa.binary(), False), ("logit_neg", pa.float64()),
                                      ("logit_neu", pa.float64()), ("logit_pos", pa.float64()),
                                      ("polarity", pa.float64())]))

    return run


def score_texts(texts: DataFrame, scorer, use_python: bool = False) -> DataFrame:
    """Score (text_key, body) rows: logits and polarity in [-1, 1].

    A scorer with JVM-side ``logits_columns`` is evaluated in generated code unless
    ``use_python`` is set; otherwise texts go to Python workers in Arrow batches and
    the scorer sees ``batch_size`` texts at a time.
    """
    if not use_python and hasattr(scorer, "logits_columns"):
        n, u, p = scorer.logits_columns(F.col("body"))
        return texts.select(
            "text_key", n.cast("double").alias("logit_neg"), u.cast("double").alias("logit_neu"),
            p.cast("double").alias("logit_pos"),
        ).withColumn("polarity", polarity_from_logits(F.col("logit_neg"), F.col("logit_neu"), F.col("logit_pos")))
    return texts.select("text_key", "body").mapInArrow(_arrow_scorer(scorer), SCORE_SCHEMA)


def comment_polarity(corpus: DataFrame, scores: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """Per non-null pr_id: mean polarity of its corpus rows (repeats count) and the row count.

    Comment rows are reduced to (pr_id, digest) counts, then matched to ``scores``
    by digest. Digests on at least ``hot_share`` of those rows (at most
    ``1 / hot_share`` of them) take their scores from a broadcast table; the rest
    use a shuffle join whose keys are, by construction, not hot.
    """
    keyed = (corpus.where(F.col("pr_id").isNotNull())
             .select("pr_id", text_key("body").alias("text_key"))
             .groupBy("pr_id", "text_key").agg(F.count(F.lit(1)).alias("_c"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    per_digest = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.count()
    threshold = max(1, math.ceil(total * hot_share))
    hot = per_digest.where(F.col("_n") >= threshold).select("text_key")
    polarity = scores.select("text_key", "polarity")
    hot_scores = polarity.join(F.broadcast(hot), "text_key", "left_semi")
    hot_rows = (keyed.join(F.broadcast(hot), "text_key", "left_semi")
                .join(F.broadcast(hot_scores), "text_key", "left"))
    other_rows = keyed.join(F.broadcast(hot), "text_key", "left_anti").join(polarity, "text_key", "left")
    joined = hot_rows.unionByName(other_rows)
    return joined.groupBy(F.col("pr_id").alias("id")).agg(
        F.try_divide(F.sum(F.col("polarity") * F.col("_c")), F.sum(F.when(F.col("polarity").isNotNull(), F.col("_c")))).cast("double").alias("sent_rb"),
        F.sum("_c").cast("bigint").alias("n_comments"),
    )


def sentiment_statistics(corpus: DataFrame, per_pr: DataFrame) -> DataFrame:
    """Corpus rows, distinct texts, PRs with sentiment and mean of per-PR means (one row)."""
    c = corpus.agg(F.count(F.lit(1)).alias("raw_comment_rows"),
                   F.count_distinct(text_key("body")).alias("unique_comment_texts"))
    # The per-PR figures are one struct from a scalar subquery beside the corpus row.
    s = per_pr.select(F.struct(F.count_distinct("id").alias("prs"), F.avg("sent_rb").alias("mean")).alias("s")).scalar()
    return c.select("raw_comment_rows", "unique_comment_texts", s.getField("prs").alias("prs_with_sentiment"),
                    s.getField("mean").alias("mean_polarity"))
