"""Mixing sources to target weights.

Each source gets a share of all words by its weight. A source gives at most
``max_repeats`` times its own words; what it can't give is shared out among the others
by weight. Within a source, documents are put in a random order that depends only on
their content, a distributed prefix sum adds up their words along it, and the source is
cut at the exact word where its budget ends. A source whose budget exceeds its size is
repeated: every document is taken once for each whole pass, and the cut falls in the last.

No source is gathered in one task: the order is range-partitioned on source and random
key, so a source that holds a third of all rows spreads over a third of the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.text import WORD_PATTERN, packed, read_documents, with_text, word_count
from mergescope.operators.ordering import assign_positions
from mergescope.operators.rollups import broadcast_if_small

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from one row (source, size) per source.

    Weights repeat over the sources in code-point order, null last. Returns source,
    source_size, offset (words of all earlier sources) and target. Sources without
    words get the target 0.
    """
    placed = assign_positions(sizes, [F.col("source").asc_nulls_last()], "place", {"offset": F.col("size")})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.withColumn("weight", weight).checkpoint()
    limit = F.col("size") * max_repeats
    level, before = None, -1
    # Words per unit of weight rise as sources reach their limits, until no other one does.
    full = F.lit(False)
    while True:
        total, fixed, free, n_full = placed.agg(
            F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count(F.when(full, 1))).first()
        if n_full == before or not free:
            break
        level, before = (total - fixed) / free, n_full
        full = limit <= F.col("weight") * level
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(float(level or 0.0)))
    return placed.select("source", F.col("size").alias("source_size"), F.col("offset").cast("bigint").alias("offset"),
                         target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """What the mix takes of each document.

    Returns, per input row: doc_id, size, source_size, target, taken, copies (whole
    passes over the document), cut (words of the last, partial pass; 0 for most), and
    the keys id and digest. Null texts and texts without words have size 0 and nothing
    is taken of them; a null source is a source like any other; repeated rows count each
    for itself; ties in the random order fall to doc_id, then size. An empty table gives
    an empty result.
    """
    sized = packed(docs).select("id", "digest", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"),
                                word_count(F.col("row.text")).alias("size"))
    order = [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "id", "digest"), F.col("id"), F.col("size")]
    placed = assign_positions(sized, order, "place", {"before": F.col("size")})
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("size")), weights, max_repeats)
    targets, hint = broadcast_if_small(targets.withColumnRenamed("source", "of"))
    joined = placed.join(hint(targets), F.col("source").eqNullSafe(F.col("of")))
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    start = F.col("before").cast("bigint") - F.col("offset")
    cut = F.greatest(F.lit(0).cast("bigint"), F.least(F.col("size"), budget - passes * F.col("source_size") - start))
    return joined.select("doc_id", "size", "source_size", "target", (passes * F.col("size") + cut).alias("taken"),
                         F.when(F.col("size") > 0, passes + (cut == F.col("size")).cast("int")).otherwise(0).alias("copies"),
                         F.when(cut < F.col("size"), cut).otherwise(0).alias("cut"), "id", "digest")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each copy of a document.

    The document in which a source's budget ends also gives a row with its first words,
    up to the budget.
    """
    taken = mix_sources(docs, weights, max_repeats, seed).where("taken > 0")
    # Equal rows share their keys; together they give all their copies, and one cut at most.
    taken = taken.groupBy("id", "digest").agg(F.sum("copies").alias("copies"), F.max("cut").alias("cut"))
    parts = packed(docs).dropDuplicates(["id", "digest"]).join(taken, ["id", "digest"])
    cuts = F.concat(F.array_repeat(F.lit(-1).cast("bigint"), F.col("copies").cast("int")),
                    F.when(F.col("cut") > 0, F.array("cut")).otherwise(F.array().cast("array<bigint>")))
    parts = parts.select("row", F.explode(cuts).alias("words"))
    spaced = F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0))
    first_words = F.array_join(F.slice(spaced, F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") < 0, F.col("row.text")).otherwise(first_words)
    return parts.select(*with_text(F.col("row"), docs.columns, text))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mix_sources(read_documents(spark, root)).drop("id", "digest")
