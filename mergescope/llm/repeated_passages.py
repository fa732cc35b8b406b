"""Finding passages that documents share, by content-defined chunking.

A gear rolling hash runs over the bytes of every text. A chunk ends where the hash is less
than at all places within ``reach`` bytes on either side, so where chunks end depends only
on the text close by: an insertion moves no border beyond it, and a passage is cut the same
way in whatever document it stands. Chunks with the same digest are copies; all but the
first are reported, joined into spans. Short spans, such as single stock sentences, are left
alone; a passage of 50 words keeps about 230 characters between its outer borders, and one
in about a thousand keeps fewer than the 100 asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.text import packed, read_documents, text_bytes, with_text

REACH = 24
LEAST_CHARS = 100
GEAR = np.random.default_rng(64).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(text: bytes, reach: int = REACH) -> np.ndarray:
    """Byte positions where chunks end, the end of the text included."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= 2 * reach:
        return np.array([len(data)] if len(data) else [], dtype=np.int64)
    # The gear hash h = 2h + gear[byte], for all places at once: it spans 32 bytes.
    rolling, span = GEAR[data], 1
    while span < 32:
        rolling[span:] = rolling[span:] + (rolling[:-span] << np.uint32(span))
        span *= 2
    least, width = rolling, 1
    while width < reach:  # least[i]: over the ``width`` places from i on
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    middle = rolling[reach:-reach]
    cuts = np.flatnonzero((middle < least[:len(middle)]) & (middle < least[reach + 1:reach + 1 + len(middle)])) + reach + 1
    inside = (data[np.minimum(cuts, len(data) - 1)] & 0xC0) == 0x80  # within a character: end after it
    while inside.any():
        cuts[inside] += 1
        inside = (data[np.minimum(cuts, len(data) - 1)] & 0xC0) == 0x80
    return np.unique(np.append(cuts, len(data)))


def chunks(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """(id, digest, start, end, high, low): the chunks of every text, in characters, with a 128-bit digest.

    A text's last chunk is left out if it has ``reach`` bytes or fewer.
    """
    names = ["id", "digest", "start", "end", "high", "low"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[] for _ in names]
            for key, digest, text in zip(batch.column("id").to_pylist(), batch.column("digest").to_pylist(), text_bytes(batch.column("text"))):
                ends = chunk_ends(text, reach)
                if len(ends) and len(text) - (ends[-2] if len(ends) > 1 else 0) <= reach:
                    ends = ends[:-1]
                if not len(ends):
                    continue
                starts = np.concatenate(([0], ends[:-1]))
                sums = b"".join([xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])
                letters = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
                halves = np.frombuffer(sums, dtype=np.int64).reshape(-1, 2)
                for part, column in zip(parts, (np.full(len(ends), key), np.full(len(ends), digest), letters[starts].astype(np.int32),
                                                letters[ends].astype(np.int32), halves[:, 0], halves[:, 1])):
                    part.append(column)
            if parts[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in parts], names=names)

    return packed(docs).select("id", "digest", F.col("row.text").alias("text")).mapInArrow(
        run, "id bigint, digest bigint, start int, end int, high bigint, low bigint")


def _joined(found: Column) -> Column:
    """Spans sorted by start, those that touch made one."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(spans: Column, item: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), item["end"].alias("end"))
        own = F.struct(item["start"].alias("start"), item["end"].alias("end"))
        touches = last.isNotNull() & (last["end"] == item["start"])
        return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))).otherwise(F.concat(spans, F.array(own)))

    return F.aggregate(F.array_sort(found), empty, add)


def _later_copies(docs: DataFrame, reach: int, least_chars: int) -> DataFrame:
    """(id, digest, spans, first_doc_ids) of documents that hold later copies of passages."""
    found = chunks(docs, reach)
    place = F.struct("id", "digest", "start")
    first = found.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last")
    later = found.join(first, ["high", "low"]).where(place > F.col("first"))
    by_document = later.groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", "end")).alias("found"), F.array_sort(F.collect_set("first.id")).alias("first_doc_ids"))
    long_ones = F.filter(_joined(F.col("found")), lambda x: x["end"] - x["start"] >= least_chars)
    return by_document.select("id", "digest", long_ones.alias("spans"), "first_doc_ids").where(F.size("spans") > 0)


def repeated_passages(docs: DataFrame, reach: int = REACH, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Documents that hold later copies of passages, one row each.

    Returns doc_id, repeated_chars, spans of ``least_chars`` or more (start and end in
    characters, end exclusive) and first_doc_ids, the documents that hold the first copies
    of the chunks. A text's last chunk isn't compared if it has up to ``reach`` bytes; all
    others are, in any script. The first copy is that with the least doc_id, then the least
    start. Null and empty texts have no chunks; repeated rows count as one document; a null
    doc_id counts as -1. An empty table gives an empty result.
    """
    chars = F.aggregate("spans", F.lit(0), lambda total, x: total + x["end"] - x["start"])
    return _later_copies(docs, reach, least_chars).select(F.col("id").alias("doc_id"), chars.alias("repeated_chars"), "spans", "first_doc_ids")


def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    def one(value: str | None, found: np.ndarray | None) -> str | None:
        if value is None or found is None:
            return value
        edges = [0, *(edge for span in found for edge in (span["start"], span["end"])), len(value)]
        return "".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pd.Series([one(*pair) for pair in zip(text, spans)], dtype=object)


def documents_without_repeated_passages(docs: DataFrame, reach: int = REACH, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every document without the later copies that ``repeated_passages`` finds, with the columns of ``docs``.

    Every passage stays where it is first. Null and empty texts stay as they are, a text that
    is a later copy as a whole is left with what its last chunk has, or empty, and repeated
    rows all keep the same text.
    """
    rows = packed(docs).join(_later_copies(docs, reach, least_chars).drop("first_doc_ids"), ["id", "digest"], "left")
    left = rows.select("row", F.pandas_udf(_cut, "string")(F.col("row.text"), F.col("spans")).alias("rest"))
    return left.select(*with_text(F.col("row"), docs.columns, F.col("rest")))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that an earlier document or place already has."""
    return repeated_passages(read_documents(spark, root))
