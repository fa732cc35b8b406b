"""Deleting later copies of runs of lines that documents repeat.

A document is a sequence of line ids (hashes of its lines without the space around them).
Every two lines in a row are named by a hash of their ids, and so is every long line by
itself. Names depend on content alone, so equal runs get equal names wherever they are; of
each name that occurs twice or more, only the first occurrence stays.

That covers repeated runs of any length: a later copy of a longer run consists of later
copies of its pairs of lines, so all its lines go. Short lines that are repeated without
their neighbours stay, as do headings and stock phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergescope.llm.text import packed, read_documents, text_bytes, with_text

# Characters from which on a line counts as a run by itself.
LONG_LINE = 100
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_INSIDE = bytes(range(0x80, 0xC0))  # all but the first byte of a character


def is_long(line: bytes) -> bool:
    """Whether a line, without the space around it, is repeated text even if it stands alone."""
    return len(line) >= LONG_LINE and len(line.translate(None, _INSIDE)) >= LONG_LINE


def run_names(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(lines, starts, names) for long single lines and for all pairs of lines; lines without a word are left out."""
    spoken = [line for x in text.split(b"\n") if (line := x.strip())]
    ids = np.array([xxhash.xxh64_intdigest(line) for line in spoken], dtype=np.uint64)
    long_ones = np.flatnonzero(np.array([is_long(line) for line in spoken], dtype=bool))
    yield 1, long_ones, ids[long_ones]
    names = ids[:-1] * _LEFT + (ids[1:] ^ (ids[1:] >> np.uint64(31))) * _RIGHT
    yield 2, np.arange(len(names)), names ^ (names >> np.uint64(29))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Later copies of repeated runs: (id, digest, start, lines, first_id) by document keys.

    ``start`` counts the document's lines with a word. ``lines`` is one or two; longer runs
    come as several that overlap.
    """
    schema = pa.schema([("id", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("lines", pa.int32()), ("name", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, digest, text in zip(batch.column("id").to_pylist(), batch.column("digest").to_pylist(), text_bytes(batch.column("text"))):
                for lines, starts, names in run_names(text):
                    n = len(names)
                    if n:
                        parts.append((np.full(n, key), np.full(n, digest), starts.astype(np.int32), np.full(n, lines, dtype=np.int32), names.view(np.int64)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], schema=schema)

    runs = packed(docs).select("id", "digest", F.col("row.text").alias("text")).mapInArrow(
        run, "id bigint, digest bigint, start int, lines int, name bigint")
    place = F.struct("id", "digest", "start")
    repeated = runs.groupBy("lines", "name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    return runs.join(repeated, ["lines", "name"]).where(place > F.col("first")).select(
        "id", "digest", "start", "lines", F.col("first.id").alias("first_id"))


def _cut(text: pd.Series, runs: pd.Series, again: pd.Series) -> pd.DataFrame:
    def one(value: str | None, found: np.ndarray | None, repeated: bool) -> tuple:
        lines = (value or "").split("\n")
        spoken = [i for i, x in enumerate(lines) if x.encode().strip()]
        gone, longest = set(), 0
        if repeated and (len(spoken) > 1 or any(is_long(lines[i].encode().strip()) for i in spoken)):
            gone, longest = set(spoken), len(spoken)
        elif found is not None:
            covered = np.zeros(len(spoken), dtype=bool)
            for item in found:
                covered[item["start"]:item["start"] + item["lines"]] = True
            gone = {spoken[i] for i in np.flatnonzero(covered)}
            edges = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0]))))
            longest = int((edges[1::2] - edges[::2]).max())
        left = value if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        return left, len(spoken), len(gone), longest

    return pd.DataFrame([one(*x) for x in zip(text, runs, again)], columns=["text", "n_lines", "n_removed", "longest_run"])


def _cut_documents(docs: DataFrame) -> DataFrame:
    runs = repeated_runs(docs).groupBy("id", "digest").agg(F.collect_list(F.struct("start", "lines")).alias("runs"))
    copies = Window.partitionBy("id", "digest").orderBy("id")
    numbered = packed(docs).join(runs, ["id", "digest"], "left").withColumn("again", F.row_number().over(copies) > 1)
    cut = F.pandas_udf(_cut, "text string, n_lines int, n_removed int, longest_run int")
    return numbered.select("row", cut(F.col("row.text"), F.col("runs"), F.col("again")).alias("cut"))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Every document without later copies of repeated long lines and runs of two lines or more.

    Returns doc_id, n_lines (lines with a word), n_removed, longest_run (the longest row of
    lines removed) and text. The first copy is that with the least doc_id, then the least
    line. Short single lines stay, as do lines without a word. Null texts stay null and
    empty ones empty; of repeated rows, one keeps its lines. An empty table gives an empty
    result.
    """
    return _cut_documents(docs).select("row.doc_id", "cut.n_lines", "cut.n_removed", "cut.longest_run", "cut.text")


def documents_without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The same with the columns of ``docs``; documents that lose all their lines go."""
    rows = _cut_documents(docs).where("cut.n_removed < cut.n_lines or cut.n_removed = 0")
    return rows.select(*with_text(F.col("row"), docs.columns, F.col("cut.text")))


def line_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return deduplicate_lines(read_documents(spark, root))
