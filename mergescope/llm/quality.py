"""Quality rules for documents: short or repetitive texts, and lines that a host repeats.

Every line is normalised and hashed, and for each host (the documents' source) the
distinct documents that hold it are counted. A line above the limit is boilerplate and is
removed; a document that keeps too few of its words without it is depleted and rejected.

Copies of a document must not make its own lines look like boilerplate, so only documents
that are unlike each other count. A sketch of a document's three-word windows tells how
many of them two documents have in common. A line is boilerplate if more documents than
the limit hold it of which no two are alike. Documents that share most of their lines are
still unlike, up to about 85% of their words; beyond that, nothing but a few words tells
them from edited copies, and they count as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.text import packed, read_documents, record_batches, text_bytes, with_text
from mergescope.operators.rollups import broadcast_if_small
from mergescope.session import ensure_checkpoint_dir, shuffle_partitions

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LINE_DOCUMENTS = 10
MIN_LEFT_PERCENT = 30
# Documents are alike if they have this share of their windows in common. A changed word changes three windows.
ALIKE = 0.75

_SYMBOLS = b"#*$%&|<>"
_NOT_IN_WORDS = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])  # white space, and all but the first byte of a character
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def line_hash(words: list[bytes]) -> int:
    """Signed hash of a line's words, whatever their case and spacing."""
    value = xxhash.xxh64_intdigest(b" ".join(words).lower())
    return value - (1 << 64) if value >> 63 else value


def _sketch(hashes: np.ndarray) -> bytes:
    """A byte for each of 128 ranges of hashes: from the least hash in it, or zero if there is none."""
    hashes = np.sort(hashes)
    ranges = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], ranges[1:] != ranges[:-1])))
    sketch = np.zeros(128, dtype=np.uint8)
    sketch[ranges[first]] = (hashes[first] >> np.uint64(20)) % np.uint64(255) + np.uint64(1)
    return sketch.tobytes()


def repeated_words(words: list[bytes]) -> tuple[int, bytes]:
    """Words in three-word windows that occur twice or more, and the sketch of the windows."""
    if len(words) < 3:
        return 0, _sketch(np.array([xxhash.xxh64_intdigest(b" ".join(words))], dtype=np.uint64))
    codes: dict[bytes, int] = {}
    code = np.array([codes.setdefault(w, len(codes)) for w in words])
    windows = (code[:-2] * len(codes) + code[1:-1]) * len(codes) + code[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in codes], dtype=np.uint64)[code]
    mixed = hashes[:-2] * _MIX[0] + hashes[1:-1] * _MIX[1] + hashes[2:] * _MIX[2]
    return int(covered.sum()), _sketch((mixed ^ (mixed >> np.uint64(29))) * _MIX[0])


def measure(text: bytes) -> dict:
    """The figures of one text that the rules need, and its lines with the words they hold."""
    words = text.split()
    n_lines, exact, lines = 0, set(), {}
    for line in text.split(b"\n"):
        if own := line.split():
            n_lines += 1
            exact.add(line)
            key = line_hash(own)
            lines[key] = lines.get(key, 0) + len(own)
    n_repeat_words, sketch = repeated_words(words)
    return {"n_words": len(words), "word_chars": len(text.translate(None, _NOT_IN_WORDS)),
            "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)), "n_dup_lines": n_lines - len(exact),
            "n_repeat_words": n_repeat_words, "sketch": sketch, "lines": list(lines), "line_words": list(lines.values())}


def _measured(docs: DataFrame) -> DataFrame:
    kept = pa.schema([("id", pa.int64()), ("digest", pa.int64()), ("doc_id", pa.int64()), ("source", pa.string())])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = pa.schema([*kept, *[(n, pa.int64()) for n in counts], ("sketch", pa.binary()), ("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t) for t in text_bytes(batch.column("text"))]
            yield from record_batches(iter([{n: batch.column(n) for n in kept.names}
                                            | {n: [x[n] for x in found] for n in schema.names if n not in kept.names}]), schema)

    keyed = packed(docs).select("id", "digest", F.col("row.doc_id").cast("bigint").alias("doc_id"),
                                F.col("row.source").cast("string").alias("source"), F.col("row.text").alias("text"))
    types = ", ".join(["id bigint, digest bigint, doc_id bigint, source string", *[f"{n} bigint" for n in counts],
                       "sketch binary, lines array<bigint>, line_words array<bigint>"])
    return keyed.mapInArrow(run, types).withColumn("number", F.monotonically_increasing_id())


def _unlike(batches: Iterator[pa.RecordBatch], max_documents: int) -> Iterator[pa.RecordBatch]:
    """For each (source, line), sketches of which no two are alike; one row without a sketch if they exceed the limit."""
    found: dict[tuple, np.ndarray | None] = {}
    for batch in batches:
        for source, line, sketch in zip(*[batch.column(n).to_pylist() for n in ("source", "line", "sketch")]):
            key = source, line
            others = found.get(key, _NO_SKETCHES)
            if others is None:
                continue
            if sketch is None:
                found[key] = None
                continue
            own = np.frombuffer(sketch, dtype=np.uint8)
            common = ((others == own) & (own > 0)).sum(axis=1)
            if not (common >= ALIKE * ((others > 0) | (own > 0)).sum(axis=1)).any():
                found[key] = np.vstack((others, own)) if len(others) < max_documents else None
    schema = pa.schema([("source", pa.string()), ("line", pa.int64()), ("sketch", pa.binary())])
    rows = ((*key, x if x is None else x.tobytes()) for key, sketches in found.items() for x in ([None] if sketches is None else sketches))
    while some := list(islice(rows, 10_000)):
        yield from record_batches(iter([dict(zip(schema.names, zip(*some)))]), schema)


_NO_SKETCHES = np.empty((0, 128), dtype=np.uint8)


def frequent_lines(lines: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(source, line) of the lines that too many documents of a source hold, copies and near copies counted once.

    ``lines`` has a row (source, line, sketch) for each line of each document. Each task
    first reduces its own rows to a few for each line, so no line is too much for one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _unlike(batches, max_documents)

    often = lines.groupBy(F.col("source").alias("of"), F.col("line").alias("common")).count().where(F.col("count") > max_documents)
    often, hint = broadcast_if_small(often.drop("count"))
    held = lines.join(hint(often), (F.col("line") == F.col("common")) & F.col("source").eqNullSafe(F.col("of"))).select("source", "line", "sketch")
    types = "source string, line bigint, sketch binary"
    dealt = held.mapInArrow(run, types).repartition(shuffle_partitions(lines.sparkSession), "source", "line")
    return dealt.sortWithinPartitions("source", "line", "sketch").mapInArrow(run, types).where("sketch is null").select("source", "line")


def assess_documents(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """Figures and verdict for every input row.

    Returns doc_id; n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words;
    base_failed (too short or too repetitive); removed (hashes of the boilerplate lines,
    null if none) and removed_words; kept; and the keys id and digest. Null and empty
    texts have no words, so they fail. A null source is a source like any other. Repeated
    rows count as copies of one document. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = _measured(docs).checkpoint()
    lines = measured.select("number", "source", "sketch", F.explode(F.arrays_zip("lines", "line_words")).alias("at")).select(
        "number", "source", "sketch", F.col("at.lines").alias("line"), F.col("at.line_words").alias("words"))
    frequent, hint = broadcast_if_small(frequent_lines(lines, max_documents).select(F.col("source").alias("of"), F.col("line").alias("common")))
    removed = lines.join(hint(frequent), (F.col("line") == F.col("common")) & F.col("source").eqNullSafe(F.col("of"))).groupBy(
        F.col("number").alias("in_number")).agg(F.collect_list("line").alias("removed"), F.sum("words").alias("removed_words"))
    joined = measured.join(removed, F.col("number") == F.col("in_number"), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    gone = F.coalesce("removed_words", F.lit(0).cast("bigint"))
    left = (F.col("n_words") - gone) * 100 >= F.col("n_words") * MIN_LEFT_PERCENT
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & left).alias("kept"), gone.alias("removed_words"), "removed", "id", "digest")


def _without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    def clean(value: str | None, hashes: np.ndarray | None) -> str | None:
        if hashes is None or value is None:
            return value
        gone = set(hashes.tolist())
        return "\n".join(x for x in value.split("\n") if not (w := x.encode().split()) or line_hash(w) not in gone)

    return pd.Series([clean(*pair) for pair in zip(text, removed)], dtype=object)


def good_documents(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """The documents that pass, without their boilerplate lines, with the columns of ``docs``."""
    passed = assess_documents(docs, max_documents).where("kept").select("id", "digest", "removed").dropDuplicates(["id", "digest"])
    without_lines = F.pandas_udf(_without_lines, "string")
    rows = packed(docs).join(passed, ["id", "digest"]).select("row", without_lines(F.col("row.text"), F.col("removed")).alias("clean"))
    return rows.select(*with_text(F.col("row"), docs.columns, F.col("clean")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return assess_documents(read_documents(spark, root)).drop("removed", "id", "digest")
