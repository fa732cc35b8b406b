"""Finding stretches of a text that repeat with some period, and collapsing them.

A run is a stretch of words in which words ``period`` apart are identical, as long as it can
be, and at least three periods and 24 words long. Periods are searched by octave, with
``block`` words as the scale: a document is cut into tiles that overlap by some blocks, and
every tile is solved by itself. At each block border in a tile, the Z-function tells how far
the words from there on agree with the words one period later; looking backwards likewise,
it gives a fragment of a run. Only agreements over a whole block are followed up, and those
are compared by hashes of 1, 2, 4, ... words, so the work for a document of n words grows as
n log n. Fragments are then shuffled by document and period and stitched where they overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergescope.llm.text import split_words, text_bytes
from mergescope.session import scratch_path

LEAST_WORDS, LEAST_PERIODS = 24, 3
SMALLEST_BLOCK = 8  # the least run agrees with itself over two such blocks
TILE_WORDS = 2**16
SLICE_ROWS = 500

_SOLVED = "doc_id bigint, text string, sha256 string, fragments array<struct<period:bigint,start:bigint,stop:bigint>>"
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def tiles(starts: np.ndarray, block: int) -> Iterator[list[tuple[int, int, int, int, int]]]:
    """Tiles of all texts long enough for periods of the scale ``block``, in groups to solve together.

    A tile is (text, first word, end, first border, end of borders), counted within the text:
    borders of neighbouring tiles follow each other, and words overlap by six blocks on each side.
    """
    group, words, core = [], 0, max(TILE_WORDS, 16 * block)
    sizes = np.diff(starts)
    least = max(LEAST_WORDS, LEAST_PERIODS * (block if block > SMALLEST_BLOCK else 1))
    for text in np.flatnonzero(sizes >= least).tolist():
        size = int(sizes[text])
        for border in range(0, size, core):
            tile = (text, max(0, border - 6 * block), min(size, border + core + 6 * block), border, min(size, border + core))
            if group and words + tile[2] - tile[1] > TILE_WORDS:
                yield group
                group, words = [], 0
            group.append(tile)
            words += tile[2] - tile[1]
    if group:
        yield group


def block_hashes(codes: np.ndarray, levels: int) -> list[np.ndarray]:
    """For each level k, a 64-bit hash of the 2**k words from every word on."""
    found = [codes.astype(np.uint64)]
    for level in range(levels):
        first, second = found[-1][:-(1 << level)], found[-1][1 << level:]
        mixed = (first ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9) + second
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        found.append(mixed ^ (mixed >> np.uint64(32)))
    return found


def _extend(hashes: list[np.ndarray], at: np.ndarray, period: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
    """How far from ``at`` on (or back from it) words agree with those one period later, up to ``limit``."""
    for level in range(len(hashes) - 1, -1, -1):
        step = 1 << level
        fits = at - step >= limit if back else at + step <= limit
        first = np.where(fits, at - step if back else at, 0)
        agree = fits & (hashes[level][first] == hashes[level][np.where(fits, first + period, 0)])
        at = at + agree * (-step if back else step)
    return at


def fragments(codes: np.ndarray, starts: np.ndarray, block: int, group: list[tuple[int, int, int, int, int]]) -> np.ndarray:
    """Rows (text, period, start, stop) of one group of tiles: words from start to stop equal those a period later."""
    text, first, end, border, border_end = np.array(group).T
    words = np.concatenate([codes[a:b] for a, b in zip((starts[text] + first).tolist(), (starts[text] + end).tolist())])
    hashes = block_hashes(words, block.bit_length())  # up to two blocks
    offset = np.concatenate(([0], np.cumsum(end - first)))
    tile = np.repeat(np.arange(len(text)), end - first)
    place = np.arange(len(words)) - offset[tile] + first[tile]
    at = np.flatnonzero((place % block == 0) & (place >= border[tile]) & (place < border_end[tile]))
    periods = np.arange(1 if block == SMALLEST_BLOCK else block, 2 * block)
    # The Z-function at every border for every period, as far as one block.
    own = hashes[block.bit_length() - 1]
    later = at[:, None] + periods
    inside = later + block <= offset[tile[at] + 1][:, None]
    row, column = np.nonzero(inside & (own[np.minimum(at, len(own) - 1)][:, None] == own[np.minimum(later, len(own) - 1)]))
    at, period = at[row], periods[column]
    if not len(at):
        return np.empty((0, 4), np.int64)
    tile, reach = tile[at], 4 * block - 1
    stop = _extend(hashes, at + block, period, np.minimum(offset[tile + 1] - period, at + reach))
    start = _extend(hashes, at, period, np.maximum(offset[tile], at - reach), back=True)
    order = np.lexsort((start, period, tile))
    tile, period, start, stop = tile[order], period[order], start[order], stop[order]
    new = np.flatnonzero(np.concatenate(([True], (tile[1:] != tile[:-1]) | (period[1:] != period[:-1]) | (start[1:] > stop[:-1]))))
    tile, period, start, stop = tile[new], period[new], start[new], np.maximum.reduceat(stop, new)
    long = stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    move = first[tile] - offset[tile]
    return np.stack((text[tile], period, start + move, stop + move), axis=1)[long]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fragments of every text. Texts without any get their digest here and go no further."""
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            codes, _, starts = split_words(batch.column("text"), lower=False)
            found, block = [np.empty((0, 4), np.int64)], SMALLEST_BLOCK
            while LEAST_PERIODS * block <= np.diff(starts).max(initial=0):
                found += [fragments(codes, starts, block, group) for group in tiles(starts, block)]
                block *= 2
            rows = np.concatenate(found)
            rows = rows[np.argsort(rows[:, 0], kind="stable")]
            offsets = np.searchsorted(rows[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            plain = np.diff(offsets) == 0
            texts = text_bytes(batch.column("text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([None if p else t.decode() for p, t in zip(plain, texts)], pa.string()),
                pa.array([hashlib.sha256(b" ".join(t.split())).hexdigest() if p else None for p, t in zip(plain, texts)], pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in rows[:, 1:].T], ["period", "start", "stop"])),
            ], names=["doc_id", "text", "sha256", "fragments"])


def stitched_runs(fragments: DataFrame) -> DataFrame:
    """(key, runs) from rows (key, period, start, stop), overlapping fragments of one period made one.

    A run that repeats with a period also repeats with its multiples; the least period counts.
    """
    along = Window.partitionBy("key", "period").orderBy("start", "stop")
    before = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    marked = fragments.withColumn("new", F.when(before >= F.col("start"), 0).otherwise(1))
    numbered = marked.withColumn("run", F.sum("new").over(along))
    runs = numbered.groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.select("key", "start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
    runs = runs.groupBy("key", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop what follows the first period of each run."""
    for batch in batches:
        collapsed, digests = [], []
        for text, digest, runs in zip(batch.column("text").to_pylist(), batch.column("sha256").to_pylist(), batch.column("runs").to_pylist()):
            if digest is None:
                words = text.encode().split()
                kept = np.ones(len(words), bool)
                for run in runs or []:
                    kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                text = b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])
                digest = hashlib.sha256(text).hexdigest()
            collapsed.append(text)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(collapsed, pa.string()), pa.array(digests)],
                                         names=["doc_id", "runs", "collapsed", "collapsed_sha256"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every row (doc_id, text): its runs, its text without their repeats, and that text's digest.

    ``runs`` are (start, length, period) in words, by start, then period; empty if there are
    none, and then ``collapsed`` is null, as nothing changes. Otherwise ``collapsed`` holds
    the words left, joined by a space, and ``collapsed_sha256`` is the digest of such a text in either
    case. Null and empty texts have no words; repeated rows each get their own result; a null
    doc_id stays null; other columns don't matter. An empty table gives an empty result.
    """
    path = scratch_path(docs.sparkSession, "periodic-runs")
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_solve, _SOLVED).withColumn(
        "key", F.monotonically_increasing_id()).write.parquet(path)
    solved = docs.sparkSession.read.parquet(path)
    runs = stitched_runs(solved.select("key", F.inline("fragments")))
    joined = solved.drop("fragments").join(runs, "key", "left").select("doc_id", "text", "sha256", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
    return joined.mapInArrow(_collapse, f"doc_id bigint, runs {_RUNS}, collapsed string, collapsed_sha256 string")
