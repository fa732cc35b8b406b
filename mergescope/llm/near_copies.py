"""Near copies of documents by SimHash fingerprints and pivot distance tables.

Every text becomes a 64-bit fingerprint of its shingles. Two fingerprints that differ in
at most four bits are linked, and documents connected by links form one group.

Finding the links: cut into six blocks, two such fingerprints agree on two blocks at
least, so every pair meets in one of the fifteen tables that are keyed by two blocks.
Within a table's bucket, distances to a set of reference fingerprints (the pivots) are
computed once per fingerprint. By the triangle inequality, a pair whose distances to any
pivot differ by more than four bits can't be linked, so it is discarded by its largest
difference; the survivors are compared bit by bit.

Only distinct fingerprints take part, eight bytes each, so exact copies cost one row. In
a bucket full of near copies, each fingerprint is compared with those not yet reached from
another one, which settles most of them in the first step; no list of all pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.components import connected_components
from mergescope.llm.text import packed, read_documents, text_bytes
from mergescope.session import ensure_checkpoint_dir, shuffle_partitions

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Six blocks of 10 or 11 bits. Four differing bits touch four of them at most.
_EDGES = [0, 11, 22, 33, 44, 54, 64]
_BLOCKS = [((1 << (end - start)) - 1) << start for start, end in zip(_EDGES, _EDGES[1:])]
TABLE_MASKS = np.array([a | b for a, b in combinations(_BLOCKS, 2)], dtype=np.uint64)
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
# Buckets up to this size are compared pair by pair, all of a task's in one go.
SMALL_BUCKET = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles, repeats included; 0 without words.

    A bit is set if it is set in over half of the shingles' hashes. A text shorter than a
    shingle counts as one.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:max(1, len(words) - shingle_words + 1)]
    ends = ends[shingle_words - 1:] - 1 if len(words) >= shingle_words else ends[-1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        octets = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, digest, doc_id, fingerprint) per document; the fingerprint as a signed BIGINT."""
    schema = pa.schema([("id", pa.int64()), ("digest", pa.int64()), ("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))], dtype=np.uint64)
            columns = [batch.column(n) for n in ("id", "digest", "doc_id")] + [pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    keyed = packed(docs).select("id", "digest", F.col("row.doc_id").cast("bigint").alias("doc_id"), F.col("row.text").alias("text"))
    return keyed.mapInArrow(run, "id bigint, digest bigint, doc_id bigint, fingerprint bigint")


def bucket_links(table: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Links (n x 2) between fingerprints of the same bucket, enough to connect all that are near.

    Each of ``prints`` (unsigned) is in the bucket of ``table`` that its masked bits name.
    """
    keys = prints & TABLE_MASKS[table]
    order = np.lexsort((prints, keys, table))
    table, keys, prints = table[order], keys[order], prints[order]
    fresh = np.ones(len(prints), dtype=bool)
    fresh[1:] = (table[1:] != table[:-1]) | (keys[1:] != keys[:-1])
    starts = np.flatnonzero(fresh)
    sizes = np.diff(np.append(starts, len(prints)))
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    found = []

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of positions the pivots don't discard and that differ in few bits."""
        passed = np.flatnonzero(np.abs(distances[a] - distances[b]).max(axis=1) <= max_bits)
        near_ones = passed[np.bitwise_count(prints[a[passed]] ^ prints[b[passed]]) <= max_bits]
        found.append(np.column_stack((prints[a[near_ones]], prints[b[near_ones]])))
        return near_ones

    after = np.repeat(starts + sizes, sizes) - np.arange(len(prints)) - 1  # later members of the bucket
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for step in range(1, SMALL_BUCKET):
        first = np.flatnonzero(small & (after >= step))
        if len(first):
            near(first, first + step)
    for bucket in np.flatnonzero(sizes > SMALL_BUCKET):
        waiting = np.arange(starts[bucket], starts[bucket] + sizes[bucket])
        while len(waiting) > 1:
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                hits = near(np.full(len(waiting), reached.pop()), waiting)
                reached.extend(waiting[hits])
                waiting = np.delete(waiting, hits)
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), dtype=np.uint64)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``fingerprint``."""
    if max_bits > 4:
        raise ValueError("six blocks, two of which agree, find differences of four bits at most")
    keys = F.array(*[F.struct(F.lit(i).cast("tinyint").alias("table"), F.col("fingerprint").bitwiseAND(F.lit(int(m))).alias("key"))
                     for i, m in enumerate(TABLE_MASKS.view(np.int64))])
    spread = prints.select("fingerprint", F.explode(keys).alias("at")).select("fingerprint", "at.table", "at.key")
    buckets = spread.repartition(shuffle_partitions(prints.sparkSession), "table", "key").select("fingerprint", "table")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False)) for b in batches]
        if parts:
            links = bucket_links(np.concatenate([t for _, t in parts]),
                                 np.concatenate([p for p, _ in parts]).view(np.uint64), max_bits).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return buckets.mapInArrow(run, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns, per input row: doc_id, fingerprint (16 hexadecimal digits), component_id (the
    least doc_id of its group), and group (a number for the group), id and digest, which
    are keys. Null and empty texts have the fingerprint zero and are linked like any
    other; a null doc_id is in a group but never names one, so a group of only such rows
    has a null component_id. Repeated rows are in the same group. An empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    components = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    names = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    grouped = grouped.join(names, "group").select("fingerprint", "group", "component_id")
    return marked.join(grouped, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group", "id", "digest")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one left of each group of near copies: that with the least doc_id."""
    groups = near_copy_groups(docs, shingle_words, max_bits)
    kept = groups.groupBy("group").agg(F.min(F.struct("id", "digest")).alias("first")).select("first.*")
    # Equal rows share their keys; only one of them stays.
    return packed(docs).join(kept, ["id", "digest"]).dropDuplicates(["id", "digest"]).select("row.*")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copy_groups(read_documents(spark, root)).select("doc_id", "fingerprint", "component_id")
