"""Removing exact copies from a growing collection, as a stream whose state never expires.

Documents arrive as files in a folder. Texts are compared without their white space. The
stream's state, kept on the executors' disks and saved in the checkpoint folder, has one
entry per distinct text: its SHA-256 digest, how often it came, and which row stays, by its
doc_id and by where its content lies (file and row). A later run with the same folder reads
new files only and finds copies of everything that came before.

A digest that came more than once is a hit, and hits are checked byte by byte: texts that
share a digest but differ are told apart by their full content. Everything runs as
DataFrame operations. Copies are counted where they are read before anything is shuffled,
so a text that makes up a third of all rows gathers nowhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.session import scratch_path
from mergescope.sources import tables
from mergescope.streaming.timeline import run_to_end, stream_source

SPACES = " \t\n\x0b\x0c\r"
FILES_PER_BATCH = 1_000
# Hits are looked for by a part of their digest with so many values, so that their list fits
# every executor however many there are; it may let other texts through to the check.
SLOTS = 2**20

# State goes to RocksDB, which would otherwise reserve some megabytes of disk ahead for every partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_spaces(text: Column) -> Column:
    """A text without white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _content(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(doc_id, digest, content, place): the least place of equal texts is that of the row that stays."""
    content = without_spaces(F.col("text"))
    place = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"),
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select("doc_id", digest(content).alias("digest"), content.alias("content"), place.alias("place"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start meanwhile keep their state on disk."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _latest(entries: DataFrame) -> DataFrame:
    """One entry per digest: its count only grows, and the place of the row that stays only falls."""
    return entries.groupBy("digest").agg(F.min("stays").alias("stays"), F.max("copies").alias("copies"))


def take_in(spark: SparkSession, documents: str, folder: str, digest: Callable[[Column], Column] = sha256,
            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take the files under ``documents`` that are new into the state under ``folder``.

    Returns (digest, stays, copies) for every digest that ever came.
    """
    arrivals = _content(stream_source(spark, documents, spark.read.parquet(documents).schema, files_per_batch), digest)
    state = arrivals.groupBy("digest").agg(F.min("place").alias("stays"), F.count(F.lit(1)).alias("copies"))

    def write(changed: DataFrame, number: int) -> None:
        tables.add_part(changed, f"{folder}/entries", number, _latest)

    with _state_on_disk(spark):
        query = (state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
                 .trigger(availableNow=True).start())
    run_to_end(query)
    entries = tables.read_parts(spark, f"{folder}/entries", _latest)
    return spark.createDataFrame([], state.schema) if entries is None else entries


def _mixed_digests(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """(digest) of hits whose texts aren't all the same, byte for byte."""
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS)).alias("slot")
    hits = F.broadcast(entries.where("copies > 1").select(slot).distinct())
    compared = docs.select("digest", "content", slot).join(hits, "slot", "left_semi")
    return compared.groupBy("digest").agg(F.count_distinct("content").alias("contents")).where("contents > 1").select("digest")


def exact_copies(spark: SparkSession, documents: str, folder: str, digest: Callable[[Column], Column] = sha256,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Where every row under ``documents`` belongs: doc_id, digest, place, stays and copies.

    ``stays`` is the place of the row that stays for this text, out of ``copies`` rows: the
    one with the most characters, then the least doc_id (null last), then the first in the
    files; so of repeated rows one stays. Null, empty and blank texts are equal. Other
    columns don't matter. An empty table gives an empty result. State is kept under
    ``folder``, which must serve one collection only.
    """
    scratch = scratch_path(spark, "exact-copies-check")
    take_in(spark, documents, folder, digest, files_per_batch).write.parquet(f"{scratch}/entries")
    entries = spark.read.parquet(f"{scratch}/entries")
    docs = _content(spark.read.parquet(documents), digest)
    rows = docs.select("doc_id", "digest", "place")
    _mixed_digests(docs, entries).write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    if mixed.isEmpty():
        return rows.join(entries, "digest", "left")
    told_apart = docs.join(mixed, "digest", "left_semi")
    by_content = told_apart.groupBy("digest", "content").agg(F.min("place").alias("stays"), F.count(F.lit(1)).alias("copies"))
    return (rows.join(mixed, "digest", "left_anti").join(entries, "digest", "left")
            .unionByName(told_apart.join(by_content, ["digest", "content"]).drop("content")))


def documents_without_copies(spark: SparkSession, documents: str, folder: str) -> DataFrame:
    """The rows under ``documents`` that stay, with all their columns."""
    stays = exact_copies(spark, documents, folder).where("place = stays").select("place.file", "place.row")
    rows = spark.read.parquet(documents)
    packed = rows.select(F.struct("*").alias("packed"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return packed.join(stays, ["file", "row"], "left_semi").select("packed.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays and how many there are."""
    found = exact_copies(spark, f"{root.rstrip('/')}/documents.parquet", scratch_path(spark, "exact-copies"))
    return found.select("doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("place") == F.col("stays")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
