"""Tables stored as numbered Parquet batches, each written once.

A batch is a folder ``<path>/batch-<number>-<random>``. It counts from the moment Spark's
committer has put ``_SUCCESS`` beside its files, so readers never see half a batch. What a
failed attempt left is ignored, and a batch that is already there is not written again: a
micro-batch or a batch of arrivals that is rerun after a failure is applied exactly once.
Nothing is overwritten or deleted.

Two kinds of tables are built on this. In a versioned table, each batch holds the whole
table (``latest``). In a table of parts, each batch holds only its own rows, and ``combine``
brings the rows of one key together on reading (``add_part``, ``read_parts``), so that
writing a batch costs as much as the batch is large. Every so many parts are merged into a
larger one, every so many of those into a still larger one, and so on: a row is written
again only once per level, and a reader opens few folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# So many parts are merged into one of the next level, which readers take in their place.
PARTS_PER_MERGE = 50


def complete_batches(spark: SparkSession, path: str, below: int | None = None) -> dict[int, str]:
    """Folders of the complete batches under ``path`` by number, ascending."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(status.getPath().getParent().toString() for status in found)
    batches = {int(folder.rsplit("/", 1)[1].split("-")[1]): folder for folder in folders}
    return {number: batches[number] for number in sorted(batches) if below is None or number < below}


def write_batch(rows: DataFrame, path: str, number: int, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as batch ``number`` unless that is there already; return what is stored."""
    spark = rows.sparkSession
    folder = complete_batches(spark, path).get(number)
    if folder is None:
        folder = f"{path.rstrip('/')}/batch-{number}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def latest(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The newest version of a table (optionally the newest below ``below``), or None."""
    batches = complete_batches(spark, path, below)
    return spark.read.parquet(batches[max(batches)]) if batches else None


def part_folders(spark: SparkSession, path: str, below: int | None = None, after: int = -1) -> list[str]:
    """The folders that together hold each part with ``after`` < number < ``below`` once, largest first."""
    levels = [complete_batches(spark, path, below)]
    while levels[-1]:
        levels.append(complete_batches(spark, f"{path.rstrip('/')}/merged-{len(levels)}", below))
    folders, covered = [], []
    for level in reversed(range(len(levels))):
        size = PARTS_PER_MERGE ** level
        for number, folder in levels[level].items():
            if number - size >= after and not any(first <= number <= last for first, last in covered):
                folders.append(folder)
                if level:
                    covered.append((number - size + 1, number))
    return folders


def _read_folders(spark: SparkSession, folders: list[str], schema: StructType | str | None) -> DataFrame:
    if schema is None:
        return spark.read.parquet(*folders)
    # Spark finds the partitions of one root folder at a time.
    return reduce(DataFrame.unionByName, [_partitioned_part(spark, folder, schema if isinstance(schema, str) else schema.json()) for folder in folders])


@lru_cache(maxsize=1_000)
def _partitioned_part(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A complete part; as it never changes, its partitions are listed only once, which takes a job each time."""
    return spark.read.schema(StructType.fromJson(json.loads(schema)) if schema.startswith("{") else schema).parquet(folder)


def read_parts(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame],
               below: int | None = None, schema: StructType | str | None = None) -> DataFrame | None:
    """The rows of all parts (optionally of those below ``below``), combined by key, or None.

    Partitioned parts need a ``schema``, as one without rows has no file to take it from.
    """
    folders = part_folders(spark, path, below)
    return combine(_read_folders(spark, folders, schema)) if folders else None


def add_part(rows: DataFrame, path: str, number: int, combine: Callable[[DataFrame], DataFrame],
             partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``rows`` as part ``number``; return them as stored.

    ``combine`` also merges parts, so it must keep the columns and give the same result
    whether it is applied to all parts at once or to some of them first.
    """
    spark = rows.sparkSession
    stored = write_batch(rows, path, number, partition_by)
    level, size = 1, PARTS_PER_MERGE
    while (number + 1) % size == 0:
        parts = part_folders(spark, path, number + 1, after=number - size)
        merged = combine(_read_folders(spark, parts, rows.schema if partition_by else None))
        write_batch(merged, f"{path.rstrip('/')}/merged-{level}", number, partition_by)
        level, size = level + 1, size * PARTS_PER_MERGE
    return stored
