"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again:

1. documents that are too short, too repetitive or mostly boilerplate go;
2. later copies of repeated runs of lines are deleted;
3. one document of each group of near copies stays;
4. the sources are mixed to their target weights;
5. the result is packed into sequences of the permitted lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergescope.llm.mixture import mixed_documents
from mergescope.llm.near_copies import without_near_copies
from mergescope.llm.packing import pack_documents
from mergescope.llm.quality import good_documents
from mergescope.llm.repeated_lines import documents_without_repeated_lines
from mergescope.llm.text import read_documents
from mergescope.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality rules."""
    return good_documents(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines."""
    return documents_without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` under ``sf_dir`` through all stages."""
    docs, folder = read_documents(spark, sf_dir), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
