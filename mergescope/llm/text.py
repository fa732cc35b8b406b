"""Reading documents and looking at their words.

A word is a run of characters other than the space and the control characters from
tab to carriage return. Python's ``bytes.split()`` splits on exactly these, and
``bytes.lower()`` lower-cases A-Z only, so task code works on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` under ``root``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column, empty for null."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of several texts in a row, lower-cased unless told otherwise.

    Returns a number for each word, the distinct words by number (one of them may be empty
    and unused), and where each text starts, with the end of the last.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.cast(pa.binary())
    filled = (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)[codes]  # texts that start or end with white space
    return codes[filled], words, np.concatenate(([0], np.cumsum(filled)))[lists.offsets.to_numpy()]


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words given as bytes."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False)), dtype=np.uint64, count=len(words))


def packed(docs: DataFrame) -> DataFrame:
    """Every row as one struct ``row``, with keys ``id`` and ``digest`` of its content.

    Packing keeps the input's own column names out of the way of the columns that a
    join adds. Rows equal in doc_id, source and text share their keys. A null doc_id
    counts as -1 in the key only.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("id"),
        F.xxhash64("text", "source").alias("digest"),
        F.struct("*").alias("row"),
    )


def with_text(row: Column, columns: list[str], text: Column) -> list[Column]:
    """The columns of a packed row with another text, and n_chars to match if there is one."""
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return [changed.get(c, row[c]).alias(c) for c in columns]


def record_batches(rows: Iterator[dict[str, list]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow record batches from dictionaries of equally long columns."""
    for columns in rows:
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
