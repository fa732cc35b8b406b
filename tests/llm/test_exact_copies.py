"""Exact copies against grouping in Python, on small invented rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mergescope.llm import exact_copies

SCHEMA = "doc_id bigint, text string, lang string, digest string, stays int"
ROWS = [
    (5, "one two\nthree", "en", "clash", 1), (3, "onetwothree", "en", None, None), (9, "one  two\r\nthree", None, None, None),
    (2, "onetwothreE", "en", None, None), (7, None, "en", None, None), (1, "", "en", None, None), (8, " \t\x0b\x0c", "en", None, None),
    (4, "no break", "en", None, None), (6, "nobreak", "en", None, None), (None, "onetwothree", "en", None, None),
    (10, "same", "en", "twice", 1), (10, "same", "en", "twice", 1), (11, "long " * 50_000, "en", None, None), (12, "long" * 50_000, "en", None, None),
]


def expected(rows):
    """{(doc_id, digest): (doc_id that stays, group size)}, and how many rows stay."""
    groups = defaultdict(list)
    plain = lambda text: "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
    for doc_id, text, *_ in rows:
        groups[plain(text)].append((-len(text or ""), doc_id is None, doc_id))
    found = {(doc_id, hashlib.sha256(plain(text).encode()).hexdigest()): (min(groups[plain(text)])[2], len(groups[plain(text)]))
             for doc_id, text, *_ in rows}
    return found, len(groups)


def summary(found):
    rows = found.select("doc_id", F.lower(F.hex("digest")).alias("digest"), F.col("stays.doc_id").alias("keep"), "copies",
                        (F.col("place") == F.col("stays")).alias("kept")).collect()
    return {(r["doc_id"], r["digest"]): (r["keep"], r["copies"]) for r in rows}, sum(r["kept"] for r in rows), len(rows)


@pytest.fixture
def documents(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path)
    return path


def test_longest_then_least_id_stays(spark, documents, tmp_path):
    want, groups = expected(ROWS)
    assert summary(exact_copies.exact_copies(spark, documents, str(tmp_path / "state"))) == (want, groups, len(ROWS))


def test_texts_that_share_a_digest_are_told_apart(spark, documents, tmp_path):
    few_values = lambda content: F.unhex(F.lpad(F.hex(F.length(content) % 2), 2, "0"))
    weak = exact_copies.exact_copies(spark, documents, str(tmp_path / "weak"), digest=few_values)
    strong = exact_copies.exact_copies(spark, documents, str(tmp_path / "strong"))
    groups = lambda found: sorted(map(str, found.select("doc_id", "place", "stays", "copies").collect()))
    assert groups(weak) == groups(strong)


def test_later_files_meet_all_that_came_before(spark, documents, tmp_path):
    state = str(tmp_path / "state")
    exact_copies.take_in(spark, documents, state, files_per_batch=1)
    later = [(20, "one two  three !", "en", None, None), (21, "one   two   three", "en", None, None), (0, None, "en", None, None)]
    spark.createDataFrame(later, SCHEMA).write.mode("append").parquet(documents)
    want, groups = expected(ROWS + later)
    assert summary(exact_copies.exact_copies(spark, documents, state)) == (want, groups, len(ROWS) + len(later))


def test_rows_that_stay_keep_their_columns(spark, documents, tmp_path):
    kept = exact_copies.documents_without_copies(spark, documents, str(tmp_path / "state"))
    assert kept.columns == ["doc_id", "text", "lang", "digest", "stays"]
    rows = kept.collect()
    assert len(rows) == expected(ROWS)[1] and {r["doc_id"] for r in rows} >= {9, 2, 8, 4, 6, 10, 11}


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    assert exact_copies.exact_copies(spark, path, str(tmp_path / "state")).count() == 0
