"""The stored feature table keeps exact texts, shows only complete versions and feeds the models."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mergescope.plans import models
from mergescope.sources import sinks, tables
from tests.conftest import data_dir
from tests.test_models import SMALL


def test_agents_keep_their_exact_text_and_half_written_versions_are_ignored(spark, tmp_path):
    path = str(tmp_path / "features")
    agents = spark.createDataFrame([(1, ""), (2, "007"), (3, "7"), (4, None)], "id bigint, agent string")
    assert sinks.write_feature_table(agents, path, {"task_fix": "task_fix"}) == 0
    # A version whose writer was lost before it committed: files, but no _SUCCESS.
    agents.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch-1-lost")
    assert not os.path.exists(f"{path}/batch-1-lost/_SUCCESS")
    table, columns = sinks.read_feature_table(spark, path)
    assert {r["id"]: r["agent"] for r in table.collect()} == {1: "", 2: "007", 3: "7", 4: None}
    assert columns == {"task_fix": "task_fix"}
    stored = tables.complete_batches(spark, path)[0].removeprefix("file:")
    assert any(name.startswith("id_bucket=") for name in os.listdir(stored))
    one = table.where((F.col("id") == 2) & (F.col("id_bucket") == sinks.id_bucket()))
    assert [r["agent"] for r in one.collect()] == ["007"]


def test_a_table_without_rows_keeps_its_columns(spark, tmp_path):
    path = str(tmp_path / "features")
    sinks.write_feature_table(spark.createDataFrame([], "id bigint, agent string"), path, {})
    table, columns = sinks.read_feature_table(spark, path)
    assert table.columns == ["id", "agent", "id_bucket"] and table.count() == 0 and columns == {}


def test_a_batch_is_stored_once_and_merging_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "counts")

    def add(parts):
        return parts.groupBy("k").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    for number in [0, 1, 1, 2, 3, 4]:
        tables.add_part(spark.createDataFrame([("a", 1), (None, number)], "k string, n bigint"), path, number, add)
    assert list(tables.complete_batches(spark, f"{path}/merged-1")) == [1, 3]
    assert list(tables.complete_batches(spark, f"{path}/merged-2")) == [3]
    assert len(tables.part_folders(spark, path)) == 2 and len(tables.part_folders(spark, path, below=3)) == 2
    for below, total in [(None, 5), (4, 4), (3, 3), (2, 2), (1, 1)]:
        got = {r["k"]: r["n"] for r in tables.read_parts(spark, path, add, below).collect()}
        assert got == {"a": total, None: sum(range(total))}


def test_models_read_a_table_written_earlier(spark, tmp_path):
    root, path = data_dir("sf0.001"), str(tmp_path / "features")
    first = models.ModelData(spark, root, SMALL)
    first.builder.store(path)
    second = models.ModelData(spark, "/no/such/folder", SMALL, features=path)
    columns = first.features("G_oracle_agst")
    assert second.features("G_oracle_agst") == columns
    wanted, got = ({r["id"]: (r["features"], r["fold_time"], r["fold_agst"]) for r in d.matrix(columns).collect()} for d in (first, second))
    assert got == wanted and len(got) > 0
