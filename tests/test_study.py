"""The whole study writes every report and returns the run record."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import numpy as np
import pytest
from mergescope.sources.catalog import MissingInputError, load_tables
from tests.conftest import data_dir

RUN_RECORD_COUNTS_SQL = """
SELECT COUNT(*)::BIGINT AS n_pull_requests, AVG((merged_at IS NOT NULL)::INT) AS merge_rate,
  COUNT(DISTINCT repo_id)::BIGINT AS n_repositories, COUNT(DISTINCT agent)::BIGINT AS n_agents
FROM pull_request
"""


def test_missing_column_is_named(spark, tmp_path):
    root = data_dir("sf0.01")
    bad = str(tmp_path / "bad")
    spark.read.parquet(os.path.join(root, "pr_reviews.parquet")).drop("user").write.parquet(
        os.path.join(bad, "pr_reviews.parquet"))
    with pytest.raises(MissingInputError, match="user"):
        load_tables(spark, bad, ["pr_reviews"])
    with pytest.raises(MissingInputError, match="pr_commits"):
        load_tables(spark, bad, ["pr_commits"])
