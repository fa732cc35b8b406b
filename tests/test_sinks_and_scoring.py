"""Report sinks round-trip exactly, and both scoring paths give the same polarity."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mergescope.functions.scorers import LengthScorer
from mergescope.operators import scoring
from mergescope.plans.features import FeatureBuilder
from mergescope.sources import sinks
from tests.conftest import data_dir


def test_csv_round_trip(spark):
    df = spark.createDataFrame([("A_baseline_time", "time", 0.61, None), ("E_agent_repo_agst", "agst", 0.7, 0.01)],
                               "model string, cv_type string, gb_auc_mean double, gb_auc_std double")
    out = tempfile.mkdtemp(prefix="csv-")
    sinks.write_csv(df, os.path.join(out, "report"))
    files = glob.glob(os.path.join(out, "report", "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "model,cv_type,gb_auc_mean,gb_auc_std"
    back = spark.read.option("header", True).schema(df.schema).csv(os.path.join(out, "report"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_record_round_trip(spark):
    df = spark.createDataFrame([(10, 0.5, None, "émoji ✅")], "n bigint, rate double, missing double, note string")
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "record")
    sinks.write_json_record(df, out)
    with open(glob.glob(os.path.join(out, "*.json"))[0], encoding="utf-8") as fh:
        rec = json.loads(fh.readline())
    assert rec == {"n": 10, "rate": 0.5, "missing": None, "note": "émoji ✅"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_python_batches_match_jvm_scoring(spark, folder):
    fb = FeatureBuilder(spark, data_dir(folder))
    texts = scoring.texts_to_score(fb.corpus)
    jvm = scoring.score_texts(texts, LengthScorer()).select("text_key", F.col("polarity").alias("a"))
    py = scoring.score_texts(texts, LengthScorer(batch_size=7), use_python=True).select(
        "text_key", F.col("polarity").alias("b"))
    joined = jvm.join(py, "text_key", "full_outer").collect()
    assert len(joined) == texts.count()
    assert all(r["a"] is not None and r["b"] is not None and abs(r["a"] - r["b"]) < 1e-12 for r in joined)


def test_hot_digest_split_matches_brute_force(spark):
    # Made-up comments: "LGTM" sits on most pull requests, "nit" is hot but has no
    # score, and a few texts appear once.
    rows = [("c", pr, "LGTM") for pr in range(40)] + [("c", pr, "LGTM") for pr in range(5)]
    rows += [("c", pr, "nit") for pr in range(0, 40, 2)]
    rows += [("c", 1, "looks off"), ("c", 2, "please rebase"), ("c", None, "LGTM"), ("c", 3, "thanks!")]
    corpus = spark.createDataFrame(rows, "source string, pr_id bigint, body string")
    texts = {"LGTM": 0.5, "looks off": -0.25, "please rebase": 0.0, "thanks!": 1.0}
    scores = spark.createDataFrame([(t, p) for t, p in texts.items()], "body string, polarity double").select(
        scoring.text_key("body").alias("text_key"), "polarity")
    want = {}
    for _, pr, body in rows:
        if pr is not None:
            want.setdefault(pr, []).append(texts.get(body))
    for share in (0.2, 1e-4, 1.0):
        got = {r["id"]: (r["sent_rb"], r["n_comments"]) for r in scoring.comment_polarity(corpus, scores, share).collect()}
        assert set(got) == set(want)
        for pr, vals in want.items():
            known = [v for v in vals if v is not None]
            # SQL sums skip a missing score, the count does not: sum(known) / len(known).
            expect = None if not known else sum(known) / len(known)
            assert got[pr][1] == len(vals)
            assert (got[pr][0] is None and expect is None) or got[pr][0] == pytest.approx(expect)
