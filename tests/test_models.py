"""Model jobs with a small learner profile: shapes, laws and the logistic optimum."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergescope.plans import models
from mergescope.plans.config import BoosterParams, StudyConfig
from tests.conftest import data_dir

# Few, shallow trees: the dataflow is the same as with the study's settings.
SMALL = StudyConfig(primary=BoosterParams(4, 3, 0.1, 0.8, 10, 42), second=BoosterParams(4, 4, 0.1, 0.8, 1, 42),
                    sample_size=200)


@pytest.fixture(scope="module")
def data(spark):
    return models.model_data(spark, data_dir("sf0.01"), SMALL)


def test_ablation_shape_and_summary(data):
    cv = data.ablation.collect()
    assert len(cv) == 55
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in cv)
    comp = {r["model"]: r for r in models.model_comparison_for(data).collect()}
    assert len(comp) == 7
    assert comp["E_agent_repo_agst"]["xgb_auc_mean"] is None
    assert comp["A_baseline_time"]["xgb_auc_mean"] is not None


def test_baselines(data):
    rows = {r["model"]: r for r in models.baseline_comparison_for(data).collect()}
    assert rows["majority_class"]["auc_mean"] == pytest.approx(0.5)
    assert rows["majority_class"]["auc_std"] == pytest.approx(0.0)
    assert rows["logistic_with_roll_merge_rate"]["auc_mean"] > rows["logistic_complexity"]["auc_mean"]


def test_importance_sums_to_100(data):
    imp = models.feature_importance_for(data)
    for r in imp.groupBy("model").agg(F.sum("importance").alias("s"), F.min("importance").alias("m")).collect():
        assert r["s"] == pytest.approx(100.0, abs=1e-6)
        assert r["m"] >= 0


def test_per_agent_auc_matches_pairs(data):
    from mergescope.plans.models import MODEL_SET, _scores, primary_learner

    scores = _scores(data, MODEL_SET, primary_learner(data.config)).where("agent IS NOT NULL").collect()
    got = {r["agent"]: r["auc"] for r in models.per_agent_auc_for(data).collect()}
    for agent, auc in got.items():
        pos = [r["score"] for r in scores if r["agent"] == agent and r["is_merged"] == 1]
        neg = [r["score"] for r in scores if r["agent"] == agent and r["is_merged"] == 0]
        p, n = np.array(pos)[:, None], np.array(neg)[None, :]
        assert auc == pytest.approx(((p > n) + 0.5 * (p == n)).mean())


def test_attributions_add_up(data):
    att = models.attribution_rows_for(data)
    per = att.groupBy("model", "id").agg(F.sum("attribution").alias("s"), F.first("base_value").alias("b"),
                                          F.first("log_odds").alias("l")).collect()
    assert len(per) == 2 * 200
    assert all(abs(r["b"] + r["s"] - r["l"]) < 1e-9 for r in per)


def test_logistic_reaches_the_l2_optimum(spark):
    scored = models.logistic_scores(spark, data_dir("sf0.01"))
    design = models.model_data(spark, data_dir("sf0.01")).matrix(models.BASELINE_MODELS["logistic_with_roll_merge_rate"])
    rows = design.join(scored.select("id", "score"), "id").collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows])
    p = np.array([r["score"] for r in rows])
    # Gradient of sum(log-loss) + |w|^2 / 2 at the fitted weights; w from the scores.
    logit = np.log(p / (1 - p))
    xb = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(xb, logit, rcond=None)
    w = coef[:-1]
    grad_w = x.T @ (p - y) + w
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-3 * len(y)
    assert abs(grad_b) < 1e-3 * len(y)


FEATURE_TABLE_COUNTS_SQL = """
SELECT agent, COUNT(*)::BIGINT AS n_rows, COUNT(DISTINCT id)::BIGINT AS n_ids FROM pull_request GROUP BY agent
"""


def test_narrow_baseline_frame_gives_the_same_comparison(spark, data):
    # ``data`` is the full model frame; the standalone job reads the narrow baseline frame.
    full = {r["model"]: r for r in models.baseline_comparison_for(data).collect()}
    narrow = {r["model"]: r for r in models.baseline_comparison(spark, data_dir("sf0.01")).collect()}
    assert set(full) == set(narrow) == set(models.BASELINE_MODELS)
    for name, row in full.items():
        assert narrow[name]["auc_mean"] == pytest.approx(row["auc_mean"], abs=1e-12)
        assert narrow[name]["auc_std"] == pytest.approx(row["auc_std"], abs=1e-12)
