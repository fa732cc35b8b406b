"""Forecasts learn from the past only, and a stored model scores as the one that was fitted."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import numpy as np
import pytest

from mergescope.functions.scorers import TokenWeightScorer
from mergescope.plans import forecast
from mergescope.plans.config import DEFAULT_CONFIG
from mergescope.plans.features import FeatureBuilder
from tests.conftest import data_dir

FEW_TREES = {"trees": 15, "depth": 3, "learning_rate": 0.2, "subsample": 0.8, "min_rows_per_leaf": 3, "seed": 1}


def invented_prs() -> list[tuple]:
    """PRs of four months whose size tells their outcome."""
    rng, rows = random.Random(8), []
    for i in range(240):
        created = dt.datetime(2025, 1 + i // 60, rng.randint(1, 28), rng.randint(0, 23))
        size = rng.random()
        decided = created + dt.timedelta(days=rng.choice([0, 3, 40])) if rng.random() < 0.9 else None
        rows.append((i, created, decided, int(size + rng.gauss(0, 0.2) > 0.5), size, rng.random()))
    return rows + [(999, None, dt.datetime(2025, 1, 2), 1, 0.1, None)]


def validate(spark, rows):
    prs = spark.createDataFrame(rows, "id int, created_at timestamp, decided_at timestamp, label int, size double, noise double")
    found = forecast.forward_validation(prs, FEW_TREES, {"size": ["size"], "noise": ["noise"]})
    return {(r["month"].month, r["feature_set"]): tuple(r)[2:] for r in found.collect()}


def test_months_learn_from_what_was_decided_before(spark):
    rows = invented_prs()
    got = validate(spark, rows)
    assert set(got) == {(m, name) for m in (2, 3, 4) for name in ("size", "noise")}
    for (month, name), (n_train, n_test, rate, auc) in got.items():
        start = dt.datetime(2025, month, 1)
        tested = [r for r in rows if r[1] and r[1].month == month]
        assert n_train == sum(1 for r in rows if r[1] and r[2] and r[1] < start and r[2] < start)
        assert n_test == len(tested) and rate == pytest.approx(sum(r[3] for r in tested) / len(tested))
        assert auc > 0.8 if name == "size" else auc < 0.75


def test_later_outcomes_change_nothing(spark):
    """With all outcomes of PRs opened in April turned round, earlier months and April's model stay the same."""
    before = validate(spark, invented_prs())
    turned = [(*r[:3], 1 - r[3] if r[1] and r[1].month == 4 else r[3], *r[4:]) for r in invented_prs()]
    after = validate(spark, turned)
    assert {k: v for k, v in after.items() if k[0] < 4} == {k: v for k, v in before.items() if k[0] < 4}
    assert after[4, "size"][3] == pytest.approx(1 - before[4, "size"][3])


def test_open_prs_are_ranked_by_a_stored_model(spark, tmp_path):
    config = replace(DEFAULT_CONFIG, primary=replace(DEFAULT_CONFIG.primary, trees=20, depth=3))
    frame = forecast.forecast_frame(FeatureBuilder(spark, data_dir("sf0.01"), config)).persist()
    path = str(tmp_path / "model")
    forecast.fit_forecast(frame, path, config)
    ranked = forecast.rank_open(frame, path).collect()
    assert {r["id"] for r in ranked} == {r["id"] for r in frame.where("is_open").select("id").collect()}
    by_repository = {}
    for r in sorted(ranked, key=lambda r: (-r["score"], r["id"])):
        by_repository.setdefault(r["repo_id"], []).append(r["rank"])
        assert 0 <= r["score"] <= 1
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in by_repository.values())
    assert forecast.rank_open(frame.where("NOT is_open"), path).count() == 0


def test_tokens_are_the_longest_that_fit():
    scorer = TokenWeightScorer({"good": (0, 0, 1.5), " good": (0, 0, 2.0), "go": (1.0, 0, 0), " ": (0, 0.5, 0), "d": (0, 0.1, 0)}, max_length=4)
    assert scorer.tokens("good goodgo x dd") == ["good", " good", "go", " "]
    assert scorer.tokens("ü\ngod") == ["go", "d"] and scorer.tokens("") == []
    assert scorer.score_batch(["good good", "?", "god"]).tolist() == [[0, 0, 3.5], [0, 0, 0], [1.0, 0.1, 0]]
