"""The feature lists of all seven models, and the order of the ranked reports."""

from __future__ import annotations

from mergescope.plans import models
from mergescope.plans.features import feature_sets
from tests.conftest import data_dir
from tests.test_models import SMALL


def test_all_seven_feature_lists():
    d = ["log_additions", "log_deletions", "log_changes", "log_num_files", "delta_complexity", "commit_count",
         "complexity_score", "roll_merge_rate", "prev_is_merged", "prev_sentiment", "roll_sentiment"]
    e = d + ["agent_global_rate", "agent_task_rate", "repo_log_stars", "repo_log_forks"]
    f = e + ["user_followers", "follower_ratio", "has_linked_issue", "title_len", "body_len", "title_words", "has_body",
             "has_emoji", "prev_reviewer_cnt", "day_of_week", "hour_of_day", "is_weekend", "event_review_requested"]
    g = f + ["approved_count", "has_approval", "reviewer_count", "was_revised", "pr_comment_count"]
    tasks = ["task_docs", "task_fix"]
    assert feature_sets(tasks) == {
        "A_baseline_time": (["complexity_score"], "time"),
        "B_history_time": (["complexity_score", "roll_merge_rate", "prev_is_merged"], "time"),
        "C_sentiment_time": (["complexity_score", "roll_merge_rate", "prev_is_merged", "prev_sentiment", "delta_complexity"], "time"),
        "D_real_churn_time": (d + tasks, "time"),
        "E_agent_repo_agst": (e + tasks, "agst"),
        "F_context_user_agst": (f + tasks, "agst"),
        "G_oracle_agst": (g + tasks, "agst"),
    }


def test_attributions_are_ranked_by_their_mean_size(spark):
    # Feature k has attributions k and -k, so its mean size is k; f07 and f08 tie.
    rows = [(model, f"f{k:02}", sign * (7.0 if k == 8 else float(k))) for model in ("D", "F") for k in range(25) for sign in (1, -1)]
    found = models.summarize_attributions(spark.createDataFrame(rows, "model string, feature string, attribution double")).collect()
    wanted = [f"f{k:02}" for k in [*range(24, 8, -1), 7, 8, 6, 5]]
    for model in ("D", "F"):
        own = sorted((r["rank"], r["feature"], r["mean_abs_attribution"]) for r in found if r["model"] == model)
        assert [r[0] for r in own] == list(range(1, 21)) and [r[1] for r in own] == wanted
        assert own[0][2] == 24 and own[16][2] == own[17][2] == 7


def test_importance_and_agents_come_in_order(spark):
    data = models.model_data(spark, data_dir("sf0.001"), SMALL)
    importance = models.feature_importance_for(data).collect()
    assert {r["model"] for r in importance} == set(models.IMPORTANCE_SETS)
    for model in models.IMPORTANCE_SETS:
        own = [r for r in importance if r["model"] == model]
        assert sorted(r["feature"] for r in own) == sorted(data.features(model))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r["importance"], r["feature"]))
    agents = [r["agent"] for r in models.per_agent_auc_for(data).collect()]
    assert agents == sorted(agents) and len(agents) == len(set(agents)) > 0
