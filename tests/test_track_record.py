"""Point-in-time records, fair agent rates and the join audit on small invented tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from mergescope.operators.track_record import known_outcomes
from mergescope.plans import audit, reports
from tests.conftest import data_dir

PRS = "id bigint, repo_id bigint, agent string, user_id bigint, created_at timestamp, merged_at timestamp, closed_at timestamp, title string, body string"


def at(hour: float | None) -> dt.datetime | None:
    return None if hour is None else dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)


def test_only_earlier_decisions_are_known(spark):
    # In one repository, P is merged at 3 and Q closed unmerged at 5. The others are opened at 5, 6 and at no known time.
    rows = [("P", 1, 0, 3, 1), ("Q", 1, 1, 5, 0), ("at 5", 1, 5, None, 0), ("at 6", 1, 6, None, 0), ("untimed", 1, None, 4, 1), ("alone", None, 9, None, 0)]
    prs = spark.createDataFrame(rows, "id string, key int, created int, decided int, merged int")
    got = {r["id"]: (r["repo_known_prs"], r["repo_known_merge_rate"]) for r in known_outcomes(prs, {"repo": "key"}, "created", "decided", "merged").collect()}
    assert got == {"P": (0, None), "Q": (0, None), "at 5": (2, 1.0), "at 6": (3, pytest.approx(2 / 3)), "untimed": (0, None), "alone": (0, None)}


def test_hot_keys_ties_and_rows_decided_before_they_were_created(spark):
    rng = random.Random(4)
    some = lambda share: None if rng.random() < share else rng.randint(0, 25)
    rows = [(i % 390, rng.choice([7, 7, 7, None, 1, 2]), rng.choice(["a", "A", "", None]), some(0.1), some(0.3), rng.randint(0, 1)) for i in range(400)]
    prs = spark.createDataFrame(rows, "id int, repo int, agent string, created int, decided int, merged int").repartition(5)
    got = known_outcomes(prs, {"repo": "repo", "agent": "agent"}, "created", "decided", "merged")
    assert got.columns == [*prs.columns, "repo_known_prs", "repo_known_merge_rate", "agent_known_prs", "agent_known_merge_rate"]
    want = []
    for i, row in enumerate(rows):
        found = list(row)
        for key in (1, 2):
            known = [other[5] for j, other in enumerate(rows) if j != i and None not in (row[key], row[3], other[4])
                     and other[key] == row[key] and other[4] < row[3]]
            found += [len(known), round(sum(known) / len(known), 9) if known else None]
        want.append(tuple(found))
    rounded = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got.collect()]
    assert sorted(map(str, rounded)) == sorted(map(str, want))


def test_agents_are_compared_within_their_repositories(spark, tmp_path):
    # Repository 1 has a merged PR by A and an unmerged one by B, repository 2 a merged one by A; a PR without repository is left out.
    rows = [(1, 1, "A", 1, at(0), at(1), at(1), "", ""), (2, 1, "B", 1, at(0), None, at(1), "", ""), (3, 2, "A", 1, at(0), at(1), at(1), "", ""),
            (4, None, "B", 1, at(0), at(1), at(1), "", "")]
    spark.createDataFrame(rows, PRS).write.parquet(str(tmp_path / "pull_request"))
    got = {r["agent"]: tuple(r)[1:] for r in reports.agent_rate_given_repository(spark, str(tmp_path)).collect()}
    assert got == {"A": (2, 1.0, 0.75, pytest.approx(4 / 3)), "B": (1, 0.0, 0.5, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_and_actual_rates_have_the_same_mean(spark, folder):
    rows = reports.agent_rate_given_repository(spark, data_dir(folder)).collect()
    mean = lambda column: sum(r["n_prs"] * r[column] for r in rows) / sum(r["n_prs"] for r in rows)
    assert mean("merge_rate") == pytest.approx(mean("expected_merge_rate"))


def test_quarantine_holds_every_row_without_a_parent_unchanged(spark, tmp_path):
    root, quarantine = data_dir("odd"), str(tmp_path / "quarantine")
    report = audit.audit_joins(spark, root, quarantine).collect()
    assert len(report) == 10 and sum(r["n_orphan"] > 0 for r in report) > 1
    for r in report:
        stored = spark.read.parquet(f"{quarantine}/{r['child_table']}.{r['child_column']}")
        child = spark.read.parquet(f"{root}/{r['child_table']}.parquet")
        assert stored.schema == child.schema and stored.count() == r["n_null_key"] + r["n_orphan"]
        assert stored.exceptAll(child).isEmpty()
