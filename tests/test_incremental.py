"""A stored history takes in batches of arrivals and writes only what they change."""

from __future__ import annotations

import datetime as dt

from mergescope.plans.incremental import apply_arrivals, read_history
from mergescope.sources import tables

SCHEMA = "id bigint, repo_id bigint, created_at timestamp, merged_at timestamp"
DAY = dt.datetime(2025, 1, 1)


def pull_request(number, repo, day, merged=False):
    opened = None if day is None else DAY + dt.timedelta(days=day)
    return number, repo, opened, DAY + dt.timedelta(days=99) if merged else None


def by_hand(rows: dict) -> dict:
    """id -> (repository, merged, previous merged, mean of up to three previous), row by row."""
    out = {}
    for number, repo, opened, merged in rows.values():
        before = sorted((r for r in rows.values() if r[1] == repo and repo is not None),
                        key=lambda r: (r[2] is None, r[2] or DAY, r[0]))
        before = [int(r[3] is not None) for r in before[:[r[0] for r in before].index(number)]] if repo is not None else []
        last = before[-3:]
        out[number] = (repo, int(merged is not None), last[-1] if last else 0, round(sum(last) / len(last), 9) if last else 0.0)
    return out


def test_batches_change_few_rows_and_give_the_whole_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    path = str(tmp_path / "history")
    batches = [
        [pull_request(i, i % 2, i, i % 3 == 0) for i in range(60)] + [pull_request(100, None, 1, True), pull_request(101, 0, None)],
        [pull_request(10, 0, 10, True)],  # merged later: its three successors may change
        [pull_request(20, 1, 20), pull_request(200, 5, 3)],  # moves to another repository
        [pull_request(20, 0, 45, True), pull_request(None, 0, 1)],  # and back, to another time
        [],
        [pull_request(100, 5, 1, True)],
    ]
    rows = {}
    for number, batch in enumerate(batches):
        arrivals = spark.createDataFrame(batch, SCHEMA)
        rows |= {r[0]: r for r in batch if r[0] is not None}
        for _ in range(2):  # applying a batch again changes nothing
            stored = apply_arrivals(spark, path, arrivals, number).collect()
            got = {r["id"]: (r["repo_id"], r["is_merged"], r["prev_is_merged"], round(r["roll_merge_rate"], 9)) for r in stored}
            assert len(stored) == len(rows) and got == by_hand(rows)
    folders = tables.complete_batches(spark, path)
    written = [spark.read.schema("id bigint").parquet(folder).count() for folder in folders.values()]
    assert written[0] == 62 and max(written[1:]) <= 9 and written[4] == 0


def test_partitions_of_a_part_are_listed_once(spark, tmp_path):
    path = str(tmp_path / "history")
    apply_arrivals(spark, path, spark.createDataFrame([pull_request(i, i, i) for i in range(300)], SCHEMA), 0)
    spark.sparkContext.setJobGroup("read again", "")
    history = read_history(spark, path)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("read again")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert history.count() == 300
