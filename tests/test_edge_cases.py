"""Small hand-computed cases for the column functions and operators."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from mergescope.functions import columns as C
from mergescope.operators import folds, metrics
from mergescope.operators.ordering import assign_positions, ordered_history


def test_lenient_ids(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "12.0", "1e3", "x", "12.5", " 7 ", "#12", "N/A", "", None,
                                               "99999999999999999999", "1e-30", "12.0000000000000000001", "-1.20e1", "0.000",
                                               ".5e1", "5.", ".", "e3", "1e99999999999", "9223372036854775807", "1200e-2", "+3"]], "s string")
    got = [r[0] for r in df.select(C.lenient_long("s", df.schema["s"].dataType)).collect()]
    assert got == [12, 12, 1000, None, None, 7, None, None, None, None, None, None, None, -12, 0, 5, 5, None, None, None, 2**63 - 1, 12, 3]
    numbers = spark.createDataFrame([(v,) for v in [12.0, 1e-30, 12.5, 1e30, float("nan"), float("inf"), -3.0, None]], "x double")
    assert [r[0] for r in numbers.select(C.lenient_long("x", numbers.schema["x"].dataType)).collect()] == [12, None, None, None, None, None, -3, None]


def test_text_ids_are_read_in_few_steps(spark):
    # The parsed id is used twice, as a filter and as a value; its parts must not be worked out anew at each use.
    ids = spark.createDataFrame([("1\u2028",), ("12",)], "s string").select(C.lenient_long("s").alias("id")).where("id IS NOT NULL")
    plan = ids._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") <= 20
    assert [r[0] for r in ids.collect()] == [1, 12]


def test_lenient_times(spark):
    df = spark.createDataFrame([("2025-01-04T23:30:00Z",), ("junk",), (None,)], "m string")
    got = df.select(C.lenient_timestamp("m", df.schema["m"].dataType).isNotNull().cast("int")).collect()
    assert [r[0] for r in got] == [1, 0, 0]


def test_word_count_and_space_rules(spark):
    # Made-up titles with Unicode spaces, tabs and an information separator.
    texts = [None, "", "a b　c", " \t\n", "x\x1cy", "one  two\tthree\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(C.word_count("t")).collect()] == [0, 0, 3, 0, 2, 3]
    kept = [r[0] for r in df.where(C.has_non_space("t")).collect()]
    assert kept == ["a b　c", "x\x1cy", "one  two\tthree\n"]


def test_emoji_range(spark):
    df = spark.createDataFrame([("\U0001F600", None), ("✅", ""), ("✨", None), (None, "ok \U0001FA90")],
                               "t string, b string")
    assert [r[0] for r in df.select(C.has_emoji("t", "b")).collect()] == [1, 0, 0, 1]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 4, 23, 30, tzinfo=dt.timezone.utc),), (None,)], "ts timestamp")
    got = df.select(C.day_of_week("ts"), C.hour_of_day("ts"), C.is_weekend("ts")).collect()
    assert [tuple(r) for r in got] == [(5, 23, 1), (None, None, 0)]


def test_polarity(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0)], "n double, u double, p double")
    assert df.select(C.polarity_from_logits(F.col("n"), F.col("u"), F.col("p"))).first()[0] == pytest.approx(0.680479, abs=1e-6)


def _history(spark, rows, parts=None, **more):
    df = spark.createDataFrame(rows, "id long, repo long, t long, y int, c double")
    pos = assign_positions(df, [F.col("repo").asc_nulls_last(), F.col("t").asc_nulls_last(), F.col("id")],
                           num_partitions=parts)
    h = ordered_history(pos, "pos", "repo", lags={"prev": "y", "prev_c": "c"}, rolling={"roll": ("y", 3)},
                        keep=["id", "c"], **more)
    out = h.withColumn("delta", F.when(F.col("_has_prev"), F.col("c") - F.col("prev_c")).otherwise(0.0))
    return {r["id"]: (r["prev"], round(r["roll"], 6), r["delta"]) for r in out.collect()}


def test_history_example(spark):
    rows = [(i, 1, i, y, c) for i, (y, c) in enumerate(zip([1, 0, 1, 1, 0], [2.0, 5.0, 1.0, 1.0, 1.0]))]
    rows += [(10, None, 0, 1, 1.0), (11, None, 1, 1, 1.0)]
    got = _history(spark, rows)
    assert [got[i][0] for i in range(5)] == [0, 1, 0, 1, 1]
    assert [got[i][1] for i in range(5)] == [0, 1, 0.5, 0.666667, 0.666667]
    assert [got[i][2] for i in range(3)] == [0, 3, -4]
    assert got[10][:2] == (0, 0) and got[11][:2] == (0, 0)


def test_history_does_not_depend_on_partitioning_or_own_label(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 4), rnd.randint(0, 30), rnd.randint(0, 1), 0.0) for i in range(200)]
    a, b = _history(spark, rows, parts=1), _history(spark, rows, parts=7)
    assert a == b
    assert _history(spark, rows, stretch=4) == a
    flipped = [(i, r, t, 1 - y if i == 17 else y, c) for i, r, t, y, c in rows]
    assert _history(spark, flipped, parts=3)[17][:2] == a[17][:2]


def test_stratified_fold_sizes(spark):
    labels = [1] * 7 + [0] * 8
    df = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "id long, y int")
    pos = assign_positions(df, [F.col("id")], prefix_sums={"ones": F.col("y")})
    got = folds.stratified_folds(pos, "y", "pos", "ones", 5).collect()
    per = {(y, f): 0 for y in (0, 1) for f in range(5)}
    for r in got:
        per[(r["y"], r["fold"])] += 1
    assert [per[(1, f)] for f in range(5)] == [2, 2, 1, 1, 1]
    assert [per[(0, f)] for f in range(5)] == [1, 1, 2, 2, 2]


def test_group_folds_never_split_and_cover_all(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c", "d", "e", "f", "g", None]), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, y int")
    table = folds.group_fold_table(df, "g", "y", 5)
    placed = folds.attach_group_folds(df, table, "g")
    assert placed.where(F.col("fold").isNull()).count() == 0
    assert placed.groupBy("g").agg(F.count_distinct("fold").alias("k")).where("k > 1").count() == 0
    with pytest.raises(ValueError):
        folds.group_fold_table(df.where(F.col("g").isin("a", "b")), "g", "y", 5)


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.4), (0, 0.1)], "y int, s double")
    assert metrics.exact_auc(df, "y", "s").first()["auc"] == pytest.approx(0.625)
    rnd = random.Random(11)
    rows = [(k, rnd.randint(0, 1), round(rnd.random(), 1)) for k in range(4) for _ in range(60)]
    rows += [(9, 1, 0.5), (9, 1, 0.7)]
    df = spark.createDataFrame(rows, "k int, y int, s double")
    got = {r["k"]: r["auc"] for r in metrics.exact_auc(df, "y", "s", ["k"]).collect()}
    for k in range(4):
        assert got[k] == pytest.approx(_brute_auc([(y, s) for kk, y, s in rows if kk == k]))
    assert got[9] is None
    binned = metrics.binned_auc(df.where("k < 4"), "y", "s", bins=1000).first()["auc"]
    assert binned == pytest.approx(_brute_auc([(y, s) for kk, y, s in rows if kk < 4]), abs=0.005)


def test_fold_summary(spark):
    df = spark.createDataFrame([(0.6,), (0.8,)], "auc double")
    r = metrics.summarize_folds(df).first()
    assert (r["auc_mean"], r["auc_std"]) == (pytest.approx(0.7), pytest.approx(0.1))
    r = metrics.summarize_folds(spark.createDataFrame([(0.6,), (None,)], "auc double")).first()
    assert r["auc_mean"] is None and r["auc_std"] is None


def test_review_latency_names_a_missing_column(spark, tmp_path):
    import os

    from mergescope.plans import reports
    from mergescope.sources.catalog import MissingInputError
    from tests.conftest import data_dir

    root = data_dir("sf0.01")
    bad = str(tmp_path / "no-submit-times")
    for t in ["pull_request", "pr_reviews"]:
        df = spark.read.parquet(os.path.join(root, f"{t}.parquet"))
        if t == "pr_reviews":
            df = df.drop("submitted_at")
        df.write.parquet(os.path.join(bad, f"{t}.parquet"))
    with pytest.raises(MissingInputError, match="submitted_at"):
        reports.first_review_latency_by_agent(spark, bad)


def test_side_tables_are_broadcast_only_under_the_bound(spark):
    from mergescope.operators.rollups import broadcast_if_small

    rows = spark.createDataFrame([(i, i % 3) for i in range(30)], "id long, agent long")
    side = spark.createDataFrame([(0, 0.1), (1, 0.2), (2, 0.3)], "agent long, rate double")
    results = []
    for bound, hinted in ((3, True), (2, False)):
        cached, hint = broadcast_if_small(side, max_rows=bound)
        joined = rows.join(hint(cached), "agent", "left")
        plan = joined._jdf.queryExecution().logical().toString()
        assert ("strategy=broadcast" in plan) == hinted
        results.append(sorted((r["id"], r["rate"]) for r in joined.collect()))
    assert results[0] == results[1]
    assert results[0][:3] == [(0, 0.1), (1, 0.2), (2, 0.3)]


def test_calendar_fields_are_in_utc_in_any_session(spark):
    from mergescope.functions.columns import day_of_week, hour_of_day, is_weekend

    times = spark.createDataFrame([(0,), (1_736_640_000,), (-1,)], "at bigint").selectExpr("timestamp_seconds(at) as at")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in times.select(day_of_week("at"), hour_of_day("at"), is_weekend("at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # Thursday 1970-01-01 00:00, Sunday 2025-01-12 00:00 and Wednesday 1969-12-31 23:59.
    assert got == [(3, 0, 0), (6, 0, 1), (2, 23, 0)]


def test_times_without_an_offset_are_utc_in_any_session(spark):
    from mergescope.functions.columns import lenient_timestamp

    texts = ["2025-01-02T03:04:05Z", "2025-01-02 03:04:05", "2025-01-02T05:04:05+02:00", "2025-01-02", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in rows.select(F.unix_seconds(lenient_timestamp("t"))).collect()]
        wall = rows.select(F.expr("timestamp_ntz'2025-01-02 03:04:05'").alias("t")).limit(1)
        assert wall.select(F.unix_seconds(lenient_timestamp("t", wall.schema["t"].dataType))).first()[0] == 1_735_787_045
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1_735_787_045] * 3 + [1_735_776_000, None, None]


def test_groups_with_one_label_spread_over_all_folds():
    placement = folds.GroupPlacement((50, 0), 5)
    assert [placement.place(10, 0) for _ in range(5)] == [0, 1, 2, 3, 4]


def test_group_placements_by_hand(spark):
    # Two folds; spreads are 8, 4, 4, 0, so the order is a, b, c, then the null group.
    # a opens fold 0. b (label 1 only) balances label 1 best in fold 1. c (label 0 only) then
    # evens out label 0 in fold 1, and the null group's row of label 1 is missing in fold 0.
    sizes = {"a": (8, 0), "b": (0, 4), "c": (4, 0), None: (1, 1)}
    rows = [(g, y) for g, counts in sizes.items() for y, n in enumerate(counts) for _ in range(n)]
    got = {r["g"]: (r["fold"], r["n_prs"]) for r in folds.group_fold_table(spark.createDataFrame(rows, "g string, y int"), "g", "y", 2).collect()}
    assert got["a"] == (0, 8) and got["b"] == (1, 4) and got["c"] == (1, 4) and got[None] == (0, 2)


def test_more_groups_than_one_batch_holds(spark):
    agents = spark.range(100_001).select(F.concat(F.lit("agent"), "id").alias("g"), (F.col("id") % 2).cast("int").alias("y"))
    per_fold = folds.group_fold_table(agents, "g", "y", 5).groupBy("fold").agg(F.sum("n_prs").alias("n")).collect()
    assert sum(r["n"] for r in per_fold) == 100_001 and all(abs(r["n"] - 20_000) < 10 for r in per_fold)


def test_distinct_files_are_estimated_within_five_percent(spark):
    from mergescope.operators.rollups import approx_distinct_files

    sizes = spark.createDataFrame([(i, n) for i, n in enumerate([1, 2, 10, 100, 1000, 20_000])], "pr_id bigint, n int")
    files = sizes.selectExpr("pr_id", "n", "explode(sequence(1, n)) as k").selectExpr("pr_id", "n", "concat('src/f', k) as filename")
    got = approx_distinct_files(files.select("pr_id", "filename")).join(sizes, "pr_id").collect()
    assert len(got) == 6 and all(abs(r["num_files_estimate"] - r["n"]) <= 0.05 * r["n"] for r in got)
