"""Periodic runs against trying every period, on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from mergescope.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, key string, runs int"


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing all words with those one period later."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def texts() -> list[str | None]:
    """Invented texts: repeats of every scale, one beside the other, within others, just too short, and none."""
    rng = random.Random(3)
    word = lambda: rng.choice("ab cd ef gh ij kl mn".split())
    some = [None, "", " \n", "one", "x " * 23, "x " * 24, "X x " * 12, "a\x0bb\tc " * 8, "é " * 40 + "e " * 40]
    for period in (1, 2, 5, 7, 8, 9, 15, 16, 17, 40, 100, 333):
        unit = [word() for _ in range(period)]
        for times in (2.9, 3, 3.5, 9):
            repeated = (unit * 10)[:int(period * times)]
            some.append(" ".join([word() for _ in range(rng.randint(0, 30))] + repeated + [word() for _ in range(rng.randint(0, 30))]))
    inner = ["p", "q", "p", "q"] * 8
    some.append(" ".join((inner + ["r", "s", "t"]) * 4))
    some += [" ".join(rng.choice("ab") for _ in range(400)) for _ in range(20)]
    return some


def test_runs_and_what_is_left(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts())]
    rows += [rows[20], (None, "y " * 30, None, None)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    got = sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["collapsed"], r["collapsed_sha256"]) for r in found)
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs, kept = runs_of(words), [True] * len(words)
        for start, length, period in runs:
            kept[start + period:start + length] = [False] * (length - period)
        left = b" ".join(w for w, k in zip(words, kept) if k)
        want.append((str(doc_id), runs, left.decode() if runs else None, hashlib.sha256(left).hexdigest()))
    assert len(got) == len(want)
    for one, other in zip(got, sorted(want, key=lambda row: row[0])):
        assert one == other
    assert sum(len(runs) > 0 for _, runs, _, _ in got) >= 30


def test_fragments_of_neighbouring_tiles_overlap(spark):
    """A text of several tiles with runs across their borders, one of them as long as the text."""
    rng = np.random.default_rng(1)
    size = 2 * periodic_runs.TILE_WORDS + 5_000
    words = rng.integers(0, 10**9, size)
    border = periodic_runs.TILE_WORDS
    words[border - 700:border + 800] = np.resize(words[border - 700:border - 690], 1_500)
    words[2 * border - 40:] = np.resize(words[2 * border - 40:2 * border + 1_200], size - 2 * border + 40)
    text = " ".join(map(str, words.tolist()))
    row = periodic_runs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(border - 700, 1_500, 10), (2 * border - 40, 5_040, 1_240)]


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
