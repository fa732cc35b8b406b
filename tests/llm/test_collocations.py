"""Phrase mining against counting every phrase, on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from mergescope.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, words string, n int"


def phrases_of(rows, least: int, percent: int, most: int, longest: int = 5) -> list[tuple]:
    """What ``collocations`` should return, from the counts of all phrases."""
    counts, totals, found = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, n in totals.items():
        frequent = {phrase: count for phrase, count in counts[lang].items() if count >= least}
        covered = Counter()
        for phrase, count in frequent.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        covered[phrase[i:j]] = max(covered[phrase[i:j]], count)
        scored = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and 100 * covered[phrase] < percent * a:
                score, cut = min((1000 * a * n // (frequent[phrase[:k]] * frequent[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), frequent[phrase[:cut]], frequent[phrase[cut:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def invented_rows() -> list[tuple]:
    rng = random.Random(11)
    words = [a + b for a in ("ba", "Do", "ké", "lu") for b in ("ran", "del", "tox", "日本")]
    sets = ["new york city", "as well as", "a b c d e f", "the the the"]
    rows = []
    for i in range(300):
        parts = [rng.choice(sets) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(1, 60))]
        text = "".join(part + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\r\n", " ; "]) for part in parts)
        rows.append((i, text, ("en", "en", "de", None, "und")[i % 5], "clash", 1))
    return rows + [rows[0]] * 3 + [(None, None, None, None, None), (1, "", "en", None, None), (2, " ,. ", "fr", None, None), (3, "the " * 40_000, "en", None, None)]


def test_all_languages(spark):
    rows = invented_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, percent, most in ((10, 100, 2_000), (25, 60, 7)):
        got = sorted(map(tuple, collocations.collocations(docs, least_count=least, covered_percent=percent, most=most).collect()))
        want = phrases_of(rows, least, percent, most)
        assert got == want and len(want) >= 15


def test_products_beyond_64_bits(spark):
    phrases = spark.createDataFrame([([1, 2], 4 * 10**12, "en", "x y")], "words array<bigint>, a bigint, lang string, phrase string")
    parts = spark.createDataFrame([([1], 5 * 10**12 + 1), ([2], 7 * 10**12 + 3)], "words array<bigint>, n bigint")
    totals = spark.createDataFrame([("en", 9 * 10**15 + 7)], "lang string, total bigint")
    row = collocations._scored(phrases, parts, totals).first()
    assert row["score"] == 1000 * 4 * 10**12 * (9 * 10**15 + 7) // ((5 * 10**12 + 1) * (7 * 10**12 + 3))


def test_trie_counts_every_phrase():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 40, 5_000).astype(np.uint64)
    text[::50] = 0
    phrases = [np.unique(rng.integers(1, 40, (300, n)).astype(np.uint64), axis=0) for n in (2, 3)]
    trie = collocations.Trie(phrases)
    counts = trie.count(text)
    for matrix, ends in zip(trie.phrases, trie.ends):
        n = matrix.shape[1]
        there = Counter(tuple(text[i:i + n].tolist()) for i in range(len(text) - n + 1))
        assert [there[tuple(p)] for p in matrix.tolist()] == counts[ends].tolist()


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_tries_start_from_every_position_once(spark, monkeypatch):
    rng = np.random.default_rng(4)
    text = rng.integers(1, 2**63, 30).astype(np.uint64)[rng.integers(0, 30, 4_000)]
    text[::40] = 0
    starts = np.concatenate([collocations.starts_in(text, part, 8) for part in range(8)])
    assert sorted(starts.tolist()) == np.flatnonzero((text[:-1] != 0) & (text[1:] != 0)).tolist()

    there = Counter(tuple(text[i:i + n].view(np.int64).tolist()) for n in (2, 3) for i in range(len(text) - n + 1) if text[i:i + n].all())
    corpus = spark.createDataFrame([([*text.view(np.int64).tolist(), 0],)], "words array<bigint>")
    monkeypatch.setattr(collocations, "TRIE_PHRASES", len(there) // 5)
    phrases = spark.createDataFrame([(list(phrase),) for phrase in there], "words array<bigint>")
    assert {tuple(r["words"]): r["n"] for r in collocations.exact_counts(corpus, phrases).collect()} == there
