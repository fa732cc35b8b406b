"""A hashed maximum-entropy language model of the corpus, and scores of all texts under it.

The probability of a word is factored by classes: that of its class's group given the words
before, times that of the class in the group given the same words, times that of the word
in its class. The most frequent words are classes of their own; the others are classed by
their ending, which tells language and part of speech.

* Groups and classes are softmaxes over weights of hashed features of the words before: the
  previous word, the one before it (a skip feature) and both together. The weights are
  fitted by distributed gradient updates: in each round, every task takes gradient steps
  over its own documents, starting from the same weights, and the tasks' weights are
  averaged, feature by feature, by how often each saw the feature.
* A word in its class has one weight, whose optimum is known: the word's count in the
  training texts, smoothed. Unseen words of a class share one more place in it.

Word counts grow with the corpus. Counts of the most frequent words, a bounded number, go
to all tasks; the other words of each document, summed up first, meet their counts in a
join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.text import packed, read_documents, split_words, word_hashes
from mergescope.session import ensure_checkpoint_dir

GROUPS = 8
MEMBERS = 8  # classes in a group
CLASSES = GROUPS * MEMBERS
OWN_CLASSES = CLASSES // 2
BUCKETS = 8_191  # with one more row and eight groups, row numbers fit 16 bits, which sort fastest
ROUNDS = 2
STEP_TOKENS = 16_384
RATE = 0.15
SMOOTHING = 0.1
# Most words whose counts are sent to all tasks.
SHARED_WORDS = 200_000
SLICES = 8
# Texts are tokenised in groups of about this many bytes.
BLOCK_BYTES = 1 << 22
END = b"\n"  # the end of a text; never part of a word
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def ending_classes(words: pa.Array) -> np.ndarray:
    """Classes by their last bytes of words that aren't among the most frequent."""
    endings = pc.binary_slice(words, -2, None).dictionary_encode()
    classes = np.array([OWN_CLASSES + zlib.crc32(x) % (CLASSES - OWN_CLASSES) for x in endings.dictionary.to_pylist()], dtype=np.int64)
    return classes[endings.indices.to_numpy(zero_copy_only=False)]


@dataclass
class Tokens:
    """Tokens of some texts in a row: a number for each, the hash and class it stands for, and where texts start."""

    numbers: np.ndarray
    hashes: np.ndarray
    classes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, own: np.ndarray) -> Tokens:
        """Lower-cased words of each text and its end. ``own``: hashes of the most frequent words, by class."""
        codes, words, starts = split_words(texts)
        hashes = word_hashes(words)
        numbers = np.insert(codes, starts[1:], len(words))
        hashes, classes = np.append(hashes, np.uint64(xxhash.xxh64_intdigest(END))), np.append(ending_classes(words), CLASSES - 1)
        if len(own):
            order = np.argsort(own)
            at = order[np.minimum(np.searchsorted(own[order], hashes), len(own) - 1)]
            classes = np.where(own[at] == hashes, at, classes)
        return cls(numbers, hashes, classes, starts + np.arange(len(starts)))

    def features(self) -> np.ndarray:
        """Hashed features of the words before each token (tokens x 3); before a text stands its end."""
        end = np.uint64(xxhash.xxh64_intdigest(END))
        here = self.hashes[self.numbers]
        last, skip = np.roll(here, 1), np.roll(here, 2)
        last[self.starts[:-1]] = skip[self.starts[:-1]] = end
        second = self.starts[:-1] + 1
        skip[second[second < len(here)]] = end
        mixed = np.column_stack((last * _MIX[0], skip * _MIX[1], (last ^ (skip * _MIX[0])) * _MIX[1]))
        return (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS


@dataclass
class Softmax:
    """A choice among some outcomes by summed weights of features. The last row of weights always counts."""

    weights: np.ndarray
    seen: np.ndarray  # tokens that each row was fitted on
    squares: np.ndarray  # summed squares of the gradients, which make later steps shorter

    @classmethod
    def new(cls, rows: int, outcomes: int) -> Softmax:
        return cls(np.zeros((rows, outcomes), np.float32), np.zeros(rows, np.float32), np.ones((rows, outcomes), np.float32))

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Unnormalised logs of the outcomes for each token, whose features are ``rows`` (tokens x features)."""
        total = self.weights.take(rows[:, 0], axis=0)
        for column in rows.T[1:]:
            total += self.weights.take(column, axis=0)
        return total

    def logs(self, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each token's outcome."""
        logits = self.logits(rows)
        own = logits[np.arange(len(chosen)), chosen]
        np.exp(logits, out=logits)
        return own - np.log(logits @ np.ones(logits.shape[1], np.float32))

    def step(self, rows: np.ndarray, chosen: np.ndarray) -> None:
        """One gradient step over some tokens; steps of a row get smaller the more it has seen."""
        error = self.logits(rows)
        np.exp(error, out=error)
        error /= (error @ np.ones(error.shape[1], np.float32))[:, None]
        error[np.arange(len(chosen)), chosen] -= 1
        flat = rows.astype(np.uint16).ravel()
        order = np.argsort(flat, kind="stable")
        ordered = flat[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        touched = ordered[first]
        slope = np.add.reduceat(error.take(order // rows.shape[1], axis=0), first, axis=0)
        self.seen[touched] += np.diff(np.append(first, len(flat)))
        squares = self.squares[touched] + slope * slope
        self.squares[touched] = squares
        self.weights[touched] -= RATE * slope / np.sqrt(squares)


class ClassModel:
    """Probability of a word's class given the words before: its group first, then the class in the group."""

    def __init__(self) -> None:
        self.parts = [Softmax.new(BUCKETS + 1, GROUPS), Softmax.new((BUCKETS + 1) * GROUPS, MEMBERS)]

    def _choices(self, tokens: Tokens) -> Iterator[list[tuple[Softmax, np.ndarray, np.ndarray]]]:
        features, classes = tokens.features(), tokens.classes[tokens.numbers]
        features = np.column_stack((features, np.full(len(features), BUCKETS)))
        for at in range(0, len(classes), STEP_TOKENS):
            rows, (group, member) = features[at:at + STEP_TOKENS], np.divmod(classes[at:at + STEP_TOKENS], MEMBERS)
            yield [(self.parts[0], rows, group), (self.parts[1], rows * GROUPS + group[:, None], member)]

    def logs(self, tokens: Tokens) -> np.ndarray:
        """Natural log of the probability of each token's class."""
        return np.concatenate([sum(part.logs(rows, chosen) for part, rows, chosen in choice) for choice in self._choices(tokens)])

    def learn(self, tokens: Tokens) -> None:
        """Take gradient steps over the tokens, once."""
        for choice in self._choices(tokens):
            for part, rows, chosen in choice:
                part.step(rows, chosen)


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts in groups of about ``BLOCK_BYTES``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    edges = [0, *(np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def _numbered(docs: DataFrame) -> DataFrame:
    return packed(docs).select("id", "digest", F.col("row.doc_id").cast("bigint").alias("doc_id"), F.col("row.text").alias("text"))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, class, count) over column ``text``: hash of the word, class by its ending, tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _blocks(batch.column(0)):
                tokens = Tokens.of(some, np.empty(0, np.uint64))
                counts = np.bincount(tokens.numbers, minlength=len(tokens.hashes))
                found = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.hashes[found].view(np.int64)), pa.array(tokens.classes[found].astype(np.int32)),
                                                  pa.array(counts[found])], names=["word", "class", "count"])

    return texts.select("text").mapInArrow(run, "word bigint, class int, count bigint").groupBy("word").agg(
        F.first("class").alias("class"), F.sum("count").alias("count"))


@dataclass
class LanguageModel:
    """Class weights, counts of the most frequent words (by hash, ascending), and totals."""

    by_context: ClassModel
    own: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    class_totals: np.ndarray
    tokens: int
    distinct: int


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words, ``most`` at the utmost: all above a count found from a short histogram."""
    level = F.floor(F.log2("count") * 8)
    sizes = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    least, total = None, 0
    for value, size in sizes:
        total += size
        if total > most:
            break
        least = value
    return counts.where(level >= least) if least is not None else counts.where("false")


def _averaged(updates: DataFrame, before: ClassModel) -> ClassModel:
    """Mean of the tasks' weights by how often each saw a feature, added up slice by slice in two steps.

    ``updates``: part, slice, lane, change (weights less those before) and seen, both as bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for part, piece, _, change, seen in zip(*[c.to_pylist() for c in batch.columns]):
                seen = np.frombuffer(seen, np.float32)
                change = np.frombuffer(change, np.float16).reshape(len(seen), -1).astype(np.float32) * seen[:, None]
                total = sums.setdefault((part, piece), [np.zeros_like(change), np.zeros_like(seen)])
                total[0] += change
                total[1] += seen
        for (part, piece), (change, seen) in sums.items():
            yield _update(part, piece, 0, change / np.maximum(seen, 1)[:, None], seen)

    partial = updates.repartition(SLICES * 4, "part", "slice", "lane").mapInArrow(run, _UPDATE)
    after = ClassModel()
    for row in partial.repartition(SLICES * 2, "part", "slice").mapInArrow(run, _UPDATE).collect():  # as large as the weights
        part, old, own = after.parts[row["part"]], before.parts[row["part"]], slice(row["slice"], None, SLICES)
        part.seen[own] = old.seen[own] + np.frombuffer(row["seen"], np.float32)
        part.weights[own] = old.weights[own] + np.frombuffer(row["change"], np.float16).reshape(len(part.seen[own]), -1)
    return after


_UPDATE = "part int, slice int, lane int, change binary, seen binary"


def _update(part: int, piece: int, lane: int, change: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """A slice of a task's changes; ``lane`` spreads the tasks in the first step of adding up."""
    numbers = [pa.array([n], pa.int32()) for n in (part, piece, lane)]
    return pa.RecordBatch.from_arrays([*numbers, pa.array([change.astype(np.float16).tobytes()], pa.binary()),
                                       pa.array([seen.astype(np.float32).tobytes()], pa.binary())], names=["part", "slice", "lane", "change", "seen"])


def train(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of all texts of ``docs``, and the counts (word, class, count) of all their words."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = _numbered(docs)
    counts = count_words(texts).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    shared = sorted((r["word"] % 2**64, r["count"]) for r in _frequent(counts, SHARED_WORDS).select("word", "count").collect())
    own = [word for word, _ in sorted(shared, key=lambda x: (-x[1], x[0]))[:OWN_CLASSES]]
    signed = [w - 2**64 if w >> 63 else w for w in own]
    totals = np.full(CLASSES, SMOOTHING)
    by_class = counts.where(~F.col("word").isin(signed)).groupBy("class").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("words"))
    for row in by_class.collect():
        totals[row["class"]] += row["count"] + SMOOTHING * row["words"]
    frequent = dict(shared)
    for place, word in enumerate(own):
        totals[place] += frequent[word] + SMOOTHING
    own = np.array(own, dtype=np.uint64)
    model = ClassModel()
    model.parts[0].weights[-1] = np.log(totals.reshape(GROUPS, MEMBERS).sum(axis=1) / totals.sum())
    model.parts[1].weights[-GROUPS:] = np.log(totals.reshape(GROUPS, MEMBERS) / totals.reshape(GROUPS, MEMBERS).sum(axis=1, keepdims=True))
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast((model, own))

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            before, classes = start.value
            after, n = deepcopy(before), 0
            for batch in batches:
                for some in _blocks(batch.column("text")):
                    tokens = Tokens.of(some, classes)
                    after.learn(tokens)
                    n += len(tokens.numbers)
            if n:
                for part, (new, old) in enumerate(zip(after.parts, before.parts)):
                    for piece in range(SLICES):
                        own_rows = slice(piece, None, SLICES)
                        yield _update(part, piece, n % 64, (new.weights - old.weights)[own_rows], (new.seen - old.seen)[own_rows])

        own_turn = texts.where(F.pmod(F.xxhash64("id", "digest"), F.lit(ROUNDS)) == turn).select("text")
        model = _averaged(own_turn.mapInArrow(run, _UPDATE), model)
    words, numbers = np.array([w for w, _ in shared], dtype=np.uint64), np.array([c for _, c in shared], dtype=np.int64)
    return LanguageModel(model, own, words, numbers, totals, tokens, distinct), counts


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Scores of every input row.

    Returns doc_id, n_tokens, n_known (tokens that the training texts have), base_score (log10
    probability by smoothed counts of single words) and score (log10 probability under the
    model). Null and empty texts are one token, the end. Repeated rows are scored each for
    itself. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    complete = len(model.words) == model.distinct
    names = ["doc_id", "n_tokens", "n_shared", "count_logs", "model_logs", "rare", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        logs = np.log10(own.counts + SMOOTHING)
        per_class = np.log10(own.class_totals)
        for batch in batches:
            first = 0
            for some in _blocks(batch.column("text")):
                tokens = Tokens.of(some, own.own)
                at = np.searchsorted(own.words, tokens.hashes)
                at[at == len(own.words)] = 0
                known = own.words[at] == tokens.hashes if len(own.words) else np.zeros(len(at), dtype=bool)
                value = np.where(known, logs[at], np.log10(SMOOTHING)) if len(logs) else np.full(len(at), np.log10(SMOOTHING))
                model_logs = own.by_context.logs(tokens) / np.log(10) - per_class[tokens.classes[tokens.numbers]]
                edges = tokens.starts[:-1]
                rare, times = [], []
                for a, b in zip(edges, tokens.starts[1:]):
                    own_rare = tokens.numbers[a:b][~known[tokens.numbers[a:b]]] if not complete else edges[:0]
                    unique, repeats = np.unique(own_rare, return_counts=True)
                    rare.append(tokens.hashes[unique].view(np.int64))
                    times.append(repeats)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(some)), pa.array(np.diff(tokens.starts)),
                    pa.array(np.add.reduceat(known[tokens.numbers].astype(np.int64), edges)), pa.array(np.add.reduceat(value[tokens.numbers], edges)),
                    pa.array(np.add.reduceat(model_logs.astype(np.float64), edges)), pa.array(rare, pa.list_(pa.int64())),
                    pa.array(times, pa.list_(pa.int32()))], names=names)
                first += len(some)

    scored = _numbered(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint, n_shared bigint, count_logs double, model_logs double, "
                                             "rare array<bigint>, times array<int>")
    if not complete:
        scored = scored.withColumn("number", F.monotonically_increasing_id()).checkpoint()
        rare = scored.select("number", F.explode(F.arrays_zip("rare", "times")).alias("at")).select("number", "at.rare", "at.times")
        more = (F.log10(F.col("count") + SMOOTHING) - float(np.log10(SMOOTHING))) * F.col("times")
        added = rare.join(counts.select("word", "count"), F.col("rare") == F.col("word")).groupBy(F.col("number").alias("of")).agg(
            F.sum(more).alias("more"), F.sum("times").alias("n_more"))
        scored = scored.join(added, F.col("number") == F.col("of"), "left")
    else:
        scored = scored.withColumns({"more": F.lit(0.0), "n_more": F.lit(0)})
    logs = F.col("count_logs") + F.coalesce("more", F.lit(0.0))
    per_token = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return scored.select("doc_id", "n_tokens", (F.col("n_shared") + F.coalesce("n_more", F.lit(0))).cast("bigint").alias("n_known"),
                         (logs - F.col("n_tokens") * per_token).alias("base_score"), (logs + F.col("model_logs")).alias("score"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of the documents."""
    docs = read_documents(spark, root)
    model, counts = train(docs.where(~_held_out(F.col("doc_id"))))
    return score_texts(docs, model, counts).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")
