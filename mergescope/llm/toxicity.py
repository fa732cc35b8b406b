"""A convolutional text classifier for toxic documents.

Words are hashed to embeddings; filters one, two and three words wide slide over the whole
text; the largest response of each filter goes into a logistic output. The model is small
and learns from every labelled document: they are dealt out to shards, each task moves the
model on over its shards, and after each round the changes of all shards are averaged. The
fitted model is sent to all tasks, which score every text in Arrow batches. Only the text is
an input of the score.

Besides the score, a document is flagged by a threshold of its language, chosen for the
best F1 on all labelled documents that the fit didn't use.
"""

from __future__ import annotations

import copy
import itertools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.text import packed, read_documents, text_bytes
from mergescope.session import ensure_checkpoint_dir

BUCKETS = 1 << 17
DIMENSIONS = 16
FILTERS = 12
WIDTHS = (1, 2, 3)
# About how many labelled documents a shard has, and how often the shards' models are averaged.
SHARD_DOCUMENTS = 12_000
ROUNDS = 6
MIN_STEPS = 1_000  # small shards get more passes
# Share of words left out at random while fitting, so that the model doesn't lean on one word of a text.
DROP = 0.5
BATCH = 32
# Words scored at a time.
BLOCK_WORDS = 50_000
# Changes of the embeddings are added up in blocks of so many rows.
BLOCK_ROWS = 4_096
# Up to so many labels are sent to all tasks, so that no text has to move to its label.
BROADCAST_LABELS = 5_000_000
_PAD = BUCKETS


class _WordIds(dict):
    """Bucket of each lower-cased word, without the punctuation around it; remembers words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.strip(b".,;:!?\"'()")) % BUCKETS
        return bucket


def word_ids(text: bytes, known: _WordIds | None = None) -> np.ndarray:
    """Embedding numbers of a text's words."""
    known = _WordIds() if known is None else known
    return np.array(list(map(known.__getitem__, text.lower().split())), dtype=np.int32)


@dataclass
class TextConvolution:
    """Embeddings, filters (by width and offset in the window) and output weights."""

    embeddings: np.ndarray
    filters: dict[tuple[int, int], np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    @classmethod
    def new(cls, seed: int = 0) -> TextConvolution:
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        embeddings = normal(BUCKETS + 1, DIMENSIONS)
        embeddings[_PAD] = 0
        return cls(embeddings, {(w, i): normal(DIMENSIONS, FILTERS) for w in WIDTHS for i in range(w)},
                   np.zeros(len(WIDTHS) * FILTERS, np.float32), normal(len(WIDTHS) * FILTERS))

    def responses(self) -> np.ndarray:
        """What each word adds to each filter, by offset: one row per word, so that scoring only looks rows up."""
        return np.hstack([self.embeddings @ self.filters[w, i] for w in WIDTHS for i in range(w)])


def pooled(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Largest response per text and filter. ``rows``: responses of all texts' words, each text followed by three pads."""
    found, at = [], 0
    for width in WIDTHS:
        total = rows[:len(rows) - 2, at:at + FILTERS].copy()
        for offset in range(1, width):
            total += rows[offset:len(rows) - 2 + offset, at + offset * FILTERS:at + (offset + 1) * FILTERS]
        at += width * FILTERS
        # A text's windows start at its words and at its first pad.
        edges = np.column_stack((starts[:-1], starts[1:] - 2)).ravel()
        found.append(np.maximum.reduceat(total, np.minimum(edges, len(total) - 1), axis=0)[::2])
    return np.hstack(found)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(texts: list[np.ndarray], model: TextConvolution, responses: np.ndarray) -> np.ndarray:
    """Probability of each text (its word ids) to be toxic. Long texts are pooled piece by piece."""
    overlap = max(WIDTHS) - 1
    pieces = [(i, words[at:at + BLOCK_WORDS + overlap]) for i, words in enumerate(texts) for at in range(0, max(1, len(words)), BLOCK_WORDS)]
    best = np.full((len(texts), len(WIDTHS) * FILTERS), -np.inf, dtype=np.float32)
    pads = np.full(3, _PAD, dtype=np.int32)
    first = 0
    while first < len(pieces):
        last, words = first, 0
        while last < len(pieces) and (last == first or words + len(pieces[last][1]) <= BLOCK_WORDS):
            words += len(pieces[last][1])
            last += 1
        block = pieces[first:last]
        starts = np.cumsum([0, *[len(x) + 3 for _, x in block]])
        rows = responses[np.concatenate([part for _, x in block for part in (x, pads)])]
        np.maximum.at(best, [i for i, _ in block], pooled(rows, starts))
        first = last
    return _sigmoid(np.maximum(best + model.biases, 0) @ model.weights + model.intercept)


def first_squares(model: TextConvolution) -> dict:
    """The sums of squared slopes, which set the step sizes, before the first step."""
    return {"e": np.full(BUCKETS + 1, 1e-6, np.float32), "w": np.full_like(model.weights, 1e-6), "b": np.full_like(model.biases, 1e-6), "c": 1e-6,
            **{k: np.full_like(v, 1e-6) for k, v in model.filters.items()}}


def fit(model: TextConvolution, squares: dict, texts: list[np.ndarray], labels: np.ndarray, passes: int, seed: int = 0,
        rate: float = 0.05, drop: float = DROP) -> None:
    """Move a model on by mini-batches with per-parameter step sizes (Adagrad)."""
    random = np.random.default_rng(seed)
    pads = np.full(3, _PAD, dtype=np.int32)
    for _ in range(passes):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            padded = [np.concatenate((texts[i][random.random(len(texts[i])) >= drop], pads)) for i in chosen]
            words, starts = np.concatenate(padded), np.cumsum([0, *map(len, padded)])
            vectors = model.embeddings[words]
            peak, value = [], []
            for width in WIDTHS:
                total = sum(vectors[i:len(words) - 2 + i] @ model.filters[width, i] for i in range(width))
                where = np.array([a + total[a:b - 2].argmax(axis=0) for a, b in zip(starts, starts[1:])])
                peak.append(where)
                value.append(np.take_along_axis(total, where, axis=0))
            value = np.hstack(value) + model.biases
            hidden = np.maximum(value, 0)
            error = (_sigmoid(hidden @ model.weights + model.intercept) - labels[chosen]).astype(np.float32) / len(chosen)
            back = error[:, None] * model.weights * (value > 0)
            touched, steps = [], []
            for place, width in enumerate(WIDTHS):
                own = back[:, place * FILTERS:(place + 1) * FILTERS]
                for i in range(width):
                    at_peak = words[peak[place] + i]
                    slope = np.einsum("bf,bfd->df", own, model.embeddings[at_peak])
                    touched.append(at_peak.ravel())
                    steps.append((own[:, :, None] * model.filters[width, i].T).reshape(-1, DIMENSIONS))
                    squares[width, i] += slope ** 2
                    model.filters[width, i] -= rate * slope / np.sqrt(squares[width, i])
            for name, values, slope in (("w", model.weights, error @ hidden), ("b", model.biases, back.sum(axis=0))):
                squares[name] += slope ** 2
                values -= rate * slope / np.sqrt(squares[name])
            squares["c"] += float(error.sum()) ** 2
            model.intercept -= rate * float(error.sum()) / squares["c"] ** 0.5
            unique, which = np.unique(np.concatenate(touched), return_inverse=True)
            slope = np.zeros((len(unique), DIMENSIONS), np.float32)
            np.add.at(slope, which, np.concatenate(steps))
            slope[unique == _PAD] = 0
            squares["e"][unique] += (slope ** 2).mean(axis=1)
            model.embeddings[unique] -= rate * slope / np.sqrt(squares["e"][unique])[:, None]


def _common(model: TextConvolution, squares: dict) -> np.ndarray:
    """All that every text moves (filters, biases, weights, intercept), followed by its squares."""
    parts = [*model.filters.values(), model.biases, model.weights, model.intercept,
             *[squares[k] for k in model.filters], squares["b"], squares["w"], squares["c"]]
    return np.concatenate([np.ravel(part) for part in parts]).astype(np.float64)


def _set_common(model: TextConvolution, squares: dict, values: np.ndarray) -> None:
    """Take over what ``_common`` gave."""
    at = 0
    for filters, biases, weights, rest in ((model.filters, model.biases, model.weights, model), (squares, squares["b"], squares["w"], squares)):
        for part in (*[filters[k] for k in model.filters], biases, weights):
            part[...] = values[at:at + part.size].reshape(part.shape)
            at += part.size
        if rest is model:
            model.intercept = float(values[at])
        else:
            squares["c"] = float(values[at])
        at += 1


def _embedded(model: TextConvolution, squares: dict) -> np.ndarray:
    """Embeddings with their squares in a last column."""
    return np.column_stack((model.embeddings, squares["e"]))


def next_round(shards: DataFrame, model: TextConvolution, squares: dict, passes: int, number: int) -> tuple[TextConvolution, dict]:
    """Move the model on over every shard, and by the mean of the changes.

    ``shards`` has rows (shard, words, label), those of a shard one after another in one
    partition. An embedding moves by the mean over the shards that changed it, so rare words
    learn as fast as in a single shard.
    """
    shared = shards.sparkSession.sparkContext.broadcast((model, squares))

    def moved(shard: int, texts: list[np.ndarray], labels: list[int]) -> pa.RecordBatch:
        own, steps = copy.deepcopy(shared.value)
        fit(own, steps, texts, np.array(labels, np.float32), passes, seed=number * 1_000_003 + shard)
        change = _embedded(own, steps).astype(np.float64) - _embedded(*shared.value)
        change = np.column_stack((change, change[:, -1] != 0))
        blocks = [change[at:at + BLOCK_ROWS] for at in range(0, len(change), BLOCK_ROWS)]
        blocks.append(np.append(_common(own, steps) - _common(*shared.value), 1.0))
        return pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([x.tobytes() for x in blocks], pa.binary())], names=["block", "change"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(n).to_pylist() for n in ("shard", "words", "label")]))
        for shard, own in itertools.groupby(rows, key=lambda row: row[0]):
            _, words, labels = zip(*own)
            yield moved(shard, [np.frombuffer(w, np.int32) for w in words], labels)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, change in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(change)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "change"])

    schema = "block int, change binary"
    # As large as one model, however many shards there are.
    *blocks, common = [np.frombuffer(r["change"]) for r in sorted(
        shards.mapInArrow(run, schema).repartition("block").mapInArrow(add, schema).collect(), key=lambda r: r["block"])]
    change = np.concatenate(blocks).reshape(BUCKETS + 1, -1)
    embedded = _embedded(model, squares) + change[:, :-1] / np.maximum(change[:, -1:], 1)
    _set_common(model, squares, _common(model, squares) + common[:-1] / common[-1])
    model.embeddings, squares["e"] = embedded[:, :-1].astype(np.float32), embedded[:, -1].astype(np.float32)
    shared.unpersist()
    return model, squares


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The score from which on flagging has the best F1; 0.5 without toxic documents.

    ``weights``: how many documents of the corpus each one stands for.
    """
    if not labels.any():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    toxic = weights * labels
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(weights[order]) + toxic.sum())
    best = int(f1.argmax())
    below = scores[order[best + 1]] if best + 1 < len(scores) else 0.0
    return float((scores[order[best]] + below) / 2)


def _remainder(doc_id: Column, parts: int) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def train(docs: DataFrame, labels: DataFrame, shard_documents: int = SHARD_DOCUMENTS) -> tuple[TextConvolution, dict[str, float]]:
    """A model and its thresholds by language, from all labelled documents (doc_id, toxic).

    Every eighth one, by a hash of its id, sets the thresholds instead of the weights.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("of"), F.col("toxic").alias("label")).distinct()
    ensure_checkpoint_dir(docs.sparkSession)
    count = known.count()
    shards = max(1, round(count / shard_documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _WordIds()
        for batch in batches:
            words = pa.array([word_ids(t, ids).tobytes() for t in text_bytes(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([words, *[batch.column(n) for n in ("label", "lang", "shard")]], names=["words", "label", "lang", "shard"])

    held_back = F.pmod(F.xxhash64("of", F.lit(1)), F.lit(8)) == 0
    rows = packed(docs).join(F.broadcast(known) if count <= BROADCAST_LABELS else known, F.col("row.doc_id") == F.col("of")).select(
        F.col("row.text").alias("text"), F.col("label").cast("int").alias("label"), F.coalesce(F.col("row.lang").cast("string"), F.lit("")).alias("lang"),
        F.when(held_back, -1 - F.pmod(F.xxhash64("of"), F.lit(shards))).otherwise(F.pmod(F.xxhash64("of"), F.lit(shards))).cast("int").alias("shard"))
    rows = rows.mapInArrow(run, "words binary, label int, lang string, shard int")
    rows = rows.repartition(2 * shards, "shard").sortWithinPartitions("shard", "label", "words").checkpoint()

    fitted, model = rows.where("shard >= 0").select("shard", "words", "label"), TextConvolution.new()
    squares, size = first_squares(model), fitted.count() / shards
    for number in range(ROUNDS if size else 0):
        model, squares = next_round(fitted, model, squares, max(1, math.ceil(MIN_STEPS * BATCH / size / ROUNDS)), number)

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = shared.value.responses()
        for batch in batches:
            scores = score_texts([np.frombuffer(w, np.int32) for w in batch.column("words").to_pylist()], shared.value, responses)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("label"), pa.array(scores.astype(np.float64))], names=["lang", "label", "score"])

    judged = rows.where("shard < 0").select("words", "label", "lang").mapInArrow(judge, "lang string, label int, score double")
    # At most 10,001 rows per language.
    steps = judged.groupBy("lang", F.round("score", 4).alias("score")).agg(F.avg("label").alias("toxic"), F.count("*").alias("n")).orderBy("lang", "score").collect()
    thresholds = {}
    for lang, own in itertools.groupby(steps, key=lambda r: r["lang"]):
        thresholds[lang] = best_threshold(*np.array([(r["score"], r["toxic"], r["n"]) for r in own]).T)
    return model, thresholds


def score_documents(docs: DataFrame, model: TextConvolution, thresholds: dict[str, float]) -> DataFrame:
    """(doc_id, score, flagged) for every input row.

    Null and empty texts are scored as a text without words; a null or new language has the
    threshold 0.5; repeated rows get the same score. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses, ids = shared.value.responses(), _WordIds()
        for batch in batches:
            scores = score_texts([word_ids(t, ids) for t in text_bytes(batch.column("text"))], shared.value, responses)
            limits = np.array([thresholds.get(x or "", 0.5) for x in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(np.float64)), pa.array(scores >= limits)],
                                             names=["doc_id", "score", "flagged"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang")).mapInArrow(
        run, "doc_id bigint, score double, flagged boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from four fifths of the labels."""
    docs, labels = read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = lambda doc_id: _remainder(doc_id, 5) == 0
    model, thresholds = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_documents(docs, model, thresholds)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")
