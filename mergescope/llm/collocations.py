"""Mining phrases whose words occur together far more often than apart.

A phrase can only be frequent if every phrase in it is. So candidates grow word by word: a
pass over the corpus adds up how often each phrase of k words occurs whose first and last
k - 1 words are frequent. Sums are kept by hash, and the frequent ones are handed to the next
pass as a fixed number of flags: both can let a phrase too many through, but never lose one.

The candidates are then counted exactly. They are dealt out by their first two words to
double-array tries of bounded size, which are built in parallel and each broadcast to all tasks.
There, the states of all text positions whose words belong to the trie advance at once, a word at
a time, and the accepting states are counted; the counts of all tasks are added up. So every
position starts in one trie only, however many there are.

The corpus is read twice, to count words and to store it as word hashes; the passes read
those. Words are told apart by language, so each language has phrases of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergescope.llm.text import read_documents
from mergescope.session import scratch_path

LONGEST = 5
LEAST_COUNT = 100
MOST_PER_LANGUAGE = 2_000
NO_LANGUAGE = "und"
FLAGS = 2**24
TRIE_PHRASES = 500_000  # more candidates are counted in several passes
SLICE_ROWS = 500
ROW_WORDS = 512
STRETCH_ROWS = 2_000
CANDIDATE_BLOCKS = 256
SHARD_STATES = 4_096  # counts of so many states are added up together
WAITING_HASHES = 5_000_000
PIECE_BORDERS = r"[.,;:!?\x0A-\x0D]"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes], np.ndarray]]:
    """Per language of some documents: a number per word in reading order, the distinct words, and a hash for each.

    Between pieces of text stands a word without letters, whose hash is 0.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            langs = pc.fill_null(batch.column("lang").cast(pa.string()), NO_LANGUAGE)
            for lang in pc.unique(langs).to_pylist():
                texts = pc.fill_null(batch.column("text").filter(pc.equal(langs, lang)).cast(pa.string()), "")
                # A comma can't be in a word, so it can stand for the border of a piece.
                pieces = pc.replace_substring_regex(pc.binary_join_element_wise(pc.ascii_lower(texts), "", ","), PIECE_BORDERS, " , ")
                coded = pc.ascii_split_whitespace(pieces).flatten().dictionary_encode()
                words = coded.dictionary.cast(pa.binary()).to_pylist()
                seed = xxhash.xxh64_intdigest(lang)
                hashes = np.fromiter((0 if w in (b",", b"") else xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
                codes = coded.indices.to_numpy(zero_copy_only=False)
                filled = np.array([w != b"" for w in words], bool)
                yield lang, codes[filled[codes]], words, hashes


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, hash, n) of every word of every language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words, hashes in _tokens(batches):
            counts = np.bincount(codes, minlength=len(words))
            real = np.flatnonzero((hashes != 0) & (counts > 0))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(real), pa.string()), pa.array([words[i].decode() for i in real], pa.string()),
                                              pa.array(hashes[real].view(np.int64)), pa.array(counts[real].astype(np.int64))], names=["lang", "word", "hash", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, word string, hash bigint, n bigint").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _flags(spark: SparkSession, hashes: DataFrame):
    """A broadcast of which of ``FLAGS`` slots hold any of the hashes."""
    slots = hashes.select(F.shiftrightunsigned("hash", 40).cast("int").alias("slot")).distinct().toArrow()  # at most FLAGS rows
    flags = np.zeros(FLAGS, bool)
    flags[slots.column("slot").to_numpy()] = True
    return spark.sparkContext.broadcast(np.packbits(flags))


def _flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes >> np.uint64(40)).astype(np.int64)
    return (flags[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1


def write_corpus(docs: DataFrame, frequent, path: str) -> None:
    """Store the words of all texts as hashes, 0 for rare words and borders, in rows of about ``ROW_WORDS`` that end with 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, _, hashes in _tokens(batches):
            kept = np.where(_flagged(frequent.value, hashes), hashes, np.uint64(0))[codes]
            kept = kept[np.concatenate(([True], (kept[1:] != 0) | (kept[:-1] != 0)))] if len(kept) else kept
            ends = np.flatnonzero(kept == 0) + 1
            ends = ends[np.unique(ends // ROW_WORDS, return_index=True)[1]]
            offsets = np.unique(np.concatenate(([0], ends, [len(kept)]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept.view(np.int64)))], names=["words"])

    docs.select("lang", "text").mapInArrow(run, "words array<bigint>").write.parquet(path)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The stored words, some rows at a time. Every row ends with 0, so none runs into the next."""
    for batch in batches:
        for at in range(0, batch.num_rows, STRETCH_ROWS):
            yield batch.column(0).slice(at, STRETCH_ROWS).flatten().to_numpy().view(np.uint64)


def phrases_in(words: np.ndarray, longest: int, known: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 2, 3, ... words: where phrases start that may be frequent, and their hashes.

    ``known`` has the flags of frequent phrases of 2, 3, ... words. A phrase of one word is
    frequent if it isn't 0.
    """
    at = np.flatnonzero(words)
    hashes = words[at]
    for k in range(2, longest + 1):
        # The phrase that starts at the next word must be frequent, too.
        follows = np.flatnonzero(np.diff(at) == 1)
        at, hashes = at[follows], hashes[follows]
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[at + k - 1]
        hashes = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        if k - 2 < len(known):
            frequent = _flagged(known[k - 2], hashes)
            at, hashes = at[frequent], hashes[frequent]
        yield k, at, hashes


def hash_counts(corpus: DataFrame, length: int, known: list) -> DataFrame:
    """(hash, n) of the phrases of ``length`` words that may be frequent."""
    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], names=["hash", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, waiting = [b.value for b in known], []
        for words in _texts(batches):
            *_, (_, _, hashes) = phrases_in(words, length, flags)
            waiting.append(hashes)
            if sum(map(len, waiting)) > WAITING_HASHES:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    return corpus.mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def candidates(corpus: DataFrame, known: list) -> DataFrame:
    """(words): the distinct phrases of two words or more that may be frequent.

    Every task hands on each phrase once, in blocks by hash, which are then united.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = [b.value for b in known]
        seen = {length: np.empty(0, np.uint64) for length in range(2, len(flags) + 2)}
        own = {length: [] for length in seen}

        def blocks() -> Iterator[pa.RecordBatch]:
            for length, parts in own.items():
                phrases = np.concatenate(parts) if parts else np.empty((0, length), np.uint64)
                block = (phrases.sum(axis=1) >> np.uint64(32)).astype(np.int64) % CANDIDATE_BLOCKS
                for k in np.unique(block).tolist():
                    yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([length]), pa.array([phrases[block == k].tobytes()], pa.binary())],
                                                     names=["block", "length", "phrases"])

        for words in _texts(batches):
            for length, at, hashes in phrases_in(words, len(flags) + 1, flags):
                hashes, first = np.unique(hashes, return_index=True)
                new = ~np.isin(hashes, seen[length], assume_unique=True)
                own[length].append(words[at[first[new]][:, None] + np.arange(length)])
                seen[length] = np.concatenate((seen[length], hashes[new]))
            if sum(map(len, seen.values())) > TRIE_PHRASES:
                yield from blocks()
                seen, own = {length: np.empty(0, np.uint64) for length in seen}, {length: [] for length in seen}
        yield from blocks()

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {}
        for batch in batches:
            for length, phrases in zip(batch.column("length").to_pylist(), batch.column("phrases").to_pylist()):
                parts.setdefault(length, []).append(np.frombuffer(phrases, np.uint64).reshape(-1, length))
        for length, some in parts.items():
            phrases = np.unique(np.concatenate(some), axis=0)
            ends = np.arange(len(phrases) + 1, dtype=np.int32) * length
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(phrases.ravel().view(np.int64)))], names=["words"])

    blocks = corpus.mapInArrow(found, "block bigint, length bigint, phrases binary")
    return blocks.repartition("block").mapInArrow(unite, "words array<bigint>")


class Trie:
    """A double-array trie over phrases: from state s, word w leads to base[s] + w if check there says s."""

    def __init__(self, phrases: list[np.ndarray]) -> None:
        """``phrases``: for each length, a matrix of distinct phrases of word hashes."""
        self.phrases, self.longest = phrases, max(p.shape[1] for p in phrases)
        self.words, uses = np.unique(np.concatenate([p.ravel() for p in phrases]), return_counts=True)
        # Words get numbers by use, so that the words after a state lie close together.
        self.numbers = np.argsort(np.argsort(-uses, kind="stable"))
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -2, np.int64)  # the root's own cell is taken
        coded = [self.numbers[np.searchsorted(self.words, p)] for p in phrases]
        self.ends = [np.zeros(len(p), np.int64) for p in phrases]  # the state of each phrase
        for k in range(self.longest):
            alive = [i for i, p in enumerate(phrases) if p.shape[1] > k]
            edges = np.concatenate([self.ends[i] * len(self.words) + coded[i][:, k] for i in alive])
            self._place(*np.divmod(np.unique(edges), len(self.words)))
            for i in alive:
                self.ends[i] = self.base[self.ends[i]] + coded[i][:, k]
        size = int(np.flatnonzero(self.check != -1)[-1]) + len(self.words) + 1
        self._room(size)
        self.base, self.check = self.base[:size].copy(), self.check[:size].copy()

    def _room(self, cells: int) -> None:
        """Have so many cells at least."""
        if cells > len(self.check):
            more = max(cells, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def _place(self, states: np.ndarray, words: np.ndarray) -> None:
        """Give each state a base that puts all its words on free cells.

        States with most words come first. Whenever they have half as many, the search starts
        anew, to fill the gaps between the larger ones; states with one word take what is left.
        """
        parents, starts, counts = np.unique(states, return_index=True, return_counts=True)
        low, bits, window = 1, 0, 1_024
        for i in sorted(np.flatnonzero(counts > 1).tolist(), key=lambda i: -counts[i]):
            own, base = words[starts[i]:starts[i] + counts[i]], None
            if len(own).bit_length() != bits:
                low, bits = 1, len(own).bit_length()
            while base is None:
                self._room(low + window + len(self.words))
                tried = low + np.flatnonzero(self.check[low:low + window] == -1) - own[0]
                tried = tried[tried >= 0]
                for some in range(1, len(own), 8):
                    tried = tried[(self.check[tried[:, None] + own[some:some + 8]] == -1).all(axis=1)]
                    if not len(tried):
                        break
                base, low = (int(tried[0]), low) if len(tried) else (None, low + window)
            self.base[parents[i]], self.check[base + own] = base, parents[i]
        single = np.flatnonzero(counts == 1)
        self._room(len(self.check) + len(single) + len(self.words))
        cells = len(self.words) + np.flatnonzero(self.check[len(self.words):] == -1)[:len(single)]
        self.base[parents[single]], self.check[cells] = cells - words[starts[single]], parents[single]

    def _codes(self, words: np.ndarray) -> np.ndarray:
        """The numbers of words, -1 for those of no phrase."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.numbers[place], -1)

    def count(self, words: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
        """How often each state is reached, starting from the given positions of a text (else from every one) at once."""
        words = np.append(words, np.zeros(self.longest, np.uint64))  # 0 is in no phrase
        codes = self._codes(words) if starts is None else None
        at = np.arange(len(words) - self.longest) if starts is None else starts
        states = np.zeros(len(at), np.int64)
        reached = []
        for k in range(self.longest):
            word = self._codes(words[at + k]) if codes is None else codes[at + k]
            following = self.base[states] + np.maximum(word, 0)
            goes_on = (word >= 0) & (self.check[following] == states)
            at, states = at[goes_on], following[goes_on]
            reached.append(states)
        return np.bincount(np.concatenate(reached), minlength=len(self.check))


def starts_in(words: np.ndarray, part: int, parts: int) -> np.ndarray:
    """Positions of a text whose phrases belong to a part. ``parts`` is a power of two."""
    pairs = (words[:-1] >> np.uint64(17)) ^ words[1:]
    return np.flatnonzero(((pairs & np.uint64(parts - 1)) == part) & (words[:-1] != 0) & (words[1:] != 0))


def _tries(phrases: DataFrame, parts: int) -> DataFrame:
    """(part, trie): the phrases as one stored trie per part."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        some = table.column("words").combine_chunks()
        lengths = pc.list_value_length(some).to_numpy(zero_copy_only=False)
        matrices = [some.filter(pa.array(lengths == n)).flatten().to_numpy().view(np.uint64).reshape(-1, n) for n in np.unique(lengths).tolist()]
        return pa.table([pa.array([key[0].as_py()]), pa.array([pickle.dumps(Trie(matrices))], pa.binary())], names=["part", "trie"])

    pair = F.shiftrightunsigned(F.col("words")[0], 17).bitwiseXOR(F.col("words")[1])  # as in starts_in
    dealt = phrases.select("words", pair.bitwiseAND(F.lit(parts - 1).cast("bigint")).alias("part")).repartition(4 * parts, "part")
    path = scratch_path(phrases.sparkSession, "tries")
    dealt.groupBy("part").applyInArrow(build, "part bigint, trie binary").write.parquet(path)
    return phrases.sparkSession.read.parquet(path)


def exact_counts(corpus: DataFrame, phrases: DataFrame) -> DataFrame:
    """(words, n) of the given distinct phrases, counted with tries of at most about ``TRIE_PHRASES`` phrases."""
    spark, parts = corpus.sparkSession, 2 ** (phrases.count() // TRIE_PHRASES).bit_length()
    tries, found = _tries(phrases, parts), None
    for part in range(parts):
        stored = tries.where(F.col("part") == part).collect()  # one trie of bounded size
        if not stored:
            continue
        shared = spark.sparkContext.broadcast(pickle.loads(stored[0]["trie"]))

        def count(batches: Iterator[pa.RecordBatch], shared=shared, part=part) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            counts = np.zeros(len(trie.check), np.int64)
            for words in _texts(batches):
                counts += trie.count(words, starts_in(words, part, parts) if parts > 1 else None)
            shards = [(at, counts[at:at + SHARD_STATES]) for at in range(0, len(counts), SHARD_STATES)]
            shards = [(at, own.tobytes()) for at, own in shards if own.any()]
            yield pa.RecordBatch.from_arrays([pa.array([at for at, _ in shards], pa.int64()), pa.array([own for _, own in shards], pa.binary())], names=["first", "counts"])

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for first, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    sums[first] = sums.get(first, 0) + np.frombuffer(own, np.int64)
            for first, own in sums.items():
                for phrases, ends in zip(shared.value.phrases, shared.value.ends):
                    there = np.flatnonzero((ends >= first) & (ends < first + len(own)))
                    there = there[own[ends[there] - first] > 0]
                    offsets = np.arange(len(there) + 1, dtype=np.int32) * phrases.shape[1]
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(phrases[there].ravel().view(np.int64))),
                                                      pa.array(own[ends[there] - first])], names=["words", "n"])

        own = corpus.mapInArrow(count, "first bigint, counts binary").repartition("first").mapInArrow(add, "words array<bigint>, n bigint")
        found = own if found is None else found.union(own)
    return spark.createDataFrame([], "words array<bigint>, n bigint") if found is None else found


def _scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases (lang, phrase, words, a) with the score, l and r of their weakest cut."""
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right").join(totals, "lang"))
    exact = "CAST({} AS DECIMAL(38, 0))".format
    score = F.expr(f"({exact(1000)} * {exact('a')} * {exact('total')}) DIV ({exact('l')} * {exact('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def collocations(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, covered_percent: int = 100,
                 most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """The best phrases of two to ``longest`` words of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times, ``least_count`` at least, within pieces of text between
    punctuation marks and line ends. Cut in two, its parts occur l and r times, and its score is
    1000 * a * n / (l * r), rounded down, n being the language's words; the cut with the
    lowest score counts. A phrase is left out if a longer one that contains it occurs
    ``covered_percent`` of its times or more. Ties go to the higher a, then to the lesser phrase.

    A-Z are lower-cased. Null texts are empty, a null lang is ``und``, repeated rows count
    each time, other columns don't matter. An empty table gives an empty result.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "collocations")
    count_words(docs).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least_count)
    write_corpus(docs, _flags(spark, words), f"{path}/corpus")
    corpus = spark.read.parquet(f"{path}/corpus")
    known = []
    for length in range(2, longest + 1):
        known.append(_flags(spark, hash_counts(corpus, length, known).where(F.col("n") >= least_count)))
    candidates(corpus, known).write.parquet(f"{path}/candidates")
    counted = exact_counts(corpus, spark.read.parquet(f"{path}/candidates")).where(F.col("n") >= least_count)
    counted.union(words.select(F.array("hash"), "n")).write.parquet(f"{path}/phrases")
    parts = spark.read.parquet(f"{path}/phrases")

    # If a longer phrase covers this one, so does one that is longer by a single word.
    size = F.size("words")
    shorter = F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))
    longer = parts.where(size > 2).select(F.explode(shorter).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    phrases = parts.where(size > 1).join(longer, "words", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
    spelled = (phrases.select("words", F.col("n").alias("a"), F.posexplode("words").alias("place", "hash")).join(words.select("hash", "word", "lang"), "hash")
               .groupBy("words", "a", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("found"))
               .select("words", "a", "lang", F.array_join("found.word", " ").alias("phrase")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _scored(spelled, parts, totals).withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of every language."""
    return collocations(read_documents(spark, root))
