"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing with variable capacities: pieces go, longest first, to the open
sequence with the least room that still holds them. When none does, a new sequence is
opened, and in the end every sequence shrinks to the shortest permitted length that holds
its contents. Documents longer than the longest sequence are split into pieces first, so no
word is lost.

Which length to open for a piece depends on what is there to fill it. So the lengths are
chosen jointly: for each range of piece lengths, the one to open is changed as long as the
whole packing gets cheaper.

Documents are dealt out by a hash of their content and each task packs its own share in
one pass, so only a share's last sequences are less full than those of a single packing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.text import packed, read_documents, word_count
from mergescope.session import shuffle_partitions

LENGTHS = (512, 1024, 2048, 4096)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: its words, attention among them, and a fixed part."""
    return length + length * length / 16384 + 64


def packing_cost(sequences: Iterable[tuple[int, list[int]]]) -> float:
    """Cost of training on all sequences of a packing."""
    return sum(sequence_cost(capacity) for capacity, _ in sequences)


def best_fit(lengths: Iterable[int], opening: dict[int, int]) -> list[tuple[int, list[int]]]:
    """Pack pieces, given longest first; (capacity, positions in ``lengths``) per sequence.

    ``opening`` has, for every permitted length, the length to open for pieces that fit it but
    no shorter one. Ties go to the sequence opened last.
    """
    capacities = sorted(opening)
    members: list[list[int]] = []
    used: list[int] = []
    rooms: list[int] = []  # distinct free room of open sequences, ascending
    by_room: dict[int, list[int]] = {}
    for position, length in enumerate(lengths):
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            sequence = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = opening[capacities[bisect_left(capacities, length)]]
            sequence = len(members)
            members.append([])
            used.append(0)
        members[sequence].append(position)
        used[sequence] += length
        if left := room - length:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(sequence)
    return [(capacities[bisect_left(capacities, n)], own) for n, own in zip(used, members)]


def pack_lengths(lengths: Sequence[int], capacities: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """The cheapest packing found, as ``best_fit`` gives it. Every length is from 1 to the largest capacity.

    It starts from the length that costs least for each word when full, then tries every other
    one for each range of pieces in turn, until no single change lowers the cost.
    """
    capacities = sorted(capacities)
    opening = {c: min((x for x in capacities if x >= c), key=lambda x: sequence_cost(x) / x) for c in capacities}
    packing = best_fit(lengths, opening)
    cost, better = packing_cost(packing), True
    present = {capacities[bisect_left(capacities, n)] for n in set(lengths)}
    while better:
        better = False
        for of in sorted(present):
            for to in [x for x in capacities if x >= of and x != opening[of]]:
                other = best_fit(lengths, opening | {of: to})
                if (new := packing_cost(other)) < cost:
                    opening, packing, cost, better = opening | {of: to}, other, new, True
    return packing


def pack_documents(docs: DataFrame, capacities: Sequence[int] = LENGTHS) -> DataFrame:
    """Training sequences: one row each.

    Columns: sequence (unique number), capacity, used (both in words), and the arrays
    doc_ids, starts and lengths of its pieces, in words from the start of the document.
    Null texts and texts without words take no room and are in no sequence; repeated rows
    are packed each for itself; a null doc_id stays null. An empty table gives no sequence.
    """
    longest = max(capacities)
    sized = packed(docs).select("id", "digest", F.col("row.doc_id").cast("bigint").alias("doc_id"),
                                word_count(F.col("row.text")).alias("size")).where("size > 0")
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(longest).cast("bigint"))
    pieces = sized.select("id", "digest", "doc_id", "size", F.explode(starts).alias("start")).withColumn(
        "length", F.least(F.lit(longest), F.col("size") - F.col("start")).cast("int"))
    shares = pieces.repartition(shuffle_partitions(docs.sparkSession), "id", "digest", "start").sortWithinPartitions(
        F.col("length").desc(), "id", "digest", "start")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)  # a few numbers per document
        if not frames:
            return
        share = pd.concat(frames, ignore_index=True)
        doc_ids, begins, lengths = share["doc_id"].array, share["start"].to_numpy(), share["length"].to_numpy()
        sequences = pack_lengths(lengths.tolist(), capacities)
        for first in range(0, len(sequences), 10_000):
            some = sequences[first:first + 10_000]
            yield pd.DataFrame({
                "number": range(first, first + len(some)),
                "capacity": [c for c, _ in some],
                "used": [int(lengths[m].sum()) for _, m in some],
                "doc_ids": [[None if pd.isna(doc_ids[i]) else int(doc_ids[i]) for i in m] for _, m in some],
                "starts": [begins[m].tolist() for _, m in some],
                "lengths": [lengths[m].tolist() for _, m in some],
            })

    schema = "number bigint, capacity int, used int, doc_ids array<bigint>, starts array<bigint>, lengths array<int>"
    packs = shares.select("doc_id", "start", "length").mapInPandas(pack, schema)
    number = F.shiftleft(F.spark_partition_id().cast("bigint"), 33) + F.col("number")
    return packs.select(number.alias("sequence"), "capacity", "used", "doc_ids", "starts", "lengths")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of the permitted lengths."""
    return pack_documents(read_documents(spark, root))
