"""Packing documents into as few token sequences as possible.

Documents longer than a sequence are cut; every other one stays whole.  How many
pieces there are of each length is all that the packing has to know, and there
are at most as many lengths as tokens in a sequence.  So the search runs over
that small histogram, whatever the size of the corpus, and gives a short list of
fillings with the number of times each is used.  Spark then numbers the pieces
of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts
from forkyard.llm.words import text_tokenizer

#: Groups into which the pieces of one length are split for numbering, as one length may hold a third of them all.
GROUPS = 64

#: One filling: lengths with the number of pieces of each, longest first.
Filling = tuple[tuple[int, int], ...]


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences that pieces with these ``counts`` by length need.

    For each k: pieces longer than capacity - k are alone among those of k or more,
    those over half a sequence need one each, and the others of at least k fill up
    what these leave before they need more.
    """
    capacity = len(counts) - 1
    half = capacity // 2
    number = np.concatenate([[0], np.cumsum(counts)])  # number[i]: pieces shorter than i
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    k = np.arange(half + 1)
    alone = number[capacity + 1] - number[capacity - k + 1]
    large = number[capacity - k + 1] - number[half + 1]
    room = large * capacity - (tokens[capacity - k + 1] - tokens[half + 1])
    small = tokens[half + 1] - tokens[k]
    return int(np.max(alone + large + np.maximum(0, -((room - small) // capacity))))


def _largest(counts: np.ndarray, most: int) -> int:
    """The largest length of at most ``most`` that is left, or 0."""
    found = np.flatnonzero(counts[1 : most + 1])
    return int(found[-1]) + 1 if len(found) else 0


def best_fit(counts: np.ndarray, room: int) -> list[int]:
    """Lengths that fill ``room`` by always taking the largest piece that fits."""
    left, taken = counts.copy(), []
    while room and (length := _largest(left, room)):
        taken.append(length)
        left[length] -= 1
        room -= length
    return taken


def exact_pair(counts: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two pieces that fill ``room`` exactly, as unequal as possible, if there are any."""
    low = np.arange(1, room // 2 + 1)
    low = low[room - low < len(counts)]
    fits = low[(counts[low] > 0) & (counts[room - low] > (room - low == low))]
    return (room - int(fits[0]), int(fits[0])) if len(fits) else None


def completions(counts: np.ndarray, room: int, width: int) -> list[list[int]]:
    """Undominated ways to fill ``room`` beside the largest piece, least waste first.

    A single piece dominates every filling that holds no more tokens than it does:
    exchanging the two costs nothing.  So beside the largest piece that fits, only
    fillings of more pieces and more tokens are worth trying.  They start with large
    pieces, of which the last takes up to ``width`` lengths in turn, and end with two
    that leave no waste or, where there are none, with the largest that fit.
    """
    single = _largest(counts, room)
    if not single or single == room:
        return [[single]] if single else [[]]
    found = {(single,)}
    if pair := exact_pair(counts, room):
        return [list(pair), [single]]
    left, start, rest = counts.copy(), (), room
    while (most := _largest(left, rest)) and len(found) < width * 4:
        length = most
        for _ in range(width):
            left[length] -= 1
            if pair := exact_pair(left, rest - length):
                found.add((*start, length, *pair))
            elif sum(filling := (*start, length, *best_fit(left, rest - length))) > single:
                found.add(filling)
            left[length] += 1
            if pair or not (length := _largest(left, length - 1)):
                break
        if pair:
            break
        left[most] -= 1
        start, rest = (*start, most), rest - most
    return sorted((list(x) for x in found), key=lambda x: (-sum(x), len(x)))


def plan_sequences(counts: np.ndarray, steps: int = 20_000, width: int = 24) -> list[tuple[int, Filling]]:
    """Fill sequences by bin completion, a branch-and-bound search over the histogram.

    ``counts[n]`` is the number of pieces of n tokens; the last index is the
    capacity.  Each step completes sequences around the largest piece left, as many
    alike as the counts allow (or one, as an alternative branch).  A branch ends when
    the sequences so far and :func:`least_sequences` of the rest do not beat the best
    packing known; the first one known is best-fit decreasing.  The search stops at
    the lower bound or after ``steps``, and returns the best packing: fillings with
    the number of sequences that use them.
    """
    counts = counts.astype(np.int64)
    counts[0] = 0
    bound = least_sequences(counts)
    capacity = len(counts) - 1

    def use(left: np.ndarray, pieces: list[int], once: bool) -> tuple[np.ndarray, int, Filling]:
        lengths, each = np.unique(pieces, return_counts=True)
        times = 1 if once else int(np.min(left[lengths] // each))
        after = left.copy()
        after[lengths] -= times * each
        return after, times, tuple((int(n), int(e)) for n, e in zip(lengths[::-1], each[::-1]))

    def unrolled(chain: tuple | None) -> list[tuple[int, Filling]]:
        plan = []
        while chain:
            chain, times, filling = chain
            plan.append((times, filling))
        return plan[::-1]

    left, used, chain = counts, 0, None
    while largest := _largest(left, capacity):
        left, times, filling = use(left, best_fit(left, capacity), once=False)
        chain, used = (chain, times, filling), used + times
    best, plan = used, chain

    branches: list[tuple] = [(counts, 0, None, None, False)]
    while branches and best > bound and steps:
        steps -= 1
        left, used, chain, pieces, once = branches.pop()
        if pieces:
            left, times, filling = use(left, pieces, once)
            chain, used = (chain, times, filling), used + times
        if used + least_sequences(left) >= best:
            continue
        largest = _largest(left, capacity)
        if not largest:
            best, plan = used, chain
            continue
        rest = left.copy()
        rest[largest] -= 1
        options = [[largest, *x] for x in completions(rest, capacity - largest, width)]
        several = left[largest] > 1
        branches += [(left, used, chain, x, True) for x in reversed(options) if several]
        branches += [(left, used, chain, x, False) for x in reversed(options)]
    return unrolled(plan)


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int | None = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every whole text, each at most ``capacity`` long.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32``.  Only documents over the capacity are cut; all
    their pieces are full but the first.  A null text is an empty one: its piece
    holds just ``end_id``, and without an end id it has no piece.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokenizer(tokenizer)
        for batch in slices(batches):
            row, piece, start, length, checksum = [], [], [], [], []
            for i, found in enumerate(tokens.encode(texts(batch.column(1)))):
                ids = memoryview(found + end)
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)] if total else [0]
                for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    row.append(i)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    checksum.append(zlib.crc32(ids[4 * a : 4 * b]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(checksum, pa.int64()),
                ],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    schema = T.StructType(
        [
            rows.schema["id"],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _places(spark: SparkSession, plan: list[tuple[int, Filling]]) -> DataFrame:
    """Where the pieces of each length go: a row for each length in each filling."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length, each in filling:
            first = taken.get(length, 0)
            rows.append((length, first, first + times * each, each, sequence, offset))
            taken[length] = first + times * each
            offset += each * length
        sequence += times
    return spark.createDataFrame(
        rows, "length long, first long, last long, each long, first_sequence long, first_offset long"
    )


def pack(pieces: DataFrame, capacity: int = 1024, steps: int = 20_000, groups: int = GROUPS) -> DataFrame:
    """Give every piece its ``sequence_id`` and gapless ``offset`` there.

    ``pieces`` needs a ``length`` of 1 to ``capacity``; its columns are kept, except
    that any called ``sequence_id`` or ``offset`` are replaced.  It is read twice, so
    pass a stored or checkpointed table.  Which of several equally long pieces goes
    where is decided by a hash of their rows; repeated rows get places of their own.
    An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    grouped = pieces.select(F.struct(*names).alias("row"), "length", F.xxhash64(*names).alias("order"))
    grouped = grouped.withColumn("group", F.pmod("order", F.lit(groups)))
    sizes = grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most a row per length
        counts[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    places = _places(spark, plan_sequences(counts, steps))

    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("order")) - 1
    # Both tables are bounded by the capacity and the number of groups, not by the corpus.
    numbered = grouped.withColumn("within", within).join(F.broadcast(before), ["length", "group"])
    numbered = numbered.select("row", "length", (F.col("before") + F.col("within")).alias("rank"))
    placed = numbered.join(
        F.broadcast(places.withColumnRenamed("length", "of_length")),
        (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")),
    )
    turn = F.col("rank") - F.col("first")
    return placed.select(
        "row.*",
        (F.col("first_sequence") + ((turn - F.pmod(turn, F.col("each"))) / F.col("each")).cast("long")).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(turn, F.col("each")) * F.col("length")).alias("offset"),
    )
