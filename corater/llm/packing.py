"""Packing of tokenised documents into fixed-length sequences by a grouping genetic algorithm.

Pieces are dealt at random into blocks of a few thousand. Several islands evolve
packings of each block: a child takes whole well-filled sequences from one parent,
keeps those of the other parent that share no piece with them, and puts displaced
pieces where they fit best. After every epoch each island receives its neighbour's
best packing. Islands of all blocks run as independent rows of one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import stored, text_bytes, type_of
from corater.llm.tokens import default_tokenizer, encoded

CAPACITY = 1024
#: Token id that ends every document.
END_ID = 2
BLOCK_PIECES = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 6, 4


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity`` tokens.

    Every document ends in ``end_id``; null texts are empty. All pieces of a cut
    document but the first have exactly ``capacity`` tokens. Returns the id,
    ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian 32-bit).
    Other columns are ignored and repeated rows are packed like any others.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, texts in encoded(batches, tokenizer):
            rows, number, start, length, ids = [], [], [], [], []
            for row, tokens in enumerate(texts):
                tokens += end
                total = len(tokens) // 4
                at, to = 0, (total - 1) % capacity + 1
                while at < total:
                    rows.append(row)
                    number.append((at + capacity - 1) // capacity)
                    start.append(at)
                    length.append(to - at)
                    ids.append(tokens[4 * at : 4 * to])
                    at, to = to, to + capacity
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {type_of(docs, id_col)}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def best_fit(sizes: np.ndarray, bins: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    """Put the pieces ``order``, which ``bins`` marks by -1, one by one into the fullest bin with room.

    Returns new bin numbers without gaps.
    """
    placed = bins >= 0
    used, number = np.unique(bins[placed], return_inverse=True)
    bins = bins.copy()
    bins[placed] = number
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has exactly r tokens of room
    for at, fill in enumerate(np.bincount(number, sizes[placed], len(used)).astype(int).tolist()):
        with_room[capacity - fill].append(at)
        open_rooms |= 1 << (capacity - fill)
    count = len(used)
    for piece, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = with_room[left].pop()
            if not with_room[left]:
                open_rooms ^= 1 << left
        else:
            at, left, count = count, capacity, count + 1
        bins[piece] = at
        with_room[left - size].append(at)
        open_rooms |= 1 << (left - size)
    return bins


def _fitness(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better, then more uneven ones, as these leave usable room."""
    fill = np.bincount(bins, sizes)
    return -len(fill), float((fill * fill).sum())


def _child(sizes: np.ndarray, donor: np.ndarray, other: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """Well-filled bins of ``donor``, untouched bins of ``other``, and the rest by best fit."""
    fill, fullness = np.bincount(donor, sizes), np.bincount(other, sizes)
    good = np.flatnonzero(fill >= np.median(fill))
    given = np.isin(donor, random.choice(good, -(-len(good) // 3), replace=False))
    poor = np.argsort(fullness)[: -(-len(fullness) // 50)]
    open_up = np.isin(other, np.concatenate([other[given], poor]))  # they hold a given piece as well, or are the emptiest
    bins = np.where(open_up, -1, other)
    bins[given] = len(fullness) + donor[given]
    displaced = np.flatnonzero(open_up & ~given)
    return best_fit(sizes, bins, displaced[np.argsort(-sizes[displaced], kind="stable")], capacity)


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: list[int]) -> np.ndarray:
    """Evolve packings of one block, starting from ``elites``; returns the best one."""
    random, least = np.random.default_rng(seed), -(-int(sizes.sum()) // capacity)
    population = list(elites)
    while len(population) < POPULATION and not (population and population[-1].max() < least):
        # Largest first, then with that order blurred more and more.
        blur = 1 + 0.1 * len(population) * random.random(len(sizes))
        population.append(best_fit(sizes, np.full(len(sizes), -1), np.argsort(-sizes * blur, kind="stable"), capacity))
    for _ in range(GENERATIONS):
        population.sort(key=lambda bins: _fitness(sizes, bins), reverse=True)
        del population[POPULATION:]
        if population[0].max() < least or len(population) < 2:
            break  # as few bins as the tokens need
        for _ in range(POPULATION // 2):
            donor, other = random.choice(len(population), 2, replace=False)
            population.append(_child(sizes, population[donor], population[other], capacity, random))
    return max(population, key=lambda bins: _fitness(sizes, bins))


def _islands(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, island, rows, sizes, elites in zip(*(c.to_pylist() for c in batch.columns)):
                sizes = np.array(sizes)
                best = evolve(sizes, [np.array(e) for e in elites], capacity, [block, island, epoch])
                score = _fitness(sizes, best)
                yield pa.RecordBatch.from_pylist(
                    [{"block": block, "island": island, "rows": rows, "sizes": sizes, "bins": best, "score": list(map(float, score))}], schema=_STATE
                )

    return run


_STATE = pa.schema(
    {"block": pa.int64(), "island": pa.int32(), "rows": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "bins": pa.list_(pa.int32()), "score": pa.list_(pa.float64())}
)
_STATE_DDL = "block long, island int, rows array<long>, sizes array<int>, bins array<int>, score array<double>"


def _layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each piece of the best packings: its sequence and its place there."""
    for batch in batches:
        for block, rows, sizes, bins in zip(*(c.to_pylist() for c in batch.columns)):
            sizes, bins = np.array(sizes), np.array(bins)
            order = np.argsort(bins, kind="stable")
            end = np.cumsum(sizes[order])
            first = np.concatenate([[True], np.diff(bins[order]) > 0])
            begin = end - sizes[order]
            offset = begin - begin[first][np.cumsum(first) - 1]
            # Below zero, as pieces that fill a sequence alone have numbers from 0.
            sequence = -1 - ((block << 32) | bins[order].astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(rows)[order]), pa.array(sequence), pa.array(offset.astype(np.int64))], ["row", "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign every row of ``pieces`` (``length`` from 1 to ``capacity``) to a sequence.

    Returns all columns with ``sequence_id`` and ``offset``; columns of these names
    are replaced. A sequence holds at most ``capacity`` tokens and has no gaps.
    An empty table gives an empty result.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(F.struct(*columns).alias("piece"), F.col("length").cast("int").alias("size"), F.monotonically_increasing_id().alias("row")), "pieces")
    short = pieces.where(F.col("size") < capacity)
    blocks = -(-short.count() // BLOCK_PIECES) or 1
    state = (
        short.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("row", "size"))).alias("pieces"))
        .select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("pieces.row").alias("rows"), F.col("pieces.size").alias("sizes"), F.array().cast("array<array<int>>").alias("elites"))
    )
    for epoch in range(EPOCHS):
        spread = state.repartition(blocks * ISLANDS, "block", "island")
        state = stored(spread.mapInArrow(_islands(capacity, epoch), _STATE_DDL), "packings")
        if epoch + 1 < EPOCHS:  # each island also gets its neighbour's best packing
            guests = state.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("bins").alias("guest"))
            state = state.join(guests, ["block", "island"]).select("block", "island", "rows", "sizes", F.array("bins", "guest").alias("elites"))
    best = state.groupBy("block").agg(F.max_by(F.struct("rows", "sizes", "bins"), F.struct("score", "island")).alias("best"))
    layout = best.select("block", "best.rows", "best.sizes", "best.bins").mapInArrow(_layout, "row long, sequence_id long, offset long")
    alone = pieces.where(F.col("size") == capacity).select("piece.*", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.join(layout, "row").select("piece.*", "sequence_id", "offset").unionAll(alone)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
