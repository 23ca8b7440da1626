"""Near-duplicate texts: SetSketch registers, banded, judged by likelihood, then verified.

A text is its set of five-word shingles. A sketch holds 256 registers; each is the
smallest of exponential variates drawn for the set's members, truncated to a level on
an exponential scale. Two registers agree about as often as the sets overlap, and
sketches of parts merge by taking the larger level.

Texts that agree on a band of registers are candidates. They are linked to one text of
the band only, and the connected groups that result hold every pair worth a look.
Inside a group, a joint likelihood estimate from both sketches and the exact set sizes
rules out most pairs, and the rest are verified on the full sets. Groups too large for
a task are cut into tiles, which share some texts; pairs across tiles are compared
only where these have not joined them already.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import stored, text_bytes, type_of
from corater.llm.components import connected_components

SHINGLE_WORDS = 5
#: Similarity from which texts are near-duplicates, in percent.
MIN_PERCENT = 75
REGISTERS = 256
#: Registers in a band. 51 bands of 5 miss a pair of similarity 0.75 once in a million.
BAND = 5
#: Base of the scale of levels, and the largest value on it.
BASE, LARGEST = 1.001, math.e**10
#: Standard errors by which an estimate may fall short before a pair is ruled out.
MARGIN = 6
#: Texts compared with one another in one task, and texts that all tiles of a group share.
TILE, SHARED = 512, 8
#: Most rows of three numbers that are sent to every executor, about 200 MB in memory.
BROADCAST_ROWS = 5_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, remembered: int = 500_000):
        self.remembered, self.known = remembered, {}

    def _word(self, word: bytes) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= self.remembered:
                self.known.clear()
            found = self.known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found

    def __call__(self, text: bytes) -> np.ndarray:
        # Methods of bytes take [ \t-\r] as white space and lower-case A-Z only.
        parts = text.lower().split()
        words = np.fromiter(map(self._word, parts), np.uint64, len(parts))
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return words
        windows = np.full(len(words) - width + 1, width, np.uint64)
        for at in range(width):
            windows += words[at : at + len(windows)] * _ODD[at]
            windows = _mixed(windows)
        return np.unique(windows)


def sketch(members: np.ndarray) -> np.ndarray:
    """The 256 levels of a set of 64-bit hashes.

    Each member draws points of a Poisson process, in rising order, and deals them to
    random registers, so that a register's smallest point is an exponential minimum.
    A member is done once its points exceed all minima.
    """
    least, reached, drawn = np.full(REGISTERS, np.inf), np.zeros(len(members)), 0
    while len(members):
        count = max(2, math.ceil(REGISTERS * 7 / len(members)) if not drawn else drawn // 4)
        random = _mixed(members[:, None] + np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * _ODD[0])
        gaps = -np.log1p(-(random >> np.uint64(11)).astype(float) * 2.0**-53) / REGISTERS
        points = reached[:, None] + np.cumsum(gaps, axis=1)
        np.minimum.at(least, (random & np.uint64(REGISTERS - 1)).astype(np.int64).ravel(), points.ravel())
        open_ = points[:, -1] < least.max()
        members, reached, drawn = members[open_], points[open_, -1], drawn + count
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(least / LARGEST) / math.log(BASE)), 0, 65535).astype(np.uint16)


def estimate(levels: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of one set to others, from sketches and set sizes.

    With shares u and v of the sizes, a register is larger in the first set with
    probability u - vJ, in the second with v - uJ, and equal with J, if levels are fine.
    """
    larger, equal = (levels > others).sum(1), (levels == others).sum(1)
    smaller = REGISTERS - larger - equal
    u = size / (size + sizes)
    v = 1 - u
    b = u * u * (equal + smaller) + v * v * (equal + larger)
    root = np.sqrt(np.maximum(b * b - 4.0 * REGISTERS * equal * u * u * v * v, 0))
    return (b - root) / (2 * REGISTERS * u * v)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of hashes reach the similarity limit."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= MIN_PERCENT * (len(a) + len(b) - shared)


def links(sets: list[np.ndarray], levels: np.ndarray, labels: list[int], first_side: int | None = None) -> Iterator[tuple[int, int]]:
    """Verified pairs that join all that is connected, given labels of what is so already.

    With ``first_side``, only pairs of one text before that position and one from there on.
    """
    sizes, labels = np.array([len(s) for s in sets]), np.unique(labels, return_inverse=True)[1]
    error = MARGIN * math.sqrt(MIN_PERCENT * (100 - MIN_PERCENT) / REGISTERS)
    for at in range(1 if first_side is None else first_side, len(sets)):
        to = at if first_side is None else first_side
        near = np.flatnonzero((labels[:to] != labels[at]) & (100 * np.minimum(sizes[:to], sizes[at]) >= MIN_PERCENT * np.maximum(sizes[:to], sizes[at])))
        if not len(near):
            continue
        likely = 100 * estimate(levels[at], sizes[at], levels[near], sizes[near])
        order = np.argsort(-likely)
        for other in near[order[likely[order] >= MIN_PERCENT - error]]:
            if labels[other] != labels[at] and similar(sets[other], sets[at]):
                yield int(other), at
                labels[labels == labels[at]] = labels[other]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = Shingles()
    for batch in batches:
        sizes, marks, levels = [], [], []
        for text in batch.column(3).to_pylist():
            members = shingles(text)
            sizes.append(len(members))
            marks.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
            levels.append(sketch(members).tobytes() if len(members) else None)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(levels, pa.binary())],
            ["id", "row", "text_key", "size", "mark", "levels"],
        )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = REGISTERS // BAND
    for batch in batches:
        levels = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)[:, : count * BAND]
        keys = np.broadcast_to(np.arange(count, dtype=np.uint64), (len(levels), count))
        for at in range(BAND):
            keys = _mixed(keys * _ODD[0] + levels[:, at::BAND])
        rows = np.repeat(batch.column(0).to_numpy(), count)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys.ravel().view(np.int64))], ["row", "band"])


def _resolve(table: pa.Table) -> pa.Table:
    """Links among the texts of one tile, or between its two sides if it has two."""
    table = table.sort_by([("side", "ascending"), ("row", "ascending")])
    rows, sides, labels, levels, texts = (table[c].to_pylist() for c in ("row", "side", "label", "levels", "text"))
    shingles = Shingles()
    sets = [shingles(text) for text in texts]
    pairs = list(links(sets, np.frombuffer(b"".join(levels), np.uint16).reshape(-1, REGISTERS), labels, sides.count(0) if any(sides) else None))
    return pa.table({"a": pa.array([rows[a] for a, _ in pairs], pa.int64()), "b": pa.array([rows[b] for _, b in pairs], pa.int64())})


def _across_tiles(members: DataFrame, found: DataFrame, contents: DataFrame) -> DataFrame:
    """Links in large groups (``group``, ``row``) that no tile could see.

    Most of a large group is one component by now. Every text outside it is compared
    with all texts of the group.
    """
    labels = connected_components(found).withColumnRenamed("node", "row")
    members = stored(members.join(labels, "row", "left").withColumn("label", F.coalesce("label", "row")), "members")
    main = members.groupBy("group", "label").agg(F.count("*").alias("texts")).groupBy("group").agg(
        F.max_by("label", F.struct("texts", "label")).alias("main"),
        F.ceil(F.sum("texts") / TILE).cast("int").alias("tiles"),
        F.ceil((F.sum("texts") - F.max("texts")) / TILE).cast("int").alias("outside"),
    )
    members = members.join(stored(main.where("outside > 0"), "main"), "group")
    place = F.xxhash64("row")

    def numbers(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    first = members.where("label <> main").select("group", "row", "label", F.lit(0).alias("side"), F.pmod(place, F.col("outside")).cast("int").alias("from"), numbers("tiles").alias("to"))
    second = members.select("group", "row", "label", F.lit(1).alias("side"), numbers("outside").alias("from"), F.pmod(place, F.col("tiles")).cast("int").alias("to"))
    return first.unionByName(second).join(contents, "row").groupBy("group", "from", "to").applyInArrow(_resolve, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts joined by chains of pairs that share at least 75 % of their shingles.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id
    of the group) and ``kept``, which is true for one row of each group, the first with
    that id. Words are split at ASCII white space, with A-Z lower-cased; a text of
    under five words is one shingle. Texts without words, null ones too, are linked
    with nothing. A null id comes after all others. Other columns are ignored.
    """
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("text_key"), text_bytes(text_col).alias("text"))
    kind = type_of(docs, id_col)
    numbered = rows.select("id", F.monotonically_increasing_id().alias("row"), "text_key", "text")
    sketches = stored(numbered.mapInArrow(_sketches, f"id {kind}, row long, text_key long, size long, mark binary, levels binary"), "sketches")

    # Equal sets are one class from here on, under the number of one of their rows.
    classes = stored(sketches.where("size > 0").groupBy("mark").agg(F.min("row").alias("class")), "classes")
    heads = sketches.join(classes.select(F.col("class").alias("row")), "row").select("row", "levels")
    bands = heads.mapInArrow(_bands, "row long, band long")
    hubs = bands.groupBy("band").agg(F.min("row").alias("hub"), F.count("*").alias("texts")).where("texts > 1")
    groups = connected_components(bands.join(hubs, "band").select(F.col("hub").alias("a"), F.col("row").alias("b")))
    groups = groups.select(F.col("node").alias("row"), F.col("label").alias("group"))
    wanted = stored(sketches.join(groups, "row").select("row", F.col("id").alias("of"), F.col("text_key").alias("key"), "levels"), "wanted")
    texts = wanted.select("row", "of", "key")
    if wanted.count() <= BROADCAST_ROWS:
        texts = F.broadcast(texts)  # no need to shuffle all texts for a few
    same = (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("of"))
    texts = rows.select("id", "text_key", "text").join(texts, same).select(texts["row"], "text").dropDuplicates(["row"])
    contents = stored(texts.join(wanted.select("row", "levels"), "row"), "contents")

    # Deal each group to tiles; a few texts of a large group go to all of its tiles.
    sizes = groups.groupBy("group").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("tiles"),
        F.array(*(F.min_by("row", F.xxhash64(F.lit(n), "row")) for n in range(SHARED))).alias("shared"),
    )
    sizes = stored(sizes, "sizes")
    large = sizes.where("tiles > 1")
    dealt = groups.join(sizes, "group").select("group", F.pmod(F.xxhash64("row"), F.col("tiles")).cast("int").alias("tile"), "row")
    shared = large.select("group", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "shared").select("group", "tile", F.explode("shared").alias("row"))
    tiles = dealt.unionAll(shared).distinct().join(contents, "row").withColumns({"label": F.col("row"), "side": F.lit(0)})
    found = stored(tiles.groupBy("group", "tile").applyInArrow(_resolve, "a long, b long"), "links")
    if not large.isEmpty():
        found = found.unionAll(_across_tiles(groups.join(large.select("group"), "group"), found, contents))

    labels = connected_components(found).withColumnRenamed("node", "class")
    members = sketches.select("id", "row", "size", "mark").join(classes, "mark", "left")
    members = members.withColumn("class", F.when(F.col("size") > 0, F.col("class")).otherwise(F.col("row"))).join(labels, "class", "left")
    members = stored(members.select("id", "row", "size", F.coalesce("label", "class").alias("component")), "members")
    first = members.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return members.join(first, "component").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
