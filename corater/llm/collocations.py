"""Collocations of each language, found by Toivonen's sampling algorithm.

A sample of the texts proposes phrases. One pass over all texts then counts these and
their negative border, that is every phrase that was not proposed itself but whose
beginning and end were. A border phrase that turns out to be frequent may be part of
longer frequent phrases that nobody has counted; it is proposed too, and a further pass
counts what this adds to the border. When a pass finds no such phrase, every frequent
phrase has an exact count.

Proposed phrases reach the tasks as a map of hashed bits of fixed size. Where hashes
meet, a task counts a phrase too many, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corater.llm.common import small_batches, stored, text_bytes

#: Share of the texts that proposes phrases, and how often a phrase must occur in it.
SAMPLE, SAMPLE_COUNT = 1 / 16, 2
#: Bits of the map of proposed phrases (16 MB).
MAP_BITS = 1 << 27
#: Bytes of text whose phrases are counted together before they are shuffled.
BATCH_BYTES = 2 << 20
#: Most rows in a batch that a task returns.
BATCH_ROWS = 50_000

#: Everything that ends a piece of text becomes a full stop, which no word can hold.
_ENDS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _STEP + words
    return mixed ^ (mixed >> np.uint64(32))


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _proposed(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are on the map; no map holds all phrases."""
    if bits is None:
        return np.ones(len(hashes), bool)
    slot = ((hashes & np.uint64(MAP_BITS - 1)) >> np.uint64(6)).view(np.int64)
    return (bits[slot] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def _phrase_counts(lang: str, texts: list[bytes], longest: int, bits: np.ndarray | None, before: np.ndarray | None, first: bool) -> Iterator[pa.RecordBatch]:
    """Counts of phrases whose beginning and end are on the map ``bits``.

    Phrases that the earlier map ``before`` had counted are left out. Single words and
    the number of all words (an empty phrase) are counted in the ``first`` pass.
    """
    words = b" . ".join([b"", *texts, b""]).lower().translate(_ENDS).replace(b".", b" . ").split()
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    del words
    known, codes = encoded.dictionary, encoded.indices.to_numpy()
    stop = known.index(b".").as_py()
    each = _word_hashes(lang, known.to_pylist())[codes]

    def rows(size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        same = [pa.repeat(value, len(phrases)) for value in (pa.scalar(lang), pa.scalar(size, pa.int32()))]
        return pa.RecordBatch.from_arrays([*same, phrases, pa.array(counts, pa.int64())], ["lang", "words", "phrase", "n"])

    if first:
        counts = np.bincount(codes, minlength=len(known))
        counts[stop] = 0
        yield rows(0, pa.array([b""], pa.binary()), counts.sum(keepdims=True))
        yield rows(1, known.filter(pa.array(counts > 0)), counts[counts > 0])
    inside, hashes = codes != stop, each
    for size in range(2, longest + 1):
        parts = inside & _proposed(bits, hashes)
        wanted = parts[:-1] & parts[1:]
        if not first:
            done = _proposed(before, hashes)
            wanted &= ~(done[:-1] & done[1:])
        at = np.flatnonzero(wanted)
        key = codes[at].astype(np.int64)
        for word in range(1, size):
            if word > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(known) + codes[at + word]
        _, places, counts = np.unique(key, return_index=True, return_counts=True)
        for some in range(0, len(places), BATCH_ROWS):
            start = at[places[some : some + BATCH_ROWS]]
            yield rows(size, pc.binary_join_element_wise(*(known.take(pa.array(codes[start + word])) for word in range(size)), b" "), counts[some : some + BATCH_ROWS])
        inside = inside[:-1] & inside[1:]
        hashes = _extended(hashes[:-1], each[size - 1 :])


def _counted(docs: DataFrame, longest: int, bits=None, before=None, first: bool = True) -> DataFrame:
    """Total counts of the phrases of ``docs`` (``lang``, ``text``) that a pass looks at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        maps = [m and np.frombuffer(m.value, np.uint64) for m in (bits, before)]
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                lang, text = lang.as_py(), text.as_py()
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sum(sizes.values()) >= BATCH_BYTES:
                    largest = max(sizes, key=sizes.get)
                    sizes.pop(largest)
                    yield from _phrase_counts(largest, held.pop(largest), longest, *maps, first)
        for lang, texts in held.items():
            yield from _phrase_counts(lang, texts, longest, *maps, first)

    return docs.mapInArrow(run, "lang string, words int, phrase binary, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _map_of(phrases: DataFrame):
    """A broadcast map of hashed phrases, at most two million numbers whatever the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                each = _word_hashes(lang, phrase.split(b" "))
                found = each[:1]
                for word in range(1, len(each)):
                    found = _extended(found, each[word : word + 1])
                hashes.append(int(found[0]) % MAP_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64())], ["place"])

    places = phrases.where("words > 0").select("lang", "phrase").mapInArrow(run, "place long")
    mask = F.expr("shiftleft(1L, cast(place & 63 as int))")
    filled = places.groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(mask).alias("mask")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    bits[filled["slot"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(bits.tobytes())


def frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Exact counts ``n`` of all phrases found ``min_count`` times, by ``lang`` and number of ``words``.

    ``docs`` has ``lang`` and ``text`` (binary). The row with no words holds the number
    of all words of a language.
    """
    sample = _counted(docs.sample(SAMPLE, seed=1), longest).where(F.col("n") >= SAMPLE_COUNT)
    proposed = stored(sample.select("lang", "words", "phrase"), "proposed")
    before, bits, found = None, _map_of(proposed), None
    while True:
        new = stored(_counted(docs, longest, bits, before, found is None).where((F.col("n") >= min_count) | (F.col("words") == 0)), "phrases")
        found = new if found is None else found.unionByName(new)
        missed = stored(new.where((F.col("words") > 0) & (F.col("words") < longest)).join(proposed, ["lang", "words", "phrase"], "left_anti").select("lang", "words", "phrase"), "missed")
        if missed.isEmpty():
            return found
        proposed = proposed.unionByName(missed)
        if before:
            before.unpersist()
        before, bits = bits, _map_of(proposed)


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most consistently.

    A phrase has 2 to ``longest`` words, occurs ``min_count`` times within pieces of text
    (ended by ``.,;:!?`` or a line end) and is cut where its ``score``, 2,000,000 times
    its count ``a`` by the counts ``l`` and ``r`` of both parts together, is lowest.
    Phrases of which a longer phrase makes up 80 % or more are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    A-Z are lower-cased. A null language is ``und``; null and empty texts hold no words,
    and an empty table gives no rows. Repeated rows count each time. Equal scores go to
    the more frequent phrase, then by bytes. Long texts are counted whole. Other columns
    are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), text_bytes(text_col).alias("text"))
    phrases = frequent_phrases(texts, min_count, longest)
    phrases = phrases.withColumn("phrase", F.col("phrase").cast("string"))
    counts = phrases.where("words > 0").select("lang", "phrase", "n")
    candidates = phrases.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    longer = candidates.where(size > 2).select("*", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    longer = longer.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    within = longer.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    absorbed = F.coalesce(F.col("longer").cast("decimal(19, 0)") * 100 >= F.col("a").cast("decimal(19, 0)") * 80, F.lit(False))
    left = scored.join(within, ["lang", "phrase"], "left").where(~absorbed)

    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
