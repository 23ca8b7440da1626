"""Alignment of two tokenizers over a corpus, computed with Arrow's own functions.

Both tokenizers cut the same bytes. A running sum of token lengths over a whole batch
gives each token's end, which names document and place at once; a hash join of both
lists of ends finds the places where both tokenizers cut. Tokens between two such places
form a group, and every token of one side is linked with every token of the other.

Spark merges the tasks' counts of how many documents hold a linked pair of ids, and joins
the totals back: pairs of many documents by broadcast, all others by shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import stored, type_of
from corater.llm.tokens import REMEMBERED, PieceEncoder, by_bytes, byte_level_ranks, default_tokenizer

#: Bytes of text aligned in one go.
BATCH_BYTES = 1 << 20
#: Links from which a group's repeated ids are merged before they are joined.
WIDE = 64
#: Most pairs whose totals are sent to every executor.
BROADCAST_PAIRS = 1_000_000

#: No sentencepiece token spans the place where a blank follows another character.
_BLANKS = re.compile(r"(?<=[^ ])(?= )")


class WordPieces:
    """Encodes texts with a sentencepiece model, word by word."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(self.model.vocab_size()))
        #: The bytes of each id.
        self.vocabulary = [bytes([int(name[3:5], 16)]) if self.model.is_byte(n) else name.replace("▁", " ").encode() for n, name in enumerate(names)]
        self.known: dict[str, bytes] = {}
        self.altered: set[str] = set()  # words that the model does not give back byte for byte

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The 32-bit ids of texts that start with a blank, which the model itself adds to each word.

        Texts that the ids do not give back byte for byte get none.
        """
        cut = [_BLANKS.split(text) if "  " in text or text[-1] == " " else text.replace(" ", "\0 ").split("\0")[1:] if "\0" not in text else _BLANKS.split(text) for text in texts]
        needed = {word for words in cut for word in words}
        new = needed - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.altered, new = {}, set(), needed
        words, name = list(new), self.vocabulary.__getitem__
        for word, ids in zip(words, self.model.encode([word[1:] for word in words], num_threads=1)):
            ids = ids or [self.model.piece_to_id("▁")]  # a single blank
            self.known[word] = array("I", ids).tobytes()
            if b"".join(map(name, ids)) != word.encode():
                self.altered.add(word)
        find = self.known.__getitem__
        return [b"".join(map(find, words)) if self.altered.isdisjoint(words) else b"" for words in cut]


def _lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.uint32).astype(np.int64)))


def _groups(closing: pa.ChunkedArray, ids: pa.Array) -> pa.ListArray:
    """Token ids as a list for each group, given the last token of each group."""
    ends = pc.add(closing.combine_chunks(), 1).cast(pa.int32())
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), ids)


def _members(groups: pa.ListArray, wide: np.ndarray, name: str) -> pa.Table:
    """The ids of each group and how often they occur; repeated ones are merged in wide groups."""
    group = pc.list_parent_indices(groups).cast(pa.int64())
    table = pa.table({"group": group, name: groups.flatten(), f"{name}_times": pa.repeat(1, len(group))})
    merge = pa.array(wide[group.to_numpy()])
    merged = table.filter(merge).group_by(["group", name], use_threads=False).aggregate([(f"{name}_times", "sum")])
    return pa.concat_tables([table.filter(pc.invert(merge)), merged.rename_columns(table.column_names)])


def _aligned(texts: list[str], encoders, lengths: list[pa.Array]) -> dict[str, list | pa.Array]:
    """Counts, digest and linked pairs of each text (``texts`` start with a blank)."""
    second = encoders[1](texts)
    places = [n for n, ids in enumerate(second) if ids and texts[n] != " "]
    whole = [_lists(encoders[0]([texts[n] for n in places])), _lists([second[n] for n in places])]
    ids = [x.flatten() for x in whole]

    ends = [pc.cumulative_sum(size.take(i)) for i, size in zip(ids, lengths)]
    left, right = (pa.table({"end": e, name: pa.array(np.arange(len(e)))}) for e, name in zip(ends, ("a", "b")))
    common = left.join(right, "end", join_type="inner", use_threads=False).sort_by("end")
    groups = [_groups(common[name], i) for name, i in zip(("a", "b"), ids)]
    document = pc.list_parent_indices(whole[0]).cast(pa.int64()).take(common["a"].combine_chunks())
    in_document = np.bincount(document.to_numpy(), minlength=len(places)).astype(np.int64)

    sides = [pc.binary_join(pa.ListArray.from_arrays(g.offsets, g.values.cast(pa.string())), ",") for g in groups]
    cuts = pa.array(np.cumsum([0, *in_document], dtype=np.int32))
    written = pc.binary_join(pa.ListArray.from_arrays(cuts, pc.binary_join_element_wise(*sides, "|")), ";")

    sizes = [len(x) for x in lengths]
    wide = np.multiply(*(pc.list_value_length(g).to_numpy().astype(np.int64) for g in groups)) > WIDE
    links = _members(groups[0], wide, "a").join(_members(groups[1], wide, "b"), "group", join_type="inner", use_threads=False)
    pair = pc.add(pc.multiply(links["a"], sizes[1]), links["b"])
    key = pc.add(pc.multiply(document.take(links["group"].combine_chunks()), sizes[0] * sizes[1]), pair)
    links = pa.table({"key": key, "times": pc.multiply(links["a_times"], links["b_times"])})
    links = links.group_by("key", use_threads=False).aggregate([("times", "sum")]).sort_by("key")
    owner = pc.divide(links["key"], sizes[0] * sizes[1])
    owners, times = owner.to_numpy(), links["times_sum"].to_numpy()

    def spread(values) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[places] = values
        return out

    digests = [""] * len(texts)
    for place, text in zip(places, written.to_pylist()):
        digests[place] = hashlib.sha256(text.encode()).hexdigest()
    cuts = pa.array(np.cumsum([0, *spread(np.bincount(owners, minlength=len(places)))], dtype=np.int32))
    pairs = pc.subtract(links["key"], pc.multiply(owner, sizes[0] * sizes[1])).combine_chunks()
    return {
        **{name: spread(pc.list_value_length(x).to_numpy()) for name, x in zip(("n_a", "n_b"), whole)},
        "n_groups": spread(in_document),
        "n_links": spread(np.bincount(owners, times, minlength=len(places)).astype(np.int64)),
        "groups_sha256": digests,
        "pairs": pa.ListArray.from_arrays(cuts, pairs),
        "times": pa.ListArray.from_arrays(cuts, links["times_sum"].combine_chunks()),
    }


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each pair."""
    for batch in batches:
        pairs = pa.table({"pair": batch.column(0).flatten()})
        counts = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "docs"}).select(["pair", "docs"]).to_batches(100_000)


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level ``.json`` and a sentencepiece ``.model`` tokenizer.

    Each text is encoded with a blank before it. Returns for each row the id, numbers of
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    in as many documents as any of its first id), ``count_sum`` (these document counts
    summed over all links) and ``groups_sha256``, a digest of all groups
    (``a1,a2|b1;a3|b2``).

    Null and empty texts, and those that the second tokenizer cannot give back byte for
    byte (the first one always can), have no tokens: zeros and an empty digest. Names of special tokens are plain text.
    Repeated rows count as documents of their own, long texts are aligned whole, and an
    empty table gives an empty result. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = PieceEncoder(first, special=False), WordPieces(second)
        ranks = byte_level_ranks(first)
        sizes = dict(zip(ranks.values(), map(len, ranks)))
        lengths = [pa.array([sizes.get(n, 0) for n in range(max(sizes) + 1)]), pa.array([*map(len, encoders[1].vocabulary)])]
        for batch in batches:
            texts = [" " + (text or "") for text in batch.column(2).to_pylist()]
            for part in by_bytes([len(text) for text in texts], BATCH_BYTES):
                found = _aligned(texts[part], encoders, lengths)
                ids = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids.column(0), ids.column(1), *map(pa.array, found.values())], ["row", "id", *found])

    columns = f"row long, id {type_of(docs, id_col)}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = stored(rows.mapInArrow(run, columns), "aligned")

    from sentencepiece import SentencePieceProcessor

    second_size = SentencePieceProcessor(model_file=second).vocab_size()
    counts = texts.select("pairs").mapInArrow(_pair_counts, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = stored(counts.withColumn("a", F.expr(f"pair div {second_size}")), "pair-counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = stored(counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "pairs")

    # Pairs this frequent are at most BROADCAST_PAIRS; no other pair has a large share of the rows.
    limit = (counts.agg(F.sum("docs")).first()[0] or 0) / BROADCAST_PAIRS
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    totals = links.join(F.broadcast(counts.where(F.col("docs") >= limit)), "pair").groupBy("row").agg(*sums)
    rare = counts.where(F.col("docs") < limit)
    if not rare.isEmpty():
        totals = totals.unionByName(links.join(rare.hint("merge"), "pair").groupBy("row").agg(*sums))
        totals = totals.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = texts.drop("pairs", "times").join(totals, "row", "left")
    return found.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both tokenizers' tokens of all documents, aligned."""
    second = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer(), second)
