"""Token ids and token counts of whole texts, for tokenizer files on disk.

No token of these tokenizers spans the place where white space follows another
character. Texts are cut there, and a worker encodes each distinct piece once and
then looks it up. Long texts so need no more memory than short ones, and frequent
words cost a dictionary lookup.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import text_bytes, type_of

#: Bytes of text encoded in one go.
BATCH_BYTES = 4 << 20
#: Distinct pieces remembered by a worker.
REMEMBERED = 500_000

#: Cuts before ASCII white space that follows anything but white space of any kind.
_CUT = re.compile(r"(?<=[^\s])(?=[ \t\n\r\f\v])")
#: How byte-level BPE splits text into words before merging.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces(text: str) -> list[str]:
    """Cut a text where no token can span; the parts join to the whole text."""
    flat = text.replace("\n", " ")
    if "\0" not in text and " ".join(text.split()) in (flat, flat[1:]):
        # The only white space is single blanks and line ends before words: cut before each.
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return _CUT.split(text)


def byte_level_ranks(path: str) -> dict[bytes, int] | None:
    """Merge ranks of a plain byte-level BPE file, or None if it is anything else."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
        return None
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow from 256
    to_byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
    vocabulary = spec["model"]["vocab"]
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
    if [vocabulary[m] for m in merges] != [*range(256, 256 + len(merges))]:
        return None
    special = {token["content"] for token in spec["added_tokens"]}
    return {bytes(map(to_byte.__getitem__, token)): n for token, n in vocabulary.items() if token not in special}


class PieceEncoder:
    """Encodes texts piece by piece, remembering each piece's ids as 32-bit words.

    Without ``special``, the names of special tokens inside texts are plain text.
    """

    def __init__(self, path: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._cut: Callable[[str], list[str]] = pieces
        self._merge: Callable[[str], list[int]] | None = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self._cut = lambda text: [text]  # it marks where a text starts, so a cut would show
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = not special
            self._encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            if ranks := byte_level_ranks(path):
                import tiktoken

                self._merge = tiktoken.Encoding("pieces", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        # The faster library takes Latin words; character classes elsewhere depend on
        # the Unicode version, and special strings on the tokenizer's file.
        plain = [p for p in new if self._merge and "<" not in p and (p.isascii() or max(p) < "\u0250")]
        self._known.update((p, array("I", self._merge(p)).tobytes()) for p in plain)
        rest = [p for p in new if p not in self._known]
        for at in range(0, len(rest), 10_000):
            some = rest[at : at + 10_000]
            self._known.update(zip(some, (array("I", ids).tobytes() for ids in self._encode(some))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The little-endian 32-bit token ids of each text."""
        cut = [self._cut(text) for text in texts]
        needed = {piece for parts in cut for piece in parts}
        new = needed - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, needed
        self._learn(list(new))
        find = self._known.__getitem__
        return [b"".join(map(find, parts)) for parts in cut]


def by_bytes(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` bytes each."""
    start = held = 0
    for at, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(start, at)
            start, held = at, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, list[int], list[bytes]]]:
    """Slices of batches (last column: text) with the texts' byte lengths and token ids."""
    encode = PieceEncoder(path)
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).to_pylist()
        sizes = [len(text) for text in texts]
        for part in by_bytes(sizes, BATCH_BYTES):
            yield batch.slice(part.start, part.stop - part.start), sizes[part], encode([t.decode("utf-8", "replace") for t in texts[part]])


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each text's tokens without keeping them.

    ``tokenizer`` is the path of a ``.json`` (tokenizers) or ``.model``
    (sentencepiece) file that every executor can read. Special strings inside texts
    are handled as the library does by default; no special tokens are added.
    Returns the id, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row. Null
    counts as empty. Other columns are ignored; repeated rows each get a result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes, ids in encoded(batches, tokenizer):
            counts = [len(x) // 4 for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {type_of(docs, id_col)}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, marking those over 512 tokens."""
    counts = token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
