"""Removal of personal data, and of terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Each distinct
value is a protected entity. From all contexts of an entity in the corpus follows how
much of its information a term discloses: the pointwise mutual information of term
and entity, as a share of the entity's own information content. A term that stands
with one entity only discloses all of it; a common word discloses next to nothing.
Terms above a threshold are generalised, and those that disclose nearly everything
are removed, wherever they occur.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corater.llm.common import stored, text_bytes

KINDS = ["email", "ip", "card", "phone"]
#: Words on either side of an entity that count as its context.
CONTEXT_WORDS = 10
#: A term needs so many independent contexts with an entity to be judged.
MIN_CONTEXTS = 3
#: Shares of an entity's information from which a term is generalised, or removed.
GENERALISE_AT, REMOVE_AT = 0.75, 0.95
#: Flags in the filter that finds candidate terms in texts; a multiple of eight.
FILTER_SIZE = 1 << 22

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = regex.compile(r"[\p{L}\p{N}]{2,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from each @ outwards, which takes one pass even over very long words."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of all pattern matches, by kind and start."""
    found = [("email", start, end) for start, end in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _number(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 16)
def _word_number(word: str) -> int:
    return _number(word)


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with blanks in place of ``spans``."""
    parts, at = [], 0
    for start, end in sorted(span[1:] for span in spans):
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _around(text: str, start: int, end: int) -> str:
    """The words on either side of a place in the text."""
    reach = 40 * CONTEXT_WORDS  # characters; words beyond are cut off
    return " ".join(text[max(0, start - reach) : start].split()[-CONTEXT_WORDS:] + text[end : end + reach].split()[:CONTEXT_WORDS])


def _context_mark(near: str) -> int:
    """A mark made of the context's two smallest word hashes, so that edited copies of a text mostly count as one context."""
    return _number(*map(str, sorted(map(_word_number, set(near.split())))[:2]))


def _mentions(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, list[str]]]:
    """For each mention of an entity, its number, the mark of its context and the terms there."""
    for _, start, end in spans:
        near = _around(text, start, end)
        near = _blanked(near, base_spans(near))
        yield _number(text[start:end]), _context_mark(near), sorted(set(_WORD.findall(near)))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each mention of an entity, the terms around it and a mark of the context."""
    for batch in batches:
        entities, marks, terms = [], [], []
        for raw in batch.column(0).to_pylist():
            text = raw.decode("utf-8", "replace")
            for entity, mark, found in _mentions(text, base_spans(text)):
                entities += [entity] * (len(found) + 1)
                marks += [mark] * (len(found) + 1)
                terms += [None, *found]
        yield pa.RecordBatch.from_arrays([pa.array(entities, pa.int64()), pa.array(marks, pa.int64()), pa.array(terms, pa.string())], ["entity", "context", "term"])


def _filter(terms: DataFrame) -> bytes:
    """Flags by checksum that rule out most words other than ``terms``; their size is fixed."""
    flags = np.zeros(FILTER_SIZE, bool)
    flags[terms.select((F.crc32(F.col("term").cast("binary")) % FILTER_SIZE).alias("flag")).distinct().toArrow()["flag"].to_numpy()] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _uses(flags: bytes):
    """The contexts in which each text uses the words that pass the filter ``flags``.

    Near entities these are the entities' contexts. A text that has a word only
    elsewhere uses it in one context, the one with the smallest mark.
    """

    def passes(word: str) -> int:
        at = zlib.crc32(word.encode()) % FILTER_SIZE
        return flags[at >> 3] >> (at & 7) & 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = set()
            for raw in batch.column(0).to_pylist():
                text = raw.decode("utf-8", "replace")
                terms = set(filter(passes, set(_WORD.findall(text))))
                if not terms:
                    continue
                spans = base_spans(text)
                near = {(term, mark) for _, mark, found in _mentions(text, spans) for term in terms.intersection(found)}
                uses |= near
                terms -= {term for term, _ in near}
                apart: dict[str, int] = {}
                if terms:
                    text = _blanked(text, spans)
                    for m in _WORD.finditer(text):
                        if m[0] in terms:
                            mark = _context_mark(_around(text, *m.span()))
                            apart[m[0]] = min(mark, apart.get(m[0], mark))
                uses |= set(apart.items())
            yield pa.RecordBatch.from_arrays([pa.array([u[0] for u in uses], pa.string()), pa.array([u[1] for u in uses], pa.int64())], ["term", "context"])

    return run


def disclosing_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Terms of the corpus with ``disclosure``, the largest share of an entity's information they give.

    Only terms above ``GENERALISE_AT`` are returned.
    """
    texts = docs.select(text_bytes(text_col).alias("text"))
    contexts = stored(texts.mapInArrow(_contexts, "entity long, context long, term string").distinct(), "contexts")
    entities = contexts.where("term IS NULL").groupBy("entity").agg(F.count("*").alias("entity_contexts"))
    pairs = contexts.where("term IS NOT NULL").groupBy("entity", "term").agg(F.count("*").alias("shared"))
    around = contexts.where("term IS NOT NULL").groupBy("term").agg(F.count_distinct("context").alias("term_contexts"))
    rare = F.log(F.lit(float(max(docs.count(), 2))) / F.col("entity_contexts"))

    def disclosure(uses):
        """PMI / information content = log(P(entity | term) / P(entity)) / -log P(entity)."""
        return F.when(rare > 0, 1 - F.log(F.greatest(uses, "shared") / F.col("shared")) / rare).otherwise(0.0)

    # A term is used at least as often as it stands near any entity. That alone clears
    # common words, so only the others are looked up in all texts.
    pairs = pairs.where(F.col("shared") >= MIN_CONTEXTS).join(entities, "entity").join(around, "term")
    pairs = stored(pairs.where(disclosure("term_contexts") >= GENERALISE_AT), "disclosures")
    # Counted like the shared uses: a group of edited copies is about one context.
    uses = texts.mapInArrow(_uses(_filter(pairs)), "term string, context long").distinct().groupBy("term").agg(F.count("*").alias("uses"))
    judged = pairs.join(uses, "term").withColumn("disclosure", disclosure(F.col("uses")))
    return judged.groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= GENERALISE_AT)


def terms_found(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """Which distinct texts (``text_key``) hold which of ``terms``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.xxhash64(text).alias("text_key"), F.explode(F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+"))).alias("term"))
    return words.join(terms, "term").dropDuplicates(["text_key", "term"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, clean = [], []
        for raw, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = raw.decode("utf-8", "replace")
            found = base_spans(text)
            shown = [(start, end, f"<{kind.upper()}>") for kind, start, end in found]
            if terms:
                removed = {t["term"]: t["disclosure"] >= REMOVE_AT for t in terms}
                for m in _WORD.finditer(text):
                    if m[0] in removed:
                        found.append(("term", *m.span()))
                        shown.append((*m.span(), "" if removed[m[0]] else "<TERM>"))
            at, parts = 0, []
            for start, end, label in sorted(shown):
                if start >= at:
                    parts += [text[at:start], label]
                at = max(at, end)
            clean.append("".join([*parts, text[at:]]))
            spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end in found])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS), pa.array(clean, pa.string())], ["row", "spans", "text"])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find and replace personal data and the terms that disclose it.

    Returns every input row with its text replaced by the sanitised one, and with
    ``spans``: kind, start and end (code points of the old text), patterns first, then
    terms. An input column of that name is replaced. A null text counts as empty, and
    repeated rows get equal results.
    """
    terms = stored(disclosing_terms(docs, text_col), "terms")
    marks = terms_found(docs, terms, text_col).groupBy("text_key").agg(F.collect_list(F.struct("term", "disclosure")).alias("terms"))
    others = [c for c in docs.columns if c not in (text_col, "spans")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), text_bytes(text_col).alias("text"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"))
    rows = rows.join(stored(marks, "marks"), "text_key", "left").select("row", "text", "terms")
    result = StructType([rows.schema["row"], *StructType.fromDDL("spans array<struct<kind string, start long, end long>>, text string").fields])
    found = rows.mapInArrow(_mark, result)
    return found.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "spans"), "spans")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that disclose it."""
    found = sanitise(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
