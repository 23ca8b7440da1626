"""From raw documents to packed training sequences, in five stages.

Each stage works on everything that the one before it kept. Its result is written to
the shared folder and read again, so a failed job repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import stored
from corater.llm.exact_dedup import exact_duplicates
from corater.llm.near_dedup import near_duplicates
from corater.llm.packing import pack, token_pieces
from corater.llm.personal_data import sanitise
from corater.llm.quality import quality_verdicts
from corater.llm.tokens import default_tokenizer


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id was kept; rows that share an id share its fate."""
    ids = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules."""
    return _kept(docs, quality_verdicts(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all equal texts, also where whole rows repeat."""
    return _kept(docs, exact_duplicates(docs)).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of each group of near-duplicates."""
    return _kept(docs, near_duplicates(docs))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that disclose it."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 1024 tokens."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
