"""Corpus preparation: raw documents to token ids, in five stages.

Each stage reads what the one before it wrote. Toxic documents and copies go,
sources are mixed to their target weights, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolkeeper.llm import bpe, exactdedup, mixing, neardup, toxicity
from spoolkeeper.llm.queries import documents, training_labels
from spoolkeeper.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the classifier finds toxic."""
    model = toxicity.learn(documents(spark, sf_dir, "doc_id", "text"), training_labels(spark, sf_dir, "toxic"))
    return toxicity.score_toxicity(docs, model).filter("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exactdedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return neardup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for; repeats are rows of their own."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the decoded text.

    Workers of the stages before are still there, so each keeps little."""
    return bpe.encode_decode(docs, digests=("decoded",), word_bytes=0, chunk_bytes=4 << 20).select("doc_id", "source", "n_tokens", "ids", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
