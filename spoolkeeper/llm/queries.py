"""Each operator applied to whole tables: one function of a session and a data folder per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolkeeper.llm import bpe, exactdedup, fertility, langid, lm, mixing, neardup, personal, quality, toxicity, whitening
from spoolkeeper.llm.textkit import crc_remainder


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select(*columns)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exactdedup.mark_copies(documents(spark, data_dir, "doc_id", "text")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by rotating source weights takes."""
    return mixing.mix_sources(documents(spark, data_dir, "doc_id", "source", "text")).drop("text", "source")


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Labels of all documents but the held-out fifth."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", label).filter(crc_remainder("doc_id", 5) != 0)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = crc_remainder("doc_id", 4) == 2
    model = langid.learn(docs.filter(~held_out))
    out = langid.predict_language(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learnt from labels outside the held-out fifth."""
    docs = documents(spark, data_dir, "doc_id", "text")
    out = quality.score_quality(docs, quality.learn(docs, training_labels(spark, data_dir, "quality")))
    score = F.col("quality_score")
    return out.select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from labels outside the held-out fifth."""
    docs = documents(spark, data_dir, "doc_id", "text")
    out = toxicity.score_toxicity(docs, toxicity.learn(docs, training_labels(spark, data_dir, "toxic")))
    score = F.col("toxicity")
    return out.select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of its decoding."""
    return bpe.encode_decode(documents(spark, data_dir, "doc_id", "text"), digests=("ids", "decoded")).drop("text")


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return fertility.apply_rules(documents(spark, data_dir, "doc_id", "text", "lang")).drop("lang")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, with a model of the documents that aren't held out."""
    docs = documents(spark, data_dir, "doc_id", "text")
    held_out = crc_remainder("doc_id", 5) == 1
    return lm.score_texts(docs.withColumn("held_out", held_out), docs.filter(~held_out))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles."""
    return neardup.near_duplicates(documents(spark, data_dir, "doc_id", "text"), width=2)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the four strongest whitened components."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    model, distinct = whitening.fit_whitener(rows, components=4)
    error = whitening.identity_error(model, distinct)
    shares = [] if model is None else [float(v) / model.total_variance for v in model.variances]
    out = whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return out.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data and the words that disclose it."""
    docs = documents(spark, data_dir, "doc_id", "text")
    protected = personal.protect(docs, personal.disclosing_terms(docs)).select("doc_id", "spans")
    return personal.span_counts(protected)
