"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source that needs a share of its words
takes the documents whose hash lies below a threshold. The threshold comes
from histograms: words per source and hash bucket show in which bucket the
budget ends; only that bucket is split further. Nothing is sorted, and the
final choice is a filter on each row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import prepare, scratch_table, text_of

BUCKET_BITS = 12
LEVELS = 4


def count_words(text: str = "text") -> Column:
    """Runs of anything but ASCII white space."""
    return F.regexp_count(text_of(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the ``source`` values, by code point with null last, the weights in turn. One row per source passes through one task."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))


def budget_targets(sources: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of source, source_size and weight: the total size shared by weight.

    No target exceeds ``max_repeat`` times its source's size; what is over is
    shared again by weight among the others until none is above. Each round
    is one aggregate over the sources."""
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
    per_weight = 0.0
    while True:
        capped = F.col("cap") <= F.lit(per_weight) * F.col("weight")
        row = sources.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("cap")).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if not row[0] or not row[2]:
            break
        share = (row[0] - row[1]) / row[2]
        if share <= per_weight * (1 + 1e-12):
            break
        per_weight = share
    return sources.withColumn("target", F.least("cap", F.lit(per_weight) * F.col("weight"))).drop("cap")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, text: str = "text", key: str = "doc_id", source: str = "source", max_repeat: float = 3.0, seed: int = 17) -> DataFrame:
    """Add size, source_size, target, copies and taken to every row.

    ``copies`` says how often the mix takes the document, ``taken`` is that
    times its size in words. Each source's sum of taken lies within about one
    document of its target. ``weights`` has source and weight (by default 1,
    2, 3 in turn); a source without a weight gets none. The choice depends on
    the key, the text and ``seed`` alone, so reruns agree; rows equal in both
    are taken alike. Null texts have size 0, a null source is a source of its
    own, and columns with the five names are replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    tie = F.xxhash64(F.col(key), text_of(text), F.lit(seed))
    sized = docs.withColumns({"size": count_words(text), "_h": tie})
    narrow = scratch_table(sized.select(F.col(source).alias("source"), "size", "_h"), "mix-sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = scratch_table(sizes, "mix-sources")
    weighed = rotating_weights(sizes) if weights is None else sizes.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(0.0, ["weight"])
    plan = budget_targets(weighed, max_repeat).withColumn("full", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)))
    plan = plan.withColumns({"rest": F.col("target") - F.col("full") * F.col("source_size"), "low": F.lit(0).cast("long")})
    plan = scratch_table(plan, "mix-plan")

    # Unsigned order of the hash: buckets are its top bits, then the next ones.
    for level in range(LEVELS):
        shift = 64 - BUCKET_BITS * (level + 1)
        prefix = F.shiftrightunsigned("_h", shift)
        if level:
            inside = narrow.withColumn("prefix", F.shiftrightunsigned("_h", shift + BUCKET_BITS)).join(
                plan.select(F.col("source").alias("_s"), F.col("low").alias("_low")), F.col("source").eqNullSafe(F.col("_s")) & (F.col("prefix") == F.col("_low"))
            ).drop("_s", "_low")
        else:
            inside = narrow
        sums = inside.groupBy("source", prefix.alias("bucket")).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        # The budget ends in the last bucket that starts at or below it.
        ends = sums.withColumn("before", before).join(plan.select(F.col("source").alias("_s"), "rest"), F.col("source").eqNullSafe(F.col("_s")))
        ends = ends.filter(F.col("before") <= F.col("rest")).groupBy("source").agg(F.max(F.struct("bucket", "before", "words")).alias("end"))
        found = ends.select(F.col("source").alias("_s"), "end")
        plan = plan.join(found, F.col("source").eqNullSafe(F.col("_s")), "left").withColumns({
            "low": F.coalesce(F.col("end.bucket"), F.shiftleft("low", BUCKET_BITS)),
            "rest": F.col("rest") - F.coalesce(F.col("end.before"), F.lit(0)),
            "left": F.coalesce(F.col("end.words"), F.lit(0)),
        }).select("source", "source_size", "weight", "target", "full", "rest", "low", "left")
        plan = scratch_table(plan, f"mix-level{level}")
    # What is left is a document or a few: take them if that comes nearer.
    last = 64 - BUCKET_BITS * LEVELS
    plan = plan.select(F.col("source").alias("_s"), "source_size", "target", F.col("full").alias("_full"), (F.col("low") + F.when(F.col("rest") * 2 >= F.col("left"), 1).otherwise(0)).alias("_threshold"))
    mixed = sized.join(plan, F.col(source).eqNullSafe(F.col("_s")), "left").drop("_s")
    extra = (F.shiftrightunsigned("_h", last) < F.col("_threshold")).cast("long")
    # Documents without words say nothing about the threshold, so the limit is held here.
    copies = F.least(F.col("_full") + extra, F.lit(math.floor(max_repeat)))
    return mixed.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).drop("_h", "_threshold", "_full")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options)
    repeated = mixed.where("copies > 0").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
