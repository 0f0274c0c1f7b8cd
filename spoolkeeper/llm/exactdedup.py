"""Exact deduplication with two passes of Bloom filtering.

The first pass marks, in one bit map, the slots that some text's hash hits,
and in a second one those that at least two rows hit. A text can only repeat
if all its slots are in the second map. The second pass tests every row
against that map: rows that can't repeat go straight through, and only the
others are shuffled and compared by their full SHA-256.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import prepare, scratch_table, text_of, with_struct

PROBES = 4
SLICE_BITS = 1 << 19


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The slots of each hash, one row per probe; ``bits`` is a power of two."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(k) * step) & np.uint64(bits - 1) for k in range(PROBES)]).astype(np.int64)


def filter_bits(rows: int, max_bytes: int) -> int:
    """Sixteen slots a row, as a power of two, but never a map of over ``max_bytes``."""
    wanted = 1 << max(19, math.ceil(math.log2(max(rows, 1) * 16)))
    return min(wanted, 1 << int(math.log2(max_bytes * 8)))


def repeated_slots(hashes: DataFrame, column: str, bits: int) -> bytes:
    """Bit map of the slots that at least two rows hit. Its size is fixed by ``bits``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(bits, np.uint8)
        for batch in batches:
            for hit in slots(batch.column(0).to_numpy(zero_copy_only=False), bits):
                found, n = np.unique(hit, return_counts=True)
                hits[found] = np.minimum(hits[found] + n, 2)
        for k in range(0, bits, SLICE_BITS):
            if (part := hits[k : k + SLICE_BITS]).any():
                packed = [zlib.compress(np.packbits(part >= least).tobytes(), 1) for least in (1, 2)]
                yield pa.RecordBatch.from_pydict({"part": [k // SLICE_BITS], "once": [packed[0]], "twice": [packed[1]]})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(SLICE_BITS // 8, np.uint8)
        twice = once.copy()
        for batch in batches:
            for a, b in zip(batch.column("once").to_pylist(), batch.column("twice").to_pylist()):
                a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
                twice |= b | (once & a)
                once |= a
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()], "twice": [zlib.compress(twice.tobytes(), 1)]})

    partial = hashes.select(column).mapInArrow(count, "part long, once binary, twice binary")
    merged = partial.groupBy("part").applyInArrow(merge, "part long, twice binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        got = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        out[row["part"] * SLICE_BITS // 8 :][: len(got)] = got
    return out.tobytes()


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", normalise: Column | None = None, max_filter_bytes: int = 16 << 20) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every row.

    Texts are equal when their normalised forms (``normalise``; by default the
    text itself) are; of equal texts the row with the largest ``key`` stays.
    Null texts count as empty. Null keys come last: of rows with equal text
    and equal (or only null) keys, each row with the winning key is kept, so
    unique keys are assumed to tell rows apart. Columns of ``docs`` with these
    four names are replaced. An empty table gives an empty result.

    The bit map is bounded by ``max_filter_bytes``. Past that size more rows
    are taken for possible repeats and shuffled; the result stays exact.
    """
    spark = docs.sparkSession
    prepare(spark)
    made = ["keep_id", "group_size", "kept", "text_sha256"]
    docs = docs.drop(*made).withColumn("text_sha256", F.sha2((text_of(text) if normalise is None else normalise).cast("binary"), 256))
    narrow = scratch_table(docs.select(F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long").alias("h"), F.col(key).alias("id"), F.unhex("text_sha256").alias("sha")), "hashes")
    bits = filter_bits(narrow.count(), max_filter_bytes)
    seen = spark.sparkContext.broadcast(repeated_slots(narrow, "h", bits))

    def may_repeat(h: pa.Array) -> pa.Array:
        table, at = np.frombuffer(seen.value, np.uint8), slots(h.to_numpy(zero_copy_only=False), bits)
        return pa.array(((table[at >> 3] >> (7 - (at & 7))) & 1).all(axis=0))

    may_repeat.__annotations__ = {"h": pa.Array, "return": pa.Array}
    test = F.arrow_udf(may_repeat, "boolean")
    groups = scratch_table(
        narrow.filter(test("h")).groupBy("sha").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1"),
        "groups",
    )
    tested = docs.withColumn("_again", test(F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")))
    single = tested.filter(~F.col("_again")).drop("_again").withColumns({"keep_id": F.col(key), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    again = tested.filter("_again").drop("_again").withColumn("_sha", F.unhex("text_sha256")).join(groups.withColumnRenamed("sha", "_sha"), "_sha", "left").drop("_sha")
    again = again.withColumns({
        "keep_id": F.when(F.col("group_size").isNull(), F.col(key)).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1)).cast("long"),
        "kept": F.col("group_size").isNull() | F.col(key).eqNullSafe(F.col("keep_id")),
    })
    return single.unionByName(again)


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per text, with the columns of ``docs``. Of rows that share text and winning key any one stays."""
    marked = mark_copies(docs, text, key).filter("kept")
    again = marked.filter("group_size > 1").dropDuplicates(["text_sha256"])
    return marked.filter("group_size = 1").unionByName(again).select(*[F.col(f"`{c}`") for c in docs.columns])
