"""Near-duplicate documents by MinHash with one permutation.

A document's set of word shingles is hashed once. The hash range is cut into
bins; the smallest hash of each bin is its signature value, and an empty bin
borrows the value of the first filled one in a fixed random order of its own.
Groups of six values form 32 bands, and sets that agree in a band share a
bucket. In each bucket only a centre can be paired with the others, so pairs
stay in proportion to the documents. At first each set meets the one centre
with which it shares most buckets. Pairs are confirmed on full sets. Rounds with
more centres follow, in which each set meets a few, between sets that are not
connected yet, until such a round confirms hardly anything.

Most sets share no bucket and are never compared. So the first pass over the
texts keeps only signatures, and a second one writes the full sets of those that
do.

Centres join large groups cheaply, but can miss a few linked sets among many
that only share a passage. So the sets of all buckets that still hold several
groups are then compared by their rarest shingles: two linked sets must have one
of these in common, wherever they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.components import connected_components
from spoolkeeper.llm.textkit import Block, give_back, mix, prepare, scratch_table, text_of, text_udf, windows, words

ROWS, BANDS = 6, 32
BINS = ROWS * BANDS
CENTRES = 4
SLOT_BITS = 21
MARK_BITS = 25
BLOCK_ROWS = 500
_order = np.random.default_rng(11)
BORROW_RANK = np.argsort(np.argsort(_order.random((BINS, BINS)), axis=1), axis=1).astype(np.int16)


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Each document's distinct shingles as sorted hashes; a text with fewer words than ``width`` is one shingle."""
    w = words(block)
    grams, at = windows(w.hash, w.doc, width)
    ends = np.searchsorted(w.doc[at], np.arange(len(block) + 1))
    bounds = np.searchsorted(w.doc, np.arange(len(block) + 1))
    out = []
    for k in range(len(block)):
        if ends[k] < ends[k + 1]:
            out.append(np.unique(grams[ends[k] : ends[k + 1]]))
        else:
            some = w.hash[bounds[k] : bounds[k + 1]]
            out.append(windows(some, np.zeros(len(some), np.int64), len(some))[0] if len(some) else np.zeros(0, np.uint64))
    return out


def signature(hashes: np.ndarray) -> np.ndarray:
    """One value per bin from a sorted, non-empty set."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    filled = bins[first]
    out = np.zeros(BINS, np.uint64)
    out[filled] = hashes[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        out[empty] = hashes[first][BORROW_RANK[np.ix_(empty, filled)].argmin(axis=1)]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A bucket key per band, for rows of signatures."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for k in range(ROWS):
        key = mix(key + parts[:, :, k])
    return key.view(np.int64)


def _node(s: np.ndarray) -> int:
    """The name of a set: equal sets have the same; -1 for an empty one."""
    return int(mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s))]))[0] >> np.uint64(1)) if len(s) else -1


def _sketch(width: int):
    def run(block: Block) -> dict:
        sets = shingle_sets(block, width)
        some = [s for s in sets if len(s)]
        keys = band_keys(np.stack([signature(s) for s in some])) if some else np.zeros((0, BANDS), np.int64)
        sizes = np.array([len(s) for s in sets], np.int64)
        offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
        return {"n_shingles": sizes, "node": np.array([_node(s) for s in sets], np.int64), "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))}

    return text_udf(run, "n_shingles long, node long, bands array<long>")


def _marks(nodes: DataFrame) -> np.ndarray:
    """One bit for each possible beginning of a node's name, set where ``nodes`` has one."""
    slot = F.shiftright("node", 63 - MARK_BITS) + 1
    found = nodes.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    out = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for k, bits in zip(found["k"].to_pylist(), found["bits"].to_pylist()):
        out[(k - 1) * len(bits) : k * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _marked_sets(width: int, marks):
    """The full sets of marked nodes; null for other texts."""

    def run(block: Block) -> dict:
        sets, table = shingle_sets(block, width), marks.value
        names = np.array([_node(s) for s in sets], np.int64)
        slot = np.maximum(names, 0) >> (63 - MARK_BITS)
        wanted = (names >= 0) & (table[slot >> 3] >> (slot & 7) & 1 > 0)
        # The upper halves are the set for the exact comparison: 32 bits tell the shingles of two texts apart.
        return {"node": names, "shingles": pa.array([(s >> np.uint64(32)).astype("<u4").tobytes() if w else None for s, w in zip(sets, wanted)], pa.binary())}

    return text_udf(run, "node long, shingles binary")


def _alike(percent: int):
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        give_back()
        return pa.array(out, pa.bool_())

    run.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "boolean")


def _merge(rows: DataFrame, column: str, merge: DataFrame) -> DataFrame:
    """Replace the group in ``column`` by the one it became part of."""
    merge = merge.select(F.col("node").alias("_old"), F.col("component").alias("_new"))
    return rows.join(merge, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups ``ca`` and ``cb`` of those pairs ``a``, ``b`` whose full sets are alike.

    Spark makes Bloom filters of the pairs and drops most other sets in the scan; it does so only for a side with a
    filter of its own."""
    full = pairs.filter("ca != cb").join(sets.withColumnsRenamed({"node": "a", "shingles": "x"}), "a").join(sets.withColumnsRenamed({"node": "b", "shingles": "y"}), "b")
    return scratch_table(full.filter(_alike(percent)("x", "y")).select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct(), "links")


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, added up by the first ``SLOT_BITS`` bits of their hashes."""

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for x in batch.column(0):
                np.add.at(total, np.frombuffer(x.as_buffer(), "<u4") >> (32 - SLOT_BITS), 1)
        some = np.flatnonzero(total)
        give_back()
        yield pa.RecordBatch.from_pydict({"slot": some.astype(np.int32), "c": total[some]})

    found = sets.select("shingles").mapInArrow(count, "slot int, c long").groupBy("slot").agg(F.sum("c").alias("c")).filter("c > 1").toArrow()
    out = np.ones(1 << SLOT_BITS, np.uint32)
    out[found["slot"].to_numpy()] = np.minimum(found["c"].to_numpy(), 2**32 - 1)
    return out


def _rarest(counts, percent: int):
    """The shingles, rarest first, of which a set shares at least one with every set that is alike."""

    def run(sets: pa.Array) -> pa.Array:
        table, ends, out = counts.value, [0], []
        for x in sets:
            x = np.frombuffer(x.as_buffer(), "<u4")
            order = table[x >> (32 - SLOT_BITS)].astype(np.uint64) << np.uint64(32) | x
            out.append(np.sort(order)[: len(x) - -(-percent * len(x) // 100) + 1].astype(np.uint32))
            ends.append(ends[-1] + len(out[-1]))
        give_back()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(out).view(np.int32) if out else [], pa.int32()))

    run.__annotations__ = {"sets": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<int>")


def _pairs_by_rarest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets from different groups that can be alike, among the buckets that hold several groups.

    In any fixed order of the shingles, the first one that two sets share
    bounds what they can share in all; ordered by frequency, common passages
    come last and pair nothing. The smaller set of a pair has to have that
    shingle even earlier than the larger one.
    """
    mixed = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("bucket")
    nodes = scratch_table(members.join(mixed, "bucket").select("node", "n", "component").distinct(), "open-sets")
    sets = scratch_table(sets.join(nodes.filter("n > 0"), "node"), "sets")
    counts = sets.sparkSession.sparkContext.broadcast(_slot_counts(sets))
    rare = sets.select("node", "n", "component", _rarest(counts, percent)("shingles").alias("s")).select("node", "n", "component", F.posexplode("s").alias("at", "shingle"))
    rare = scratch_table(rare, "rarest")

    # The largest group of each shingle is kept apart, so that its sets are never compared with each other.
    sizes = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("c"))
    sizes = sizes.groupBy("shingle").agg(F.max(F.struct("c", "component")).alias("top"), F.sum("c").alias("c")).filter("c > top.c")
    blocks = [F.ceil(c / BLOCK_ROWS).cast("int") for c in (F.col("c") - F.col("top.c"), F.col("top.c"))]
    sizes = sizes.select("shingle", F.col("top.component").alias("top"), blocks[0].alias("b0"), blocks[1].alias("b1"))
    rare = scratch_table(rare.join(sizes, "shingle").withColumn("in_top", F.col("component") == F.col("top")).drop("top"), "rarest-shared")
    large = rare.withColumn("block", F.when(F.col("in_top"), -1 - F.pmod(F.hash("node"), "b1")).otherwise(F.pmod(F.hash("node"), "b0")))
    large = large.select("shingle", "block", F.col("node").alias("b"), F.col("n").alias("bn"), F.col("at").alias("bat"), F.col("component").alias("cb"))
    small = rare.filter((100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n"))
    small = small.withColumn("block", F.explode(F.sequence(F.when(F.col("in_top"), 0).otherwise(-F.col("b1")), F.col("b0") - 1)))
    small = small.select("shingle", "block", F.col("node").alias("a"), "n", "at", F.col("component").alias("ca"))
    pairs = small.join(large, ["shingle", "block"]).filter(
        (F.col("ca") != F.col("cb"))
        & ((F.col("n") < F.col("bn")) | ((F.col("n") == F.col("bn")) & (F.col("a") < F.col("b"))))
        & (100 * F.col("n") >= percent * F.col("bn"))
        & ((100 + percent) * F.least(F.col("n") - F.col("at"), F.col("bn") - F.col("bat")) >= percent * (F.col("n") + F.col("bn")))
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "ca", "cb").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id and kept.

    Documents are linked when their sets of ``width``-word shingles (A-Z
    lowered) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest key that links lead to, and the document
    with that key is kept. Texts that are null or have no word are linked with
    nothing. Equal sets count as one node, whatever their number. Rows with a
    null key take part but are never chosen, unless no other row is there:
    then they are kept. A set that shares no bucket with others is not compared; a pair just at the limit shares no bucket with a
    probability of about 0.0001.
    """
    spark = docs.sparkSession
    prepare(spark)
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "1m")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold", "1g")
    sketched = scratch_table(docs.select(F.col(key).alias("id"), _sketch(width)(text_of(text)).alias("s")).select("id", "s.*"), "sketches")
    one = sketched.filter("n_shingles > 0").select("node", F.col("n_shingles").alias("n"), "bands").dropDuplicates(["node"])
    members = scratch_table(one.select("node", "n", F.explode("bands").alias("bucket")), "buckets")
    # A short hash is enough to leave out buckets with a single set: few of these slip through.
    shared = members.groupBy(F.hash("bucket").alias("h")).agg(F.count(F.lit(1)).alias("c")).filter("c > 1")
    shared = scratch_table(shared, "shared").filter("c > 1").select("h")
    members = members.join(shared, F.hash("bucket") == F.col("h"), "left_semi")
    members = scratch_table(members, "shared-buckets")
    marks = spark.sparkContext.broadcast(_marks(members.select("node")))
    sets = docs.select(_marked_sets(width, marks)(text_of(text)).alias("s")).select("s.*").filter("shingles is not null")
    sets = scratch_table(sets.dropDuplicates(["node"]), "sets")
    members = members.withColumn("component", F.col("node"))

    tried, merges, turn = None, [], 0
    while True:
        # The lowest set is the centre of many buckets of its group; the other centres differ by bucket and round.
        ranks = [F.col("node")] if turn < 2 else []
        ranks += [F.xxhash64("node", "bucket", F.lit(turn), F.lit(k)) for k in range(CENTRES)] if turn else []
        lowest = [F.min(F.struct(r.alias("r"), "node", "n", "component")) for r in ranks]
        centres = members.groupBy("bucket").agg(F.array(*lowest).alias("c"), F.min("component").alias("lo"), F.max("component").alias("hi"))
        centres = centres.filter("lo < hi").select("bucket", F.explode(F.array_distinct(F.transform("c", lambda c: F.struct(c["node"].alias("centre"), c["n"].alias("cn"), c["component"].alias("cc"))))).alias("c"))
        pairs = members.join(scratch_table(centres.select("bucket", "c.*"), "centres"), "bucket").filter(F.col("component") != F.col("cc"))
        pairs = pairs.filter(100 * F.least("n", "cn") >= percent * F.greatest("n", "cn"))
        # One pair per set joins most of a large group, so the later rounds have few groups left to compare.
        best = pairs.groupBy("node", "component", "centre", "cc").agg(F.count(F.lit(1)).alias("shared"))
        most = F.sort_array(F.collect_list(F.struct("shared", "centre", "cc")), asc=False)
        best = best.groupBy("node", "component").agg(F.slice(most, 1, CENTRES if turn else 1).alias("m"))
        pairs = best.select("node", "component", F.explode("m").alias("m")).select("node", "component", "m.centre", "m.cc")
        pairs = pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"), F.least("component", "cc").alias("ca"), F.greatest("component", "cc").alias("cb")).distinct()
        pairs = scratch_table(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            break
        tried = pairs.select("a", "b") if tried is None else tried.union(pairs.select("a", "b"))
        found = _confirm(pairs, sets, percent)
        turn += 1
        links = found.count()
        if links:
            # Groups found so far are single nodes here; the merges are applied one after the other.
            merges.append(scratch_table(connected_components(found), "merges"))
            members = scratch_table(_merge(members, "component", merges[-1]), "shared-buckets")
        if turn > 1 and 100 * links <= pairs.count():
            break
    pairs = _pairs_by_rarest(members, sets, percent)
    pairs = scratch_table(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
    found = _confirm(pairs, sets, percent)
    if not found.isEmpty():
        merges.append(scratch_table(connected_components(found), "merges"))

    named = sketched.select("id", "n_shingles", "node")
    for merge in merges:
        named = _merge(named, "node", merge)
    named = scratch_table(named, "named")
    lowest = scratch_table(named.filter("n_shingles > 0").groupBy("node").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("c")).filter("c > 1").drop("c"), "lowest")
    out = named.join(lowest, "node", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents of which one stays per group, with the columns of ``docs``.

    Rows are told apart by key and text together, so keys may be null or
    repeated: of a group, the row with the smallest key stays. Rows equal in both stay or go together."""
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text_of(text)).alias("text"))
    gone = near_duplicates(docs.select(row.alias("_row"), F.col(text).alias("_text")), "_text", "_row", width, percent).filter("not kept").select("_row")
    rest = docs.withColumn("_row", row).join(scratch_table(gone, "dropped"), "_row", "left_anti")
    return rest.select(*[F.col(f"`{c}`") for c in docs.columns])
