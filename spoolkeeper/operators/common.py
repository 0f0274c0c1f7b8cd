"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side we hand to a broadcast join: per-node feed catalogues and other
# configuration-sized tables. Larger sides go through a shuffle join, where
# adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The side is cached first so that the check and the join share one
    computation of it."""
    df = df.cache()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def drop_copies(df: DataFrame, key: list[str], max_repeated: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Keep one row per ``key`` where rows sharing a key are identical copies.

    The repeated keys are found from the key columns alone. When there are
    few of them, only the rows of repeated keys are shuffled; every other row
    (with its wide columns) passes through without an exchange. With many
    repeated keys this falls back to a plain deduplication."""
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*key).cache()
    if repeated.limit(max_repeated + 1).count() > max_repeated:
        return df.dropDuplicates(key)
    rep = F.broadcast(repeated)
    unique = df.join(rep, key, "left_anti")
    copies = df.join(rep, key, "left_semi").dropDuplicates(key)
    return unique.unionByName(copies)


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Partition ``df`` by ``key`` into as many parts as a shuffle is set to have.

    For steps whose rows are small but cost much each. Adaptive execution would
    size the parts by their bytes and leave such a step to one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a table in the shared work folder.

    Used by iterative walks whose plans would otherwise grow with every
    pass. One job writes the rows; readers then start from the files, which
    survive the loss of any executor."""
    import uuid

    from spoolkeeper.session import work_root

    path = f"{work_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def first_by_order(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first by ``order``.

    Implemented as a grouped ``min`` over a struct so the work is a hash
    aggregate with map-side combining rather than a sorted window.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [o if not isinstance(o, str) else F.col(o) for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in others])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return out.select(*keys, *[F.col("_w")[c].alias(c) for c in others])
