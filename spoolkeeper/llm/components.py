"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of ``node`` and ``component`` (its smallest node) for all nodes of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: hang larger neighbours on the
    smallest one around, then hang all smaller ones on the smallest. Trees
    flatten in a logarithmic number of rounds. Minima are aggregated before
    they are joined back, so a node with very many edges is no burden."""
    state, links = None, edges
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.filter("m < a").select("a", F.col("m").alias("b")))
        large = scratch_table(large.distinct(), "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
        links = scratch_table(small.distinct(), "components")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == state or not now[0]:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
