"""A stored index of archived files, kept up to date object by object.

Finding out what the archive holds means unpacking every index object. This
index keeps their entries in a table bucketed by owner and path. An update
unpacks only objects that it hasn't seen, and lookups join the table as it
lies: only the files that are looked up get shuffled.

Archived objects never change once they are written, so an object counts as
seen by its name. Entries are written before the list of seen objects; an update
that stops in between is repeated by the next one. Its entries may then be there
twice; lookups count them once. One update runs at a time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolkeeper.functions import names, paths
from spoolkeeper.operators.audit import sibling_paths
from spoolkeeper.operators.common import bounded_broadcast, materialize
from spoolkeeper.operators.feeds import FEED_KEY, attach_feed, parse_node_names
from spoolkeeper.sources.archive import object_parts, read_index_bundles

FILE_KEY = ["node", "path"]
OWNED_PATH = ["machine", "site", "experiment", "datatype", "path"]
BUCKETS = 64


class FileIndex:
    """The index in ``folder``, which all machines share.

    ``buckets`` should be at least the session's number of shuffle partitions, or
    Spark may shuffle the index after all. Each number has files of its own, so
    another one starts a new index."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        root = f"{folder.rstrip('/')}/buckets-{buckets}"
        self.seen = root + "/objects"
        self.table = "archived_files_" + hashlib.sha256(root.encode()).hexdigest()[:16]
        columns = ", ".join(f"{c} string" for c in [*OWNED_PATH, "bucket", "index_object"])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
            f"CLUSTERED BY ({', '.join(OWNED_PATH)}) INTO {buckets} BUCKETS LOCATION {{at}}",
            at=root + "/entries",
        )
        self.buckets = buckets

    def entries(self) -> DataFrame:
        """Each archived file with the index object that lists it."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def _unseen(self, objects: DataFrame) -> DataFrame:
        listed = objects.filter(F.col("name").endswith(names.INDEX_SUFFIX)).select("bucket", "name").distinct()
        try:
            return listed.join(self.spark.read.parquet(self.seen), ["bucket", "name"], "left_anti")
        except Exception as exc:  # no update so far
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return listed

    def update(self, objects: DataFrame) -> int:
        """Add the entries of index objects not seen before; returns the number of these objects."""
        new = materialize(self._unseen(objects))
        count = new.count()
        if count:
            bodies = objects.join(bounded_broadcast(new), ["bucket", "name"], "left_semi")
            owners = object_parts(new).select(
                "bucket", F.col("name").alias("index_object"), "machine", "site", "experiment",
                names.object_file_part(F.col("name"), 2).alias("datatype"),
            )
            found = read_index_bundles(bodies).filter(F.col("Filename").isNotNull())
            found = found.select("bucket", "index_object", F.col("Filename").alias("path")).join(bounded_broadcast(owners), ["bucket", "index_object"])
            # Partitioned like the table, each task writes one file of one bucket.
            found = found.select(*OWNED_PATH, "bucket", "index_object").distinct().repartition(self.buckets, *OWNED_PATH)
            found.write.insertInto(self.table)
            new.write.mode("append").parquet(self.seen)
        return count

    def lookup(self, spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
        """For each listed file, how many index objects of its node and feed list it, and the first of them."""
        files = spool_files.select(*FILE_KEY).dropDuplicates(FILE_KEY)
        files = attach_feed(files.withColumn("clean_path", paths.clean_path(F.col("path"))), feeds)
        files = files.select(*FEED_KEY, "path").join(_owners(feeds), "node", "left")
        holders = self.entries().groupBy(*OWNED_PATH).agg(
            F.count_distinct("bucket", "index_object").alias("n_bundles"), F.min("index_object").alias("first_index_object")
        )
        return files.join(holders, OWNED_PATH, "left").select(
            *FILE_KEY, F.coalesce("n_bundles", F.lit(0)).cast("bigint").alias("n_bundles"), "first_index_object"
        )

    def committed(self, objects: DataFrame, feeds: DataFrame) -> DataFrame:
        """(node, experiment, datatype, path) of every file whose index object has its data object in ``objects``.

        Only names are read from ``objects``."""
        alone = sibling_paths(objects).filter((F.col("kind") == "index") & ~F.col("partner_exists"))
        alone = bounded_broadcast(alone.select("bucket", F.col("name").alias("index_object")))
        whole = self.entries().join(alone, ["bucket", "index_object"], "left_anti")
        return whole.join(_owners(feeds), ["machine", "site"]).select(*FEED_KEY, "path").distinct()


def _owners(feeds: DataFrame) -> DataFrame:
    """Machine and site, as object names give them, of each node."""
    return bounded_broadcast(parse_node_names(feeds).filter("valid").select("node", "machine", "site").distinct())
