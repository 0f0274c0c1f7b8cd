"""Compare two listings of the same spool trees to find files missed, changed or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.operators.ledger import lookup_files
from spoolkeeper.operators.validate import FILE_KEY, route_files, validate_paths


def _listing(files: DataFrame, name: str) -> DataFrame:
    """Regular files, once each, with size and time as the struct ``name``."""
    state = F.struct("length", "modification_ts").alias(name)
    return files.filter("is_regular").select(*FILE_KEY, state).dropDuplicates(FILE_KEY)


def reconcile_rescan(earlier: DataFrame, later: DataFrame, file_events: DataFrame, objects: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per regular file of either listing, with what became of it.

    ``state`` is new, kept or changed for files that the later listing has. A
    file gone since is removed when a bundle holds it, lost when it was valid
    and no bundle does, and discarded otherwise. Only names, sizes and times
    are shuffled; payloads are checked where they are read."""
    files = _listing(earlier, "before").join(_listing(later, "after"), FILE_KEY, "full_outer")
    names = earlier.select(*FILE_KEY).union(later.select(*FILE_KEY))
    owner = validate_paths(names, feeds).select(*FILE_KEY, "experiment", "datatype")
    held = lookup_files(names, objects, feeds).select(*FILE_KEY, (F.col("n_bundles") > 0).alias("archived"))
    live = file_events.filter("not missed").select(*FILE_KEY).distinct().withColumn("announced", F.lit(True))
    valid = route_files(earlier, feeds).filter("status = 'accepted'").select(*FILE_KEY, F.lit(True).alias("valid"))
    for facts in (owner, held, live, valid):
        files = files.join(facts, FILE_KEY, "left")
    state = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("after").isNotNull(), F.when(F.col("before") == F.col("after"), "kept").otherwise("changed"))
        .when(F.col("archived"), "removed")
        .when(F.col("valid"), "lost")
        .otherwise("discarded")
    )
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("archived", "announced")]
    return files.select(*FILE_KEY, "experiment", "datatype", *known, state.alias("state"))
