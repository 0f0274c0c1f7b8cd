"""Archive audit: data and index objects must pair up, hold the same files,
and list them in the same order with the right sizes.

Every check is a join or aggregation on (object pair, file name), so work is
spread by file name and no object, however large, lands in a single task.
Every violation is returned as a row; nothing stops at the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.functions import names, paths
from spoolkeeper.operators.common import drop_copies, materialize
from spoolkeeper.sources.archive import content_damage, object_kind, read_data_bundles, read_index_bundles


def sibling_paths(objects: DataFrame) -> DataFrame:
    """Kind of each object and the name of the partner it should have."""
    o = objects.select("bucket", "name").distinct()
    n = F.col("name")
    segs = F.split(n, "/")
    size = F.size(segs)
    file_name = paths.base_name(n)

    def with_dir(new_dir):
        return F.array_join(
            F.concat(F.slice(segs, 1, F.greatest(size - 5, F.lit(0))), F.array(new_dir), F.slice(segs, -4, 4)), "/"
        )

    index_dt = F.nullif(F.regexp_extract(file_name, r"^.{23}-([^-]*)-", 1), F.lit(""))
    kind = object_kind(n)
    data_partner = F.regexp_replace(with_dir(F.lit(names.INDEX_DATATYPE)), r"-data\.jsonl\.gz$", names.INDEX_SUFFIX)
    index_partner = F.regexp_replace(with_dir(index_dt), r"-index1\.jsonl\.gz$", names.DATA_SUFFIX)
    partner = (
        F.when(size < 5, F.lit(None))
        .when(kind == "data", data_partner)
        .when((kind == "index") & index_dt.isNotNull(), index_partner)
    )
    s = o.withColumn("kind", kind).withColumn("partner", partner)
    present = o.select("bucket", F.col("name").alias("partner"), F.lit(True).alias("_present"))
    return s.join(present, ["bucket", "partner"], "left").select(
        "bucket", "name", "kind", "partner", F.coalesce(F.col("_present"), F.lit(False)).alias("partner_exists")
    )


def audit_pairs(objects: DataFrame) -> DataFrame:
    """Data objects without an index object, and index objects without data."""
    s = sibling_paths(objects).filter((F.col("kind") != "other") & ~F.col("partner_exists"))
    is_data = F.col("kind") == "data"
    return s.select(
        F.when(is_data, F.lit("no_index")).otherwise(F.lit("no_data")).alias("kind"),
        F.when(is_data, F.col("name")).otherwise(F.col("partner")).alias("data_object"),
        F.when(is_data, F.col("partner")).otherwise(F.col("name")).alias("index_object"),
    )


def _pairs(objects: DataFrame) -> DataFrame:
    s = sibling_paths(objects).filter((F.col("kind") == "data") & F.col("partner_exists"))
    return s.select("bucket", F.col("name").alias("data_object"), F.col("partner").alias("index_object"))


class PairedLines:
    """Lines of paired data and index objects, shared by the audits."""

    def __init__(self, objects: DataFrame):
        pairs = _pairs(objects)
        data = read_data_bundles(objects).join(pairs, ["bucket", "data_object"])
        index = read_index_bundles(objects).join(pairs, ["bucket", "index_object"])
        self.data = data.select(
            "bucket", "data_object", "index_object", "ordinal", "filename", "parsed", "line_bytes"
        )
        self.index = index.select(
            "bucket", "data_object", "index_object", "ordinal", F.col("Filename").alias("filename"), "parsed",
            F.col("Size").alias("size"),
        )

    @staticmethod
    def first_ordinals(side: DataFrame) -> DataFrame:
        return (
            side.filter(F.col("filename").isNotNull())
            .groupBy("bucket", "data_object", "index_object", "filename")
            .agg(F.min("ordinal").alias("first_ordinal"))
        )


PAIR = ["bucket", "data_object", "index_object"]


def audit_membership(objects: DataFrame, lines: PairedLines | None = None) -> DataFrame:
    """Files on one side only, and lines without a usable file name."""
    p = lines or PairedLines(objects)
    d = p.first_ordinals(p.data).withColumnRenamed("first_ordinal", "d_ord")
    i = p.first_ordinals(p.index).withColumnRenamed("first_ordinal", "i_ord")
    j = d.join(i, PAIR + ["filename"], "full_outer")
    one_sided = j.filter(F.col("d_ord").isNull() | F.col("i_ord").isNull()).select(
        F.when(F.col("i_ord").isNull(), F.lit("only_in_data")).otherwise(F.lit("only_in_index")).alias("kind"),
        F.when(F.col("i_ord").isNull(), F.lit("data")).otherwise(F.lit("index")).alias("side"),
        "data_object",
        "index_object",
        "filename",
        F.coalesce("d_ord", "i_ord").alias("ordinal"),
    )

    def bad_lines(side: DataFrame, name: str) -> DataFrame:
        return side.filter(~F.col("parsed") | F.col("filename").isNull()).select(
            F.when(~F.col("parsed"), F.lit("unparsable")).otherwise(F.lit("no_filename")).alias("kind"),
            F.lit(name).alias("side"),
            "data_object",
            "index_object",
            F.lit(None).cast("string").alias("filename"),
            "ordinal",
        )

    return one_sided.unionByName(bad_lines(p.data, "data")).unionByName(bad_lines(p.index, "index"))


def audit_order(objects: DataFrame, lines: PairedLines | None = None) -> DataFrame:
    """Lines whose position differs from the first match on the other side."""
    p = lines or PairedLines(objects)
    first_d = p.first_ordinals(p.data).withColumnRenamed("first_ordinal", "other")
    first_i = p.first_ordinals(p.index).withColumnRenamed("first_ordinal", "other")
    key = PAIR + ["filename"]
    d = (
        p.data.filter(F.col("filename").isNotNull())
        .join(first_i, key)
        .filter(F.col("ordinal") != F.col("other"))
        .select(
            F.lit("data").alias("side"), "data_object", "index_object", "filename",
            F.col("ordinal").alias("data_ordinal"), F.col("other").alias("index_ordinal"),
        )
    )
    i = (
        p.index.filter(F.col("filename").isNotNull())
        .join(first_d, key)
        .filter(F.col("ordinal") != F.col("other"))
        .select(
            F.lit("index").alias("side"), "data_object", "index_object", "filename",
            F.col("other").alias("data_ordinal"), F.col("ordinal").alias("index_ordinal"),
        )
    )
    return d.unionByName(i)


def audit_sizes(objects: DataFrame, lines: PairedLines | None = None) -> DataFrame:
    """Index entries whose Size is null or differs from the described data line."""
    p = lines or PairedLines(objects)
    key = PAIR + ["filename"]
    first = (
        p.data.filter(F.col("filename").isNotNull())
        .groupBy(*key)
        .agg(F.min(F.struct("ordinal", "line_bytes")).alias("_first"))
    )
    j = p.index.filter(F.col("filename").isNotNull()).join(first, key)
    return j.filter(F.col("size").isNull() | (F.col("size") != F.col("_first.line_bytes"))).select(
        "data_object",
        "index_object",
        F.col("ordinal").alias("index_ordinal"),
        F.col("_first.ordinal").alias("data_ordinal"),
        "filename",
        "size",
        F.col("_first.line_bytes").alias("line_bytes"),
    )


def audit_archive(objects: DataFrame) -> DataFrame:
    """Every violation of the archive as one row."""
    p = PairedLines(objects)
    # The narrow line rows are written once, so the checks do not unpack the archive again.
    p.data, p.index = materialize(p.data), materialize(p.index)
    pairs = audit_pairs(objects).select(
        "kind",
        F.lit(None).cast("string").alias("side"),
        "data_object",
        "index_object",
        F.lit(None).cast("string").alias("filename"),
        F.lit(None).cast("int").alias("data_ordinal"),
        F.lit(None).cast("int").alias("index_ordinal"),
    )
    m = audit_membership(objects, p)
    member = m.select(
        "kind",
        "side",
        "data_object",
        "index_object",
        "filename",
        F.when(F.col("side") == "data", F.col("ordinal")).alias("data_ordinal"),
        F.when(F.col("side") == "index", F.col("ordinal")).alias("index_ordinal"),
    )
    order = audit_order(objects, p).select(
        F.lit("order").alias("kind"), "side", "data_object", "index_object", "filename", "data_ordinal", "index_ordinal"
    )
    return pairs.unionByName(member).unionByName(order)


def find_damaged_objects(objects: DataFrame) -> DataFrame:
    """Data and index objects that can't be read in full, with the first reason that holds.

    ``size``: the listed size is not the body's; ``gzip``: the body is empty or
    not whole gzip members only; ``text``: the unpacked bytes are not UTF-8."""
    listed = objects.filter(object_kind(F.col("name")) != "other")
    wrong_size = ~F.col("size").eqNullSafe(F.octet_length("body").cast("bigint"))
    checked = drop_copies(listed.select("bucket", "name", "size", "body"), ["bucket", "name"])
    reason = F.when(wrong_size, F.lit("size")).otherwise(content_damage("body"))
    return checked.select("bucket", "name", reason.alias("reason")).filter("reason is not null")


def repair_missing_index(objects: DataFrame) -> DataFrame:
    """Index entries rebuilt from data objects that have no index partner."""
    orphans = (
        sibling_paths(objects)
        .filter((F.col("kind") == "data") & ~F.col("partner_exists"))
        .select("bucket", F.col("name").alias("data_object"), F.col("partner").alias("index_object"))
    )
    updated = objects.select("bucket", F.col("name").alias("data_object"), "updated_ts").dropDuplicates(
        ["bucket", "data_object"]
    )
    lines = read_data_bundles(objects.join(orphans.select("bucket", F.col("data_object").alias("name")), ["bucket", "name"], "left_semi"))
    j = lines.join(orphans, ["bucket", "data_object"]).join(updated, ["bucket", "data_object"])
    time_added = names.time_added_text(F.col("updated_ts"))
    return j.select(
        "bucket",
        "data_object",
        "index_object",
        "ordinal",
        F.col("filename").alias("Filename"),
        F.col("line_bytes").alias("Size"),
        time_added.alias("TimeAdded"),
    )


# Reference SQL (DuckDB) for partner names and unpaired objects; the tests compare them.
SIBLING_PATHS_SQL = r"""
WITH o AS (SELECT DISTINCT bucket, name FROM archive_objects),
s AS (
  SELECT bucket, name, string_split(name, '/') AS segs,
    CASE WHEN suffix(name, '-data.jsonl.gz') THEN 'data' WHEN suffix(name, '-index1.jsonl.gz') THEN 'index'
         ELSE 'other' END AS kind,
    nullif(regexp_extract(regexp_extract(name, '([^/]*)$', 1), '^.{23}-([^-]*)-', 1), '') AS idt
  FROM o
),
p AS (
  SELECT bucket, name, kind,
    CASE WHEN len(segs) < 5 THEN NULL
         WHEN kind = 'data' THEN regexp_replace(array_to_string(list_concat(segs[1:len(segs) - 5], ['index1'],
              segs[len(segs) - 3:]), '/'), '-data\.jsonl\.gz$', '-index1.jsonl.gz')
         WHEN kind = 'index' AND idt IS NOT NULL THEN regexp_replace(array_to_string(list_concat(segs[1:len(segs) - 5],
              [idt], segs[len(segs) - 3:]), '/'), '-index1\.jsonl\.gz$', '-data.jsonl.gz')
    END AS partner
  FROM s
)
SELECT p.bucket, p.name, p.kind, p.partner,
  EXISTS (SELECT 1 FROM o WHERE o.bucket = p.bucket AND o.name = p.partner) AS partner_exists
FROM p
"""

AUDIT_PAIRS_SQL = (
    "WITH sp AS (" + SIBLING_PATHS_SQL + ")\n"
    "SELECT CASE WHEN kind = 'data' THEN 'no_index' ELSE 'no_data' END AS kind,\n"
    "  CASE WHEN kind = 'data' THEN name ELSE partner END AS data_object,\n"
    "  CASE WHEN kind = 'data' THEN partner ELSE name END AS index_object\n"
    "FROM sp WHERE kind <> 'other' AND NOT partner_exists"
)
