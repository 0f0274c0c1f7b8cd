"""Compaction of the archive: the many small data objects of a day become few large ones.

Lines are grouped by the objects' bucket, directory and base name (everything
in the file name but the time). Only narrow rows (positions, file names and
sizes) are compared and packed; texts move once, to the task that writes their
new object. The old objects stay where they are, and new names never equal
old ones, so readers can switch over when all is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolkeeper.functions import names, paths
from spoolkeeper.operators.audit import sibling_paths
from spoolkeeper.operators.common import materialize
from spoolkeeper.operators.packing import pack
from spoolkeeper.sources import objects as O
from spoolkeeper.sources.archive import read_data_bundles

SIZE_MAX = 20 << 20
GROUP = ["bucket", "directory", "base"]
LINE = ["bucket", "data_object", "ordinal"]

# The envelope's own ArchiveURL: it stands before the payload.
_URL_RE = r'^((?:(?!"Raw")[\s\S]){0,4000}?"ArchiveURL"[ \t]*:[ \t]*)"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _with_url(line: Column, url: Column) -> Column:
    """The line with another ArchiveURL; every other byte stays. A line without one is unchanged."""
    old = F.regexp_extract(line, _URL_RE, 0)
    changed = F.concat(F.regexp_extract(line, _URL_RE, 1), F.lit('"'), url, F.lit('"'), F.substring(line, F.length(old) + 1, F.length(line)))
    return F.when(old == "", line).otherwise(changed)


def _url(data_object: Column) -> Column:
    return F.concat(F.lit("gs://"), F.col("bucket"), F.lit("/"), data_object)


def grouped_lines(objects: DataFrame) -> DataFrame:
    """Every archived line with its group and its object's time; objects without a time in their name are left alone."""
    name = F.col("data_object")
    stamp = F.substring(paths.base_name(name), 1, names.BUNDLE_TS_LEN)
    rest = F.expr(f"substring(regexp_extract(data_object, '([^/]*)$', 1), {names.BUNDLE_TS_LEN + 2})")
    lines = read_data_bundles(objects).withColumns({
        "directory": F.regexp_extract(name, r"^(.*)/[^/]*$", 1),
        "base": F.regexp_replace(rest, r"-data\.jsonl\.gz$", ""),
        "opened": names.parse_bundle_ts(stamp),
    })
    return lines.filter("opened is not null")


def plan_compaction(lines: DataFrame, size_max: int = SIZE_MAX) -> DataFrame:
    """The new object of every line that stays: GROUP, LINE, filename, seq, new_object, new_ordinal and new_size.

    Lines go in the order of their objects and positions; of those with one file
    name the first stays. A line that would take the open object above
    ``size_max`` starts the next one."""
    # All object names of a group are equally long, so the size of a line is known before its object.
    new_size = F.octet_length(_with_url(F.col("line"), _url(F.col("data_object")))).cast("long")
    usable = lines.filter(F.col("parsed") & F.col("filename").isNotNull()).select(*GROUP, *LINE[1:], "filename", "opened", new_size.alias("new_size"))
    first = usable.groupBy(*GROUP, "filename").agg(F.min(F.struct("data_object", "ordinal", "opened", "new_size")).alias("f"))
    kept = materialize(first.select(*GROUP, "filename", "f.*"))

    # New times follow the latest old one, so that no old name is used again and names sort by seq.
    latest = kept.groupBy(*GROUP).agg(F.max("opened").alias("latest"))
    rows = kept.join(latest, GROUP).select(
        F.col("bucket").alias("node"),
        F.col("directory").alias("experiment"),
        F.col("base").alias("datatype"),
        F.lit("1970-01-01").cast("date").alias("date"),
        F.concat("data_object", F.lit("\n"), F.lpad(F.col("ordinal").cast("string"), 10, "0")).alias("path"),
        F.timestamp_micros(F.unix_micros("latest") + 1).alias("modification_ts"),
        F.col("new_size").alias("length"),
        F.col("new_size").alias("line_size"),
        F.lit("accepted").alias("status"),
        F.lit(size_max).cast("long").alias("size_max"),
        F.lit(0).cast("long").alias("age_max_s"),
    )
    packed = pack(rows, use_age=False).select(
        F.col("node").alias("bucket"),
        F.split("path", "\n")[0].alias("data_object"),
        F.split("path", "\n")[1].cast("int").alias("ordinal"),
        F.col("bundle_seq").alias("seq"),
        F.concat("experiment", F.lit("/"), names.bundle_ts_text(F.col("bundle_ts")), F.lit("-"), "datatype", F.lit(names.DATA_SUFFIX)).alias("new_object"),
        F.col("ordinal").alias("new_ordinal"),
    )
    return materialize(kept.join(packed, LINE).drop("opened"))


def compact_archive(objects: DataFrame, out_dir: str, size_max: int = SIZE_MAX) -> DataFrame:
    """Write the compacted archive below ``out_dir``; returns one row per new data object.

    ``objects`` receives data objects first, then index objects with an entry
    per line, in line order. Lines that don't parse or name no file are listed
    in ``set_aside`` with their object and position."""
    lines = grouped_lines(objects)
    plan = plan_compaction(lines, size_max)
    aside = lines.filter(~F.col("parsed") | F.col("filename").isNull())
    aside.select(*LINE, F.when(F.col("parsed"), "no_filename").otherwise("unparsable").alias("reason"), "line").write.mode("overwrite").parquet(f"{out_dir}/set_aside")

    root = f"{out_dir}/objects"
    moved = lines.select(*LINE, "line").join(plan.select(*LINE, "new_object", "new_ordinal"), LINE)
    texts = moved.select("bucket", F.col("new_object").alias("object"), F.col("new_ordinal").alias("ordinal"), _with_url(F.col("line"), _url(F.col("new_object"))).alias("text"))
    _write(O.write_line_objects(texts, root, "object"), f"{out_dir}/receipts_data")

    partners = sibling_paths(plan.select("bucket", F.col("new_object").alias("name"))).select("bucket", F.col("name").alias("new_object"), F.col("partner").alias("index_object"))
    updated = objects.select("bucket", F.col("name").alias("data_object"), "updated_ts").groupBy("bucket", "data_object").agg(F.min("updated_ts").alias("updated_ts"))
    entries = plan.join(partners, ["bucket", "new_object"]).join(updated, ["bucket", "data_object"])
    entry = F.to_json(F.struct(F.col("filename").alias("Filename"), F.col("new_size").alias("Size"), names.time_added_text(F.col("updated_ts")).alias("TimeAdded")))
    entries = entries.select("bucket", "index_object", "new_object", F.col("new_ordinal").alias("ordinal"), entry.alias("text"))
    _write(O.write_line_objects(entries, root, "index_object", requires_col="new_object"), f"{out_dir}/receipts_index")

    made = plan.groupBy(*GROUP, "seq", F.col("new_object").alias("_object")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("new_size").alias("size"), F.count_distinct("data_object").alias("n_sources")
    )
    return made.select(*GROUP, "seq", F.col("_object").alias("data_object"), "n_lines", "size", "n_sources")


def _write(receipts: DataFrame, path: str) -> None:
    """Run the writers; an object that could not be written stops the compaction."""
    receipts.write.mode("overwrite").parquet(path)
    failed = receipts.sparkSession.read.parquet(path).filter("not written").select("object", "error").first()
    if failed:
        raise OSError(f"{failed['object']}: {failed['error']}")
