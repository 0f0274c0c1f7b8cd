"""File eligibility: extension filter, path rules, size rules, payload checks
and the three-way routing of every listed spool file.

Every check is a column expression evaluated row by row in the scan stage;
duplicates in the listing are removed only at the end, on the narrow result
columns, so file bytes are never shuffled just to be deduplicated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolkeeper.functions import jsontext, paths
from spoolkeeper.operators.common import materialize
from spoolkeeper.operators.feeds import attach_feed

FILE_KEY = ["node", "path"]

# Reasons a file is left in the spool untouched (status "ignored").
PATH_REASONS = ("not_in_data_dir", "too_short", "invalid_chars", "dot_dot", "date_dir", "dot_file")
SIZE_REASONS = ("missing", "not_regular", "empty", "too_big")
# Reasons a file is consumed by a bundle without adding a line (status "bad").
CONTENT_REASONS = ("read_error", "empty_content", "invalid_json", "not_one_line")


def _with_feed(files: DataFrame, feeds: DataFrame) -> DataFrame:
    return attach_feed(files.withColumn("clean_path", paths.clean_path(F.col("path"))), feeds)


def _mid_dirs():
    """Directory text between the spool directory and the file name."""
    rest = F.substring(F.col("clean_path"), F.length("spool_dir") + 1, 1 << 30)
    return F.regexp_extract(rest, r"^(.*/)[^/]*$", 1)


def _dir_date():
    mid = _mid_dirs()
    return F.when(
        mid.rlike(paths.DATE_DIR_RE), F.try_to_date(F.substring(mid, 2, 10), "yyyy/MM/dd")
    )


def _extension_ok():
    ext = paths.last_extension(F.col("path"))
    allowed = F.col("extensions")
    return (F.coalesce(allowed, F.lit("")) == "") | F.array_contains(F.split(allowed, ","), ext)


def _path_reason():
    p = F.col("clean_path")
    mid = _mid_dirs()
    return (
        F.when(F.col("spool_dir").isNull(), F.lit("not_in_data_dir"))
        .when(F.length(p) <= F.length("spool_dir"), F.lit("too_short"))
        .when(p.rlike(paths.PATH_CHARS_RE), F.lit("invalid_chars"))
        .when(p.contains(".."), F.lit("dot_dot"))
        .when(~mid.rlike(paths.DATE_DIR_RE), F.lit("date_dir"))
        .when(paths.base_name(p).startswith("."), F.lit("dot_file"))
    )


def _content_reason(content: Column):
    text = content.cast("string")
    return (
        F.when(content.isNull(), F.lit("read_error"))
        .when(F.octet_length(content) == 0, F.lit("empty_content"))
        .when(~jsontext.is_json(text), F.lit("invalid_json"))
        .when(jsontext.strip_one_newline(text).contains("\n"), F.lit("not_one_line"))
    )


def _payload():
    return jsontext.strip_one_newline(F.col("content").cast("string"))


def _content_checks(df: DataFrame) -> DataFrame:
    return df.withColumn("content_reason", _content_reason(F.col("content"))).withColumn(
        "payload", F.when(F.col("content_reason").isNull(), _payload())
    )


def filter_extensions(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Regular files with a feed whose last extension the feed allows."""
    f = _with_feed(spool_files.select("node", "path", "is_regular"), feeds)
    keep = f.filter(F.col("is_regular") & F.col("spool_dir").isNotNull() & _extension_ok())
    return keep.select(
        "node", "path", "experiment", "datatype", paths.last_extension(F.col("path")).alias("extension")
    ).dropDuplicates(FILE_KEY)


def validate_paths(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """First failing path rule (or null) and the directory date of each file."""
    f = _with_feed(spool_files.select("node", "path"), feeds)
    date = _dir_date()
    reason = F.coalesce(_path_reason(), F.when(date.isNull(), F.lit("date_parse")))
    out = f.select(
        "node", "path", "experiment", "datatype", reason.alias("reason"), date.alias("_date")
    ).select(
        "node",
        "path",
        "experiment",
        "datatype",
        "reason",
        F.when(F.col("reason").isNull(), F.col("_date")).alias("date"),
    )
    return out.dropDuplicates(FILE_KEY)


def partition_date(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Directory date of each file with a feed; null when the directory is not a real date."""
    f = _with_feed(spool_files.select("node", "path"), feeds)
    return (
        f.filter(F.col("spool_dir").isNotNull())
        .select("node", "path", _dir_date().alias("date"))
        .dropDuplicates(FILE_KEY)
    )


def validate_sizes(file_events: DataFrame, spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Existence, regularity, emptiness and size of each announced file with a feed."""
    announced = _with_feed(file_events.select("node", "path").dropDuplicates(FILE_KEY), feeds).filter(
        F.col("spool_dir").isNotNull()
    )
    listing = spool_files.select("node", "path", "length", "is_regular").dropDuplicates(FILE_KEY)
    j = announced.join(listing.withColumn("_listed", F.lit(True)), FILE_KEY, "left")
    reason = (
        F.when(F.col("_listed").isNull(), F.lit("missing"))
        .when(~F.col("is_regular"), F.lit("not_regular"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("length") > F.col("size_max"), F.lit("too_big"))
    )
    return j.select("node", "path", "experiment", "datatype", "length", reason.alias("reason"))


def validate_json(spool_files: DataFrame) -> DataFrame:
    """Content rules of each regular file and the payload to archive."""
    f = _content_checks(spool_files.filter(F.col("is_regular")).select("node", "path", "content"))
    return f.select(
        "node",
        "path",
        F.col("content_reason").alias("reason"),
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    ).dropDuplicates(FILE_KEY)


def checked_files(spool_files: DataFrame, feeds: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every listing row with its feed, routing status, reason and directory date.

    Not deduplicated: callers reduce to one row per (node, path) on the
    columns they keep. With ``with_payload`` the accepted payload text and its
    byte length are kept as well.
    """
    cols = ["node", "path", "modification_ts", "length", "is_regular", "content"]
    f = _with_feed(spool_files.select(*cols), feeds)
    date = _dir_date()
    ignored = F.when(
        F.col("is_regular") & F.col("spool_dir").isNotNull() & ~_extension_ok(), F.lit("extension")
    ).otherwise(_path_reason())
    ignored = F.coalesce(
        ignored,
        F.when(~F.col("is_regular"), F.lit("not_regular"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("length") > F.col("size_max"), F.lit("too_big"))
        .when(date.isNull(), F.lit("date_parse")),
    )
    f = f.withColumn("_ignored", ignored).withColumn("_date", date)
    # The payload is parsed only for files that passed every listing rule.
    eligible = F.col("_ignored").isNull()
    f = f.withColumn("_content", F.when(eligible, _content_reason(F.when(eligible, F.col("content")))))
    status = (
        F.when(F.col("_ignored").isNotNull(), F.lit("ignored"))
        .when(F.col("_content").isNotNull(), F.lit("bad"))
        .otherwise(F.lit("accepted"))
    )
    f = (
        f.withColumn("status", status)
        .withColumn("reason", F.coalesce(F.col("_ignored"), F.col("_content")))
        .withColumn("date", F.when(F.col("status") != "ignored", F.col("_date")))
    )
    keep = [c for c in f.columns if c not in ("content", "_ignored", "_date", "_content")]
    if with_payload:
        f = f.withColumn("payload", F.when(F.col("status") == "accepted", _payload()))
        f = f.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
        keep = keep + ["payload", "payload_bytes"]
    return f.select(*keep)


def check_once(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """``checked_files`` with payload sizes, written out: for jobs that both route and pack, so payloads are parsed once."""
    return materialize(checked_files(spool_files, feeds, with_payload=True).drop("payload"))


ROUTE_COLUMNS = ["node", "path", "experiment", "datatype", "date", "length", "status", "reason"]


def route_files(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted, bad or ignored, with one reason, for every distinct listed file."""
    return routes(checked_files(spool_files, feeds))


def routes(checked: DataFrame) -> DataFrame:
    return checked.select(*ROUTE_COLUMNS).dropDuplicates(FILE_KEY)


def write_quarantine(routed: DataFrame, table_path: str) -> DataFrame:
    """Add bad and ignored rows with their reasons to the quarantine table.

    Rows of earlier runs stay, and a reject recorded before is not repeated."""
    rejects = routed.filter(F.col("status") != "accepted")
    new = rejects
    try:
        known = routed.sparkSession.read.schema(rejects.schema).parquet(table_path).select(*FILE_KEY, "reason")
        new = rejects.join(known, FILE_KEY + ["reason"], "left_anti")
    except Exception as exc:  # The first run has no table yet.
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    new.write.mode("append").parquet(table_path)
    return rejects


def find_missed(
    spool_files: DataFrame, file_events: DataFrame, feeds: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Eligible files older than their feed's missed age and never announced live by ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    f = _with_feed(
        spool_files.select("node", "path", "is_regular", "modification_ts"), feeds
    ).filter(F.col("is_regular") & F.col("spool_dir").isNotNull() & _extension_ok())
    old = f.filter(
        F.unix_micros("modification_ts") < F.unix_micros(as_of_col) - F.col("missed_age_s") * 1_000_000
    )
    live = file_events.filter(~F.col("missed") & (F.col("event_ts") <= as_of_col)).select(*FILE_KEY)
    return (
        old.select("node", "path", "experiment", "datatype", "modification_ts")
        .dropDuplicates(FILE_KEY)
        .join(live, FILE_KEY, "left_anti")
    )
