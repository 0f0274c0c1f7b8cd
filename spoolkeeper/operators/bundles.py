"""From routed files to planned bundles: line sizes, assignment, names,
envelope lines, index entries and the per-bundle manifest.

The flow keeps payloads out of every shuffle but one: the narrow file rows
(sizes and times) are deduplicated and folded per KEY, and only afterwards
are the accepted payloads joined to their assignment on (node, path).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.functions import names
from spoolkeeper.operators import packing
from spoolkeeper.operators.common import bounded_broadcast
from spoolkeeper.operators.feeds import FEED_KEY, feed_settings
from spoolkeeper.operators.validate import FILE_KEY, checked_files

KEY = packing.KEY
BUNDLE_KEY = ["node", "experiment", "datatype", "bundle_id"]
# Fixed envelope text around the payload and the four values, date included.
ENVELOPE_FIXED_BYTES = 99

_NAME_FIELDS = ["bucket", "data_prefix", "index_prefix", "version", "git_commit", "machine", "site"]


def _base():
    return F.concat_ws("-", "datatype", "machine", "site", "experiment")


def _data_object(ts_text):
    return F.concat(
        F.col("data_prefix"), F.lit("/"), names.date_dirs(F.col("date")), F.lit("/"), ts_text, F.lit("-"), _base(),
        F.lit(names.DATA_SUFFIX),
    )


def _index_object(ts_text):
    return F.concat(
        F.col("index_prefix"), F.lit("/"), names.date_dirs(F.col("date")), F.lit("/"), ts_text, F.lit("-"), _base(),
        F.lit(names.INDEX_SUFFIX),
    )


def _archive_url(data_object):
    return F.concat(F.lit("gs://"), F.col("bucket"), F.lit("/"), data_object)


def line_size_expr():
    """Wrapped line size, known before assignment: the bundle timestamp in the
    archive URL always has the same length."""
    placeholder = F.lit("0" * names.BUNDLE_TS_LEN)
    return (
        F.lit(ENVELOPE_FIXED_BYTES)
        + F.octet_length("version")
        + F.octet_length(F.coalesce(F.col("git_commit"), F.lit("")))
        + F.octet_length(_archive_url(_data_object(placeholder)))
        + F.octet_length("path")
        + F.col("payload_bytes")
    ).cast("bigint")


def assignable_files(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted and bad files of feeds that may archive, with payload and line size.

    One row per listing row (copies not yet removed)."""
    return _assignable(checked_files(spool_files, feeds, with_payload=True))


def _assignable(checked: DataFrame) -> DataFrame:
    c = checked.filter(
        F.col("status").isin("accepted", "bad") & F.col("layout_error").isNull() & F.col("node_valid")
    )
    return c.withColumn("line_size", F.when(F.col("status") == "accepted", line_size_expr()))


@dataclass
class BundlePlan:
    """Planned bundles of one spool listing.

    ``files``: narrow accepted and bad files, one per (node, path).
    ``assigned``: files with bundle_seq, bundle_ts, bundle_id, seal_reason,
    ordinal and running_size (ordinal and running size for accepted files).
    ``payloads``: accepted (node, path, payload) rows, copies removed.
    """

    files: DataFrame
    assigned: DataFrame
    payloads: DataFrame
    settings: DataFrame

    def named(self) -> DataFrame:
        """Assignment with the data and index object names and archive URL."""
        s = bounded_broadcast(self.settings.select(*FEED_KEY, *_NAME_FIELDS))
        a = self.assigned.join(s, FEED_KEY, "left")
        ts_text = names.bundle_ts_text(F.col("bundle_ts"))
        data_object = _data_object(ts_text)
        return (
            a.withColumn("data_object", data_object)
            .withColumn("index_object", _index_object(ts_text))
            .withColumn("archive_url", _archive_url(data_object))
        )

    def lines(self) -> DataFrame:
        """Envelope line of every accepted file, with its bundle and ordinal."""
        a = self.named().filter(F.col("status") == "accepted")
        j = a.join(self.payloads, FILE_KEY, "inner")
        line = F.concat(
            F.lit('{"Date":"'),
            F.date_format("date", "yyyy-MM-dd"),
            F.lit('","Archiver":{"Version":"'),
            F.col("version"),
            F.lit('","GitCommit":"'),
            F.coalesce(F.col("git_commit"), F.lit("")),
            F.lit('","ArchiveURL":"'),
            F.col("archive_url"),
            F.lit('","Filename":"'),
            F.col("path"),
            F.lit('"},"Raw":'),
            F.col("payload"),
            F.lit("}"),
        )
        return j.withColumn("line", line).withColumn("line_size", F.octet_length("line").cast("bigint"))

    def index_entries(self) -> DataFrame:
        """Index entry of every accepted file, in data order."""
        a = self.named().filter(F.col("status") == "accepted")
        time_added = names.time_added_text(F.greatest(F.col("modification_ts"), F.col("bundle_ts")))
        entry = F.concat(
            F.lit('{"Filename":"'),
            F.col("path"),
            F.lit('","Size":'),
            F.col("line_size").cast("string"),
            F.lit(',"TimeAdded":"'),
            F.col("TimeAdded"),
            F.lit('"}'),
        )
        return (
            a.withColumn("Filename", F.col("path"))
            .withColumn("Size", F.col("line_size"))
            .withColumn("TimeAdded", time_added)
            .withColumn("index_line", entry)
        )

    def manifest(self) -> DataFrame:
        """One row per bundle, including bundles that hold only bad files."""
        a = self.named()
        acc = F.col("status") == "accepted"
        agg = a.groupBy(*KEY, "bundle_id").agg(
            F.first("data_object").alias("data_object"),
            F.first("index_object").alias("index_object"),
            F.first("bucket").alias("bucket"),
            F.first("bundle_ts").alias("bundle_ts"),
            F.count_if(acc).alias("n_lines"),
            F.count_if(~acc).alias("n_bad"),
            F.coalesce(F.sum(F.when(acc, F.col("line_size"))), F.lit(0)).cast("bigint").alias("size"),
            F.first("seal_reason").alias("seal_reason"),
            F.array_sort(F.collect_list(F.when(acc, F.struct("ordinal", "path")))).alias("_lines"),
            F.array_sort(
                F.collect_list(F.when(~acc, F.struct("modification_ts", "path")))
            ).alias("_bad"),
            F.count_if(acc & F.col("ordinal").isNotNull()).alias("_n_index"),
        )
        return agg.select(
            *KEY,
            "bundle_id",
            "data_object",
            "index_object",
            "n_lines",
            "n_bad",
            "size",
            "seal_reason",
            F.transform("_lines", lambda x: x["path"]).alias("filenames"),
            F.transform("_bad", lambda x: x["path"]).alias("bad_files"),
            (F.col("n_lines") == F.col("_n_index")).alias("consistent"),
            "bucket",
            "bundle_ts",
        )


def plan_bundles(
    spool_files: DataFrame,
    feeds: DataFrame,
    use_size: bool = True,
    use_age: bool = True,
    floors: DataFrame | None = None,
    checked: DataFrame | None = None,
) -> BundlePlan:
    """Route, size and pack the spool; nothing is written.

    ``checked`` holds the rows of ``check_once`` where they are known already.

    The narrow validated rows are written once and feed both the fold and the
    choice of payloads, so each file's bytes are parsed only once; payloads are
    then taken from the listing by (node, path) for accepted files only."""
    from spoolkeeper.functions.jsontext import strip_one_newline
    from spoolkeeper.operators.common import materialize

    rows = assignable_files(spool_files, feeds) if checked is None else _assignable(checked)
    files = materialize(rows.drop("payload").dropDuplicates(FILE_KEY))
    assigned = packing.pack(files, use_size=use_size, use_age=use_age, floors=floors)
    accepted = files.filter(F.col("status") == "accepted").select(*FILE_KEY)
    payloads = (
        spool_files.select(*FILE_KEY, "content")
        .join(accepted, FILE_KEY, "left_semi")
        .dropDuplicates(FILE_KEY)
        .select(*FILE_KEY, strip_one_newline(F.col("content").cast("string")).alias("payload"))
    )
    return BundlePlan(files=files, assigned=assigned, payloads=payloads, settings=feed_settings(feeds))


MANIFEST_COLUMNS = [
    "node",
    "experiment",
    "datatype",
    "date",
    "bundle_id",
    "data_object",
    "index_object",
    "n_lines",
    "n_bad",
    "size",
    "seal_reason",
]
