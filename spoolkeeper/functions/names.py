"""Names and time formats of the archive, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bundle open time in object names, e.g. 20260301T120000.000001Z (23 chars).
BUNDLE_TS_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS'Z'"
# Time a file was added to an index, e.g. 2026/03/01T120000.000001Z.
TIME_ADDED_FORMAT = "yyyy/MM/dd'T'HHmmss.SSSSSS'Z'"
BUNDLE_TS_LEN = 23
DATA_SUFFIX = "-data.jsonl.gz"
INDEX_SUFFIX = "-index1.jsonl.gz"
INDEX_DATATYPE = "index1"

# Node names: <machine>.<site>.<domain> or
# [<service>-]<machine>-<site>.<project>.<domain>; machine is lower-case
# letters then digits, site three lower-case letters and two digits, and the
# domain has at least two labels.
_LABEL = r"[a-z0-9-]+"
NODE_DOTTED_RE = rf"^([a-z]+[0-9]+)\.([a-z]{{3}}[0-9]{{2}})\.{_LABEL}(?:\.{_LABEL})+$"
NODE_DASHED_RE = (
    rf"^(?:[a-z]+-)?([a-z]+[0-9]+)-([a-z]{{3}}[0-9]{{2}})\.{_LABEL}\.{_LABEL}(?:\.{_LABEL})+$"
)
# Object file names: <ts>-<datatype>-<machine>-<site>-<experiment>-<data|index1>.jsonl.gz
OBJECT_FILE_RE = (
    r"^([0-9]{8}T[0-9]{6}\.[0-9]{6}Z)-([^-]+)-([^-]+)-([^-]+)-(.+)-(data|index1)\.jsonl\.gz$"
)
ORG_RE = r"^[a-z0-9]+$"


def bundle_ts_text(ts: Column) -> Column:
    return F.date_format(ts, BUNDLE_TS_FORMAT)


def time_added_text(ts: Column) -> Column:
    return F.date_format(ts, TIME_ADDED_FORMAT)


def date_dirs(d: Column) -> Column:
    """yyyy/MM/dd of a date."""
    return F.date_format(d, "yyyy/MM/dd")


def parse_bundle_ts(text: Column) -> Column:
    """Inverse of :func:`bundle_ts_text`; null when the text has another shape."""
    return F.try_to_timestamp(text, F.lit(BUNDLE_TS_FORMAT))


def node_machine(node: Column) -> Column:
    return F.coalesce(
        F.nullif(F.regexp_extract(node, NODE_DOTTED_RE, 1), F.lit("")),
        F.nullif(F.regexp_extract(node, NODE_DASHED_RE, 1), F.lit("")),
    )


def node_site(node: Column) -> Column:
    return F.coalesce(
        F.nullif(F.regexp_extract(node, NODE_DOTTED_RE, 2), F.lit("")),
        F.nullif(F.regexp_extract(node, NODE_DASHED_RE, 2), F.lit("")),
    )


def object_file_part(name: Column, group: int) -> Column:
    """Part of an object's file name: 1 ts, 2 datatype, 3 machine, 4 site,
    5 experiment, 6 kind (data or index1); null when the name has another shape."""
    file_name = F.regexp_extract(name, r"([^/]*)$", 1)
    return F.nullif(F.regexp_extract(file_name, OBJECT_FILE_RE, group), F.lit(""))
