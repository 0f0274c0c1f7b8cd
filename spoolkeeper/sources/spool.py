"""Listing of real spool trees.

Spark's ``binaryFile`` source hides names starting with '.' or '_' and skips
empty files, all of which the archiver must see (``_x.json`` is a valid
measurement; an empty file is rejected with a reason). So the tree is listed
by the executors: the roots are rows, each task walks its share with
``os.scandir`` and returns one row per entry with the same columns as the
``spool_files`` table. Roots are split by their first-level directories, so
a large tree is listed by many tasks.
"""

from __future__ import annotations

import datetime as _dt
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SPOOL_SCHEMA = (
    "node string, path string, modification_ts timestamp, length long, is_regular boolean, content binary"
)


def _entry(node: str, path: str, read_content: bool):
    try:
        st = os.lstat(path)
    except OSError:
        return None
    import stat

    regular = stat.S_ISREG(st.st_mode)
    content = None
    if regular and read_content:
        try:
            with open(path, "rb") as fh:
                content = fh.read()
        except OSError:
            content = None
    ts = _dt.datetime.fromtimestamp(st.st_mtime_ns / 1e9, tz=_dt.timezone.utc).replace(tzinfo=None)
    return (node, path, ts, int(st.st_size), regular, content)


def _walk(node: str, top: str, read_content: bool, include_top: bool):
    if include_top:
        e = _entry(node, top, False)
        if e is not None:
            yield e
    stack = [top]
    while stack:
        d = stack.pop()
        try:
            with os.scandir(d) as it:
                entries = list(it)
        except OSError:
            continue
        for de in entries:
            e = _entry(node, de.path, read_content)
            if e is None:
                continue
            yield e
            if de.is_dir(follow_symlinks=False):
                stack.append(de.path)


def scan_spool_tree(spark: SparkSession, roots: DataFrame, read_content: bool = True) -> DataFrame:
    """List every entry below each (node, root) row, directories included.

    ``path`` is the absolute path as listed, with no scheme and no
    URL-encoding; ``content`` holds the bytes of regular files (null for
    directories and for files that could not be read)."""
    # First expand each root into its direct children, so the walk of a wide
    # tree is spread over many tasks.
    def children(batches):
        for pdf in batches:
            out = []
            for node, root in zip(pdf["node"], pdf["root"]):
                out.append((node, root, False))
                try:
                    with os.scandir(root) as it:
                        for de in it:
                            out.append((node, de.path, True))
                except OSError:
                    pass
            yield pd.DataFrame(out, columns=["node", "top", "walk"])

    tops = roots.select("node", "root").mapInPandas(children, "node string, top string, walk boolean")
    tops = tops.repartition(max(spark.sparkContext.defaultParallelism, 1))

    def listing(batches):
        for pdf in batches:
            rows = []
            for node, top, walk in zip(pdf["node"], pdf["top"], pdf["walk"]):
                if walk:
                    rows.extend(_walk(node, top, read_content, include_top=True))
            yield pd.DataFrame(rows, columns=["node", "path", "modification_ts", "length", "is_regular", "content"])

    return tops.mapInPandas(listing, SPOOL_SCHEMA)
