"""Builders of small input tables for the tests."""

import datetime as dt

FEED_COLUMNS = (
    "feed_id long, node string, experiment string, datatype string, organization string, spool_root string, "
    "bucket string, data_root string, version string, git_commit string, size_max long, age_max_s long, "
    "missed_age_s long, extensions string, upload_schema boolean"
)
SPOOL_COLUMNS = "node string, path string, modification_ts timestamp, length long, is_regular boolean, content binary"
NODE = "mx1-lga01.sandbox.probe-net.example"
T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def feed(feed_id=1, node=NODE, experiment="wifi", datatype="rtt2", organization="", spool_root="/var/spool",
         bucket="bkt", data_root="autoload/v1", version="v3.0.7", git_commit="5d2c90be", size_max=100,
         age_max_s=3600, missed_age_s=10800, extensions=".json", upload_schema=True):
    return (feed_id, node, experiment, datatype, organization, spool_root, bucket, data_root, version, git_commit,
            size_max, age_max_s, missed_age_s, extensions, upload_schema)


def spool_row(path, content=b"{}", node=NODE, ts=T0, length=None, is_regular=True):
    if length is None:
        length = len(content) if content is not None else 0
    return (node, path, ts, length, is_regular, content)


def feeds_df(spark, *rows):
    return spark.createDataFrame(list(rows), FEED_COLUMNS)


def spool_df(spark, *rows):
    return spark.createDataFrame(list(rows), SPOOL_COLUMNS)
