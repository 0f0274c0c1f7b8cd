"""Listing real spool trees and reading archived objects from storage."""

import os

from helpers import feed, feeds_df

from spoolkeeper.operators import validate as V
from spoolkeeper.sources.spool import scan_spool_tree


def test_scan_lists_hidden_empty_and_odd_names(spark, tmp_dir):
    spool = os.path.join(tmp_dir, "spool")
    day = os.path.join(spool, "wifi", "rtt2", "2022", "11", "09")
    os.makedirs(day)
    files = {
        "ok.json": b'{"a":1}\n',
        "_under.json": b'{"a":2}',
        ".hidden.json": b'{"a":3}',
        "empty.json": b"",
        "a:b.json": b'{"a":4}',
        "sp ace.json": b'{"a":5}',
        "ü.json": b'{"a":6}',
    }
    for name, body in files.items():
        with open(os.path.join(day, name), "wb") as fh:
            fh.write(body)
    os.makedirs(os.path.join(day, "dir.json"))
    roots = spark.createDataFrame([("n1", spool)], "node string, root string")
    listed = {r["path"]: r for r in scan_spool_tree(spark, roots).collect()}
    for name, body in files.items():
        r = listed[os.path.join(day, name)]
        assert r["is_regular"] and bytes(r["content"]) == body and r["length"] == len(body)
    d = listed[os.path.join(day, "dir.json")]
    assert not d["is_regular"] and d["content"] is None
    assert os.path.join(spool, "wifi", "rtt2", "2022") in listed

    f = feeds_df(spark, feed(node="n1", spool_root=spool, size_max=1000))
    routed = {r["path"].rsplit("/", 1)[1]: (r["status"], r["reason"]) for r in V.route_files(scan_spool_tree(spark, roots), f).collect()}
    assert routed["ok.json"] == ("accepted", None)
    assert routed["_under.json"] == ("accepted", None)
    assert routed["a:b.json"] == ("accepted", None)
    assert routed[".hidden.json"] == ("ignored", "dot_file")
    assert routed["empty.json"] == ("ignored", "empty")
    assert routed["sp ace.json"] == ("ignored", "invalid_chars")
    assert routed["dir.json"] == ("ignored", "not_regular")
