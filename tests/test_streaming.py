"""Streams agree with their batch forms and survive restarts."""

import datetime as dt
import json
import os
import time

from helpers import NODE, T0, feed, feeds_df, spool_df, spool_row
from pyspark.sql import functions as F

from spoolkeeper.operators import bundles as B
from spoolkeeper.streaming import streams as ST

D = "/var/spool/wifi/rtt2/2026/03/05"
EVENTS = "event_id long, node string, path string, event_ts timestamp, op string, missed boolean"


def _files(spark, n=30):
    rows = []
    for i in range(n):
        body = json.dumps({"UUID": f"u{i}", "pad": "x" * (i % 7) * 20}).encode()
        rows.append(spool_row(f"{D}/u{i:03d}.json", body, ts=T0 + dt.timedelta(seconds=50 * i)))
    return spool_df(spark, *rows)


def _land(spark, rows, folder):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_stream_bundles_equals_batch_on_ordered_input(spark, tmp_dir):
    files = _files(spark)
    f = feeds_df(spark, feed(size_max=600, age_max_s=400))
    assignable = B.assignable_files(files, f).drop("payload").dropDuplicates(["node", "path"])
    events = [(i, NODE, f"{D}/u{i:03d}.json", T0 + dt.timedelta(seconds=50 * i + 1), "close_write", False) for i in range(30)]
    landing, sink, ckpt = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ck")
    # three waves in arrival order, the stream restarted after each
    for lo, hi in ((0, 10), (10, 20), (20, 30)):
        _land(spark, events[lo:hi], landing)
        stream = ST.stream_source(spark, landing, spark.createDataFrame([], EVENTS).schema).select("node", "path")
        ST.stream_bundles(stream.join(assignable, ["node", "path"]), sink, ckpt)
    got = ST.read_table(spark, sink, "x string").filter(F.col("event") == "add").drop("epoch")
    want = B.plan_bundles(files, f).assigned
    g = {r["path"]: (r["bundle_seq"], r["bundle_id"]) for r in got.collect()}
    w = {r["path"]: (r["bundle_seq"], r["bundle_id"]) for r in want.collect()}
    assert g == w
    seals = got.sparkSession.read.parquet(sink).filter(F.col("event").startswith("seal")).collect()
    assert len(seals) == max(v[0] for v in w.values()) - 1


def test_stream_dedupe_has_no_repeats_across_restarts(spark, tmp_dir):
    f = feeds_df(spark, feed())
    committed = spark.createDataFrame([], "node string, experiment string, datatype string, path string")
    ev = [(i, NODE, f"{D}/f{i % 7}.json", T0 + dt.timedelta(seconds=i), "close_write", False) for i in range(20)]
    ev += [(100, NODE, f"{D}/f1.json", T0, "rescan", True)]
    landing, sink, ckpt = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ck")
    schema = spark.createDataFrame([], EVENTS).schema
    for part in (ev[:8], ev[8:], ev[:3]):  # the last wave redelivers old notifications
        _land(spark, part, landing)
        ST.stream_dedupe(ST.stream_source(spark, landing, schema), committed, f, sink, ckpt)
    rows = ST.read_table(spark, sink, "node string, path string").collect()
    assert sorted(r["path"] for r in rows) == sorted(f"{D}/f{i}.json" for i in range(7))


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_idle_bundle_is_sealed_once_by_its_timer(spark, tmp_dir):
    files = B.assignable_files(_files(spark, 2), feeds_df(spark, feed(size_max=600, age_max_s=1))).drop("payload")
    landing, sink, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "sink", "ck"))
    for wave in (f"{D}/u000.json", f"{D}/none.json", f"{D}/none.json"):  # the last two match no file
        spark.createDataFrame([(NODE, wave)], "node string, path string").coalesce(1).write.mode("append").parquet(landing)
        stream = ST.stream_source(spark, landing, spark.createDataFrame([], "node string, path string").schema)
        ST.stream_bundles(stream.join(files, ["node", "path"]), sink, ckpt)
        time.sleep(1.5)
    assert sorted(r.event for r in spark.read.parquet(sink).collect()) == ["add", "seal_age"]
