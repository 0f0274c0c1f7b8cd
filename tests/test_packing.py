"""Bundle packing, names, envelope lines and the manifest."""

import datetime as dt
import random

import pandas as pd
from helpers import NODE, T0, feed, feeds_df, spool_df, spool_row
from pyspark.sql import functions as F

from spoolkeeper.operators import bundles as B
from spoolkeeper.operators import packing

D = "/var/spool/wifi/rtt2/2026/03/05"


def _fold_rows(spark, rows, size_max, age_s):
    """rows: (path, arrival seconds, length, line_size or None for bad)."""
    data = [
        (NODE, "wifi", "rtt2", dt.date(2026, 3, 5), p, T0 + dt.timedelta(seconds=s), ln,
         ls, "accepted" if ls is not None else "bad", size_max, age_s)
        for p, s, ln, ls in rows
    ]
    schema = ("node string, experiment string, datatype string, date date, path string, modification_ts timestamp, "
              "length long, line_size long, status string, size_max long, age_max_s long")
    return spark.createDataFrame(data, schema)


def brute_force(rows, size_max, age_s, use_size=True, use_age=True):
    """Direct transcription of the packing rules, one file at a time."""
    out, seq, is_open, open_t, size = {}, 0, False, None, 0
    for p, s, ln, ls in sorted(rows, key=lambda r: (r[1], r[0])):
        if is_open and use_age and s >= open_t + age_s:
            is_open = False
        if is_open and use_size and size + ln > size_max:
            is_open = False
        if not is_open:
            seq, open_t, size, is_open = seq + 1, s, 0, True
        size += ls or 0
        out[p] = seq
    return out


def test_worked_example(spark):
    rows = [("a", 0, 300, 500), ("b", 1, 500, 700), ("c", 2, 10, None), ("d", 61, 100, 300), ("e", 62, 100, 300)]
    got = packing.pack(_fold_rows(spark, rows, 1000, 60)).collect()
    seq = {r["path"]: r["bundle_seq"] for r in got}
    seal = {r["path"]: r["seal_reason"] for r in got}
    assert seq == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 3}
    assert seal["a"] == "size" and seal["c"] == "age" and seal["e"] == "end"


def test_fold_matches_brute_force_on_random_keys(spark):
    rng = random.Random(7)
    rows = []
    t = 0
    for i in range(400):
        t += rng.choice([0, 0, 1, 5, 30, 200])  # ties included
        ln = rng.randint(1, 400)
        rows.append((f"f{i:04d}", t, ln, None if rng.random() < 0.1 else ln + 150))
    for use_size, use_age in [(True, True), (True, False), (False, True)]:
        got = packing.pack(_fold_rows(spark, rows, 1000, 600), use_size=use_size, use_age=use_age).collect()
        assert {r["path"]: r["bundle_seq"] for r in got} == brute_force(rows, 1000, 600, use_size, use_age)


def test_bundle_names_never_clash_on_equal_arrival_times(spark):
    rows = [("a", 0, 90, 100), ("b", 0, 90, 100), ("c", 0, 90, 100)]
    got = packing.pack(_fold_rows(spark, rows, 100, 600)).collect()
    ts = sorted(r["bundle_ts"] for r in got)
    assert len(set(ts)) == 3
    assert (ts[1] - ts[0]) == dt.timedelta(microseconds=1)


def test_floor_keeps_new_bundles_after_archived_ones(spark):
    rows = [("a", 0, 10, 20)]
    floors = spark.createDataFrame(
        [(NODE, "wifi", "rtt2", dt.date(2026, 3, 5), T0 + dt.timedelta(seconds=5))],
        "node string, experiment string, datatype string, date date, floor_ts timestamp",
    )
    got = packing.pack(_fold_rows(spark, rows, 100, 600), floors=floors).collect()
    assert got[0]["bundle_ts"] == T0 + dt.timedelta(seconds=5, microseconds=1)


def test_envelope_line_bytes(spark):
    payload = b'{"hops":[3, 4],"note":"a \\"b\\""}'
    f = feeds_df(spark, feed(bucket="fleet-archive", data_root="autoload/v1", size_max=10_000))
    plan = B.plan_bundles(spool_df(spark, spool_row(D + "/rtt2-00017.json", payload + b"\n")), f)
    line = plan.lines().collect()[0]
    ts = line["bundle_id"].rsplit("/", 1)[1]
    expected = (
        '{"Date":"2026-03-05","Archiver":{"Version":"v3.0.7","GitCommit":"5d2c90be",'
        f'"ArchiveURL":"gs://fleet-archive/autoload/v1/wifi/rtt2/2026/03/05/{ts}-rtt2-mx1-lga01-wifi-data.jsonl.gz",'
        f'"Filename":"{D}/rtt2-00017.json"}},"Raw":{payload.decode()}}}'
    )
    assert line["line"] == expected
    assert line["line_size"] == len(expected.encode())
    # the size known before assignment equals the real line size
    assert plan.files.collect()[0]["line_size"] == line["line_size"]


def test_manifest_includes_bad_only_bundles(spark):
    f = feeds_df(spark, feed(size_max=100, age_max_s=10))
    rows = [
        spool_row(D + "/bad1.json", b"{x", ts=T0),
        spool_row(D + "/ok.json", b'{"a":1}', ts=T0 + dt.timedelta(seconds=20)),
    ]
    m = B.plan_bundles(spool_df(spark, *rows), f).manifest().orderBy("bundle_id").collect()
    assert [(r["n_lines"], r["n_bad"], r["seal_reason"]) for r in m] == [(0, 1, "age"), (1, 0, "end")]
    assert m[0]["bad_files"] == [D + "/bad1.json"] and m[1]["filenames"] == [D + "/ok.json"]
    assert all(r["consistent"] for r in m)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from spoolkeeper.sources.tables import Tables

    t = Tables(spark, sf01)
    a = B.plan_bundles(t.spool_files, t.feeds).assigned.select("node", "path", "bundle_id", "ordinal")
    b = B.plan_bundles(t.spool_files.repartition(5), t.feeds).assigned.select("node", "path", "bundle_id", "ordinal")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chunked_fold_of_hot_keys_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    t = 0
    for i in range(900):
        t += rng.choice([0, 1, 3, 40, 400, 3000])
        ln = rng.randint(1, 300)
        rows.append((f"f{i:04d}", t, ln, None if rng.random() < 0.1 else ln + 100))
    df = _fold_rows(spark, rows, 2000, 3600)
    for use_size, use_age in [(True, True), (True, False), (False, True)]:
        got = packing.pack(df, use_size=use_size, use_age=use_age, hot_key_rows=37).collect()
        whole = packing.pack(df, use_size=use_size, use_age=use_age).collect()
        key = lambda r: r["path"]
        assert {r["path"]: r["bundle_seq"] for r in got} == brute_force(rows, 2000, 3600, use_size, use_age)
        cols = ["bundle_seq", "bundle_ts", "seal_reason", "ordinal", "running_size", "bundle_id"]
        assert sorted((r["path"], *[r[c] for c in cols]) for r in got) == sorted(
            (r["path"], *[r[c] for c in cols]) for r in whole
        )


def test_small_rows_are_packed_by_many_tasks(spark):
    """Few bytes are no reason to pack every key in one task."""
    ts = dt.datetime(2026, 3, 5, 12)
    schema = "node string, experiment string, datatype string, date date, path string, modification_ts timestamp, length long, line_size long, status string, size_max long, age_max_s long"
    rows = [(f"n{i}", "wifi", "rtt2", ts.date(), "/a", ts, 10, 10, "accepted", 100, 60) for i in range(200)]
    packed = packing.pack(spark.createDataFrame(rows, schema))
    tasks = packed.select("node", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 200 and len({r["task"] for r in tasks}) > 4


def test_small_keys_are_packed_in_many_tasks(spark):
    files = _fold_rows(spark, [("a", 0, 300, 500), ("b", 1, 500, 700)], 1000, 60)
    files = files.drop("datatype").crossJoin(spark.range(50).select(F.concat(F.lit("rtt"), "id").alias("datatype")))
    floors = files.select(*packing.KEY, F.col("modification_ts").alias("floor_ts")).filter("path = 'b' and datatype < 'rtt3'")
    got = packing.pack(files, floors=floors).withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == 100 and len({r["task"] for r in got}) > 1
    late = {r["datatype"] for r in got if r["bundle_ts"] > r["modification_ts"] and r["path"] == "b"}
    assert late == {f"rtt{i}" for i in range(50) if f"rtt{i}" < "rtt3"}
