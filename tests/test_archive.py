"""Write bundles, read them back, audit them, and recover from failures."""

import datetime as dt
import gzip
import json

from helpers import T0, feed, feeds_df, spool_df, spool_row
from pyspark.sql import functions as F

from spoolkeeper.operators import audit as A
from spoolkeeper.operators import bundles as B
from spoolkeeper.sources import archive as AR

D = "/var/spool/wifi/rtt2/2026/03/05"
SCHEMA_COLS = "experiment string, datatype string, source string, flag_position int, path string, doc string, modification_ts timestamp"


def _spool(spark, n=12):
    rows = []
    for i in range(n):
        body = json.dumps({"UUID": f"u{i}", "Value": i, "Text": "é" * (i % 3)}).encode() + b"\n"
        rows.append(spool_row(f"{D}/u{i}.json", body, ts=T0 + dt.timedelta(seconds=7 * i)))
    rows.append(spool_row(f"{D}/bad.json", b"{oops", ts=T0 + dt.timedelta(seconds=30)))
    rows.append(spool_row(f"{D}/u0.json", rows[0][5], ts=T0))  # the listing repeats a row
    return spool_df(spark, *rows)


def _schemas(spark):
    doc = json.dumps([{"name": "UUID", "type": "STRING"}, {"name": "Value", "type": "INTEGER"}])
    ds = spark.createDataFrame([("wifi", "rtt2", "default", None, "/d/rtt2.json", doc, T0)], SCHEMA_COLS)
    ps = spark.createDataFrame([], "bucket string, name string, doc string, updated_ts timestamp")
    return ds, ps


def _feeds(spark):
    return feeds_df(spark, feed(size_max=400, age_max_s=40, bucket="archive-main"))


def _objects_df(spark, objs):
    rows = [("b", name, len(gz), T0, gz) for name, gz in ((n, gzip.compress("\n".join(lines).encode(), mtime=0)) for n, lines in objs.items())]
    return spark.createDataFrame(rows, "bucket string, name string, size long, updated_ts timestamp, body binary")


def _line(fname, extra=""):
    return json.dumps({"Date": "2026-03-05", "Archiver": {"Version": "v", "GitCommit": "", "ArchiveURL": "u", "Filename": fname}, "Raw": {"x": 1}}, separators=(",", ":"))


def _entry(fname, size):
    return json.dumps({"Filename": fname, "Size": size, "TimeAdded": "2026/03/05T120000.000000Z"}, separators=(",", ":"))


def test_injected_faults_are_reported(spark):
    base = "autoload/v1/wifi/{}/2026/03/05/20260305T120000.000000Z-rtt2-mx1-lga01-wifi-{}.jsonl.gz"
    d = base.format("rtt2", "data")
    i = base.format("index1", "index1")
    lines = [_line(f"/f{k}.json") for k in range(4)]
    sizes = [len(x.encode()) for x in lines]
    d2 = d.replace("120000", "130000")
    objs = {
        d: [lines[0], lines[2], lines[1], lines[3], lines[3]],  # swapped and repeated lines
        i: [_entry(f"/f{k}.json", sizes[k]) for k in (0, 1, 2)] + ["{broken", _entry("/f9.json", 5)],
        d2: [lines[0]],  # index object dropped
    }
    df = _objects_df(spark, objs)
    pairs = {(r["kind"], r["data_object"]) for r in A.audit_pairs(df).collect()}
    assert pairs == {("no_index", d2)}
    member = {(r["kind"], r["side"], r["filename"], r["ordinal"]) for r in A.audit_membership(df).collect()}
    assert member == {
        ("only_in_data", "data", "/f3.json", 4),
        ("only_in_index", "index", "/f9.json", 5),
        ("unparsable", "index", None, 4),
    }
    order = {(r["side"], r["filename"], r["data_ordinal"], r["index_ordinal"]) for r in A.audit_order(df).collect()}
    assert order == {("data", "/f2.json", 2, 3), ("data", "/f1.json", 3, 2), ("index", "/f1.json", 3, 2), ("index", "/f2.json", 2, 3)}
    assert A.audit_sizes(df).count() == 0
    repaired = A.repair_missing_index(df).collect()
    assert [(r["index_object"], r["ordinal"], r["Filename"], r["Size"]) for r in repaired] == [
        (d2.replace("/rtt2/", "/index1/").replace("-data.", "-index1."), 1, "/f0.json", sizes[0])
    ]


def test_raw_text_is_returned_as_archived(spark):
    import gzip

    from spoolkeeper.sources.archive import read_data_bundles

    texts = ['{"b":1.0,"a": 2}\r', '{"t":"x y"}', '{"k":1,"k":2}', " [1.50] "]
    head = '{"Date":"2026-03-01","Archiver":{"Version":"v1","GitCommit":null,"ArchiveURL":"u","Filename":"f"},"Raw":'
    body = gzip.compress("\n".join(head + t + "}" for t in texts).encode())
    name = "r/e/d/2026/03/01/20260301T000000.000000Z-d-m-s-e-data.jsonl.gz"
    objects = spark.createDataFrame([("b", name, len(body), None, body)], "bucket string, name string, size long, updated_ts timestamp, body binary")
    assert [r["raw_json"] for r in read_data_bundles(objects).orderBy("ordinal").collect()] == texts


def test_lines_beyond_the_parser_limits_are_read(spark):
    # Made up for the test: valid values that are nested deeper, or are longer, than Spark's parser allows.
    texts = ['{"v":%s1%s}' % ("[" * 1100, "]" * 1100), '{"s":"%s"}' % ("x" * 21_000_000), '{"n":%s}' % ("7" * 1500), "[" * 30_000 + "]" * 30_000]
    head = '{"Date":"2026-03-01","Archiver":{"Version":"v1","GitCommit":null,"ArchiveURL":"u","Filename":"f%d"},"Raw":'
    lines = [head % k + t + "}" for k, t in enumerate(texts)] + [head % 9 + "[" * 1100 + "}"]
    name = "r/e/d/2026/03/01/20260301T000000.000000Z-d-m-s-e-%s.jsonl.gz"
    bodies = {name % "data": "\n".join(lines), (name % "index1").replace("/d/", "/index1/"): "\n".join(f'{{"Filename":"f{k}","Size":{len(x)}}}' for k, x in enumerate(lines))}
    rows = [("b", k, 1, T0, gzip.compress(v.encode())) for k, v in bodies.items()]
    objects = spark.createDataFrame(rows, "bucket string, name string, size long, updated_ts timestamp, body binary")
    got = AR.read_data_bundles(objects).orderBy("ordinal").collect()
    assert [r["raw_json"] for r in got] == texts + [None]
    assert [r["filename"] for r in got] == ["f0", "f1", "f2", "f3", None] and str(got[0]["date"]) == "2026-03-01"
    found = A.audit_membership(objects).filter("side = 'data'").collect()
    assert [(r["ordinal"], r["kind"]) for r in found] == [(5, "unparsable")]


def test_deep_payloads_are_walked(spark):
    from spoolkeeper.operators.payloads import walk_paths

    docs = ['{"a":[1,2.5,"x",null,{"b":{"c":[true]}}],"d":{},"e":null,"f":[[1],[2]],"g":"s"}', '{"a":%s"x"%s,"b":1e2}' % ("[" * 30_000, "]" * 30_000)]
    df = spark.createDataFrame(list(enumerate(docs)), "k long, doc string")
    got = walk_paths(df, ["k"], "doc")
    assert {tuple(r)[1:] for r in got.filter("k = 1").distinct().collect()} == {("a", "array", None, False), ("a", "string", "STRING", False), ("b", "number", "FLOAT", False)}
    assert got.filter("k = 1 and kind = 'array'").count() == 30_000
    from spoolkeeper.operators import payloads

    assert sorted(payloads._walk_one(docs[0]), key=str) == sorted(payloads._walk_deep(docs[0]), key=str)


def test_damaged_objects_are_listed_with_their_reason(spark):
    # Deliberately corrupted bodies, made up for this test.
    whole = gzip.compress(b'{"a":1}\n' * 400_000)
    bodies = {
        "whole": whole, "members": whole + gzip.compress("é".encode()), "no_lines": gzip.compress(b""), "empty": b"",
        "cut": whole[:-5], "tail": whole + b"x", "checksum": whole[:-8] + b"\0\0\0\0" + whole[-4:],
        "plain": b'{"a":1}', "latin": gzip.compress(b"caf\xe9"), "half_character": gzip.compress("é".encode()[:1]),
    }
    rows = [("b", f"{k}-data.jsonl.gz", len(v), T0, v) for k, v in bodies.items()]
    rows += [("b", "short-index1.jsonl.gz", 1, T0, whole), ("b", "notes.txt", 1, T0, b"x"), rows[4]]
    df = spark.createDataFrame(rows, "bucket string, name string, size long, updated_ts timestamp, body binary")
    got = sorted((r["name"].rsplit("-", 1)[0], r["reason"]) for r in A.find_damaged_objects(df).collect())
    assert got == sorted([
        ("empty", "gzip"), ("cut", "gzip"), ("tail", "gzip"), ("checksum", "gzip"), ("plain", "gzip"),
        ("latin", "text"), ("half_character", "text"), ("short", "size"),
    ])


def test_rescan_tells_what_became_of_each_file(spark):
    from spoolkeeper.operators.reconcile import reconcile_rescan

    ok, later_ts = b'{"a":1}\n', T0 + dt.timedelta(seconds=1)
    path = {k: f"{D}/{k}.json" for k in ("kept", "touched", "lost", "bad", "archived", "new")}
    before = [spool_row(path[k], b"{oops" if k == "bad" else ok, ts=T0) for k in path if k != "new"]
    after = [spool_row(path["kept"], ok, ts=T0), spool_row(path["touched"], ok, ts=later_ts), spool_row(path["new"], ok, ts=T0)]
    node = before[0][0]
    feeds = _feeds(spark)
    plan = B.plan_bundles(spool_df(spark, before[4]), feeds).named().first()
    objects = _objects_df(spark, {plan["index_object"]: [_entry(path["archived"], 5)]}).withColumn("bucket", F.lit(plan["bucket"]))
    events = spark.createDataFrame([(node, path["kept"], False), (node, path["new"], True)], "node string, path string, missed boolean")
    rows = reconcile_rescan(spool_df(spark, *before, before[0]), spool_df(spark, *after), events, objects, feeds).collect()
    assert len(rows) == 6
    got = {r["path"]: (r["state"], r["archived"], r["announced"]) for r in rows}
    want = {"kept": ("kept", False, True), "touched": ("changed", False, False), "lost": ("lost", False, False), "bad": ("discarded", False, False), "archived": ("removed", True, False), "new": ("new", False, False)}
    assert got == {path[k]: v for k, v in want.items()}


def test_quarantine_keeps_rejects_of_earlier_runs(spark, tmp_dir):
    from spoolkeeper.operators.validate import write_quarantine

    columns = "node string, path string, status string, reason string"
    first = spark.createDataFrame([("n", "a", "bad", "invalid_json"), ("n", "b", "accepted", None)], columns)
    second = spark.createDataFrame([("n", "a", "bad", "invalid_json"), ("n", "c", "ignored", "empty")], columns)
    for routed in (first, second, second):
        write_quarantine(routed, tmp_dir + "/quarantine")
    assert sorted(r["path"] for r in spark.read.parquet(tmp_dir + "/quarantine").collect()) == ["a", "c"]


def test_unpacking_takes_bounded_memory():
    """A small body can hold very much text; lines are handed on before all of it is unpacked."""
    import pyarrow as pa

    line = b"x" * 999
    bodies = [gzip.compress(b"\n".join([line] * 30_000)), gzip.compress(b"a\n") + gzip.compress(b"b"), gzip.compress(b""), gzip.compress(b"c")[:-9] + b"?" * 9]
    batch = pa.RecordBatch.from_pydict({"bucket": ["b"] * 4, "name": list("1234"), "body": bodies})
    made = list(AR._unpack(iter([batch])))
    assert max(m.nbytes for m in made) < 2 << 20
    rows = [r for m in made for r in m.to_pylist()]
    assert [r["ordinal"] for r in rows if r["name"] == "1"] == list(range(1, 30_001))
    assert [(r["name"], r["ordinal"], r["line"]) for r in rows[30_000:]] == [("2", 1, b"a"), ("2", 2, b"b")]


def test_values_of_a_long_document_come_in_parts():
    import pandas as pd

    from spoolkeeper.operators import payloads

    docs = pd.DataFrame({"k": [1, 2], "doc": [json.dumps({"a": list(range(35_000))}), '{"a": 1}']})
    frames = list(payloads._value_frames(iter([docs]), ["k"], "doc"))
    assert max(map(len, frames)) <= payloads.WALK_ROWS
    assert sum(map(len, frames)) == 35_002


def test_python_workers_get_bounded_batches(spark):
    """Long rows reach Python a few at a time, not ten thousand."""
    import pyarrow as pa

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([b.nbytes], pa.int64())})

    wide = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    got = [r["size"] for r in wide.mapInArrow(sizes, "size long").collect()]
    assert sum(got) >= 40 << 20 and max(got) < 8 << 20


def test_paths_are_counted_per_task_not_per_document():
    import pyarrow as pa

    from spoolkeeper.operators import payloads

    doc = '{"a": [1, null, 2.5, "x"], "b": {"c": null}, "d": []}'
    batch = pa.RecordBatch.from_pydict({"k": ["x"] * 20_000 + ["y"], "doc": [doc] * 20_000 + ["{}"]})
    made = list(payloads._path_counts(iter([batch, batch]), ["k"], "doc"))
    got = {(r["k"], r["path"]): (r["types"], r["repeated"], r["n_filled"], r["n_docs"]) for m in made for r in m.to_pylist()}
    assert sum(m.num_rows for m in made) == len(got) and got == {
        ("x", None): ([], False, 0, 40_000),
        ("x", "a"): (["FLOAT", "INTEGER", "STRING"], True, 40_000, 40_000),
        ("x", "b"): (["RECORD"], False, 40_000, 40_000),
        ("x", "b.c"): ([], False, 0, 40_000),
        ("x", "d"): ([], True, 0, 40_000),
        ("y", None): ([], False, 0, 2),
    }
