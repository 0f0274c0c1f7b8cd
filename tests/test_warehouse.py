"""Typed tables: reruns and half-finished loads add nothing. Archived lines are made up."""

import gzip
import json

from helpers import T0

from spoolkeeper.operators.schemas import STANDARD_HEAD
from spoolkeeper.plans.warehouse import Warehouse

OBJECT = "bucket string, name string, size long, updated_ts timestamp, body binary"


def _objects(spark, *contents):
    rows = []
    for datatype, second, raws in contents:
        name = f"autoload/v1/rttscan/{datatype}/2026/03/01/20260301T0000{second:02d}.000000Z-{datatype}-mx1-qrz01-rttscan-data.jsonl.gz"
        head = '{"Date":"2026-03-01","Archiver":{"Version":"v1","GitCommit":null,"ArchiveURL":"u","Filename":"f"},"Raw":'
        body = gzip.compress("\n".join(head + r + "}" for r in raws).encode())
        rows.append(("b", name, len(body), T0, body))
    return spark.createDataFrame(rows, OBJECT)


def _published(spark, **fields):
    docs = [(datatype, "[%s,%s]" % (STANDARD_HEAD, json.dumps({"name": "raw", "type": "RECORD", "fields": f}))) for datatype, f in fields.items()]
    rows = [("archive-main", f"autoload/v1/tables/rttscan/{d}.table.json", doc, T0) for d, doc in docs] + [("archive-main", "autoload/v1/tables/rttscan/poor.table.json", "[]", T0)]
    return spark.createDataFrame(rows, "bucket string, name string, doc string, updated_ts timestamp")


def _counts(result):
    return sorted((r["datatype"], r["loaded"], r["n_lines"], r["n_rows"]) for r in result.collect())


def test_warehouse(spark, tmp_dir):
    house = Warehouse(spark, tmp_dir)
    ping = [{"name": "ms", "type": "FLOAT"}, {"name": "hops", "type": "RECORD", "mode": "REPEATED", "fields": [{"name": "ip", "type": "STRING"}]}, {"name": "n", "type": "INTEGER"}]
    first = _objects(spark, ("ping2", 1, ['{"ms":1,"MS":5,"hops":[{"ip":"a","x":1},{}],"n":"3"}', "[1]", "{oops"]), ("poor", 1, ["{}"]), ("ping2", 2, []))
    schemas = _published(spark, ping2=ping)
    wanted = [("ping2", True, 3, 2), ("poor", False, 1, 0)]
    assert _counts(house.load(first, schemas)) == wanted
    rows = house.table("rttscan", "ping2").orderBy("ordinal").collect()
    assert [r["raw"] and r["raw"].asDict(recursive=True) for r in rows] == [{"ms": 1.0, "hops": [{"ip": "a"}, {"ip": None}], "n": None}, None]
    assert rows[0]["archiver"]["Filename"] == "f" and str(rows[0]["date"]) == "2026-03-01"

    # A load that stopped before its log was written: its rows don't count.
    house._typed(spark.createDataFrame([("o", 1, '{"Date":"2026-03-02"}')], "data_object string, ordinal int, line string"), house.table("rttscan", "ping2").drop("data_object", "ordinal").schema).write.parquet(f"{tmp_dir}/tables/rttscan/ping2/batch=stopped")
    assert _counts(house.load(first, schemas)) == wanted and house.table("rttscan", "ping2").count() == 2

    # Later objects only add their lines; a datatype is loaded once it has a schema.
    later = first.union(_objects(spark, ("ping2", 7, ['{"ms":2.5}'])))
    assert _counts(house.load(later, _published(spark, ping2=ping, poor=[{"name": "a", "type": "STRING"}]))) == [("ping2", True, 4, 3), ("poor", True, 1, 1)]
    assert house.table("rttscan", "ping2").count() == 3 and house.table("rttscan", "poor").count() == 1
