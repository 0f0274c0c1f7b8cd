"""Schema verdicts, actions and flattening."""

import datetime as dt
import json

from spoolkeeper.operators import schemas as S

T = dt.datetime(2026, 1, 1)


def fields(**types):
    return [{"name": name, "type": kind} for name, kind in types.items()]


PROBE = fields(rtt_ms="FLOAT", lost="BOOLEAN")


def table_doc(fields):
    raw = {"name": "raw", "type": "RECORD", "mode": "NULLABLE", "fields": fields}
    std = json.loads("[" + S.STANDARD_HEAD + "]")
    return json.dumps(std + [raw])


def _state(spark, cases):
    """cases: datatype -> (local doc text or None, published doc text, or 'absent')."""
    local, pub = [], []
    for dtype, (ldoc, pdoc) in cases.items():
        local.append(("exp", dtype, "default", None, f"/d/{dtype}.json", ldoc, T))
        if pdoc != "absent":
            pub.append(("archive-main", f"autoload/v1/tables/exp/{dtype}.table.json", pdoc, T))
    ds = spark.createDataFrame(
        local,
        "experiment string, datatype string, source string, flag_position int, path string, doc string, "
        "modification_ts timestamp",
    )
    ps = spark.createDataFrame(pub, "bucket string, name string, doc string, updated_ts timestamp")
    return S.SchemaState(ds, ps)


def test_evolution_verdicts_and_actions(spark):
    now, wider = json.dumps(PROBE), fields(rtt_ms="FLOAT", lost="BOOLEAN", hops="INTEGER")
    cases = {
        "invalid": (now[:-1], table_doc(PROBE)),
        "missing": (None, table_doc(PROBE)),
        "not_found": (now, "absent"),
        "fetch_failed": (now, None),
        "empty_pub": (now, "[]"),
        "match": (now, table_doc(PROBE)),
        "new_fields": (json.dumps(wider), table_doc(PROBE)),
        "only_in_old": (now, table_doc(wider)),
        "type_mismatch": (json.dumps(fields(rtt_ms="STRING", lost="BOOLEAN")), table_doc(wider)),
        "renamed": (json.dumps(fields(rtt_us="FLOAT", lost="BOOLEAN")), table_doc(PROBE)),
        "mode_only": (json.dumps([f | {"mode": "REPEATED"} for f in PROBE]), table_doc(PROBE)),
        "aliases": (json.dumps([{"Name": "rtt_ms", "Type": "FLOAT64"}, {"Name": "lost", "Type": "BOOL"}]), table_doc(PROBE)),
    }
    st = _state(spark, cases)
    verdict = {r["datatype"]: r["verdict"] for r in st.classify().collect()}
    assert verdict == {
        "invalid": "invalid",
        "missing": "invalid",
        "not_found": "not_found",
        "fetch_failed": "compare_error",
        "empty_pub": "compare_error",
        "match": "match",
        "new_fields": "new_fields",
        "only_in_old": "only_in_old",
        "type_mismatch": "type_mismatch",
        "renamed": "new_fields",
        "mode_only": "match",
        "aliases": "match",
    }
    actions = {(r["datatype"], r["authoritative"]): r["action"] for r in st.publish_plan().collect()}
    assert actions[("not_found", True)] == "publish" and actions[("not_found", False)] == "reject"
    assert actions[("new_fields", True)] == "publish" and actions[("new_fields", False)] == "reject"
    assert actions[("only_in_old", True)] == "reject" and actions[("only_in_old", False)] == "accept"
    assert actions[("match", True)] == "accept" and actions[("match", False)] == "accept"
    assert actions[("type_mismatch", True)] == "reject" and actions[("invalid", False)] == "reject"


def _nest(depth):
    field = {"name": "leaf", "type": "STRING"}
    for i in range(depth - 1):
        field = {"name": f"l{depth - 1 - i}", "type": "RECORD", "mode": "REPEATED", "fields": [field]}
    return [field]


def test_eight_levels_flatten(spark):
    st = _state(spark, {"deep": (json.dumps(_nest(8)), "absent")})
    flat = st.flat.filter("side = 'local'").collect()
    paths = {r["field_path"]: r["depth"] for r in flat}
    assert paths["raw.l1.l2.l3.l4.l5.l6.l7.leaf"] == 9
    assert len(paths) == 8 + S.STANDARD_PATHS
    composed = st.composed.collect()[0]
    assert composed["n_paths"] == 15
    level = json.loads(composed["table_schema"])[2]["fields"][0]
    for _ in range(7):
        assert level["type"] == "RECORD" and len(level["fields"]) == 1
        level = level["fields"][0]
    assert level == {"name": "leaf", "type": "STRING", "mode": "NULLABLE"}


def test_bad_definitions(spark):
    j = json.dumps
    cases = {
        "rec_no_fields": (j([{"name": "r", "type": "RECORD"}]), "absent"),
        "bad_type": (j([{"name": "x", "type": "WORD"}]), "absent"),
        "no_name": (j([{"type": "STRING"}]), "absent"),
        "not_obj": (j(["x"]), "absent"),
        "object": (j({"name": "x"}), "absent"),
        "deep_bad": (j([{"name": "r", "type": "RECORD", "fields": [{"name": "y"}]}]), "absent"),
    }
    st = _state(spark, cases)
    err = {r["datatype"]: r["error"] for r in st.validated.collect()}
    assert err == {
        "rec_no_fields": "bad_field",
        "bad_type": "bad_field",
        "no_name": "bad_field",
        "not_obj": "bad_field",
        "object": "not_array",
        "deep_bad": "bad_field",
    }


def test_composed_document_is_normalised(spark):
    doc = [{"Name": "A", "Type": "STRUCT", "Schema": [{"name": "b", "type": "BOOL", "description": 'say "hi"'}]}]
    st = _state(spark, {"norm": (json.dumps(doc), "absent")})
    got = json.loads(st.composed.collect()[0]["table_schema"])
    assert [f["name"] for f in got] == ["date", "archiver", "raw"]
    assert got[2]["fields"] == [
        {"name": "A", "type": "RECORD", "mode": "NULLABLE",
         "fields": [{"name": "b", "type": "BOOLEAN", "mode": "NULLABLE", "description": 'say "hi"'}]}
    ]


def test_no_level_is_cut_off(spark):
    deep = _nest(70)
    bracket = [{"name": "ratio", "type": "RECORD", "description": "half-open ]0,1]", "fields": fields(low="FLOAT")}]
    st = _state(spark, {"deep": (json.dumps(deep), "absent"), "bracket": (json.dumps(bracket), "absent")})
    assert {r["datatype"]: r["n_fields"] for r in st.validated.collect()} == {"deep": 70, "bracket": 2}
    described = {r["field_path"]: r["description"] for r in st.flat.filter("datatype = 'bracket'").collect()}
    assert described["raw.ratio"] == "half-open ]0,1]" and "raw.ratio.low" in described


def test_descriptions_survive_composing(spark):
    texts = ["a\u2028b", "\u0085", 'say "x"\n\\', "}", ""]
    fields = [{"name": f"f{k}", "type": "STRING", "description": t} for k, t in enumerate(texts)]
    composed = _state(spark, {"d": (json.dumps(fields), "absent")}).composed.first()["table_schema"]
    assert [f["description"] for f in json.loads(composed)[2]["fields"]] == texts
