"""Path, size and payload rules, and the three-way routing."""

from helpers import NODE, feed, feeds_df, spool_df, spool_row
from pyspark.sql import functions as F

from spoolkeeper.functions import jsontext
from spoolkeeper.operators import validate as V

S = "/var/spool/wifi/rtt2"
D = S + "/2026/03/05"


def _route(spark, rows, **feed_kw):
    out = V.route_files(spool_df(spark, *rows), feeds_df(spark, feed(**feed_kw)))
    return {r["path"]: (r["status"], r["reason"]) for r in out.collect()}


def test_path_rules_first_failure_wins(spark):
    valid = b'{"rtt_ms":12.5,"lost":false}\n'
    invalid = b'{"rtt_ms":12.5,}'
    rows = [
        spool_row("j.json", valid),
        spool_row(S + "/../j.json", valid),
        spool_row(S, b"", is_regular=False, length=4096),
        spool_row(D + "/j,json", valid),
        spool_row(D + "/j..json", valid),
        spool_row(S + "/2022/11/9/j.json", valid),
        spool_row(D + "/.j.json", valid),
        spool_row(D + "/dir.json", None, is_regular=False, length=4096),
        spool_row(D + "/nil.json", b""),
        spool_row(D + "/invalid.json", invalid),
        spool_row(D + "/valid.json", valid),
        spool_row(S + "/2022/02/30/j.json", valid),
        spool_row(D + "/_j.json", valid),
        spool_row(D + "/a:b.json", valid),
        spool_row(D + "/big.json", b'{"a":"' + b"x" * 200 + b'"}'),
        spool_row(D + "/k.JSON", valid),
        spool_row(D + "/../09/moved.json", valid),
    ]
    got = _route(spark, rows)
    assert got["j.json"] == ("ignored", "not_in_data_dir")
    assert got[S + "/../j.json"] == ("ignored", "not_in_data_dir")
    assert got[S] == ("ignored", "too_short")
    assert got[D + "/j,json"] == ("ignored", "extension")
    assert got[D + "/j..json"] == ("ignored", "dot_dot")
    assert got[S + "/2022/11/9/j.json"] == ("ignored", "date_dir")
    assert got[D + "/.j.json"] == ("ignored", "dot_file")
    assert got[D + "/dir.json"] == ("ignored", "not_regular")
    assert got[D + "/nil.json"] == ("ignored", "empty")
    assert got[D + "/invalid.json"] == ("bad", "invalid_json")
    assert got[D + "/valid.json"] == ("accepted", None)
    assert got[S + "/2022/02/30/j.json"] == ("ignored", "date_parse")
    assert got[D + "/_j.json"] == ("accepted", None)
    assert got[D + "/a:b.json"] == ("accepted", None)
    assert got[D + "/big.json"] == ("ignored", "too_big")
    assert got[D + "/k.JSON"] == ("ignored", "extension")
    assert got[D + "/../09/moved.json"] == ("accepted", None)


def test_invalid_chars_when_all_extensions_allowed(spark):
    got = _route(spark, [spool_row(D + "/j,json", b"{}"), spool_row(D + "/é.json", b"{}")], extensions="")
    assert got[D + "/j,json"] == ("ignored", "invalid_chars")
    assert got[D + "/é.json"] == ("ignored", "invalid_chars")


def test_size_limit_equal_passes(spark):
    body = b'{"a":"' + b"x" * 92 + b'"}'
    assert len(body) == 100
    got = _route(spark, [spool_row(D + "/eq.json", body), spool_row(D + "/over.json", body + b" ")])
    assert got[D + "/eq.json"] == ("accepted", None)
    assert got[D + "/over.json"] == ("ignored", "too_big")


def test_payload_rules(spark):
    cases = {
        "ok.json": (b'{"rtt_ms":12.5,"lost":false}\n', None),
        "unquoted.json": (b'{"rtt_ms":fast}', "invalid_json"),
        "lines.json": (b'[12.5,\n13.0]', "not_one_line"),
        "num.json": (b"42", None),
        "null.json": (b"null", None),
        "arr.json": (b"[1]", None),
        "dup.json": (b'{"a":1,"a":2}', None),
        "trail.json": (b'{"a":1} x', "invalid_json"),
        "trail2.json": (b'{"a":1}] x', "invalid_json"),
        "nan.json": (b'{"a":NaN}', "invalid_json"),
        "comma.json": (b'{"a":1,}', "invalid_json"),
        "quote.json": (b"{'a':1}", "invalid_json"),
        "lf.json": (b"\n", "invalid_json"),
        "two.json": (b"{}\n\n", "not_one_line"),
        "crlf.json": (b"{}\r\n", None),
    }
    rows = [spool_row(D + "/" + k, v) for k, (v, _) in cases.items()]
    rows.append(spool_row(D + "/unread.json", None, length=10))
    rows.append(spool_row(D + "/shrunk.json", b"", length=10))
    out = {r["path"].rsplit("/", 1)[1]: r for r in V.validate_json(spool_df(spark, *rows)).collect()}
    for k, (_, reason) in cases.items():
        assert out[k]["reason"] == reason, k
    assert out["unread.json"]["reason"] == "read_error"
    assert out["shrunk.json"]["reason"] == "empty_content"
    assert out["crlf.json"]["payload"] == "{}\r"
    assert out["crlf.json"]["payload_bytes"] == 3
    assert out["ok.json"]["payload"] == '{"rtt_ms":12.5,"lost":false}'


def test_every_file_gets_exactly_one_status(spark, sf01):
    from spoolkeeper.sources.tables import Tables

    t = Tables(spark, sf01)
    routed = V.route_files(t.spool_files, t.feeds)
    distinct = t.spool_files.select("node", "path").distinct().count()
    assert routed.count() == distinct
    assert routed.filter("status is null").count() == 0
    assert routed.filter("status = 'accepted' and reason is not null").count() == 0
    assert routed.filter("status != 'accepted' and reason is null").count() == 0


def test_feed_lookup_uses_lowest_feed_id_and_plain_prefix(spark):
    feeds = feeds_df(
        spark,
        feed(feed_id=2, size_max=5),
        feed(feed_id=1, size_max=1000),
        feed(feed_id=3, datatype="foo", size_max=1000),
    )
    files = spool_df(spark, spool_row(D + "/a.json", b'{"k":"123456"}'))
    out = V.route_files(files, feeds).collect()
    assert [(r["datatype"], r["status"]) for r in out] == [("rtt2", "accepted")]


def test_missed_files_and_announced_sizes(spark):
    import datetime as dt

    from helpers import T0

    as_of = T0 + dt.timedelta(hours=10)
    f = feeds_df(spark, feed(missed_age_s=3 * 3600, size_max=100))
    files = spool_df(
        spark,
        spool_row(D + "/old.json", b"{}", ts=as_of - dt.timedelta(hours=4)),
        spool_row(D + "/edge.json", b"{}", ts=as_of - dt.timedelta(hours=3)),  # not strictly older
        spool_row(D + "/live.json", b"{}", ts=as_of - dt.timedelta(hours=5)),
        spool_row(D + "/rescanned.json", b"{}", ts=as_of - dt.timedelta(hours=5)),
        spool_row(D + "/late_live.json", b"{}", ts=as_of - dt.timedelta(hours=5)),
        spool_row(D + "/x.txt", b"{}", ts=as_of - dt.timedelta(hours=5)),
        spool_row(D + "/big.json", b"{" + b" " * 200 + b"}", ts=as_of - dt.timedelta(hours=5)),
    )
    events = spark.createDataFrame(
        [
            (1, NODE, D + "/live.json", as_of - dt.timedelta(hours=1), "close_write", False),
            (2, NODE, D + "/rescanned.json", as_of - dt.timedelta(hours=1), "rescan", True),
            (3, NODE, D + "/late_live.json", as_of + dt.timedelta(seconds=1), "moved_to", False),
            (4, NODE, D + "/gone.json", as_of, "close_write", False),
            (5, NODE, D + "/big.json", as_of, "close_write", False),
        ],
        "event_id long, node string, path string, event_ts timestamp, op string, missed boolean",
    )
    missed = {r["path"].rsplit("/", 1)[1] for r in V.find_missed(files, events, f, as_of).collect()}
    assert missed == {"old.json", "rescanned.json", "late_live.json"}  # big.json was announced at the cut-off
    sizes = {r["path"].rsplit("/", 1)[1]: r["reason"] for r in V.validate_sizes(events, files, f).collect()}
    assert sizes == {
        "live.json": None,
        "rescanned.json": None,
        "late_live.json": None,
        "gone.json": "missing",
        "big.json": "too_big",
    }


def test_json_beyond_parser_limits_is_valid(spark):
    good = ["[" * 1100 + "]" * 1100, "9" * 1001, '"' + "x" * 21_000_000 + '"', ' {"a": [1, {"b": null}], "a": "\\u00e9"}\r\n']
    bad = ["", "01", "1.", "[1,]", '{"a":1,}', "NaN", "[1 2]", '{"a"}', "1 2", "[1}", "[" * 1100 + "]" * 1099]
    rows = spark.createDataFrame([(t,) for t in good + bad + [None]], "t string")
    got = rows.select(F.coalesce(jsontext.is_json(F.col("t")), F.lit(False)).alias("ok")).collect()
    assert [r.ok for r in got] == [True] * len(good) + [False] * (len(bad) + 1)
