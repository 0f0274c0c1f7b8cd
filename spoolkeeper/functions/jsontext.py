"""Strict JSON checks and byte-exact text helpers, as column expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_strict_json(text: Column) -> Column:
    """True when ``text`` is exactly one RFC 8259 JSON value of any kind.

    ``try_parse_json`` alone tolerates some trailing text, so the value is
    parsed twice, once as an array element and once as an object member;
    only a single complete value survives both wrappers. Whitespace around
    the value is allowed. Needs ``spark.sql.variant.allowDuplicateKeys``.
    """
    as_elem = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce(as_elem.isNotNull() & as_member.isNotNull(), F.lit(False))


_JSON_TOKEN = re.compile(
    r'''[ \t\n\r]*+(?:(?P<mark>[{}\[\],:])
    |(?P<string>"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")
    |(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null))''',
    re.VERBOSE,
)


def is_json_text(text: str) -> bool:
    """True for exactly one RFC 8259 value; no limit on depth, length or digits."""
    closers, want, at = [], "value", 0
    while m := _JSON_TOKEN.match(text, at):
        at = m.end()
        kind = m["mark"] or m.lastgroup
        if kind == "string" and want.startswith("key"):
            want = ":"
        elif kind in ("string", "scalar") and want.startswith("value"):
            want = "next"
        elif kind in "[{" and want.startswith("value"):
            closers.append("]" if kind == "[" else "}")
            want = "value or end" if kind == "[" else "key or end"
        elif kind == ":" and want == ":":
            want = "value"
        elif kind == "," and want == "next" and closers:
            want = "value" if closers[-1] == "]" else "key"
        elif closers and kind == closers[-1] and (want == "next" or want.endswith("or end")):
            closers.pop()
            want = "next"
        else:
            return False
    return want == "next" and not closers and not text[at:].strip(" \t\n\r")


def json_tokens(text: str) -> Iterator[re.Match]:
    """The marks, strings and scalars of a JSON text."""
    at = 0
    while m := _JSON_TOKEN.match(text, at):
        yield m
        at = m.end()


def object_members(text: str) -> dict[str, str] | None:
    """Each member of a JSON object with its value exactly as written; None for any other text.

    Nothing inside the values is parsed, so their depth and length don't
    matter. Of repeated keys the last counts."""
    if not text.lstrip(" \t\n\r").startswith("{") or not is_json_text(text):
        return None
    found, depth, key, start = {}, 0, None, 0
    for m in json_tokens(text):
        mark = m["mark"]
        if depth == 1:
            if mark in (",", "}") and key is not None:
                found[key], key = text[start : m.start()].strip(" \t\n\r"), None
            elif mark == ":":
                start = m.end()
            elif m["string"] and key is None:
                key = json.loads(m["string"])
        depth += (mark in ("{", "[")) - (mark in ("}", "]"))
    return found


def is_object_text(text: Column) -> Column:
    """Whether a text that is known to be JSON is an object."""
    return text.rlike(r"^[ \t\n\r]*\{")


def _valid_or_null(texts: pa.Array) -> pa.Array:
    def valid(raw: bytes) -> bool:
        try:
            return is_json_text(raw.decode())
        except UnicodeDecodeError:
            return False

    return pa.array([t is None or valid(t) for t in texts.to_pylist()], pa.bool_())


def is_json(text: Column) -> Column:
    """As ``is_strict_json``, also for values beyond the limits of Spark's parser.

    Only texts that Spark's parser refuses are checked again, in Python."""
    refused = F.when(~is_strict_json(text), text.cast("binary"))
    return text.isNotNull() & F.arrow_udf(_valid_or_null, "boolean")(refused)


def strip_one_newline(text: Column) -> Column:
    """Remove exactly one trailing '\\n' (a preceding '\\r' stays)."""
    return F.regexp_replace(text, r"\n\z", "")
