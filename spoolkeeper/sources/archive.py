"""Readers for archived bundle objects (gzip JSONL), one row per line.

Objects arrive as rows (bucket, name, size, updated_ts, body), as listed from
an object store or from :func:`spoolkeeper.sources.objects.read_objects`.
Bodies are unpacked and cut into lines in Python, piece by piece, so memory
does not follow the size or number of the objects; JSON parsing is built-in
expressions. Every line of every object is read, whatever its
length or depth: lines beyond the limits of Spark's JSON parser are cut into
their members in Python.
"""

from __future__ import annotations

import codecs
import json
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolkeeper.functions import jsontext, names, paths, typed
from spoolkeeper.operators.common import drop_copies


PIECE_BYTES = 1 << 20
LINE_OVERHEAD = 200  # Bytes that a line takes besides its text.


def _pieces(body: bytes) -> Iterator[bytes]:
    """The text of gzip members (concatenated ones allowed), at most ``PIECE_BYTES`` at a time.

    A body that is cut off yields what it holds; a corrupt one raises ``zlib.error``."""
    rest = body
    while rest:
        member = zlib.decompressobj(wbits=47)
        while not member.eof:
            piece = member.decompress(rest, PIECE_BYTES)
            rest = member.unconsumed_tail
            if not (piece or rest or member.eof):
                break  # Cut off.
            yield piece
        rest = member.unused_data


def _text_lines(body: bytes) -> Iterator[bytes]:
    """The lines between the newlines of an unpacked body; none when it is empty."""
    line, empty = [], True
    for piece in _pieces(body):
        empty = empty and not piece
        *ended, rest = piece.split(b"\n")
        for end in ended:
            yield b"".join([*line, end])
            line = []
        line.append(rest)
    if not empty:
        yield b"".join(line)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of (bucket, name, body) rows with their positions; none of corrupt bodies.

    Memory holds a piece of one body and about a megabyte of lines, or the longest line."""
    columns = ["bucket", "name", "ordinal", "line"]
    types = [pa.string(), pa.string(), pa.int32(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    rows, size = [], 0
    for batch in batches:
        for bucket, name, body in zip(*(batch.column(c) for c in ("bucket", "name", "body"))):
            bucket, name, body = bucket.as_py(), name.as_py(), body.as_py() or b""
            try:
                for _ in _pieces(body):  # No line counts before the whole body is known to be sound.
                    pass
            except zlib.error:
                continue
            for ordinal, line in enumerate(_text_lines(body), 1):
                rows.append((bucket, name, ordinal, line))
                size += len(line) + LINE_OVERHEAD
                if size >= PIECE_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
    if rows:
        yield packed(rows)


def _damage(body: bytes | None) -> str | None:
    """``gzip`` or ``text`` when a body can't be read in full. Unpacks in pieces, so memory stays small."""
    text, sound_text, rest = codecs.getincrementaldecoder("utf-8")(), True, body
    if not body:
        return "gzip"
    while rest:
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            try:
                piece = member.decompress(rest, PIECE_BYTES)
            except zlib.error:
                return "gzip"
            rest = member.unconsumed_tail
            if not (piece or rest or member.eof):
                return "gzip"  # Cut off.
            try:
                text.decode(piece)
            except UnicodeDecodeError:
                sound_text = False
        rest = member.unused_data
    try:
        text.decode(b"", final=True)
    except UnicodeDecodeError:
        sound_text = False
    return None if sound_text else "text"


@F.pandas_udf(T.StringType())
def content_damage(body: pd.Series) -> pd.Series:
    """Why a gzip text body can't be read in full, or null."""
    return body.map(_damage)


def object_kind(name: Column) -> Column:
    return (
        F.when(name.endswith(names.DATA_SUFFIX), F.lit("data"))
        .when(name.endswith(names.INDEX_SUFFIX), F.lit("index"))
        .otherwise(F.lit("other"))
    )


def object_parts(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Experiment, datatype (directory), day, machine and site read from object names."""
    n = F.col(name_col)
    day = F.try_to_date(
        F.concat_ws("/", paths.segment_from_end(n, 4), paths.segment_from_end(n, 3), paths.segment_from_end(n, 2)),
        "yyyy/MM/dd",
    )
    return (
        df.withColumn("experiment", paths.segment_from_end(n, 6))
        .withColumn("datatype", paths.segment_from_end(n, 5))
        .withColumn("date", day)
        .withColumn("machine", names.object_file_part(n, 3))
        .withColumn("site", names.object_file_part(n, 4))
        .withColumn("bundle_ts", names.parse_bundle_ts(names.object_file_part(n, 1)))
    )


def _lines(objects: DataFrame, suffix: str, name_alias: str) -> DataFrame:
    objs = drop_copies(objects.filter(F.col("name").endswith(suffix)), ["bucket", "name"])
    lines = objs.select("bucket", "name", "body").mapInArrow(_unpack, "bucket string, name string, ordinal int, line binary")
    # Splitting a line, which holds no newline, replaces what is not UTF-8.
    text = F.split(F.col("line").cast("string"), "\n", -1)[0]
    return lines.select("bucket", F.col("name").alias(name_alias), text.alias("line"), "ordinal")


# The archiver writes Raw last and splices the payload in unchanged, so the
# payload text is everything between the first "Raw": key of the envelope and
# the closing brace of the line.
_ENVELOPE_RAW_RE = r'(?s)^\{"Date":"[^"]*","Archiver":\{"Version":(?:"[^"]*"|null),"GitCommit":(?:"[^"]*"|null),"ArchiveURL":"[^"]*","Filename":"[^"]*"\},"Raw":(.*)\}\s*\z'

def _member(v: Column, json_path: str, dtype: T.DataType) -> Column:
    """A member of a parsed line, kept only when its JSON kind fits ``dtype``."""
    return typed.typed_value(F.try_variant_get(v, json_path, "variant"), dtype)


def _object_variant(line: Column) -> Column:
    """The line as a variant when it is exactly one JSON object, else null."""
    is_obj = jsontext.is_strict_json(line) & F.ltrim(line).startswith("{")
    return F.when(is_obj, F.try_parse_json(line))


def _text_value(value: str | None) -> str | None:
    """A member's value when it is a string, else None."""
    value = json.loads(value) if (value or "").startswith('"') else None
    return value and value.encode("utf-8", "replace").decode()


def _envelopes(lines: pa.Array) -> pa.Array:
    rows = []
    for line in lines.to_pylist():
        try:
            members = None if line is None else jsontext.object_members(line.decode())
        except UnicodeDecodeError:
            members = None
        if members is None:
            rows.append(None)
            continue
        archiver = jsontext.object_members(members.get("Archiver", "")) or {}
        parts = (members.get("Date"), archiver.get("ArchiveURL"), archiver.get("Filename"))
        rows.append(dict(zip(("date", "archive_url", "filename"), map(_text_value, parts))) | {"raw": members.get("Raw")})
    return pa.array(rows, pa.struct([(n, pa.string()) for n in ("date", "archive_url", "filename", "raw")]))


def read_data_bundles(objects: DataFrame) -> DataFrame:
    """Every line of every data object with its position and standard columns."""
    lines = _lines(objects, names.DATA_SUFFIX, "data_object").withColumn("_v", _object_variant(F.col("line")))
    v = F.col("_v")
    # Only lines that Spark's parser refuses are looked at again.
    cut = F.arrow_udf(_envelopes, "date string, archive_url string, filename string, raw string")
    lines = lines.withColumn("_m", cut(F.when(v.isNull(), F.col("line").cast("binary"))))
    m = F.col("_m")
    spliced = F.nullif(F.regexp_extract("line", _ENVELOPE_RAW_RE, 1), F.lit(""))
    raw_ok = spliced.isNotNull() & jsontext.is_strict_json(spliced)
    raw_v = F.try_variant_get(v, "$.Raw", "variant")
    return lines.select(
        "bucket",
        "data_object",
        "ordinal",
        "line",
        F.octet_length("line").cast("bigint").alias("line_bytes"),
        F.try_to_date(F.coalesce(_member(v, "$.Date", T.StringType()), m["date"]), "yyyy-MM-dd").alias("date"),
        F.coalesce(_member(v, "$.Archiver.ArchiveURL", T.StringType()), m["archive_url"]).alias("archive_url"),
        F.coalesce(_member(v, "$.Archiver.Filename", T.StringType()), m["filename"]).alias("filename"),
        F.coalesce(F.when(raw_v.isNotNull(), F.when(raw_ok, spliced).otherwise(F.to_json(raw_v))), m["raw"]).alias("raw_json"),
        (v.isNotNull() | m.isNotNull()).alias("parsed"),
    )


def read_index_bundles(objects: DataFrame) -> DataFrame:
    """Every entry of every index object with its position."""
    lines = _lines(objects, names.INDEX_SUFFIX, "index_object").withColumn("_v", _object_variant(F.col("line")))
    v = F.col("_v")
    return lines.select(
        "bucket",
        "index_object",
        "ordinal",
        _member(v, "$.Filename", T.StringType()).alias("Filename"),
        _member(v, "$.Size", T.LongType()).alias("Size"),
        _member(v, "$.TimeAdded", T.StringType()).alias("TimeAdded"),
        v.isNotNull().alias("parsed"),
        "line",
    )
