"""Payload analysis: key-path walk of JSON documents, schema inference,
conformance to the declared schema, field fill rates, and per-datatype
uniform samples.

The walk visits every value of every payload in one pass over the
partitions (objects into keyed members, arrays into their elements at the
same path); the per-path results are then built-in aggregations. No
document or datatype is gathered into one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolkeeper.functions import jsontext
from spoolkeeper.operators.common import bounded_broadcast, materialize
from spoolkeeper.operators.validate import checked_files
from spoolkeeper.sources.archive import object_parts, read_data_bundles

VALUE_SCHEMA = "path string, kind string, stype string, mixed boolean"
WALK_ROWS = 10_000


def _walk_one(doc: str):
    """(path, kind, scalar type, mixed) for every value below the root of ``doc``.

    Integers and numbers with a fraction or exponent are told apart by the
    parser hooks, so 1 is INTEGER and 1.0 is FLOAT, as written."""
    try:
        # The numbers themselves don't matter, only how they are written.
        root = json.loads(doc, parse_int=lambda text: 0, parse_float=lambda text: 0.5, parse_constant=lambda text: None)
    except RecursionError:
        yield from _walk_deep(doc)
        return
    except ValueError:
        return
    stack = [("", root, True)]
    while stack:
        path, v, is_root = stack.pop()
        if isinstance(v, dict):
            if not is_root:
                yield path, "object", "RECORD", False
            for k, child in v.items():
                stack.append((k if path == "" else f"{path}.{k}", child, False))
        elif isinstance(v, list):
            kinds = {_kind(e) for e in v if e is not None}
            if not is_root:
                yield path, "array", None, len(kinds) > 1
            for e in v:
                stack.append((path, e, False))
        elif not is_root:
            k = _kind(v)
            yield path, k, _STYPE.get(type(v).__name__) if k != "null" else None, False


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


_STYPE = {"int": "INTEGER", "float": "FLOAT", "str": "STRING", "bool": "BOOLEAN"}


def _walk_deep(doc: str):
    """As ``_walk_one``, for a valid document nested too deeply for Python's parser."""
    open_values, key = [], None  # Path, kinds of elements, whether an object.
    for m in jsontext.json_tokens(doc):
        mark = m["mark"]
        path, kinds, in_object = open_values[-1] if open_values else ("", set(), False)
        if mark in ("}", "]"):
            open_values.pop()
            if not in_object and open_values:
                yield path, "array", None, len(kinds) > 1
        elif in_object and key is None and m["string"]:
            key = json.loads(m["string"])
        elif mark not in (",", ":"):
            text = m[0].strip()
            value = {"{": {}, "[": []}[mark] if mark else "" if m["string"] else json.loads(text) if text[0] in "tfn" else 0.5 if set(text) & set(".eE") else 0
            if in_object:
                path, key = key if path == "" else f"{path}.{key}", None
            kind = _kind(value)
            if kind != "null":
                kinds.add(kind)
            if mark:
                open_values.append((path, set(), mark == "{"))
                if mark == "{" and len(open_values) > 1:
                    yield path, "object", "RECORD", False
            elif open_values:
                yield path, kind, _STYPE.get(type(value).__name__), False


def _value_frames(batches: Iterator[pd.DataFrame], key: list[str], json_col: str) -> Iterator[pd.DataFrame]:
    """The rows of ``walk_paths``, at most ``WALK_ROWS`` at a time."""
    columns = key + ["path", "kind", "stype", "mixed"]
    for pdf in batches:
        out = []
        keys = pdf[key].itertuples(index=False, name=None)
        for kv, doc in zip(keys, pdf[json_col]):
            if doc is None:
                continue
            for row in _walk_one(doc):
                out.append(kv + row)
                if len(out) == WALK_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        yield pd.DataFrame(out, columns=columns)


def walk_paths(docs: DataFrame, key: list[str], json_col: str) -> DataFrame:
    """Every value below the root of each JSON document, in one pass.

    Output: key, path, kind (object, array, string, number, boolean, null),
    stype (RECORD, INTEGER, FLOAT, STRING, BOOLEAN or null) and mixed (an
    array whose non-null elements have different kinds). Array elements carry
    the array's own path. Documents stream through the Python workers, so
    memory follows the longest document, not the number of values; Spark has
    no recursive explode of arbitrary depth."""
    key_types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join(f"{k} {key_types[k]}" for k in key) + ", " + VALUE_SCHEMA
    return docs.select(*key, json_col).mapInPandas(lambda batches: _value_frames(batches, key, json_col), schema)


def _path_counts(batches: Iterator[pa.RecordBatch], key: list[str], json_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``count_paths``, about ``WALK_ROWS`` at a time."""
    names = [*key, "path", "types", "repeated", "n_filled", "n_docs"]
    counts: dict[tuple, list] = {}

    def counted() -> pa.RecordBatch:
        rows = [(*group, sorted(types), *rest) for group, (types, *rest) in counts.items()]
        types = [*key_types, pa.string(), pa.list_(pa.string()), pa.bool_(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        key_types = [batch.schema.field(c).type for c in key]
        for *group, doc in zip(*(batch.column(c) for c in (*key, json_col))):
            group, doc = tuple(v.as_py() for v in group), doc.as_py()
            if doc is None:
                continue
            filled = {None: False}  # Of each path in this document, whether it holds a value.
            for path, kind, stype in {value[:3] for value in _walk_one(doc)}:
                count = counts.setdefault((*group, path), [set(), False, 0, 0])
                count[0] |= {stype} - {None}
                count[1] |= kind == "array"
                filled[path] = filled.get(path, False) or kind not in ("null", "array")
            for path, has_value in filled.items():
                count = counts.setdefault((*group, path), [set(), False, 0, 0])
                count[2] += has_value
                count[3] += 1
            if len(counts) >= WALK_ROWS:
                yield counted()
                counts.clear()
    if counts:
        yield counted()


def count_paths(docs: DataFrame, key: list[str], json_col: str) -> DataFrame:
    """In how many JSON documents each path occurs, per ``key``.

    Output: key, path, types (scalar types and RECORD seen there), repeated
    (some value is an array), n_filled (documents with a value other than null
    there, under arrays in any element) and n_docs. A row with a null path counts the
    documents themselves. Each task counts what it reads, so neither its memory
    nor the shuffle follows the number of documents."""
    key_types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join(f"{k} {key_types[k]}" for k in key)
    schema += ", path string, types array<string>, repeated boolean, n_filled long, n_docs long"
    parts = docs.select(*key, json_col).mapInArrow(lambda batches: _path_counts(batches, key, json_col), schema)
    return parts.groupBy(*key, "path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.max("repeated").alias("repeated"),
        F.sum("n_filled").alias("n_filled"),
        F.sum("n_docs").alias("n_docs"),
    )


def accepted_payloads(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted files with their payload text, one row per (node, path)."""
    c = checked_files(spool_files, feeds, with_payload=True)
    return (
        c.filter(F.col("status") == "accepted")
        .select("node", "path", "experiment", "datatype", "payload")
        .dropDuplicates(["node", "path"])
    )


def infer_schemas(spool_files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Field paths, types and repetition seen in accepted object payloads per datatype."""
    docs = accepted_payloads(spool_files, feeds).filter(jsontext.is_object_text(F.col("payload")))
    g = count_paths(docs, ["experiment", "datatype"], "payload").filter(F.col("path").isNotNull())
    types = F.col("types")
    type_name = (
        F.when(F.size(types) == 0, F.lit("STRING"))
        .when(F.size(types) == 1, types[0])
        .when((F.size(types) == 2) & F.array_contains(types, "FLOAT") & F.array_contains(types, "INTEGER"), F.lit("FLOAT"))
        .otherwise(F.lit("STRING"))
    )
    return g.select(
        "experiment",
        "datatype",
        F.col("path").alias("field_path"),
        type_name.alias("type"),
        F.when(F.col("repeated"), F.lit("REPEATED")).otherwise(F.lit("NULLABLE")).alias("mode"),
        "n_docs",
    )


def _archived_raw(objects: DataFrame) -> DataFrame:
    return object_parts(read_data_bundles(objects).filter("parsed"), "data_object").select(
        "data_object", "ordinal", "experiment", "datatype", "raw_json"
    )


def _declared(flat: DataFrame) -> DataFrame:
    return flat.filter((F.col("side") == "local") & F.col("field_path").startswith("raw.")).select(
        "experiment", "datatype", F.expr("substring(field_path, 5)").alias("path")
    )


def check_conformance(objects: DataFrame, flat: DataFrame) -> DataFrame:
    """Archived rows that are not objects, mix array element kinds, or carry undeclared fields."""
    declared = _declared(flat)
    pairs = flat.filter(F.col("side") == "local").select("experiment", "datatype").distinct()
    lines = _archived_raw(objects).join(bounded_broadcast(pairs), ["experiment", "datatype"], "left_semi")
    is_obj = jsontext.is_object_text(F.col("raw_json"))
    not_obj = lines.filter(~F.coalesce(is_obj, F.lit(False))).select(
        "data_object", "ordinal", F.lit("not_object").alias("issue"), F.lit(None).cast("string").alias("field_path")
    )
    key = ["data_object", "ordinal", "experiment", "datatype"]
    vals = walk_paths(lines.filter(is_obj), key, "raw_json")
    # Declared fields are met in the pass that finds the values, so only violations are shuffled.
    known = bounded_broadcast(declared.distinct().withColumn("_declared", F.lit(True)))
    issues = F.array_compact(
        F.array(
            F.when(F.col("mixed"), F.lit("mixed_array")), F.when(F.col("_declared").isNull(), F.lit("undeclared_field"))
        )
    )
    wrong = (
        vals.join(known, ["experiment", "datatype", "path"], "left")
        .select("data_object", "ordinal", F.explode(issues).alias("issue"), F.col("path").alias("field_path"))
        .distinct()
    )
    return not_obj.unionByName(wrong)


def field_fill_rates(objects: DataFrame, flat: DataFrame) -> DataFrame:
    """Share of archived object rows carrying a value for each declared field."""
    declared = _declared(flat)
    lines = _archived_raw(objects).filter(jsontext.is_object_text(F.col("raw_json")))
    # Written out, so that lines and values are counted in one pass over the archive.
    counts = materialize(count_paths(lines, ["experiment", "datatype"], "raw_json"))
    totals = counts.filter(F.col("path").isNull()).select("experiment", "datatype", F.col("n_docs").alias("n_lines"))
    present = counts.select("experiment", "datatype", "path", F.col("n_filled").alias("n_present"))
    j = declared.distinct().join(totals, ["experiment", "datatype"]).join(
        present, ["experiment", "datatype", "path"], "left"
    )
    n_present = F.coalesce(F.col("n_present"), F.lit(0)).cast("bigint")
    return j.select(
        "experiment",
        "datatype",
        F.concat(F.lit("raw."), F.col("path")).alias("field_path"),
        "n_lines",
        n_present.alias("n_present"),
        (n_present / F.col("n_lines")).alias("fill_rate"),
    )


_BUCKET_SHIFT = 48


def sample_per_group(rows: DataFrame, group: list[str], key: list[str], k: int, seed: int) -> DataFrame:
    """Exactly min(k, n) rows per group, every subset of that size equally likely.

    Rows are ranked by a seeded hash of ``key`` (a random permutation that
    repeats for the same seed). The k-th smallest hash of each group is
    found from a histogram over the top 16 hash bits, so only the rows of one
    histogram bucket per group are ever ranked together; no group is
    gathered into a single task."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    keyed = rows.withColumn("_h", h).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    hist = keyed.groupBy(*group, "_b").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_before", F.col("_cum") - F.col("_n"))
    cut = cum.filter((F.col("_cum") >= k) & (F.col("_before") < k)).select(
        *group, F.col("_b").alias("_cut_b"), (F.lit(k) - F.col("_before")).alias("_need")
    )
    j = keyed.join(bounded_broadcast(cut), group, "left")
    whole = j.filter(F.col("_cut_b").isNull() | (F.col("_b") < F.col("_cut_b")))
    edge = j.filter(F.col("_b") == F.col("_cut_b"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("_h", *key))
    edge = edge.withColumn("_r", rank).filter(F.col("_r") <= F.col("_need")).drop("_r")
    return whole.unionByName(edge).drop("_h", "_b", "_cut_b", "_need")


def sample_documents(spool_files: DataFrame, feeds: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """A uniform random sample of up to k accepted payloads per datatype."""
    docs = accepted_payloads(spool_files, feeds)
    s = sample_per_group(docs, ["experiment", "datatype"], ["node", "path"], k, seed)
    return s.select("experiment", "datatype", "node", "path", "payload")
