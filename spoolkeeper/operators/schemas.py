"""Schema governance: pick producer schemas, validate them, wrap them in the
standard columns, flatten, diff against the published table schema, give
one verdict per datatype and act on it.

Schema documents are JSON arrays of field definitions nested to any depth.
They are walked level by level with variant expressions: each pass explodes
the child lists of the previous level's RECORDs, and the walk stops when a
level is empty. Everything is keyed by (experiment, datatype), so a registry
of any size is processed in one pass per nesting level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolkeeper.functions import jsontext
from spoolkeeper.operators.common import materialize

PAIR = ["experiment", "datatype"]

# Type names a field definition may use, and the aliases read as them.
ALLOWED_TYPES = [
    "STRING", "BYTES", "INTEGER", "FLOAT", "NUMERIC", "BIGNUMERIC", "BOOLEAN", "TIMESTAMP",
    "DATE", "TIME", "DATETIME", "GEOGRAPHY", "JSON", "INTERVAL", "RECORD",
]
TYPE_ALIASES = {"INT64": "INTEGER", "FLOAT64": "FLOAT", "BOOL": "BOOLEAN", "STRUCT": "RECORD"}

DEFAULT_BUCKET = "archive-main"
DEFAULT_ROOT = "autoload/v1"


def table_schema_object(root: str = DEFAULT_ROOT) -> Column:
    return F.concat(F.lit(root + "/tables/"), F.col("experiment"), F.lit("/"), F.col("datatype"), F.lit(".table.json"))


def load_schemas(
    datatype_schemas: DataFrame, published_schemas: DataFrame, bucket: str = DEFAULT_BUCKET, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Chosen producer schema (first override, else default) and published document per datatype."""
    ds = datatype_schemas.dropDuplicates(PAIR + ["path"])
    rank = F.struct(
        F.when(F.col("source") == "override", F.lit(0)).otherwise(F.lit(1)).alias("src"),
        F.coalesce(F.col("flag_position"), F.lit(1 << 30)).alias("flag"),
        F.col("path").alias("path"),
        F.col("doc").alias("doc"),
    )
    chosen = ds.groupBy(*PAIR).agg(F.min(rank).alias("_c")).select(
        *PAIR, F.col("_c.path").alias("local_path"), F.col("_c.doc").alias("local_doc")
    )
    pub = (
        published_schemas.filter(F.col("bucket") == bucket)
        .dropDuplicates(["bucket", "name"])
        .select(F.col("name").alias("_object"), F.col("doc").alias("published_doc"), F.lit(True).alias("_found"))
    )
    j = chosen.withColumn("_object", table_schema_object(root)).join(pub, "_object", "left")
    return j.select(
        *PAIR,
        "local_path",
        "local_doc",
        F.coalesce(F.col("_found"), F.lit(False)).alias("published_found"),
        "published_doc",
    )


def _str_member(v: Column, *keys: str) -> Column:
    vals = []
    for k in keys:
        x = F.try_variant_get(v, f"$.{k}", "variant")
        vals.append(F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")))
    return F.coalesce(*vals)


def _children(v: Column) -> Column:
    lower = F.try_variant_get(v, "$.fields", "variant")
    upper = F.try_variant_get(v, "$.Schema", "variant")
    return F.coalesce(lower, upper)


def _type_name(raw: Column) -> Column:
    expr = raw
    for alias, name in TYPE_ALIASES.items():
        expr = F.when(raw == alias, F.lit(name)).otherwise(expr)
    return expr


def flatten_documents(docs: DataFrame, key: list[str]) -> DataFrame:
    """Walk JSON-array documents (column ``doc``) into one row per definition.

    Output: key, field_path, parent_path, depth, position, name, type (after
    aliasing), mode (as written, NULLABLE when absent), description, is_bad.
    Children of invalid definitions are not visited.
    """
    v = F.try_parse_json("doc")
    level = docs.select(
        *key,
        F.lit(None).cast("string").alias("parent_path"),
        F.lit(1).alias("depth"),
        F.posexplode(F.try_variant_get(v, "$", "array<variant>")).alias("pos", "e"),
    )
    out = []
    while True:
        e = F.col("e")
        is_obj = F.schema_of_variant(e).startswith("OBJECT")
        # Members are read once into plain columns; the rules below refer to them.
        members = level.select(
            *key,
            "parent_path",
            "depth",
            (F.col("pos") + 1).alias("position"),
            is_obj.alias("_obj"),
            _str_member(e, "name", "Name").alias("name"),
            _str_member(e, "type", "Type").alias("_type_raw"),
            _str_member(e, "mode").alias("_mode"),
            _str_member(e, "description").alias("description"),
            _children(e).alias("_kids_any"),
        ).withColumn("_kinds", F.schema_of_variant("_kids_any"))
        type_name = _type_name(F.col("_type_raw"))
        members = members.withColumn("type", type_name)
        bad = (
            ~F.col("_obj")
            | F.col("name").isNull()
            | F.col("type").isNull()
            | ~F.col("type").isin(*ALLOWED_TYPES)
            | ((F.col("type") == "RECORD") & ~F.coalesce(F.col("_kinds").startswith("ARRAY"), F.lit(False)))
        )
        rows = members.select(
            *key,
            "parent_path",
            "depth",
            "position",
            "name",
            "type",
            F.coalesce(F.col("_mode"), F.lit("NULLABLE")).alias("mode"),
            "description",
            F.coalesce(bad, F.lit(True)).alias("is_bad"),
            F.when(F.col("parent_path").isNull(), F.col("name"))
            .otherwise(F.concat_ws(".", "parent_path", "name"))
            .alias("field_path"),
            "_kids_any",
        )
        rows = rows.withColumn(
            "_kids", F.when(~F.col("is_bad") & (F.col("type") == "RECORD"), F.col("_kids_any"))
        ).drop("_kids_any")
        rows = materialize(rows)
        out.append(rows.drop("_kids"))
        parents = rows.filter(F.col("_kids").isNotNull())
        if parents.isEmpty():
            return materialize(reduce(DataFrame.unionByName, out))
        level = parents.select(
            *key,
            F.col("field_path").alias("parent_path"),
            (F.col("depth") + 1).alias("depth"),
            F.posexplode(F.try_variant_get(F.col("_kids"), "$", "array<variant>")).alias("pos", "e"),
        )


def _doc_error(doc: Column) -> Column:
    v = F.try_parse_json(doc)
    return (
        F.when(doc.isNull(), F.lit("missing"))
        .when(~jsontext.is_strict_json(doc), F.lit("not_json"))
        .when(~F.schema_of_variant(v).startswith("ARRAY"), F.lit("not_array"))
    )


def validate_schemas(loaded: DataFrame, fields: DataFrame | None = None) -> DataFrame:
    """Presence, JSON-array shape and field definitions of each chosen producer schema.

    ``fields`` may hold the already flattened producer schemas."""
    base = loaded.select(*PAIR, F.col("local_doc").alias("doc")).withColumn("_err", _doc_error(F.col("doc")))
    if fields is None:
        fields = flatten_documents(base.filter(F.col("_err").isNull()), PAIR)
    stats = fields.groupBy(*PAIR).agg(F.count("*").alias("_n"), F.max(F.col("is_bad").cast("int")).alias("_bad"))
    j = base.join(stats, PAIR, "left")
    error = F.coalesce(F.col("_err"), F.when(F.col("_bad") == 1, F.lit("bad_field")))
    return j.select(
        *PAIR,
        error.isNull().alias("valid"),
        error.alias("error"),
        F.when(error.isNull(), F.coalesce(F.col("_n"), F.lit(0))).cast("int").alias("n_fields"),
    )


# Standard columns of every table schema: the directory date and the
# archiver's provenance record; the producer's fields go under raw.
STANDARD_HEAD = (
    '{"name":"date","type":"DATE","mode":"REQUIRED"},'
    '{"name":"archiver","type":"RECORD","mode":"REQUIRED","fields":['
    '{"name":"Version","type":"STRING","mode":"REQUIRED"},'
    '{"name":"GitCommit","type":"STRING","mode":"REQUIRED"},'
    '{"name":"ArchiveURL","type":"STRING","mode":"REQUIRED"},'
    '{"name":"Filename","type":"STRING","mode":"REQUIRED"}]}'
)
STANDARD_PATHS = 7


def _assemble(fields: DataFrame, key: list[str]) -> DataFrame:
    """Rebuild normalised JSON arrays from flattened definitions, deepest level first.

    Returns key and ``fields_json``: the top-level array text per document."""
    max_depth = fields.agg(F.max("depth")).first()[0] or 0
    children = None
    for depth in range(max_depth, 0, -1):
        lvl = fields.filter(F.col("depth") == depth)
        if children is not None:
            lvl = lvl.join(
                children.withColumnRenamed("parent_path", "field_path"), key + ["field_path"], "left"
            )
        else:
            lvl = lvl.withColumn("_kids", F.lit(None).cast("string"))
        # to_json(struct(description)) is {"description":<text>}; keep only <text>
        desc_text = F.regexp_extract(F.to_json(F.struct("description")), r'(?s)^\{"description":(.*)\}\z', 1)
        desc = F.when(
            F.col("description").isNotNull(), F.concat(F.lit(',"description":'), desc_text)
        ).otherwise(F.lit(""))
        kids = F.when(
            F.col("type") == "RECORD", F.concat(F.lit(',"fields":'), F.coalesce(F.col("_kids"), F.lit("[]")))
        ).otherwise(F.lit(""))
        head = F.regexp_replace(F.to_json(F.struct("name", "type", "mode")), r"\}$", "")
        elem = F.concat(head, desc, kids, F.lit("}"))
        grouped = lvl.withColumn("_elem", elem).groupBy(*key, "parent_path").agg(
            F.array_sort(F.collect_list(F.struct("position", "_elem"))).alias("_items")
        )
        children = grouped.select(
            *key,
            "parent_path",
            F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["_elem"]), ","), F.lit("]")).alias("_kids"),
        )
    if children is None:
        return fields.select(*key).limit(0).withColumn("fields_json", F.lit(None).cast("string"))
    return children.filter(F.col("parent_path").isNull()).select(*key, F.col("_kids").alias("fields_json"))


def compose_table_schemas(
    loaded: DataFrame, validated: DataFrame | None = None, fields: DataFrame | None = None
) -> DataFrame:
    """Table schema document (standard columns plus raw) of each valid producer schema."""
    if validated is None:
        validated = validate_schemas(loaded, fields)
    valid = validated.filter("valid").select(*PAIR, "n_fields")
    if fields is None:
        docs = loaded.join(valid, PAIR, "left_semi").select(*PAIR, F.col("local_doc").alias("doc"))
        fields = flatten_documents(docs, PAIR)
    assembled = _assemble(materialize(fields.join(valid, PAIR, "left_semi")), PAIR)
    j = valid.join(assembled, PAIR, "left")
    raw = F.concat(
        F.lit('{"name":"raw","type":"RECORD","mode":"NULLABLE","fields":'),
        F.coalesce(F.col("fields_json"), F.lit("[]")),
        F.lit("}"),
    )
    return j.select(
        *PAIR,
        F.concat(F.lit("["), F.lit(STANDARD_HEAD), F.lit(","), raw, F.lit("]")).alias("table_schema"),
        (F.col("n_fields") + STANDARD_PATHS).cast("int").alias("n_paths"),
    )


FLAT_COLUMNS = ["experiment", "datatype", "side", "field_path", "depth", "position", "type", "mode", "description"]


# Flattened rows of the standard columns: (field_path, depth, position, type, mode).
STANDARD_ROWS = [
    ("date", 1, 1, "DATE", "REQUIRED"),
    ("archiver", 1, 2, "RECORD", "REQUIRED"),
    ("archiver.Version", 2, 1, "STRING", "REQUIRED"),
    ("archiver.GitCommit", 2, 2, "STRING", "REQUIRED"),
    ("archiver.ArchiveURL", 2, 3, "STRING", "REQUIRED"),
    ("archiver.Filename", 2, 4, "STRING", "REQUIRED"),
    ("raw", 1, 3, "RECORD", "NULLABLE"),
]


class SchemaState:
    """Loaded, validated, composed and flattened schemas of one registry.

    Producer and published documents are walked together, once."""

    def __init__(self, datatype_schemas: DataFrame, published_schemas: DataFrame, bucket: str = DEFAULT_BUCKET, root: str = DEFAULT_ROOT):
        self.root = root
        # Each of these few rows is read many times below: written out, they keep later plans short.
        self.loaded = materialize(load_schemas(datatype_schemas, published_schemas, bucket, root))
        local = self.loaded.select(*PAIR, F.lit("local").alias("side"), F.col("local_doc").alias("doc"))
        pub = self.loaded.filter(F.col("published_found")).select(
            *PAIR, F.lit("published").alias("side"), F.col("published_doc").alias("doc")
        )
        docs = local.unionByName(pub).filter(_doc_error(F.col("doc")).isNull())
        walked = flatten_documents(docs, PAIR + ["side"])
        local_fields = walked.filter(F.col("side") == "local").drop("side")
        self.validated = materialize(validate_schemas(self.loaded, local_fields))
        self._local_fields = local_fields
        self._composed = None
        valid = self.validated.filter("valid").select(*PAIR)
        std = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("field_path"), F.lit(d).alias("depth"), F.lit(n).alias("position"),
                        F.lit(t).alias("type"), F.lit(m).alias("mode"),
                    )
                    for p, d, n, t, m in STANDARD_ROWS
                ]
            )
        )
        local_flat = valid.select(*PAIR, std.alias("_s")).select(*PAIR, "_s.*").unionByName(
            local_fields.join(valid, PAIR, "left_semi").select(
                *PAIR,
                F.concat(F.lit("raw."), F.col("field_path")).alias("field_path"),
                (F.col("depth") + 1).alias("depth"),
                "position",
                "type",
                "mode",
                "description",
            ),
            allowMissingColumns=True,
        )
        local_flat = local_flat.withColumn("side", F.lit("local"))
        pub_fields = walked.filter(F.col("side") == "published")
        bad_pub = pub_fields.groupBy(*PAIR).agg(
            F.max(F.col("is_bad").cast("int")).alias("_bad"), F.count("*").alias("_n")
        )
        # A published side counts only when it is a non-empty array of valid definitions.
        self.published_ok = bad_pub.filter((F.col("_bad") == 0) & (F.col("_n") > 0)).select(*PAIR)
        pub_flat = pub_fields.join(self.published_ok, PAIR, "left_semi")
        self.flat = materialize(local_flat.select(*FLAT_COLUMNS).unionByName(pub_flat.select(*FLAT_COLUMNS)))

    @property
    def composed(self) -> DataFrame:
        """Table schema documents, built on first use (only publishing needs them)."""
        if self._composed is None:
            self._composed = compose_table_schemas(self.loaded, self.validated, self._local_fields)
        return self._composed

    def diff(self) -> DataFrame:
        both = (
            self.flat.filter(F.col("side") == "local").select(*PAIR).distinct()
            .join(self.flat.filter(F.col("side") == "published").select(*PAIR).distinct(), PAIR)
        )
        new = self.flat.filter(F.col("side") == "local").join(both, PAIR, "left_semi").select(
            *PAIR, "field_path", F.col("type").alias("new_type")
        )
        old = self.flat.filter(F.col("side") == "published").join(both, PAIR, "left_semi").select(
            *PAIR, "field_path", F.col("type").alias("old_type")
        )
        j = new.join(old, PAIR + ["field_path"], "full_outer")
        status = (
            F.when(F.col("old_type").isNull(), F.lit("only_in_new"))
            .when(F.col("new_type").isNull(), F.lit("only_in_old"))
            .when(F.col("new_type") != F.col("old_type"), F.lit("type_mismatch"))
            .otherwise(F.lit("in_both"))
        )
        return j.select(*PAIR, "field_path", status.alias("status"), "new_type", "old_type")

    def classify(self) -> DataFrame:
        counts = self.diff().groupBy(*PAIR).agg(
            F.count_if(F.col("status") == "only_in_new").cast("int").alias("n_new"),
            F.count_if(F.col("status") == "only_in_old").cast("int").alias("n_old"),
            F.count_if(F.col("status") == "type_mismatch").cast("int").alias("n_mismatch"),
        )
        base = (
            self.loaded.select(*PAIR, "published_found")
            .join(self.validated.select(*PAIR, "valid"), PAIR)
            .join(self.published_ok.withColumn("_pub_ok", F.lit(True)), PAIR, "left")
            .join(counts, PAIR, "left")
        )
        verdict = (
            F.when(~F.col("valid"), F.lit("invalid"))
            .when(~F.col("published_found"), F.lit("not_found"))
            .when(F.col("_pub_ok").isNull(), F.lit("compare_error"))
            .when(F.col("n_mismatch") > 0, F.lit("type_mismatch"))
            .when(F.col("n_new") > 0, F.lit("new_fields"))
            .when(F.col("n_old") > 0, F.lit("only_in_old"))
            .otherwise(F.lit("match"))
        )
        return base.select(*PAIR, verdict.alias("verdict"), "n_new", "n_old", "n_mismatch")

    def publish_plan(self) -> DataFrame:
        v = self.classify().select(*PAIR, "verdict")
        rows = v.withColumn("authoritative", F.explode(F.array(F.lit(True), F.lit(False)))).join(
            self.composed.select(*PAIR, "table_schema"), PAIR, "left"
        )
        action = (
            F.when(F.col("authoritative") & F.col("verdict").isin("not_found", "new_fields"), F.lit("publish"))
            .when(F.col("verdict") == "match", F.lit("accept"))
            .when(~F.col("authoritative") & (F.col("verdict") == "only_in_old"), F.lit("accept"))
            .otherwise(F.lit("reject"))
        )
        return rows.select(
            *PAIR,
            "authoritative",
            "verdict",
            action.alias("action"),
            table_schema_object(self.root).alias("object"),
            F.when(action == "publish", F.col("table_schema")).alias("document"),
        )


def gate_action(verdict: Column, upload: Column) -> Column:
    """What a feed does with its schema verdict, given whether it may publish."""
    return (
        F.when(verdict.isin("not_found", "new_fields"), F.when(upload, F.lit("publish")).otherwise(F.lit("reject")))
        .when(verdict == "only_in_old", F.when(upload, F.lit("reject")).otherwise(F.lit("accept")))
        .when(verdict == "match", F.lit("accept"))
        .otherwise(F.lit("reject"))
    )


def schema_gate(feeds: DataFrame, state: SchemaState) -> DataFrame:
    """Verdict and action per feed; a node with any rejected feed does not start."""
    from spoolkeeper.operators.feeds import FEED_KEY, distinct_feeds

    f = distinct_feeds(feeds).select(*FEED_KEY, "upload_schema")
    v = state.classify().select(*PAIR, "verdict")
    j = f.join(F.broadcast(v), PAIR, "left").withColumn("verdict", F.coalesce(F.col("verdict"), F.lit("invalid")))
    j = j.withColumn("action", gate_action(F.col("verdict"), F.coalesce(F.col("upload_schema"), F.lit(False))))
    starts = j.groupBy("node").agg((F.count_if(F.col("action") == "reject") == 0).alias("node_starts"))
    return j.join(starts, "node").select(*FEED_KEY, "verdict", "action", "node_starts")


def publish(state: SchemaState, out_dir: str, bucket: str = DEFAULT_BUCKET, dry_run: bool = False) -> DataFrame:
    """Act on every verdict for an authoritative and a non-authoritative publisher.

    Unless ``dry_run``, the documents of publish actions are written to
    ``<out_dir>/objects/<bucket>/<object>`` and every decision is appended to
    the registry table ``<out_dir>/schema_registry``."""
    from spoolkeeper.sources.objects import write_documents

    plan = state.publish_plan()
    if dry_run:
        return plan
    plan.withColumn("decided_at", F.current_timestamp()).write.mode("append").parquet(out_dir + "/schema_registry")
    docs = plan.filter(F.col("action") == "publish").select(
        F.lit(bucket).alias("bucket"), F.col("object").alias("name"), "document"
    ).dropDuplicates(["bucket", "name"])
    write_documents(docs, out_dir + "/objects").count()
    return plan


# Reference SQL (DuckDB) for the chosen producer schema and published document
# per datatype, with the default bucket and root; the tests compare it.
LOAD_SCHEMAS_SQL = r"""
WITH ds AS (SELECT DISTINCT experiment, datatype, source, flag_position, path, doc FROM datatype_schemas),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY experiment, datatype
    ORDER BY CASE WHEN source = 'override' THEN 0 ELSE 1 END, coalesce(flag_position, 1073741824), path, doc
  ) AS rn
  FROM ds
),
chosen AS (SELECT experiment, datatype, path AS local_path, doc AS local_doc FROM ranked WHERE rn = 1),
pub AS (SELECT DISTINCT name, doc FROM published_schemas WHERE bucket = 'archive-main')
SELECT c.experiment, c.datatype, c.local_path, c.local_doc,
  p.name IS NOT NULL AS published_found, p.doc AS published_doc
FROM chosen c
LEFT JOIN pub p ON p.name = 'autoload/v1/tables/' || c.experiment || '/' || c.datatype || '.table.json'
"""
