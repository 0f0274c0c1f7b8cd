"""A warehouse of typed tables, one per datatype, filled from the archive.

Column types come from the published table schemas. Every load writes its rows
under a number of its own and then, in one last step, a log of the objects they
come from. Tables show only rows of logged loads: a load that stops half-way
leaves nothing behind that counts, and objects in the log are never loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolkeeper.functions import typed
from spoolkeeper.operators.common import bounded_broadcast, materialize
from spoolkeeper.operators.schemas import PAIR, flatten_documents, validate_schemas
from spoolkeeper.sources.archive import object_parts, read_data_bundles

TYPES = {
    "INTEGER": T.LongType(), "FLOAT": T.DoubleType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(), "NUMERIC": T.DecimalType(38, 9), "BIGNUMERIC": T.DecimalType(38, 18),
}
LOG = "batch string, bucket string, data_object string, experiment string, datatype string, date date, n_lines long, n_rows long"


def _struct(fields: list, parent: str | None) -> T.StructType:
    """Type of a record from its definitions. Records without members can't be stored and are left out."""
    out = T.StructType()
    for f in sorted((f for f in fields if f["parent_path"] == parent), key=lambda f: f["position"]):
        kind = _struct(fields, f["field_path"]) if f["type"] == "RECORD" else TYPES.get(f["type"], T.StringType())
        if kind != T.StructType():
            out.add(f["name"], T.ArrayType(kind) if f["mode"] == "REPEATED" else kind)
    return out


def table_types(published: DataFrame, bucket: str = "archive-main") -> dict[tuple[str, str], T.StructType]:
    """Column types per (experiment, datatype) whose published schema is a non-empty list of valid definitions.

    There is one schema per datatype, so they are read by the driver."""
    name = r"^autoload/v1/tables/([^/]+)/([^/]+)\.table\.json$"
    docs = published.filter((F.col("bucket") == bucket) & F.col("name").rlike(name)).select(
        F.regexp_extract("name", name, 1).alias("experiment"), F.regexp_extract("name", name, 2).alias("datatype"), F.col("doc").alias("local_doc")
    )
    docs = materialize(docs.dropDuplicates(PAIR))
    arrays = docs.withColumn("doc", F.col("local_doc")).filter(F.schema_of_variant(F.try_parse_json("doc")).startswith("ARRAY"))
    fields = flatten_documents(arrays.select(*PAIR, "doc"), PAIR)
    valid = validate_schemas(docs, fields).filter("valid and n_fields > 0").select(*PAIR)
    found: dict[tuple[str, str], list] = {}
    for f in fields.join(valid, PAIR).collect():
        found.setdefault((f["experiment"], f["datatype"]), []).append(f)
    return {pair: _struct(rows, None) for pair, rows in found.items()}


class Warehouse:
    """Typed tables and the log of loaded objects below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _path(self, experiment: str, datatype: str) -> str:
        return f"{self.folder}/tables/{experiment}/{datatype}"

    def log(self) -> DataFrame:
        """One row per loaded object."""
        if not self._exists(f"{self.folder}/log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.folder}/log")

    def _exists(self, path: str) -> bool:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(target)

    def table(self, experiment: str, datatype: str) -> DataFrame:
        """A datatype's rows from all finished loads, with columns of later schemas."""
        rows = self.spark.read.option("mergeSchema", "true").parquet(self._path(experiment, datatype))
        return rows.join(F.broadcast(self.log().select("batch").distinct()), "batch", "left_semi").drop("batch")

    def load(self, objects: DataFrame, published: DataFrame) -> DataFrame:
        """Add the lines of all objects that aren't loaded yet; returns one row per experiment, datatype and day.

        Lines that don't parse are listed in ``set_aside`` with their object and
        position. Datatypes without a valid schema are only counted, and loaded
        once they have one."""
        types = table_types(published)
        known = self.spark.createDataFrame([(*pair, True) for pair in types], "experiment string, datatype string, loaded boolean")
        done = self.log().select("bucket", F.col("data_object").alias("name"))
        fresh = objects.join(done, ["bucket", "name"], "left_anti")
        batch = uuid.uuid4().hex
        lines = object_parts(read_data_bundles(fresh).drop("date"), "data_object").join(bounded_broadcast(known), PAIR, "left")
        # Lines are unpacked once and laid out by datatype, so that each table reads its own.
        staged = f"{self.folder}/staged/batch={batch}"
        lines.select("bucket", "data_object", "ordinal", "line", "parsed", "date", "loaded", *PAIR).write.partitionBy(*PAIR).parquet(staged)
        lines = self.spark.read.schema("bucket string, data_object string, ordinal int, line string, parsed boolean, date date, loaded boolean, experiment string, datatype string").parquet(staged)
        lines.filter("not parsed").select("bucket", "data_object", "ordinal", "line").write.parquet(f"{self.folder}/set_aside/batch={batch}")

        counts = lines.groupBy("bucket", "data_object", *PAIR, "date", "loaded").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("parsed").cast("long")).alias("n_rows"))
        counts = materialize(counts)
        for experiment, datatype in [tuple(r) for r in counts.filter("loaded").select(*PAIR).distinct().collect()]:
            own = lines.filter((F.col("experiment") == experiment) & (F.col("datatype") == datatype) & F.col("parsed"))
            self._typed(own, types[experiment, datatype]).write.parquet(f"{self._path(experiment, datatype)}/batch={batch}")
        logged = counts.filter("loaded").select(F.lit(batch).alias("batch"), "bucket", "data_object", *PAIR, "date", "n_lines", "n_rows")
        if not logged.isEmpty():
            logged.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

        others = counts.filter("loaded is null").select(*PAIR, "date", F.lit(False).alias("loaded"), "n_lines", F.lit(0).cast("long").alias("n_rows"))
        every = self.log().select(*PAIR, "date", F.lit(True).alias("loaded"), "n_lines", "n_rows").union(others)
        return every.groupBy(*PAIR, "date", "loaded").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_rows").alias("n_rows"))

    def _typed(self, lines: DataFrame, schema: T.StructType) -> DataFrame:
        """The lines' standard columns and payload as the schema declares them."""
        line = lines.withColumn("_v", F.try_parse_json("line"))
        members = {"date": "$.Date", "archiver": "$.Archiver", "raw": "$.Raw"}
        columns = [typed.typed_value(F.try_variant_get("_v", members[f.name], "variant"), f.dataType).alias(f.name) for f in schema.fields if f.name in members]
        return line.select("data_object", "ordinal", *columns)
