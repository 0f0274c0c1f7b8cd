"""Typed extraction of JSON payloads against a declared schema.

A value is kept only when its JSON kind fits the declared type; absent or
mistyped fields become null and undeclared fields are dropped. The payload is
parsed once into a variant and every field is read from it with built-in
expressions, so nested records and repeated fields stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _member(v: Column, name: str) -> Column:
    key = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{key}']", "variant")


def typed_value(v: Column, dtype: T.DataType) -> Column:
    """Value of variant ``v`` as ``dtype`` when its JSON kind fits, else null."""
    kind = F.schema_of_variant(v)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        integral = kind.isin(*_INTEGRAL) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
        return F.when(integral, F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        numeric = kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.DateType):
        return F.when(kind == "STRING", F.try_to_date(F.try_variant_get(v, "$", "string"), "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampType):
        return F.when(kind == "STRING", F.try_to_timestamp(F.try_variant_get(v, "$", "string")))
    if isinstance(dtype, T.ArrayType):
        elems = F.try_variant_get(v, "$", "array<variant>")
        return F.when(kind.startswith("ARRAY"), F.transform(elems, lambda e: typed_value(e, dtype.elementType)))
    if isinstance(dtype, T.StructType):
        fields = [typed_value(_member(v, f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(kind.startswith("OBJECT"), F.struct(*fields))
    return F.try_variant_get(v, "$", dtype.simpleString())


def typed_struct(json_text: Column, schema: T.StructType) -> Column:
    """Parse ``json_text`` and read it as ``schema`` with the rules above."""
    return typed_value(F.try_parse_json(json_text), schema)
