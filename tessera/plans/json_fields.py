"""JSON Lines whose fields are not known beforehand: which fields there are, of which types, and the typed table.

Only the first object of a line counts, a repeated key takes its last value, and a line that does not start with a
complete object is dropped.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

from tessera.functions.records import SCORE_PARSE_OPTIONS
from tessera.session import read_table, shared_root
from tessera.sources.catalog import save_as_table

KINDS = {bool: "boolean", dict: "struct", list: "array", str: "string", float: "double"}
COLUMN_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "array": ArrayType(StringType()),
}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def field_kinds(line: str | None, decoder: json.JSONDecoder) -> list[dict]:
    """The path and kind of every field of a line, those of inner objects included; null values have no kind."""
    try:
        record, _ = decoder.raw_decode((line or "").lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return []
    found = []
    open_objects = [((), record)] if isinstance(record, dict) else []
    while open_objects:
        above, fields = open_objects.pop()
        for name, value in fields.items():
            path = (*above, name)
            if type(value) is int:
                kind = "bigint" if -(1 << 63) <= value < 1 << 63 else "double"
            else:
                kind = KINDS.get(type(value))
            found.append({"path": path, "kind": kind})
            if kind == "struct":
                open_objects.append((path, value))
    return found


def _type_of(kinds: Column) -> Column:
    """The type that holds values of all the given kinds."""
    numbers = F.forall(kinds, lambda k: k.isin("bigint", "double"))
    return F.when(F.size(kinds) == F.lit(1), kinds[0]).when((F.size(kinds) > F.lit(1)) & numbers, "double").otherwise("string")


def count_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """(path, kind, n): how often each field has a value of each kind; ``kind`` is null for null values."""

    @F.arrow_udf("array<struct<path: array<string>, kind: string>>")
    def fields(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("kind", pa.string())]))
        decoder = json.JSONDecoder(parse_constant=_no_constant)
        return pa.array([field_kinds(t.as_py(), decoder) for t in texts], kind)

    found = lines.select(F.explode(fields(F.col(column))).alias("f")).select("f.path", "f.kind")
    return found.groupBy("path", "kind").agg(F.count(F.lit(1)).alias("n"))


def field_types(counts: DataFrame, *keys: Column) -> DataFrame:
    """(keys..., type, n_values) from ``count_fields``'s rows."""
    return counts.groupBy(*keys).agg(
        _type_of(F.collect_set("kind")).alias("type"),
        F.coalesce(F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"),
    )


def schema_of(types: dict[tuple[str, ...], str], above: tuple[str, ...] = ()) -> StructType:
    """The schema for fields given by path; an object without fields, and what is of mixed type, is kept as text."""

    def type_of(path: tuple[str, ...]) -> DataType:
        if types[path] == "struct":
            return schema_of(types, path) if any(p[:-1] == path for p in types) else StringType()
        return COLUMN_TYPES[types[path]]

    inner = sorted(p for p in types if p[:-1] == above)
    return StructType([StructField(p[-1], type_of(p)) for p in inner])


def table_schema(schema: StructType) -> StructType:
    """``schema`` with names that a table can hold: one that differs from an earlier one in case only gets a number."""
    taken, fields = set(), []
    for field in schema.fields:
        name, number = field.name, 1
        while name.lower() in taken:
            number += 1
            name = f"{field.name}_{number}"
        taken.add(name.lower())
        inner = isinstance(field.dataType, StructType)
        fields.append(StructField(name, table_schema(field.dataType) if inner else field.dataType))
    return StructType(fields)


def load_json_lines(lines: DataFrame, table: str, column: str = "value") -> DataFrame:
    """Save the records as the catalog table ``table`` with the fields and types found; returns (field, type, n_values).

    ``field`` names inner fields as outer.inner. A table's schema is known to the program that writes it, so one row
    per field is fetched. Fields that differ in case only are numbered in the table. It is left out if no line has a
    field.
    """
    shared_root(lines.sparkSession)  # makes sure a checkpoint folder is set
    counts = count_fields(lines, column).checkpoint()
    types = {tuple(r.path): r.type for r in field_types(counts, "path").collect()}
    if types:
        schema = StructType([*schema_of(types).fields, StructField("_corrupt_record", StringType())])
        parsed = lines.select(F.from_json(column, schema, SCORE_PARSE_OPTIONS).cast(table_schema(schema)).alias("r"))
        records = parsed.where("r IS NOT NULL AND r._corrupt_record IS NULL").select("r.*").drop("_corrupt_record")
        save_as_table(records, table)
    return field_types(counts, F.array_join("path", ".").alias("field"))


def run_json_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``score_json_lines`` without a schema as the table score_records and report its fields."""
    return load_json_lines(read_table(spark, tables_dir, "score_json_lines"), "score_records")
