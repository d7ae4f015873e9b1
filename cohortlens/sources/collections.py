"""Document collections exported as JSON lines (one document per line).

A document store export names fields as the application saw them and wraps
the document key as ``{"_id": {"$oid": "..."}}`` or gives it as plain text.  The
readers declare the schema (no inference pass over the data), map source field
names to table names, and unwrap the key.  Absent fields read as NULL.  Another
Spark format can be named with ``read_collection(..., fmt=..., options=...)``;
only JSON lines are tested.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas

OBJECT_ID = T.StructType([T.StructField("$oid", T.StringType())])


def export_schema(table: T.StructType, field_names: Mapping[str, str]) -> T.StructType:
    """Schema of an export whose fields are named ``field_names`` (source -> table name)."""
    by_table = {f.name: f for f in table.fields}
    fields = []
    for source_name, table_name in field_names.items():
        if table_name == "id":
            fields.append(T.StructField(source_name, T.StringType()))
        else:
            fields.append(T.StructField(source_name, by_table[table_name].dataType))
    return T.StructType(fields)


def read_collection(
    spark: SparkSession,
    path: str,
    table: T.StructType,
    field_names: Mapping[str, str],
    fmt: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an exported collection into ``table``'s columns and types, one row per document."""
    reader = spark.read.format(fmt).schema(export_schema(table, field_names))
    if fmt == "json":
        # Keep text byte for byte and do not let numbers in quotes pass as numbers.
        reader = reader.option("mode", "PERMISSIVE").option("primitivesAsString", False)
    if options:
        reader = reader.options(**options)
    docs = reader.load(path)
    source_of = {table_name: source_name for source_name, table_name in field_names.items()}
    cols = []
    for f in table.fields:
        src = F.col(f"`{source_of[f.name]}`")
        # A wrapped key arrives as its JSON text.
        wrapped = F.from_json(src, OBJECT_ID).getField("$oid")
        cols.append((F.coalesce(wrapped, src) if f.name == "id" else src).alias(f.name))
    return docs.select(*cols)


def split_damaged(
    spark: SparkSession, path: str, table: T.StructType, field_names: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """The documents of a JSON-lines export in ``table``'s types, and its damaged lines as ``line``, unchanged.

    A line is damaged if it is no JSON object or has no ``_id``.  A field of
    another type than the table's reads as NULL, as in ``read_collection``.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    document = F.from_json("line", export_schema(table, field_names), {"mode": "PERMISSIVE"})
    # An object that is cut short has no list of keys.
    whole = F.json_object_keys("line").isNotNull() & F.trim("line").endswith("}")
    read = lines.withColumn("document", F.when(whole, document))
    source_of = {name: source for source, name in field_names.items()}
    columns = []
    for f in table.fields:
        value = F.col("document").getField(source_of[f.name])
        if f.name == "id":
            value = F.coalesce(F.from_json(value, OBJECT_ID).getField("$oid"), value)
        columns.append(value.alias(f.name))
    sound = F.col("document").getField(source_of["id"]).isNotNull()
    return read.where(sound).select(*columns), read.where(~sound).select("line")


def read_sleep_collection(spark: SparkSession, path: str) -> DataFrame:
    """Sleep survey export with its original field names -> the typed survey table."""
    return read_collection(spark, path, schemas.SLEEP_SURVEY, schemas.SLEEP_SOURCE_FIELDS)


def read_heart_collection(spark: SparkSession, path: str) -> DataFrame:
    """Heart exam export (fields named as the table) -> the typed exam table."""
    return read_collection(spark, path, schemas.HEART_EXAM, schemas.HEART_SOURCE_FIELDS)
