"""The relational target: a table folder with a generated id column.

Layout: ``<path>/_table`` holds one line, the table's column list as Spark
DDL (with NOT NULL where a column may not hold null); when the table gains
columns, ``_table-2`` and so on hold the longer lists; ``<path>/data`` holds
the rows as Parquet, appended batch by batch.  Both are written by Spark, so
the folder may live on any file system the cluster uses.

``jdbc_append`` writes the same rows to a database through Spark's JDBC
writer with bound values, for deployments that have a driver installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions import avro
from eventflow.sources.tables import path_exists, write_once

def columns_for_schema(schema) -> T.StructType:
    """id bigint not null, then one column per top-level record field."""
    fields = [T.StructField("id", T.LongType(), False)]
    for f in avro.record_fields(schema):
        dt, nullable = avro.spark_type(f["type"])
        if dt == T.NullType():
            raise avro.AvroSchemaError(f"field {f['name']!r} of type null has no column type")
        fields.append(T.StructField(f["name"], dt, nullable))
    return T.StructType(fields)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
                     for f in schema.fields)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_table")


def _versions(spark: SparkSession, path: str) -> int:
    """How many column lists the table has had."""
    n = 1
    while path_exists(spark, f"{path.rstrip('/')}/_table-{n + 1}"):
        n += 1
    return n


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    n = _versions(spark, path)
    ddl = spark.read.text(f"{path.rstrip('/')}/_table{'' if n == 1 else f'-{n}'}").first()["value"]
    return T.StructType.fromDDL(ddl)


def add_columns(spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """Let the table take rows with ``fields``; returns its columns.

    Each field that the table lacks becomes a nullable column at its end, null in all earlier rows, which
    aren't rewritten.  A column that isn't among the fields may hold null from now on.
    A field whose column has another type is an error.
    """
    old = table_schema(spark, path)
    types, given = {f.name.lower(): f.dataType for f in old}, {name.lower() for name, _ in fields}
    for name, kind in fields:
        if types.get(name.lower(), kind) != kind:
            raise ValueError(f"column {name!r} holds {types[name.lower()].simpleString()}, not {kind.simpleString()}")
    kept = [T.StructField(f.name, f.dataType, f.nullable or f.name != "id" and f.name.lower() not in given) for f in old]
    new = T.StructType(kept + [T.StructField(name, kind) for name, kind in fields if name.lower() not in types])
    if _ddl(new) != _ddl(old):
        lines = spark.createDataFrame([(_ddl(new),)], "ddl string").coalesce(1)
        write_once(lines, f"{path.rstrip('/')}/_table-{_versions(spark, path) + 1}", "text")
    return new


def store_table(path: str, rows: DataFrame, origin: list[str]) -> None:
    """Create the table from ``rows`` (id and more); ``origin`` names columns that tell where a row came from."""
    columns = T.StructType([f for f in rows.schema.fields if f.name not in origin])
    create_table(rows.sparkSession, path, columns)
    write_batch_rows(path, "stored", 0, rows)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create the table when it is missing; never touches an existing one.

    Returns True when the table was created.
    """
    if table_exists(spark, path):
        return False
    spark.createDataFrame([(_ddl(schema),)], "ddl string").coalesce(1) \
        .write.mode("errorifexists").text(f"{path.rstrip('/')}/_table")
    return True


def describe(spark: SparkSession, path: str) -> DataFrame:
    """ordinal, column_name, data_type, nullable for the table at ``path``."""
    schema = table_schema(spark, path)
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, nullable boolean")


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows, with the ``load`` and ``batch_id`` of the write that added them."""
    schema = table_schema(spark, path)
    data = f"{path.rstrip('/')}/data"
    if not path_exists(spark, data):
        return spark.createDataFrame([], schema).withColumn("load", F.lit(None).cast("string")) \
            .withColumn("batch_id", F.lit(None).cast("int"))
    found = spark.read.parquet(data).schema.fields  # of one file, which may be older than some columns
    columns = [T.StructField(f.name, f.dataType) for f in schema] + [f for f in found if f.name not in schema.names]
    return spark.read.schema(T.StructType(columns)).parquet(data)


def batch_path(path: str, load: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/data/load={load}/batch_id={batch_id}"


def write_batch_rows(path: str, load: str, batch_id: int, rows: DataFrame) -> None:
    """Write one batch of a load once, however often it is replayed."""
    write_once(rows, batch_path(path, load, batch_id))


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Append through JDBC with bound parameters; null stays NULL."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    rows.write.jdbc(url, table, mode="append", properties=props)


def columns_named(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``rows`` onto the table's columns by name; missing ones are null."""
    have = set(rows.columns)
    return rows.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
