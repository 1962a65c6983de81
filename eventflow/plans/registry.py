"""The schema registry table: ``subject, version, id, schema, registered_at``.

Subjects are named ``<topic>-value``.  The newest *version* of a subject wins,
even when an older version has a higher id.  The registry holds metadata,
not data: it is read once per job, its size is checked before it is brought
to the driver, and decoders are built from it there.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from eventflow.functions import avro
from eventflow.session import ship_package

# A registry larger than this is not metadata any more; refuse to collect it.
MAX_REGISTRY_ROWS = 100_000

# The colour record: the default schema for encoding typed colour rows.
COLOR_RECORD_SCHEMA = json.dumps({
    "namespace": "avro", "type": "record", "name": "avrotest",
    "fields": [
        {"name": "testing", "type": "string"},
        {"name": "favorite_number", "type": ["int", "null"]},
        {"name": "favorite_color", "type": ["string", "null"]},
    ]})


def latest_schema(registry: DataFrame) -> DataFrame:
    """One row per subject: subject, topic, version, id, schema of its newest version."""
    newest = F.max_by(F.struct("version", "id", "schema"), "version")
    topic = F.when(F.col("subject").endswith("-value"),
                   F.expr("substring(subject, 1, length(subject) - 6)"))
    return (registry.groupBy("subject").agg(newest.alias("v"))
                    .select("subject", topic.alias("topic"),
                            F.col("v.version").alias("version"), F.col("v.id").alias("id"),
                            F.col("v.schema").alias("schema")))


@dataclass
class RegisteredSchema:
    id: int
    text: str
    parsed: Any          # None when the schema is not valid Avro
    problem: str | None


def collect_registry(registry: DataFrame) -> dict[int, RegisteredSchema]:
    """id -> schema for every registered id, validated on the driver.

    When rows disagree on the text of one id, the most recently registered
    one is used.
    """
    n = registry.count()
    if n > MAX_REGISTRY_ROWS:
        raise ValueError(f"registry has {n} rows, more than {MAX_REGISTRY_ROWS}")
    order = [F.col("id")]
    if "registered_at" in registry.columns:
        order.append(F.col("registered_at"))
    rows = registry.select("id", "schema", *order[1:]).orderBy(*order).collect()
    out: dict[int, RegisteredSchema] = {}
    for r in rows:
        try:
            parsed, problem = avro.parse_schema(r["schema"]), None
        except avro.AvroSchemaError as exc:
            parsed, problem = None, str(exc)
        out[int(r["id"])] = RegisteredSchema(int(r["id"]), r["schema"], parsed, problem)
    return out


def given_schema(text: str, schema_id: int = 0) -> RegisteredSchema:
    """A schema that the caller brings instead of the registry; fails when it isn't valid Avro."""
    return RegisteredSchema(schema_id, text, avro.parse_schema(text), None)


def schema_for_topic(registry: DataFrame, topic: str) -> RegisteredSchema:
    """The newest schema of subject ``<topic>-value``; fails naming the subject."""
    subject = f"{topic}-value"
    rows = (latest_schema(registry.where(F.col("subject") == F.lit(subject)))
            .select("id", "schema").collect())
    if not rows:
        raise LookupError(f"subject {subject!r} has no registered version")
    sid, text = int(rows[0]["id"]), rows[0]["schema"]
    try:
        parsed, problem = avro.parse_schema(text), None
    except avro.AvroSchemaError as exc:
        raise ValueError(f"subject {subject!r}: schema {sid} is not valid Avro: {exc}") from exc
    return RegisteredSchema(sid, text, parsed, problem)


def field_union(schemas: dict[int, RegisteredSchema]) -> list[tuple[str, T.DataType]]:
    """Top-level fields over all valid record schemas, in first-seen order by id."""
    out: dict[str, T.DataType] = {}
    for sid in sorted(schemas):
        s = schemas[sid]
        if s.parsed is None:
            continue
        for f in avro.record_fields(s.parsed):
            try:
                dt, _ = avro.spark_type(f["type"])
            except avro.AvroSchemaError:
                continue
            if f["name"] in out and out[f["name"]] != dt:
                raise ValueError(f"field {f['name']!r} has different types across schemas")
            out.setdefault(f["name"], dt)
    return list(out.items())


FIELD_LIST = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("type", T.StringType()),
]))


def _schema_fields(texts):
    import pandas as pd

    def one(text):
        try:
            parsed = avro.parse_schema(text)
        except avro.AvroSchemaError:
            try:
                raw = json.loads(text)
            except ValueError:
                return []
            if not isinstance(raw, dict) or raw.get("type") != "record":
                return []
            return [{"position": i, "field": f.get("name"),
                     "type": json.dumps(f.get("type"), sort_keys=True)}
                    for i, f in enumerate(raw.get("fields") or []) if isinstance(f, dict)]
        return [{"position": i, "field": f["name"],
                 "type": json.dumps(avro.canonical_type(f["type"]))}
                for i, f in enumerate(avro.record_fields(parsed))]
    return pd.Series([one(t) for t in texts])


def schema_version_diff(registry: DataFrame) -> DataFrame:
    """Top-level fields added, removed or retyped between consecutive versions."""
    ship_package(registry.sparkSession)
    fields_udf = F.pandas_udf(_schema_fields, FIELD_LIST)
    versions = registry.select("subject", "version", "schema").dropDuplicates(["subject", "version"])
    w = Window.partitionBy("subject").orderBy("version")
    pairs = (versions.withColumn("to_version", F.lead("version").over(w))
                     .where(F.col("to_version").isNotNull())
                     .select("subject", F.col("version").alias("from_version"), "to_version"))
    fields = (versions.select("subject", "version",
                              F.explode_outer(fields_udf("schema")).alias("f"))
                      .select("subject", "version", F.col("f.field").alias("field"),
                              F.col("f.type").alias("type"))
                      .where(F.col("field").isNotNull()))
    old = fields.select("subject", F.col("version").alias("from_version"), "field",
                        F.col("type").alias("old_type"))
    new = fields.select("subject", F.col("version").alias("to_version"), "field",
                        F.col("type").alias("new_type"))
    left = pairs.join(old, ["subject", "from_version"])
    right = pairs.join(new, ["subject", "to_version"])
    both = left.join(right, ["subject", "from_version", "to_version", "field"], "full_outer")
    change = (F.when(F.col("old_type").isNull(), F.lit("added"))
               .when(F.col("new_type").isNull(), F.lit("removed"))
               .when(F.col("old_type") != F.col("new_type"), F.lit("type_changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
                .select("subject", "from_version", "to_version", "field", "change"))


# Reference SQL (DuckDB): newest version per subject.
LATEST_SCHEMA_SQL = """
SELECT subject,
       CASE WHEN suffix(subject, '-value') THEN left(subject, length(subject) - 6) END AS topic,
       max(version) AS version, arg_max(id, version) AS id, arg_max(schema, version) AS schema
FROM schema_versions GROUP BY subject
"""
