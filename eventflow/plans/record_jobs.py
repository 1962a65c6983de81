"""Jobs over record topics, the registry and the relational target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.reports import group_count
from eventflow.plans import records
from eventflow.plans.registry import (collect_registry, latest_schema, schema_for_topic,
                                      schema_version_diff)
from eventflow.session import new_run_dir, spread
from eventflow.sources import target
from eventflow.sources.tables import read_table, try_read_parquet
from eventflow.sources.topics import COORDINATES, for_topic

TOPIC_TABLE_FIELDS = ["testing", "favorite_number", "favorite_color", "origin", "test"]


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "record_messages")


def _registry(spark, tables_dir):
    return read_table(spark, tables_dir, "schema_versions")


def decoded_all(spark: SparkSession, tables_dir: str, framing: str = "standard",
                keep_value: bool = False) -> DataFrame:
    return records.decode_messages(_messages(spark, tables_dir), _registry(spark, tables_dir),
                                   framing, fields=TOPIC_TABLE_FIELDS, keep_value=keep_value)


def latest_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_schema(_registry(spark, tables_dir))


def schema_version_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_version_diff(_registry(spark, tables_dir))


def unframe_messages_job(spark: SparkSession, tables_dir: str, framing: str = "standard") -> DataFrame:
    return records.unframe_messages(_messages(spark, tables_dir), framing)


def record_reject_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.reject_report(decoded_all(spark, tables_dir))


def avro_topic_to_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every record topic into one table; rejects are written beside it."""
    decoded = decoded_all(spark, tables_dir, keep_value=True).persist()
    out_dir = out_dir or new_run_dir(spark, "topic-table")
    records.rejects(decoded).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    records.topic_table(decoded, TOPIC_TABLE_FIELDS).write.mode("errorifexists") \
        .partitionBy("topic").parquet(f"{out_dir}/rows")
    decoded.unpersist()
    rows = spark.read.parquet(f"{out_dir}/rows")
    return rows.select("topic", "partition", "offset", "schema_id", *TOPIC_TABLE_FIELDS)


def topic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.topic_table(decoded_all(spark, tables_dir), TOPIC_TABLE_FIELDS)


def group_count_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    rows = topic_rows(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    return group_count(rows, "favorite_color", "favorite_number")


def color_number_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.color_number_stats(topic_rows(spark, tables_dir))


def record_field_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    schemas = collect_registry(_registry(spark, tables_dir))
    return records.field_profile(topic_rows(spark, tables_dir), schemas, TOPIC_TABLE_FIELDS)


def record_version_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.record_version_mix(_messages(spark, tables_dir))


def repair_padded_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.repair_padded_frames(_messages(spark, tables_dir), _registry(spark, tables_dir))


def encode_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = spread(read_table(spark, tables_dir, "color_records"))
    return records.encode_rows(rows, keep=["record_id"])


def record_publish(spark: SparkSession, rows: DataFrame, registry: DataFrame, topic: str,
                   topic_dir: str, rejects_dir: str) -> DataFrame:
    """Publish typed rows as framed Avro messages; returns record_id, topic, value.

    The schema is resolved once, before anything is written; a topic without
    a registered subject fails here, naming the subject.
    """
    from eventflow.sources.publish import append_to_topic
    good, bad, _ = records.publishable(rows, registry, topic)
    bad.write.mode("append").parquet(rejects_dir)
    staged = good.select("record_id", "topic", "value")
    return append_to_topic(spark, staged, topic_dir, order=["record_id"])


def record_publish_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    out = new_run_dir(spark, "record-publish")
    rows = spread(read_table(spark, tables_dir, "color_records"))
    published = record_publish(spark, rows, _registry(spark, tables_dir), topic,
                               f"{out}/topic", f"{out}/rejects")
    return published.select("record_id", "topic", "value")


def record_roundtrip_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    registry = _registry(spark, tables_dir)
    rows = spread(read_table(spark, tables_dir, "color_records").drop("updated_at"))
    good, _, _ = records.publishable(rows, registry, topic)
    decoded = records.decode_published(good.select("record_id", "value"), registry,
                                       keep=["record_id"],
                                       fields=["testing", "favorite_number", "favorite_color"])
    return decoded.where(F.col("reason") == "ok").select(
        "record_id", "testing", "favorite_number", "favorite_color")


def table_create(spark: SparkSession, registry: DataFrame, topic: str, path: str) -> DataFrame:
    """Create the target for ``topic`` when missing, then describe it."""
    if not target.table_exists(spark, path):
        schema = schema_for_topic(registry, topic)
        target.create_table(spark, path, target.columns_for_schema(schema.parsed))
    return target.describe(spark, path)


def table_create_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    return table_create(spark, _registry(spark, tables_dir), topic, new_run_dir(spark, "target"))


def surrogate_key_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    m = records.max_id(read_table(spark, tables_dir, "loaded_colors"))
    return records.surrogate_ids(_messages(spark, tables_dir), m, topic)


def load_reconcile_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    valid = topic_rows(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    return records.load_reconcile(valid, read_table(spark, tables_dir, "loaded_colors"))


def frame_messages_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    """Colour rows encoded under the topic's newest schema and stamped with its id."""
    rows = spread(read_table(spark, tables_dir, "color_records"))
    good, _, schema = records.publishable(rows, _registry(spark, tables_dir), topic)
    return good.select("record_id", F.lit(schema.id).cast("bigint").alias("schema_id"), "value")


def decode_topic_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    """Valid messages of one record topic as typed rows."""
    fields = ["testing", "favorite_number", "favorite_color"]
    decoded = records.decode_messages(for_topic(_messages(spark, tables_dir), topic),
                                      _registry(spark, tables_dir), "standard", fields=fields,
                                      keep_value=False)
    return records.topic_table(decoded, fields)


def flatten_record_job(spark: SparkSession, tables_dir: str, topic: str = "avrofix") -> DataFrame:
    """Decoded records spread over the target's columns, matched by name."""
    rows = decode_topic_job(spark, tables_dir, topic)
    return rows.select("topic", "partition", "offset", "testing", "favorite_color", "favorite_number")


def first_non_null_job(spark: SparkSession, tables_dir: str, fallback: str | None = None) -> DataFrame:
    """Colour of each decoded record, or ``fallback`` when it is null."""
    rows = decode_topic_job(spark, tables_dir)
    fave = F.coalesce(F.col("favorite_color"), F.lit(fallback)) if fallback is not None \
        else F.coalesce(F.col("favorite_color"))
    return rows.select("partition", "offset", fave.alias("favorite_color"))


def _palettes(spark: SparkSession, tables_dir: str, topic: str):
    registry = read_table(spark, tables_dir, "added_schemas")
    messages = for_topic(read_table(spark, tables_dir, "palette_messages"), topic)
    return messages, registry, schema_for_topic(registry, topic)


def nested_topic_load_job(spark: SparkSession, tables_dir: str, topic: str = "palettes") -> DataFrame:
    """A topic of nested records as one typed table with the fields of its newest schema.

    Maps become lists of entries ordered by key.  Rejected messages are written beside the table.
    """
    messages, registry, newest = _palettes(spark, tables_dir, topic)
    out = new_run_dir(spark, "nested-table")
    decoded = records.decode_messages(messages, registry, wanted=newest).persist()
    records.rejects(decoded).write.parquet(f"{out}/rejects")
    columns = [F.array_sort(F.map_entries(n)).alias(n) if dt.typeName() == "map" else F.col(n)
               for n, dt in records.schema_columns(newest)]
    decoded.where("reason = 'ok'").select("partition", "offset", *columns).write.parquet(f"{out}/rows")
    decoded.unpersist()
    return spark.read.parquet(f"{out}/rows")


def topic_schema_upgrade_job(spark: SparkSession, tables_dir: str, topic: str = "palettes") -> DataFrame:
    """A topic rewritten so that every valid message is under the topic's newest schema."""
    messages, registry, newest = _palettes(spark, tables_dir, topic)
    out = new_run_dir(spark, "upgraded-topic")
    done = records.upgrade_messages(messages, registry, newest).persist()
    records.rejects(done).write.parquet(f"{out}/rejects")
    (done.where("reason = 'ok'").select("topic", "partition", "offset", "upgraded", F.col("new_value").alias("value"))
         .write.parquet(f"{out}/topic"))
    done.unpersist()
    return spark.read.parquet(f"{out}/topic").select("partition", "offset", "upgraded", "value")


def replay_rejects(spark: SparkSession, rejected: DataFrame, registry: DataFrame, restored_dir: str,
                   rejects_dir: str) -> DataFrame:
    """Decode messages that were rejected for an unknown schema id once more.

    Records that are valid now are appended to ``restored_dir``, unless an earlier replay has
    done that; the others go to ``rejects_dir`` with their present reason.  Returns every replayed
    message with its outcome and fields.
    """
    fields = TOPIC_TABLE_FIELDS[:4]
    again = rejected.where("reason = 'unknown_schema_id'").withColumnRenamed("rejected_at", "timestamp")
    decoded = records.decode_messages(again, registry, fields=fields).persist()
    restored = decoded.where("reason = 'ok'").select(*COORDINATES, *fields)
    earlier = try_read_parquet(spark, restored_dir)
    if earlier is not None:
        restored = restored.join(earlier.select(COORDINATES), COORDINATES, "left_anti")
    restored.write.mode("append").parquet(restored_dir)
    records.rejects(decoded).write.parquet(rejects_dir)
    return decoded.select(*COORDINATES, F.col("reason").alias("outcome"), *fields)


def dead_letter_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters decoded again with the schemas that were registered after them."""
    out = new_run_dir(spark, "replay")
    registry = _registry(spark, tables_dir).unionByName(read_table(spark, tables_dir, "added_schemas"))
    return replay_rejects(spark, read_table(spark, tables_dir, "dead_letters"), registry,
                          f"{out}/restored", f"{out}/rejects")


# Reference SQL (DuckDB) for the jobs whose result SQL can state.

UNFRAME_MESSAGES_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN unhex(substr(hex(value), 11)) END AS body,
       CASE WHEN octet_length(value) < 5 THEN 'short_header'
            WHEN substr(hex(value), 1, 2) <> '00' THEN 'bad_magic' END AS error
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM record_messages)
"""

RECORD_VERSION_MIX_SQL = """
SELECT topic, date_trunc('hour', "timestamp"::TIMESTAMP) AS hour,
       CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
            THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id,
       count(*) AS messages
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM record_messages)
GROUP BY ALL
"""

SURROGATE_KEY_SQL = """
SELECT "partition", "offset",
       (SELECT coalesce(max(id), 0) FROM loaded_colors)
         + row_number() OVER (ORDER BY "partition", "offset") AS id
FROM (SELECT DISTINCT "partition", "offset" FROM record_messages WHERE topic = 'avrofix')
"""
