"""Streaming jobs run to completion over the stored tables.

Each job streams a stored table (a new checkpoint per run replays it from
the start), lets the stream write its outputs, and returns the written
result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import reports
from eventflow.operators.text import COUNT, TOKEN
from eventflow.session import new_run_dir
from eventflow.sources import target
from eventflow.sources.publish import append_to_topic
from eventflow.sources.tables import read_table, stream_parquet, stream_table, table_path
from eventflow.sources.topics import MESSAGE_SCHEMA
from eventflow.plans import text_jobs
from eventflow.plans.registry import COLOR_RECORD_SCHEMA
from eventflow.streaming import relay, token_report as tr
from eventflow.streaming.loads import SRC, load_topic


def _token_report_run(spark: SparkSession, tables_dir: str, runs: int = 1) -> str:
    out = new_run_dir(spark, "token-report")
    for _ in range(runs):
        stream = stream_table(spark, tables_dir, "line_messages")
        tr.token_report_stream(spark, stream, f"{out}/out", f"{out}/checkpoint")
    return f"{out}/out"


def token_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every 10-second interval; the intervals' reports are written beside them."""
    out = _token_report_run(spark, tables_dir)
    tr.merged_counts(spark, out).write.parquet(f"{out}/intervals")
    counts = spark.read.parquet(f"{out}/intervals")
    for name, report in tr.interval_reports(counts).items():
        report.write.parquet(f"{out}/reports/{name}")
    return counts


def token_report_top_faves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = tr.merged_counts(spark, _token_report_run(spark, tables_dir))
    return reports.top_values_per_group(counts, "batch_start", 5)


def token_report_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = tr.merged_counts(spark, _token_report_run(spark, tables_dir))
    return reports.totals_per_group(counts, "batch_start")


def report_publish_job(spark: SparkSession, tables_dir: str, schema_id: int = 500, topic: str = "token-reports") -> DataFrame:
    """Publish each interval's token report to a results topic as one record; returns the published values."""
    out = _token_report_run(spark, tables_dir)
    tr.report_messages(tr.merged_counts(spark, out), schema_id).write.parquet(f"{out}/published")
    values = spark.read.parquet(f"{out}/published")
    append_to_topic(spark, values.withColumn("topic", F.lit(topic)), f"{out}/{topic}", ["batch_start"])
    return values


def batch_preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    counts = tr.merged_counts(spark, _token_report_run(spark, tables_dir))
    return reports.head_per_group(counts, "batch_start", n)


def cumulative_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.cumulative_counts(tr.merged_counts(spark, _token_report_run(spark, tables_dir)))


def isolate_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.message_outcomes(spark, _token_report_run(spark, tables_dir))


def resume_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs on one checkpoint: the second resumes and adds nothing."""
    return tr.whole_topic_counts(spark, _token_report_run(spark, tables_dir, runs=2)).select(TOKEN, COUNT)


def stream_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream-dedupe")
    relay.dedupe_stream(stream_table(spark, tables_dir, "record_messages"),
                        f"{out}/out", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/out").select("topic", "partition", "offset", "timestamp", "value")


def topic_drain_job(spark: SparkSession, tables_dir: str, topic: str = "sparktest") -> DataFrame:
    out = new_run_dir(spark, "topic-drain")
    return relay.drain(spark, table_path(tables_dir, "line_messages"), topic,
                       f"{out}/out", f"{out}/checkpoint")


def line_source_job(spark: SparkSession, tables_dir: str, topic: str = "connect-test") -> DataFrame:
    out = new_run_dir(spark, "line-source")
    return relay.line_source(spark, stream_table(spark, tables_dir, "relay_lines"), topic,
                             f"{out}/topic", f"{out}/checkpoint", wrap=False)


def file_relay_source_job(spark: SparkSession, tables_dir: str, topic: str = "connect-test") -> DataFrame:
    out = new_run_dir(spark, "relay-source")
    return relay.line_source(spark, stream_table(spark, tables_dir, "relay_lines"), topic,
                             f"{out}/topic", f"{out}/checkpoint", wrap=True)


def file_relay_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "relay-sink")
    relay.envelope_sink(stream_table(spark, tables_dir, "connect_messages"),
                        f"{out}/out", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/out/lines_table").select("partition", "offset", "line")


def post_capture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "post-capture")
    return relay.post_capture(spark, stream_table(spark, tables_dir, "post_lines"),
                              ["data science"], ["en"], "captured_posts",
                              f"{out}/out", f"{out}/checkpoint")


def post_stream_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "post-stream")
    relay.post_counts_stream(stream_table(spark, tables_dir, "post_lines"),
                             f"{out}/out", f"{out}/checkpoint")
    return relay.post_counts(spark, f"{out}/out")


def _record_load(spark: SparkSession, tables_dir: str, replay_safe: bool, runs: int = 1) -> DataFrame:
    out = new_run_dir(spark, "record-load")
    registry = read_table(spark, tables_dir, "schema_versions")
    existing = read_table(spark, tables_dir, "loaded_colors")
    appended = None
    for _ in range(runs):
        rows = load_topic(spark, table_path(tables_dir, "record_messages"), registry,
                          f"{out}/target", f"{out}/work", f"{out}/checkpoint",
                          replay_safe=replay_safe, existing=existing)
        appended = rows if appended is None else appended.unionByName(rows)
    return appended


def record_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every valid message of the topic to the target."""
    return _record_load(spark, tables_dir, replay_safe=False)


def record_load_replay_safe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert only messages whose coordinates the target does not hold yet."""
    return _record_load(spark, tables_dir, replay_safe=True)


def topic_to_table_job(spark: SparkSession, tables_dir: str, topic: str = "colors") -> DataFrame:
    """Load a record topic into a table with the columns of the topic's newest schema."""
    out = new_run_dir(spark, "topic-load")
    rows = load_topic(spark, table_path(tables_dir, "record_messages"), read_table(spark, tables_dir, "schema_versions"),
                      f"{out}/target", f"{out}/work", f"{out}/checkpoint", topic, follow_schema=True)
    return rows.drop("src_topic")


def evolving_table_load_job(spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = ("colors", "notes")) -> DataFrame:
    """Load record topics into a stored table that gains a column for every field it lacks; returns the whole table."""
    out = new_run_dir(spark, "evolving-load")
    target.store_table(f"{out}/target", read_table(spark, tables_dir, "loaded_colors"), SRC)
    for topic in topics:
        load_topic(spark, table_path(tables_dir, "record_messages"), read_table(spark, tables_dir, "schema_versions"),
                   f"{out}/target", f"{out}/work-{topic}", f"{out}/checkpoint-{topic}", topic, add_fields=True)
    rows = target.read_rows(spark, f"{out}/target")
    own = [c for c in rows.columns if c not in ("id", "loaded_at", "load", "batch_id", *SRC)]
    return rows.select(*own, *SRC)


def headerless_load_job(spark: SparkSession, tables_dir: str, topic: str = "avrobare",
                        schema: str = COLOR_RECORD_SCHEMA) -> DataFrame:
    """Load a topic whose values are records without a header, all under one given schema."""
    out = new_run_dir(spark, "headerless-load")
    return load_topic(spark, table_path(tables_dir, "bare_messages"), None, f"{out}/target", f"{out}/work",
                      f"{out}/checkpoint", topic, schema=schema, existing=read_table(spark, tables_dir, "loaded_colors"))


def relay_roundtrip_job(spark: SparkSession, tables_dir: str, topic: str = "connect-test") -> DataFrame:
    """Every relay line sent through the envelope source and sink, compared with what comes out."""
    out = new_run_dir(spark, "relay-roundtrip")
    relay.line_source(spark, stream_table(spark, tables_dir, "relay_lines"), topic, f"{out}/topic",
                      f"{out}/source-checkpoint", wrap=True)
    relay.envelope_sink(stream_parquet(spark, f"{out}/topic", MESSAGE_SCHEMA), f"{out}/sink", f"{out}/sink-checkpoint")
    place = ["partition", "offset"]
    sent = spark.read.parquet(f"{out}/topic_published").select("file", "line_no", *place)
    received = spark.read.parquet(f"{out}/sink/lines_table").select(*place, F.col("line").alias("received"))
    lines = read_table(spark, tables_dir, "relay_lines")
    return (lines.join(sent.join(received, place, "left"), ["file", "line_no"], "left")
                 .select("file", "line_no", F.octet_length("line").cast("bigint").alias("sent_bytes"), "received",
                         F.coalesce(F.col("received") == F.col("line"), F.lit(False)).alias("same")))


def topic_publish_job(spark: SparkSession, tables_dir: str, partitions: int = 10) -> DataFrame:
    """Publish relay lines into the text topic after each partition's current end."""
    out = new_run_dir(spark, "topic-publish")
    lines = read_table(spark, tables_dir, "relay_lines")
    existing = read_table(spark, tables_dir, "line_messages").where("topic = 'sparktest'")
    rows = lines.select("file", "line_no", F.col("line").cast("binary").alias("value"),
                        F.lit("sparktest").alias("topic"))
    placed = append_to_topic(spark, rows, f"{out}/topic", ["file", "line_no"], partitions, existing)
    return placed.select("file", "line_no", "partition", "offset", "value")


def topic_stream_job(spark: SparkSession, tables_dir: str, topic: str = "sparktest") -> DataFrame:
    """Subscribe to the text topic as a stream; every message passes once."""
    out = new_run_dir(spark, "topic-stream")
    stream = stream_table(spark, tables_dir, "line_messages").where(F.col("topic") == F.lit(topic))
    relay.pass_through(stream, f"{out}/out", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/out").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def line_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the text topic's valid values to text files and read the lines back."""
    out = new_run_dir(spark, "line-sink")
    relay.text_sink(stream_table(spark, tables_dir, "line_messages"), f"{out}/lines", f"{out}/checkpoint")
    return relay.read_lines(spark, f"{out}/lines")


def json_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay lines wrapped in the connector envelope and unwrapped again."""
    lines = read_table(spark, tables_dir, "relay_lines")
    wrapped = lines.select("file", "line_no", "line", relay.envelope(F.col("line")).alias("value"))
    return relay.unwrap_envelopes(wrapped).select(
        "file", "line_no", "value", F.col("line").alias("payload"), "reason")


def batch_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interval's reports in one table: its total, distinct tokens and top five."""
    parts = tr.interval_reports(tr.merged_counts(spark, _token_report_run(spark, tables_dir)))
    top = parts["top_faves"].groupBy("batch_start").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "fave"))), lambda t: t["fave"]).alias("top_faves"))
    tokens = parts["group_count"].groupBy("batch_start").agg(F.count(F.lit(1)).alias("tokens"))
    return parts["totals"].join(tokens, "batch_start").join(top, "batch_start")


# Reference SQL (DuckDB) for what the streams write once all input is used.

DISTINCT_VALID_TEXT_SQL = text_jobs.DISTINCT_VALID_TEXT_SQL

TOKEN_REPORT_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, "timestamp"::TIMESTAMP) AS batch_start,
       tok AS favorite_color, count(*) AS num
FROM (SELECT "timestamp", unnest(string_split(text, ' ')) AS tok FROM ({DISTINCT_VALID_TEXT_SQL}))
GROUP BY ALL
"""

TOKEN_REPORT_TOTALS_SQL = f"""
SELECT batch_start, CAST(sum(num) AS BIGINT) AS total FROM ({TOKEN_REPORT_SQL}) GROUP BY batch_start
"""

BATCH_PREVIEW_SQL = f"""
SELECT batch_start, position, favorite_color, num
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY batch_start
                                        ORDER BY num DESC, favorite_color ASC) AS INTEGER) AS position
      FROM ({TOKEN_REPORT_SQL}))
WHERE position <= 10
"""

CUMULATIVE_TOKEN_COUNTS_SQL = f"""
SELECT batch_start, favorite_color, num,
       CAST(sum(num) OVER (PARTITION BY favorite_color ORDER BY batch_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM ({TOKEN_REPORT_SQL})
"""

ISOLATE_ERRORS_SQL = """
SELECT "partition", "offset", try(decode(value)) IS NOT NULL AS good,
       CASE WHEN try(decode(value)) IS NULL THEN 'invalid_utf8' END AS reason
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_messages
      WHERE topic = 'sparktest')
"""

RESUME_STREAM_SQL = text_jobs.TOKEN_COUNTS_SQL

STREAM_DEDUPE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
FROM record_messages
"""

TOPIC_DRAIN_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
FROM line_messages WHERE topic = 'sparktest'
"""

TOPIC_STREAM_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") *
FROM line_messages WHERE topic = 'sparktest'
"""

LINE_SOURCE_SQL = """
SELECT file, line_no, encode(line) AS value FROM relay_lines
"""
