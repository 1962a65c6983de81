"""Jobs over stored topics as a whole: health, copies, sampling, scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import health
from eventflow.session import new_run_dir
from eventflow.sources import topics
from eventflow.sources.tables import read_table

TOPIC_TABLES = ["line_messages", "record_messages", "connect_messages"]


def all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three stored topic tables as one message table."""
    frames = [read_table(spark, tables_dir, t).select(*topics.MESSAGE_COLUMNS) for t in TOPIC_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def offset_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.offset_gaps(all_topics(spark, tables_dir))


def replayed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.replayed_rows(all_topics(spark, tables_dir))


def partition_offset_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.partition_offset_summary(all_topics(spark, tables_dir))


def late_messages_job(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    return health.late_messages(all_topics(spark, tables_dir), threshold_seconds)


def message_rate_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.message_rate_per_minute(all_topics(spark, tables_dir))


def sample_messages_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    return health.sample_messages(read_table(spark, tables_dir, "line_messages"), fraction, seed)


def dedupe_messages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the record topic with every coordinate once, into a new folder
    partitioned by topic."""
    out_dir = out_dir or new_run_dir(spark, "deduped-topic")
    health.dedupe_messages(read_table(spark, tables_dir, "record_messages")) \
        .write.mode("errorifexists").partitionBy("topic").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*topics.MESSAGE_COLUMNS)


def message_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of every distinct message of the text topic; the key is dropped."""
    return topics.distinct_messages(read_table(spark, tables_dir, "line_messages")).select("value")


def message_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.message_text(read_table(spark, tables_dir, "line_messages"))


def topic_scan_job(spark: SparkSession, tables_dir: str, topic: str = "sparktest",
                   starts: dict[int, int] | None = None,
                   ends: dict[int, int] | None = None) -> DataFrame:
    """A bounded offset range per partition; by default the whole topic."""
    return topics.offset_range(read_table(spark, tables_dir, "line_messages"), topic, starts, ends)


# Reference SQL (DuckDB) for the topic-health jobs, used by the tests.

ALL_TOPICS_SQL = """
SELECT * FROM line_messages UNION ALL SELECT * FROM record_messages
UNION ALL SELECT * FROM connect_messages
"""

def consumer_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that wait for the text topic's drain or for the record topics' loads."""
    columns = ["topic", "partition", "offset", "timestamp"]
    messages = [read_table(spark, tables_dir, t).select(columns) for t in ("line_messages", "record_messages")]
    commits = [read_table(spark, tables_dir, t) for t in ("drain_commits", "load_commits")]
    return health.consumer_lag(messages[0].unionByName(messages[1]), commits[0].unionByName(commits[1]))


CONSUMER_LAG_SQL = """
WITH stored AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM line_messages
                UNION SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM record_messages),
     last AS (SELECT topic, "partition", arg_max(last_offset, batch_id) AS committed_offset
              FROM (SELECT * FROM drain_commits UNION ALL SELECT * FROM load_commits) GROUP BY ALL),
     joined AS (SELECT *, coalesce("offset" > committed_offset, true) AS waits
                FROM stored LEFT JOIN last USING (topic, "partition"))
SELECT topic, "partition", committed_offset, max("offset") AS end_offset,
       count(*) FILTER (waits) AS lag, min("timestamp") FILTER (waits) AS waiting_since
FROM joined GROUP BY topic, "partition", committed_offset
"""

OFFSET_GAPS_SQL = f"""
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM ({ALL_TOPICS_SQL})))
WHERE prev IS NOT NULL AND "offset" > prev + 1
"""

PARTITION_OFFSET_SUMMARY_SQL = f"""
SELECT topic, "partition",
       count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS duplicates,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM ({ALL_TOPICS_SQL})
GROUP BY ALL
"""

LATE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(m) - epoch_us("timestamp")) / 1000000.0 AS lateness_s
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ({ALL_TOPICS_SQL})))
WHERE epoch_us(m) - epoch_us("timestamp") > 60000000
"""

MESSAGE_RATE_PER_MINUTE_SQL = f"""
SELECT topic, "partition", date_trunc('minute', "timestamp"::TIMESTAMP) AS minute,
       count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ({ALL_TOPICS_SQL}))
GROUP BY ALL
"""

REPLAYED_ROWS_SQL = f"""
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", timestampType)) = 1 AS same
FROM ({ALL_TOPICS_SQL})
GROUP BY ALL
HAVING count(*) > 1
"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") *
FROM line_messages WHERE topic = 'sparktest'
"""

MESSAGE_TEXT_SQL = """
SELECT topic, "partition", "offset", try(decode(key)) AS key_text,
       try(decode(value)) AS value_text, try(decode(value)) IS NOT NULL AS valid
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_messages)
"""

MESSAGE_VALUES_SQL = """
SELECT value FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_messages)
"""

DEDUPE_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", "timestamp", timestampType
FROM record_messages
ORDER BY topic, "partition", "offset", value, "timestamp"
"""
