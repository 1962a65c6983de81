"""File-backed topics in Spark's message layout.

A topic table holds the columns Spark's Kafka source produces: ``key binary,
value binary, topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``.  A message is identified by (topic, partition, offset);
an at-least-once writer may have stored the same message more than once.

The same reader options would address a live Kafka cluster through
``format("kafka")``; ``kafka_reader_options`` builds them, but this code path
only runs where the Kafka connector is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDINATES = ["topic", "partition", "offset"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message coordinate.

    Copies written by an at-least-once sink are equal rows, so any one copy
    stands for the message.  The shuffle is hash-partitioned on all three
    coordinates, so a busy topic partition is still spread over many tasks,
    and AQE sizes the partitions.  A small batch input (fewer partitions than
    cores) is instead hash-partitioned into one partition per core, which
    the deduplication reuses: the per-message work that follows, such as
    decoding, then keeps its parallelism instead of being coalesced into one
    task.
    """
    if not messages.isStreaming:
        cores = messages.sparkSession.sparkContext.defaultParallelism
        if messages.rdd.getNumPartitions() < cores:
            messages = messages.repartition(cores, *COORDINATES)
    return messages.dropDuplicates(COORDINATES)


def for_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.where(F.col("topic") == F.lit(topic))


def message_text(messages: DataFrame) -> DataFrame:
    """Key and value bytes as text; values that are not valid UTF-8 give null."""
    value_str = F.col("value").cast("string")
    valid = F.is_valid_utf8(value_str)
    return distinct_messages(messages).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key_text"),
        F.when(valid, value_str).alias("value_text"),
        valid.alias("valid"),
    )


def offset_range(messages: DataFrame, topic: str | None = None,
                 starts: dict[int, int] | None = None,
                 ends: dict[int, int] | None = None) -> DataFrame:
    """Bounded scan of a topic: per partition, start (inclusive) to end (exclusive).

    Bounds are literal predicates on ``partition``/``offset`` so they reach the
    Parquet scan as pushed filters.
    """
    df = for_topic(messages, topic)
    for part, start in (starts or {}).items():
        df = df.where((F.col("partition") != F.lit(part)) | (F.col("offset") >= F.lit(start)))
    for part, end in (ends or {}).items():
        df = df.where((F.col("partition") != F.lit(part)) | (F.col("offset") < F.lit(end)))
    return distinct_messages(df).select(*MESSAGE_COLUMNS)


def kafka_reader_options(bootstrap: str, topic: str, starting: str = "earliest",
                         ending: str | None = None) -> dict[str, str]:
    """Options for ``spark.read(Stream).format("kafka")`` on a live cluster."""
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": topic,
            "startingOffsets": starting}
    if ending is not None:
        opts["endingOffsets"] = ending
    return opts
