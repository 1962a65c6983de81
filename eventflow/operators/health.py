"""Health checks over stored topics: copies, gaps, late and sampled messages.

All of these are aggregates or windows keyed on (topic, partition, ...).  A
window ordered by offset within one topic partition would put a whole,
possibly very busy, partition into one task, so the offset-ordered checks
below are built from aggregates over offset ranges instead: offsets are
bucketed into fixed-size blocks, each block is summarized on its own, and a
small per-block table carries what crosses block borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.functions.columns import bucket_start
from eventflow.sources.topics import COORDINATES, MESSAGE_COLUMNS, distinct_messages

# Offsets per block for the offset-ordered checks; blocks are the unit of
# parallelism inside one topic partition.
OFFSET_BLOCK = 1 << 16


def replayed_rows(messages: DataFrame) -> DataFrame:
    """Coordinates stored more than once, with copy counts and whether all copies agree."""
    row = F.struct(F.col("key"), F.col("value"), F.col("timestamp"), F.col("timestampType"))
    return (messages.groupBy(*COORDINATES)
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.min(row).alias("lo"), F.max(row).alias("hi"))
                    .where(F.col("copies") > 1)
                    .select(*COORDINATES, "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("same")))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition, the stored messages after the offset that its last commit names.

    The last commit is that of the highest batch, even where an earlier one reached
    further.  Without a commit all messages wait.
    """
    stored = messages.groupBy(*COORDINATES).agg(F.min("timestamp").alias("timestamp"))
    # One row per topic partition.
    last = commits.groupBy("topic", "partition").agg(F.max_by("last_offset", "batch_id").alias("committed_offset"))
    waits = F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset"))
    return (stored.join(F.broadcast(last), ["topic", "partition"], "left").groupBy("topic", "partition")
                  .agg(F.first("committed_offset").alias("committed_offset"), F.max("offset").alias("end_offset"),
                       F.count_if(waits).alias("lag"), F.min(F.when(waits, F.col("timestamp"))).alias("waiting_since")))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per coordinate; among differing copies the smallest value
    (unsigned byte order), then the earliest timestamp wins."""
    best = F.min(F.struct(F.col("value"), F.col("timestamp"), F.col("key"),
                          F.col("timestampType"))).alias("m")
    return (messages.groupBy(*COORDINATES).agg(best)
                    .select(F.col("m.key").alias("key"), F.col("m.value").alias("value"),
                            "topic", "partition", "offset",
                            F.col("m.timestamp").alias("timestamp"),
                            F.col("m.timestampType").alias("timestampType")))


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, extra copies, offset and time extremes.

    Two aggregation levels: per coordinate (copies) then per partition, both
    with map-side partial aggregation.
    """
    per_msg = (messages.groupBy(*COORDINATES)
                       .agg(F.count(F.lit(1)).alias("rows"),
                            F.min("timestamp").alias("tmin"), F.max("timestamp").alias("tmax")))
    return (per_msg.groupBy("topic", "partition")
                   .agg(F.count(F.lit(1)).alias("messages"),
                        (F.sum("rows") - F.count(F.lit(1))).alias("duplicates"),
                        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                        F.min("tmin").alias("min_ts"), F.max("tmax").alias("max_ts")))


def _blocked(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive stored offsets of each partition.

    Inside a block, a window partitioned by (topic, partition, block) finds the
    previous offset; each block's first offset is paired with the last offset
    of the nearest earlier non-empty block through a small per-block summary.
    """
    offs = _blocked(messages.select(*COORDINATES).distinct())
    key = ["topic", "partition", "block"]
    w = Window.partitionBy(*key).orderBy("offset")
    inner = (offs.withColumn("prev", F.lag("offset").over(w))
                 .where(F.col("prev").isNotNull())
                 .select("topic", "partition", "prev", "offset"))
    blocks = offs.groupBy(*key).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    wb = Window.partitionBy("topic", "partition").orderBy("block")
    across = (blocks.withColumn("prev", F.lag("last").over(wb))
                    .where(F.col("prev").isNotNull())
                    .select("topic", "partition", "prev", F.col("first").alias("offset")))
    pairs = inner.unionByName(across)
    return (pairs.where(F.col("offset") > F.col("prev") + 1)
                 .select("topic", "partition",
                         (F.col("prev") + 1).alias("gap_start"),
                         (F.col("offset") - 1).alias("gap_end"),
                         (F.col("offset") - F.col("prev") - 1).alias("missing")))


def late_messages(messages: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages whose create time is more than ``threshold`` before the latest
    create time of any earlier offset in the same topic partition.

    The running maximum is computed per offset block with a window, and the
    maximum of all earlier blocks is added from a small per-block table.
    """
    msgs = _blocked(distinct_messages(messages).select(*COORDINATES, "timestamp"))
    key = ["topic", "partition", "block"]
    w = (Window.partitionBy(*key).orderBy("offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    inner = msgs.withColumn("m_in", F.max("timestamp").over(w))
    blocks = msgs.groupBy(*key).agg(F.max("timestamp").alias("bmax"))
    wb = (Window.partitionBy("topic", "partition").orderBy("block")
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = blocks.withColumn("m_before", F.max("bmax").over(wb)).drop("bmax")
    joined = inner.join(carry, key, "left")
    m = F.greatest(F.col("m_in"), F.col("m_before"))
    lateness = (F.unix_micros(m) - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (joined.withColumn("lateness_s", lateness)
                  .where(F.col("lateness_s") > F.lit(float(threshold_seconds)))
                  .select("topic", "partition", "offset", "timestamp", "lateness_s"))


def message_rate_per_minute(messages: DataFrame) -> DataFrame:
    msgs = distinct_messages(messages)
    return (msgs.groupBy("topic", "partition", bucket_start("timestamp", 60).alias("minute"))
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes")))


def sample_messages(messages: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of distinct messages, decided by a hash of the coordinates.

    The decision depends only on (seed, topic, partition, offset), so it is
    reproducible whatever the partitioning, and independent of the content.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in COORDINATES])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return (messages.where(u < F.lit(float(fraction)))
                    .dropDuplicates(COORDINATES)
                    .select(*MESSAGE_COLUMNS))
