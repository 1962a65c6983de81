"""The token report stream over a text topic.

Messages are read as a stream in the topic's message layout.  Copies of a
message (same coordinates) are dropped by the ranges of offsets already seen,
so a copy arriving in a later micro-batch is still dropped.  Each micro-batch then

* sets aside values that are not valid UTF-8 (reject table with coordinates,
  raw value and reason) and records accepted coordinates,
* counts tokens per 10-second interval of the message timestamp,
* writes a metrics row with good and rejected counts.

Counts per interval are kept as per-batch partial counts and summed when
read, so an interval split over several micro-batches (late messages, any
split of the input) still gives the counts of the whole interval.  The
interval's three reports (top five, group counts, total) are made from these sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.functions import avro
from eventflow.functions.columns import bucket_start, is_valid_utf8, utf8_text
from eventflow.functions.framing import frame
from eventflow.operators import reports, text
from eventflow.sources.topics import COORDINATES, for_topic
from eventflow.streaming.once import run_each_once
from eventflow.streaming.runner import write_batch

BATCH_SECONDS = 10.0


@dataclass
class ReportPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def token_report_stream(spark: SparkSession, messages_stream: DataFrame, out_dir: str,
                        checkpoint: str, topic: str | None = "sparktest",
                        batch_seconds: float = BATCH_SECONDS, available_now: bool = True):
    """Run the token report; outputs land in folders under ``out_dir``."""
    paths = ReportPaths(out_dir)
    stream = for_topic(messages_stream, topic).select(*COORDINATES, "value", "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = is_valid_utf8("value")
        rejected = batch.where(~valid).select(
            "partition", "offset", "value", F.lit("invalid_utf8").alias("reason"))
        write_batch(rejected, paths.rejects, batch_id)
        good = batch.where(valid)
        write_batch(good.select("partition", "offset"), paths.accepted, batch_id)
        tokens = good.select(bucket_start("timestamp", batch_seconds).alias("batch_start"),
                             F.explode(F.split(utf8_text("value"), " ", -1)).alias(text.TOKEN))
        counts = text.count_tokens(tokens, by=["batch_start"])
        write_batch(counts, paths.counts, batch_id)
        metrics = batch.agg(F.count(F.when(valid, 1)).alias("good"),
                            F.count(F.when(~valid, 1)).alias("rejected"))
        write_batch(metrics, paths.metrics, batch_id)

    return run_each_once(stream, handle, checkpoint, available_now)


def merged_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """batch_start, favorite_color, num summed over all micro-batches."""
    parts = spark.read.parquet(ReportPaths(out_dir).counts)
    return (parts.groupBy("batch_start", text.TOKEN)
                 .agg(F.sum(text.COUNT).cast("bigint").alias(text.COUNT)))


def interval_reports(counts: DataFrame, n_top: int = 5) -> dict[str, DataFrame]:
    """The top-five, group-count and total report of every interval in ``counts``."""
    groups = counts.groupBy("batch_start", text.TOKEN).agg(F.count(text.COUNT).alias("count"))
    return {"top_faves": reports.top_values_per_group(counts, "batch_start", n_top), "group_count": groups,
            "totals": reports.totals_per_group(counts, "batch_start")}


#: One interval's report as other consumers read it.
REPORT_SCHEMA = """{"type": "record", "name": "TokenReport", "fields": [
  {"name": "batch_start", "type": "long"},
  {"name": "total", "type": "long"},
  {"name": "faves", "type": {"type": "array", "items": "string"}},
  {"name": "counts", "type": {"type": "map", "values": {"type": "record", "name": "TokenCount", "fields": [
    {"name": "num", "type": "long"}, {"name": "share", "type": "float"}]}}}]}"""


def report_messages(counts: DataFrame, schema_id: int, n_top: int = 5) -> DataFrame:
    """batch_start and value: each interval's whole report as one framed record of ``REPORT_SCHEMA``.

    batch_start is in milliseconds in the record; counts are in byte order of their tokens, each with its
    share of the total.  A record holds all distinct tokens of its interval, so an interval must fit in one message.
    """
    num = F.struct(text.TOKEN, text.COUNT)
    per = (counts.groupBy("batch_start").agg(F.sum(text.COUNT).alias("total"), F.sort_array(F.collect_list(num)).alias("tokens")))
    share = lambda t: (t[text.COUNT] / F.col("total")).cast("float")
    entry = lambda t: F.struct(t[text.TOKEN], F.struct(t[text.COUNT].alias("num"), share(t).alias("share")))
    greatest = F.slice(F.reverse("tokens"), 1, n_top)
    body, _ = avro.encode_record(avro.parse_schema(REPORT_SCHEMA), {
        "batch_start": F.unix_millis("batch_start"), "total": F.col("total"),
        "faves": F.transform(greatest, lambda t: F.upper(t[text.TOKEN])),
        "counts": F.map_from_entries(F.transform("tokens", entry))})
    return per.select("batch_start", frame(F.lit(schema_id), body).alias("value"))


def whole_topic_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return (merged_counts(spark, out_dir).groupBy(text.TOKEN)
            .agg(F.sum(text.COUNT).cast("bigint").alias(text.COUNT)))


def message_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """partition, offset, good, reason for every message the stream has seen."""
    paths = ReportPaths(out_dir)
    good = spark.read.parquet(paths.accepted).select(
        "partition", "offset", F.lit(True).alias("good"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(paths.rejects).select(
        "partition", "offset", F.lit(False).alias("good"), "reason")
    return good.unionByName(bad)


def cumulative_counts(counts: DataFrame) -> DataFrame:
    """Per interval and token: count in the interval and running total up to it.

    The window is per token over interval rows that are already aggregated,
    so its groups grow with the number of intervals, not with messages.
    """
    w = (Window.partitionBy(text.TOKEN).orderBy("batch_start")
               .rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("batch_start", text.TOKEN, text.COUNT,
                         F.sum(text.COUNT).over(w).cast("bigint").alias("running"))
