"""Passing each message of a topic on once, by the ranges of offsets already seen.

What a stream has to remember is one row for each gapless run of offsets, not one for each
message: runs that touch are merged after every batch.  A copy is recognised however late it
comes, and so is an original that arrives after younger messages.  The ranges are kept in a
record of the stream's batches (``ledger``), so none of this is state of the streaming query.

A message is compared with the ranges in a window over its block of offsets.  A busy
topic partition is thereby spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.streaming.ledger import add_entry, read_entry
from eventflow.streaming.runner import persisted, run_batches

RANGES = "topic string, partition int, first bigint, last bigint"
#: Offsets are compared in blocks of two to this power.
BLOCK_BITS = 18

_BLOCK = ["topic", "partition", "_block"]


def _in_blocks(messages: DataFrame) -> DataFrame:
    """``messages`` with their place in the partition (a missing offset comes before all others) and its block."""
    place = F.coalesce(F.col("offset"), F.lit(-1)).cast("bigint")
    return messages.withColumn("_place", place).withColumn("_block", F.shiftright("_place", BLOCK_BITS))


def unseen(messages: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """``messages`` that lie in none of ``ranges``, one row for each topic, partition and offset."""
    rows = _in_blocks(messages).withColumn("_end", F.lit(None).cast("bigint"))
    if ranges is not None:
        blocks = F.explode(F.sequence(F.shiftright("first", BLOCK_BITS), F.shiftright("last", BLOCK_BITS)))
        start = F.greatest("first", F.shiftleft("_block", BLOCK_BITS))
        rows = rows.unionByName(ranges.withColumn("_block", blocks).select(
            "topic", "partition", start.alias("_place"), "_block", F.col("last").alias("_end")), allowMissingColumns=True)
    ordered = Window.partitionBy(*_BLOCK).orderBy("_place", F.col("_end").desc_nulls_last())
    covered = F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    compared = rows.select("*", covered.alias("_covered"), F.lag("_place").over(ordered).alias("_previous"))
    new = (F.col("_end").isNull() & (F.col("_covered").isNull() | (F.col("_place") > F.col("_covered")))
           & ~F.col("_place").eqNullSafe(F.col("_previous")))
    return compared.where(new).select(*messages.columns)


def offset_runs(messages: DataFrame) -> DataFrame:
    """The gapless runs of offsets (topic, partition, first, last) within each block."""
    places = _in_blocks(messages.select("topic", "partition", "offset"))
    run = F.col("_place") - F.dense_rank().over(Window.partitionBy(*_BLOCK).orderBy("_place"))
    return (places.withColumn("_run", run).groupBy(*_BLOCK, "_run")
                  .agg(F.min("_place").alias("first"), F.max("_place").alias("last"))
                  .select("topic", "partition", "first", "last"))


def _joined(ranges: DataFrame, within: list[str]) -> DataFrame:
    """``ranges`` with those made one that touch or overlap and are alike in the columns ``within``."""
    ordered = Window.partitionBy(*within).orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= before + 1, 0).otherwise(1)
    return (ranges.withColumn("_starts", starts).withColumn("_range", F.sum("_starts").over(ordered.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow)))
                .groupBy(*within, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range"))


def merged_ranges(*parts: DataFrame | None) -> DataFrame:
    """All ranges of ``parts``, with those that touch or overlap made one.

    They are cut at the borders of blocks and joined within each block first.  Only what then reaches
    a border can go on in the next block, so no task has to hold all ranges of a topic partition.
    """
    known = [p.select("topic", "partition", "first", "last") for p in parts if p is not None]
    rows = known[0]
    for more in known[1:]:
        rows = rows.unionByName(more)
    start, end = F.shiftleft("_block", BLOCK_BITS), F.shiftleft(F.col("_block") + 1, BLOCK_BITS) - 1
    blocks = F.explode(F.sequence(F.shiftright("first", BLOCK_BITS), F.shiftright("last", BLOCK_BITS)))
    pieces = rows.withColumn("_block", blocks).select(
        "topic", "partition", "_block", F.greatest("first", start).alias("first"), F.least("last", end).alias("last"))
    inner = (F.col("first") > start) & (F.col("last") < end)
    return (_joined(_joined(pieces, _BLOCK).withColumn("_block", F.when(inner, F.col("_block"))), _BLOCK)
            .select("topic", "partition", "first", "last"))


def each_once(handle: Callable[[DataFrame, int], None], record: str) -> Callable[[DataFrame, int], None]:
    """``handle`` for batches from which all that the same query has passed on before is left out.

    The ranges are recorded after ``handle`` has written the batch.  A batch that is
    replayed after a crash in between is compared with the same ranges again.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if read_entry(spark, record, batch_id) is not None:
            return
        seen = read_entry(spark, record, own=True)
        with persisted(unseen(batch, seen)) as fresh:
            handle(fresh, batch_id)
            add_entry(merged_ranges(seen, offset_runs(fresh)), record, batch_id)

    return run


def run_each_once(messages: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True):
    """``run_batches`` with every message handled once; its ranges are kept beside the checkpoint."""
    return run_batches(messages, each_once(handle, f"{checkpoint.rstrip('/')}_seen"), checkpoint, available_now)
