"""Running a streaming query batch by batch until the available input is used."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventflow.sources.tables import write_once


def run_id(spark: SparkSession) -> str:
    """The id of the streaming query that handles the current batch.

    It is stored in the query's checkpoint: a restart keeps it, and a fresh
    checkpoint gets a new one even at the path of an old one.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_folder(spark: SparkSession, root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/run={run_id(spark)}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write the current query's batch below ``root``, once however often it is replayed."""
    write_once(df, batch_folder(df.sparkSession, root, batch_id), fmt)


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """What ``write_batch`` has stored of the current query's batch."""
    return spark.read.parquet(batch_folder(spark, root, batch_id))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, interval: str | None = None,
                name: str | None = None):
    """Start ``stream`` with ``foreachBatch(handle)`` and a checkpoint.

    With ``available_now`` the query processes what is present at start
    (respecting per-trigger limits) and stops; otherwise it fires every
    ``interval`` until stopped, and the started query is returned.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval or "10 seconds").start()


def persisted(df: DataFrame):
    """Context manager that persists a batch and always releases it."""
    from contextlib import contextmanager

    @contextmanager
    def _ctx():
        df.persist()
        try:
            yield df
        finally:
            df.unpersist()
    return _ctx()
