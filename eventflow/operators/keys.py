"""Dense, ordered numbering of rows without a single-task window.

``row_number()`` over a window without ``partitionBy`` (or partitioned by a
handful of topic partitions) puts all rows of a group into one task.  Here
rows are range-partitioned on (group, order) columns, each task numbers its
own rows, and a small table of per-task counts (one row per task and group,
so its size is bounded by the number of tasks plus groups) supplies how many
rows of the same group precede each task.  The numbered rows are
checkpointed to the shared folder first, so task contents cannot change
between the counting pass and the numbering pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.session import shuffle_partitions, work_dir


def dense_number(df: DataFrame, order: list[str], group: list[str] | None = None,
                 alias: str = "n", num_partitions: int | None = None,
                 descending: bool = False) -> DataFrame:
    """Add ``alias``: 1, 2, 3, ... within each ``group``, following ``order``
    (ascending, nulls first; or descending, nulls last).

    ``order`` (with ``group``) must identify rows uniquely for the result to be
    deterministic.
    """
    group = group or []
    spark = df.sparkSession
    work_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    sort = [F.col(k).asc_nulls_first() for k in group] + [
        F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first() for k in order]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    tagged = ranged.withColumn("_task", pid).withColumn("_local", local).checkpoint(eager=True)
    counts = tagged.groupBy("_task", *group).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    w = (Window.partitionBy(*group).orderBy("_task")
               .rowsBetween(Window.unboundedPreceding, -1)) if group else \
        Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    # One row per (task, group): bounded by tasks + groups, so it is broadcast.
    numbered = tagged.join(F.broadcast(starts.drop("_rows")), ["_task", *group])
    return (numbered.withColumn(alias, F.col("_before") + F.col("_local") - F.col("_first") + 1)
                    .drop("_task", "_local", "_first", "_before"))
