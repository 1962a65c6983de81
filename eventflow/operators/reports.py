"""Reports over a token count table ``(favorite_color, num)``.

These are the three per-batch reports of the token report (top values, group
counts, total) plus the equality filter, each usable on any count table.
Ordering is by the token itself in UTF-8 byte order (Spark's binary string
order), not by its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.operators.text import COUNT, TOKEN


def filter_equals(counts: DataFrame, value: str | None, column: str = TOKEN) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; a null value keeps nothing."""
    if value is None:
        return counts.where(F.lit(False))
    return counts.where(F.col(column) == F.lit(value))


def global_sum(counts: DataFrame, column: str = COUNT, alias: str = "total") -> DataFrame:
    """Exactly one row holding the sum of ``column`` (null on empty input)."""
    return counts.agg(F.sum(column).cast("bigint").alias(alias))


def top_values(counts: DataFrame, n: int = 5, column: str = TOKEN) -> DataFrame:
    """The n greatest distinct values, descending, then upper-cased as ``fave``.

    Planned as a single TakeOrderedAndProject: each task keeps its own top n,
    and only n rows per task reach the final merge.
    """
    top = (counts.select(column).distinct()
                 .orderBy(F.col(column).desc_nulls_last()).limit(n))
    w = Window.orderBy(F.col(column).desc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      F.upper(F.coalesce(F.col(column))).alias("fave"))


def top_values_per_group(counts: DataFrame, group: str, n: int = 5,
                         column: str = TOKEN) -> DataFrame:
    """``top_values`` within each value of ``group`` (e.g. per batch)."""
    w = Window.partitionBy(group).orderBy(F.col(column).desc_nulls_last())
    ranked = (counts.select(group, column).distinct()
                    .withColumn("position", F.row_number().over(w).cast("int")))
    return (ranked.where(F.col("position") <= n)
                  .select(group, "position", F.upper(F.coalesce(F.col(column))).alias("fave")))


def group_count(rows: DataFrame, key: str = TOKEN, counted: str = "favorite_number",
                alias: str = "count") -> DataFrame:
    """Per ``key`` (null is its own group): rows with a non-null ``counted``."""
    return rows.groupBy(key).agg(F.count(counted).alias(alias))


def batch_sql(counts: DataFrame, query: str, view: str = "count") -> DataFrame:
    """Expose ``counts`` as temp view ``view`` and run ``query`` in its session."""
    counts.createOrReplaceTempView(view)
    return counts.sparkSession.sql(query)


def head_per_group(counts: DataFrame, group: str, n: int = 10) -> DataFrame:
    """The n rows with the highest count per group, ties by token ascending."""
    w = Window.partitionBy(group).orderBy(F.col(COUNT).desc(), F.col(TOKEN).asc())
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
                  .where(F.col("position") <= n)
                  .select(group, "position", TOKEN, COUNT))


def totals_per_group(counts: DataFrame, group: str) -> DataFrame:
    return counts.groupBy(group).agg(F.sum(COUNT).cast("bigint").alias("total"))
