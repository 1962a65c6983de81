"""Approximate summaries with mergeable sketches.

* Distinct counts use the HyperLogLog sketch aggregate (``hll_sketch_agg``,
  lgConfigK 14: about 0.8% standard error).  Small sets stay in the sketch's
  exact list mode, so counts below a few hundred are exact.  Sketches merge,
  so hourly sketches can be rolled up or combined across runs.
* Quantiles use ``percentile_approx`` with accuracy 10,000 (rank error at
  most 1/10,000 of the group), which returns values that occur in the data.
* Heavy hitters are exact counts with a map-side partial aggregate, kept
  when they reach the requested share of all tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.columns import bucket_start
from eventflow.operators import text
from eventflow.sources.topics import distinct_messages

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def distinct_tokens_per_hour(messages: DataFrame) -> DataFrame:
    texts = text.valid_text(messages).withColumn("hour", bucket_start("timestamp", 3600))
    tokens = text.token_rows(texts, keep=["hour"])
    # Partial aggregation per (hour, token) first shrinks the input to distinct
    # tokens per task before the sketches are built.
    per = tokens.groupBy("hour", text.TOKEN).agg(F.lit(1).alias("one"))
    # The sketch skips empty strings; a fixed prefix keeps every token,
    # including the empty one, distinct and non-empty.
    keyed = F.concat(F.lit("t"), F.col(text.TOKEN))
    return per.groupBy("hour").agg(approx_distinct(keyed).cast("bigint").alias("distinct_tokens"))


def heavy_hitters(tokens: DataFrame, share: float = 0.01) -> DataFrame:
    counts = text.count_tokens(tokens)
    total = counts.agg(F.sum(text.COUNT).alias("t")).withColumn("_k", F.lit(0))
    # ``total`` is a single row, joined to every count on a constant key.
    return (counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
                  .where(F.col(text.COUNT) >= F.lit(share) * F.col("t"))
                  .select(text.TOKEN, text.COUNT))


def length_quantiles_per_hour(messages: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    msgs = distinct_messages(messages).select(
        bucket_start("timestamp", 3600).alias("hour"), F.octet_length("value").alias("len"))
    agg = msgs.groupBy("hour").agg(
        F.percentile_approx("len", list(qs), QUANTILE_ACCURACY).alias("vals"))
    return agg.select("hour", F.posexplode("vals").alias("i", "length")).select(
        "hour", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length").cast("int").alias("length"))
