"""Approximate summaries against exact computations."""

import math

from pyspark.sql import functions as F

from eventflow.functions.columns import bucket_start
from eventflow.operators import text
from eventflow.plans import post_jobs, text_jobs
from eventflow.sources.tables import read_table
from eventflow.sources.topics import distinct_messages


def test_distinct_tokens_within_error(spark, mid):
    approx = {r["hour"]: r["distinct_tokens"] for r in text_jobs.approx_distinct_tokens_job(spark, mid).collect()}
    texts = text.valid_text(read_table(spark, mid, "line_messages")).withColumn(
        "hour", bucket_start("timestamp", 3600))
    exact = {r["hour"]: r["n"] for r in text.token_rows(texts, keep=["hour"]).groupBy("hour")
             .agg(F.countDistinct(text.TOKEN).alias("n")).collect()}
    assert set(approx) == set(exact)
    for h, n in exact.items():
        assert approx[h] == n if n < 100 else abs(approx[h] - n) <= 0.05 * n


def test_distinct_authors_within_error(spark, mid):
    approx = {r["hour"]: r["authors"] for r in post_jobs.approx_distinct_authors_job(spark, mid).collect()}
    p = post_jobs.deduped(spark, mid).where("user_id is not null and created_at is not null")
    exact = {r["hour"]: r["n"] for r in p.groupBy(bucket_start("created_at", 3600).alias("hour"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for h, n in exact.items():
        assert approx[h] == n if n < 100 else abs(approx[h] - n) <= 0.05 * n


def test_length_quantiles_rank_error(spark, mid):
    got = text_jobs.approx_line_length_quantiles_job(spark, mid).collect()
    msgs = distinct_messages(read_table(spark, mid, "line_messages")).select(
        bucket_start("timestamp", 3600).alias("hour"), F.octet_length("value").alias("len"))
    lengths = {}
    for r in msgs.collect():
        lengths.setdefault(r["hour"], []).append(r["len"])
    assert len(got) == 3 * len(lengths)
    for r in got:
        values = sorted(lengths[r["hour"]])
        n = len(values)
        lo, hi = math.floor((r["q"] - 0.01) * n), math.ceil((r["q"] + 0.01) * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["length"]]
        assert ranks and any(lo <= k <= hi for k in ranks), (r, n)


def test_heavy_hitters_exact_membership(spark, mid):
    counts = {r[0]: r[1] for r in text_jobs.token_counts_job(spark, mid).collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in text_jobs.approx_top_tokens_job(spark, mid).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.009 * total and abs(c - counts[t]) <= 0.001 * total for t, c in got.items())
