"""Dense numbering, publishing offsets, sampling and offset scans."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.operators import health
from eventflow.operators.keys import dense_number
from eventflow.plans import record_jobs
from eventflow.sources import topics
from eventflow.sources.tables import read_table


def test_dense_number_equals_row_number(spark, small):
    msgs = read_table(spark, small, "line_messages").select("partition", "offset").distinct()
    got = {(r["partition"], r["offset"]): r["n"] for r in
           dense_number(msgs, ["partition", "offset"], num_partitions=5).collect()}
    w = Window.orderBy("partition", "offset")
    want = {(r["partition"], r["offset"]): r["n"] for r in
            msgs.withColumn("n", F.row_number().over(w)).collect()}
    assert got == want


def test_surrogate_ids_dense_above_max(spark, small):
    out = record_jobs.surrogate_key_job(spark, small).orderBy("partition", "offset").collect()
    m = read_table(spark, small, "loaded_colors").agg(F.max("id")).first()[0]
    assert [r["id"] for r in out] == list(range(m + 1, m + 1 + len(out)))


def test_sample_is_reproducible_and_sized(spark, small):
    msgs = read_table(spark, small, "line_messages")
    a = {(r["partition"], r["offset"]) for r in health.sample_messages(msgs, 0.2, 7).collect()}
    b = {(r["partition"], r["offset"]) for r in health.sample_messages(msgs.repartition(3), 0.2, 7).collect()}
    assert a == b
    n = msgs.select("partition", "offset").distinct().count()
    assert abs(len(a) - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5


def test_offset_range_bounds(spark, small):
    msgs = read_table(spark, small, "line_messages")
    got = topics.offset_range(msgs, "sparktest", {0: 5}, {0: 20})
    part0 = [r["offset"] for r in got.where("partition = 0").collect()]
    assert part0 and min(part0) >= 5 and max(part0) < 20
    assert got.where("partition = 1").count() == msgs.where("partition = 1") \
        .select("offset").distinct().count()
