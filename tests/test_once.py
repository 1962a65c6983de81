"""Offset ranges against sets of offsets, over made-up batches with copies, gaps and latecomers."""

import random
import re
import tempfile
from pathlib import Path

from eventflow.sources.tables import stream_parquet
from eventflow.sources.topics import MESSAGE_SCHEMA
from eventflow.streaming import once
from eventflow.streaming.once import merged_ranges, offset_runs, unseen

BLOCK = 1 << once.BLOCK_BITS


def _places(df):
    return sorted((r.topic or "", r.partition, -1 if r.offset is None else r.offset) for r in df.collect())


def test_ranges_agree_with_sets_of_offsets(spark):
    chance = random.Random(5)
    ranges, known = None, set()
    for start in (0, BLOCK - 20, 10, 2 * BLOCK - 5):
        rows = [(chance.choice(["a", None]), chance.choice([0, 1]), start + chance.randrange(40), b"x") for _ in range(90)]
        rows += [("a", 0, None, b"no offset"), ("a", 0, BLOCK - 1, b"x"), ("a", 0, BLOCK, b"x")]
        batch = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
        fresh = unseen(batch, ranges)
        places = {(t or "", p, -1 if o is None else o) for t, p, o, _ in rows}
        assert _places(fresh) == sorted(places - known)
        assert fresh.where("value IS NULL").isEmpty() and fresh.columns == batch.columns
        known |= places
        merged = [tuple(r) for r in merged_ranges(ranges, offset_runs(fresh)).collect()]
        assert {(t or "", p, o) for t, p, a, b in merged for o in range(a, b + 1)} == known
        assert len(merged) == sum((t, p, o - 1) not in known for t, p, o in known)
        ranges = spark.createDataFrame(merged, once.RANGES)


def test_a_range_over_many_blocks_covers_each_of_them(spark):
    ranges = spark.createDataFrame([("a", 0, 5, 3 * BLOCK)], once.RANGES)
    batch = spark.createDataFrame([("a", 0, o) for o in (4, 5, BLOCK, 2 * BLOCK + 7, 3 * BLOCK, 3 * BLOCK + 1)],
                                  "topic string, partition int, offset long")
    assert [o for _, _, o in _places(unseen(batch, ranges))] == [4, 3 * BLOCK + 1]


def test_a_stream_keeps_one_range_for_a_gapless_partition(spark):
    run = tempfile.mkdtemp(prefix="once-test-")
    got = []
    for offsets in (range(0, 50), range(100, 150), range(40, 110), range(0, 150)):
        rows = [(None, b"x", "t", 0, o, None, 0) for o in offsets]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/src")
        once.run_each_once(stream_parquet(spark, f"{run}/src", MESSAGE_SCHEMA),
                           lambda b, i: got.extend(r.offset for r in b.collect()), f"{run}/ck")
    assert sorted(got) == list(range(150))
    last = max(p.name for p in Path(f"{run}/ck_seen").iterdir() if p.name[0] not in "._")
    assert [tuple(r) for r in spark.read.parquet(f"{run}/ck_seen/{last}").collect()] == [("t", 0, 0, 149)]


def test_ranges_of_a_partition_are_merged_in_many_tasks(spark):
    ranges = spark.createDataFrame([("a", 0, 1, 2)], once.RANGES)
    plan = merged_ranges(ranges, ranges)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and all("_block" in k for k in keys)
