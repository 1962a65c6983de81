"""Streams split over several files and runs give the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.operators import text
from eventflow.sources.tables import read_table, stream_parquet
from eventflow.sources.topics import MESSAGE_SCHEMA
from eventflow.streaming import token_report as tr
from eventflow.streaming.loads import load_topic


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per offset residue, into ``folder``."""
    for i in range(parts):
        df.where(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1) \
          .write.mode("append").parquet(folder)


def _as_dict(df, key, val):
    return {tuple(r[k] for k in key): r[val] for r in df.collect()}


def test_token_report_restart_equals_batch(spark, small):
    lines = read_table(spark, small, "line_messages")
    run = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{run}/src"
    # Copies of every message in a later file: the stream must count them once.
    _split(lines, src, 2)
    ckpt, out = f"{run}/ckpt", f"{run}/out"
    stream = stream_parquet(spark, src, MESSAGE_SCHEMA, max_files_per_trigger=1)
    tr.token_report_stream(spark, stream, out, ckpt)
    lines.coalesce(1).write.mode("append").parquet(src)
    stream = stream_parquet(spark, src, MESSAGE_SCHEMA, max_files_per_trigger=1)
    tr.token_report_stream(spark, stream, out, ckpt)
    tr.token_report_stream(spark, stream_parquet(spark, src, MESSAGE_SCHEMA), out, ckpt)
    # Intervals are split between the two files, and each still has one report.
    tokens = {}
    for r in text.window_token_counts(lines).collect():
        tokens.setdefault(r["window_start"], {})[r[text.TOKEN]] = r[text.COUNT]
    made = {k: v.collect() for k, v in tr.interval_reports(tr.merged_counts(spark, out)).items()}
    assert sorted(tuple(r) for r in made["totals"]) == sorted((b, sum(c.values())) for b, c in tokens.items())
    assert sorted(tuple(r) for r in made["group_count"]) == sorted((b, t, 1) for b, c in tokens.items() for t in c)
    tops = [(b, i, t.upper()) for b, c in tokens.items()
            for i, t in enumerate(sorted(c, key=str.encode, reverse=True)[:5], 1)]
    assert sorted(tuple(r) for r in made["top_faves"]) == sorted(tops)
    got = _as_dict(tr.whole_topic_counts(spark, out), [text.TOKEN], text.COUNT)
    want = _as_dict(text.token_counts(lines), [text.TOKEN], text.COUNT)
    assert got == want
    per_batch = _as_dict(tr.merged_counts(spark, out), ["batch_start", text.TOKEN], text.COUNT)
    want_batch = _as_dict(text.window_token_counts(lines, 10, "batch_start", None),
                          ["batch_start", text.TOKEN], text.COUNT)
    assert per_batch == want_batch
    outcomes = tr.message_outcomes(spark, out)
    distinct = lines.select("topic", "partition", "offset").distinct().count()
    assert outcomes.count() == distinct
    assert outcomes.select("partition", "offset").distinct().count() == distinct
    metrics = spark.read.parquet(f"{out}/metrics").agg(F.sum("good"), F.sum("rejected")).first()
    assert metrics[0] + metrics[1] == distinct


def test_replay_safe_load_twice_adds_nothing(spark, small):
    run = tempfile.mkdtemp(prefix="stream-test-")
    registry = read_table(spark, small, "schema_versions")
    existing = read_table(spark, small, "loaded_colors")
    topic = f"{small}/record_messages.parquet"
    first = load_topic(spark, topic, registry, f"{run}/t", f"{run}/w", f"{run}/c1",
                       replay_safe=True, existing=existing)
    n_first = first.count()
    second = load_topic(spark, topic, registry, f"{run}/t", f"{run}/w2", f"{run}/c2",
                        replay_safe=True, existing=existing)
    assert second.count() == 0
    ids = [r["id"] for r in first.collect()]
    assert len(set(ids)) == n_first
    top = existing.agg(F.max("id")).first()[0]
    assert n_first == 0 or min(ids) > top
    # Append mode: every valid message again, ids continue above the target.
    again = load_topic(spark, topic, registry, f"{run}/t", f"{run}/w3", f"{run}/c3",
                       replay_safe=False, existing=existing)
    assert again.count() >= n_first
    assert again.agg(F.min("id")).first()[0] > max(ids + [top])


def test_crash_between_write_and_commit(spark, small):
    """A batch that was written before the query failed is neither lost nor repeated."""
    from eventflow.streaming.runner import run_batches, write_batch
    msgs = read_table(spark, small, "record_messages")
    run = tempfile.mkdtemp(prefix="stream-test-")
    _split(msgs, f"{run}/src", 2)
    crash = [True]

    def handle(batch, batch_id):
        write_batch(batch, f"{run}/out", batch_id)
        if crash.pop() if crash else False:
            raise RuntimeError("made-up crash")

    def start():
        stream = stream_parquet(spark, f"{run}/src", MESSAGE_SCHEMA, 1).dropDuplicates(["topic", "partition", "offset"])
        return run_batches(stream, handle, f"{run}/ck")

    with pytest.raises(Exception, match="made-up crash"):
        start()
    start()
    out = spark.read.parquet(f"{run}/out").select("topic", "partition", "offset")
    assert out.count() == out.distinct().count() == msgs.select("topic", "partition", "offset").distinct().count()


def test_leftover_files_are_not_read(spark):
    from eventflow.sources.tables import write_once
    root = tempfile.mkdtemp(prefix="stream-test-") + "/out"
    spark.range(3).write.parquet(f"{root}/_attempt-batch_id-0-abc")
    write_once(spark.range(5), f"{root}/batch_id=0")
    write_once(spark.range(5), f"{root}/batch_id=0")
    assert spark.read.parquet(root).count() == 5


def test_load_goes_on_after_a_crash(spark, small, monkeypatch):
    """Ids stay dense and no message is lost or repeated when a batch fails before or after its rows are written."""
    from eventflow.sources import target
    run = tempfile.mkdtemp(prefix="stream-test-")
    _split(read_table(spark, small, "record_messages"), f"{run}/src", 3)
    registry = read_table(spark, small, "schema_versions")
    write, crashes = target.write_batch_rows, ["before", "after"]

    def failing(path, load, batch_id, rows):
        crash = crashes.pop(0) if crashes else None
        if crash == "before":
            raise RuntimeError("made-up crash")
        write(path, load, batch_id, rows)
        if crash == "after":
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(target, "write_batch_rows", failing)

    def load():
        return load_topic(spark, f"{run}/src", registry, f"{run}/t", f"{run}/w", f"{run}/ck", replay_safe=True)

    for _ in range(2):
        with pytest.raises(Exception, match="made-up crash"):
            load()
    load()
    rows = target.read_rows(spark, f"{run}/t").select("id", "src_partition", "src_offset").collect()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    whole = load_topic(spark, f"{small}/record_messages.parquet", registry, f"{run}/t2", f"{run}/w2", f"{run}/ck2")
    assert {(r.src_partition, r.src_offset) for r in rows} == {(r.src_partition, r.src_offset) for r in whole.collect()}
    assert len(rows) == whole.count()
