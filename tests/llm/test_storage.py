"""Shards and archives: even sizes, groups kept together, exact round trips."""

import hashlib
import zlib
from collections import Counter

from eventflow.llm import sharding, warc


def test_shards_are_even_and_keep_groups(spark):
    texts = [f"text {i}" for i in range(400)] + ["hot"] * 300 + [f"pair {i // 3}" for i in range(300)] + [None, "", "ß" * 1000]
    rows = [(i % 990, t, 5) for i, t in enumerate(texts)]
    out = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 24).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = {}
    for r in out:
        groups.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    # A border between shards cuts one group at most, and the hot group fills several shards.
    assert sum(len(s) - 1 for s in groups.values()) <= 23


def test_no_documents_to_shard(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" * 100
    rows = [(5, "http://a/ b\n", long), (3, "http://b", long), (3, "http://b", long), (8, None, "<p>short"), (9, "u", "<p>short"),
            (10, "u", None), (None, "n", long), (12, "u", "x\r\n\r\ny" * 50000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    index = warc.write_archives(pages, folder)
    records = warc.read_records(index, folder).collect()
    payload = lambda html: (html or "").encode()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in records) == Counter(
        (i, len(payload(h)), hashlib.sha256(payload(h)).hexdigest()) for i, _, h in rows)
    assert {(r.page_id, r.refers_to) for r in records if r.record_type == "revisit"} == {(5, 3), (None, 3)}
    assert all(r.payload is None for r in records if r.record_type == "revisit")
    assert {r.payload for r in records if r.page_id == 12} == {rows[-1][2]}
    some = warc.read_records(index.where("page_id IN (8, 12)"), folder)
    assert sorted(r.page_id for r in some.collect()) == [8, 12]
    assert warc.read_records(warc.write_archives(pages.limit(0), folder), folder).count() == 0
