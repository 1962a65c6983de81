"""The token report's counts and reports on small hand-made batches."""

import datetime as dt

from eventflow.operators import reports, text
from eventflow.sources.topics import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 11, 2, 0, 0, 1)
T1 = dt.datetime(2026, 11, 2, 0, 0, 11)


def _messages(spark, values, copy_of_first=False):
    rows = [(None, v, "sparktest", 0, i, ts, 0) for i, (v, ts) in enumerate(values)]
    if copy_of_first:
        rows.append(rows[0])
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_batch_counts_reset_and_reports(spark):
    msgs = _messages(spark, [(b"red green red", T0), (b"yellow red", T0),
                             (b"green  Red", T1), (b"", T1)], copy_of_first=True)
    counts = text.window_token_counts(msgs, 10, "batch_start", None)
    got = {(r["batch_start"], r["favorite_color"]): r["num"] for r in counts.collect()}
    b0, b1 = dt.datetime(2026, 11, 2, 0, 0, 0), dt.datetime(2026, 11, 2, 0, 0, 10)
    assert got == {(b0, "red"): 3, (b0, "green"): 1, (b0, "yellow"): 1,
                   (b1, "green"): 1, (b1, "Red"): 1, (b1, ""): 2}
    faves = reports.top_values_per_group(counts, "batch_start").orderBy("batch_start", "position").collect()
    assert [r["fave"] for r in faves if r["batch_start"] == b0] == ["YELLOW", "RED", "GREEN"]
    assert [r["fave"] for r in faves if r["batch_start"] == b1] == ["GREEN", "RED", ""]
    totals = {r["batch_start"]: r["total"] for r in reports.totals_per_group(counts, "batch_start").collect()}
    assert totals == {b0: 5, b1: 4}


def test_invalid_utf8_is_left_out_and_sum_matches_spaces(spark):
    msgs = _messages(spark, [(b"a b", T0), (b"\xff\xfe", T0), (b" ", T0)])
    counts = text.token_counts(msgs)
    assert reports.global_sum(counts).first()["total"] == 2 + 2
    assert text.invalid_text(msgs).count() == 1


def test_filter_equals_exact_and_null(spark):
    counts = spark.createDataFrame([("yellow", 2), ("Yellow", 1), ("yellow ", 1)], "favorite_color string, num bigint")
    assert [r[0] for r in reports.filter_equals(counts, "yellow").collect()] == ["yellow"]
    assert reports.filter_equals(counts, None).count() == 0


def test_global_sum_of_empty_is_null(spark):
    empty = spark.createDataFrame([], "favorite_color string, num bigint")
    rows = reports.global_sum(empty).collect()
    assert len(rows) == 1 and rows[0]["total"] is None


def test_top_values_upper_after_sort(spark):
    counts = spark.createDataFrame([("straße", 1), ("b", 1), ("", 1)], "favorite_color string, num bigint")
    got = [r["fave"] for r in reports.top_values(counts).orderBy("position").collect()]
    assert got == ["STRASSE", "B", ""]


def test_group_count_counts_non_null(spark):
    rows = spark.createDataFrame([("red", 1), ("red", None), (None, None), (None, 2)],
                                 "favorite_color string, favorite_number int")
    got = {r[0]: r[1] for r in reports.group_count(rows).collect()}
    assert got == {"red": 1, None: 1}


def test_sliding_windows_sum_to_six_per_token(spark):
    msgs = _messages(spark, [(b"red", T0)])
    rows = text.sliding_token_counts(msgs).collect()
    assert len(rows) == 6 and all(r["num"] == 1 for r in rows)
    assert all(r["window_start"] <= T0 < r["window_end"] for r in rows)
