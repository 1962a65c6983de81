"""Avro encoding by column expressions: bits of floats, nested types, and published reports."""

import json
import random
import struct

from pyspark.sql import functions as F

from eventflow.functions import avro
from eventflow.streaming import jobs, token_report

NESTED = """{"type": "record", "name": "R", "fields": [
  {"name": "tags", "type": {"type": "array", "items": ["null", "string"]}},
  {"name": "sizes", "type": {"type": "map", "values": "double"}},
  {"name": "inner", "type": ["null", {"type": "record", "name": "I", "fields": [
    {"name": "x", "type": "float"}, {"name": "ok", "type": "boolean"}]}]}]}"""


def _java(spark, schema, body):
    """The record as the Avro Java library reads it."""
    lib = spark._jvm.org.apache.avro
    reader = lib.generic.GenericDatumReader(lib.Schema.Parser().parse(schema))
    return json.loads(reader.read(None, lib.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)).toString())


def test_bits_of_floats(spark):
    rng = random.Random(1)
    doubles = [0.0, -0.0, float("inf"), float("-inf"), float("nan"), 5e-324, 2.0 ** -1022, 1.7976931348623157e308]
    for e in range(-1074, 1024, 7):
        doubles += [2.0 ** e, -(2.0 ** e) * (2 - 2 ** -52), 2.0 ** e * (1 + 2 ** -52)]
    doubles += [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(500)]
    doubles = [x if x == x else float("nan") for x in doubles]
    floats = [struct.unpack("<f", rng.randbytes(4))[0] for _ in range(500)] + [2.0 ** e for e in range(-149, 128)] + [-0.0, float("inf")]
    floats = [x if x == x else float("nan") for x in floats]
    for values, kind, form in ((doubles, "double", "<d"), (floats, "float", "<f")):
        rows = spark.createDataFrame([(x,) for x in values], f"x {kind}")
        for r in rows.select("x", avro.encode_value(kind, F.col("x")).alias("b")).collect():
            assert bytes(r.b) == struct.pack(form, r.x), r.x


def test_nested_values_match_the_java_reader(spark):
    rows = [(["a", None, "é"], {"k": 1.5, "": -2.25}, (0.5, True)), ([], {}, None), (["x"] * 200, {"z": 1e300}, (-1.0, False))]
    df = spark.createDataFrame(rows, "tags array<string>, sizes map<string,double>, inner struct<x float, ok boolean>")
    body, error = avro.encode_record(avro.parse_schema(NESTED), {c: F.col(c) for c in df.columns})
    for r in df.select("*", body.alias("body"), error.alias("error")).collect():
        assert r.error is None
        assert _java(spark, NESTED, r.body) == {"tags": r.tags, "sizes": r.sizes, "inner": r.inner and r.inner.asDict()}


def test_nested_nulls_are_errors(spark):
    df = spark.createDataFrame([([], {"k": None}, None), ([], {}, (1.0, None)), (None, {}, None)],
                               "tags array<string>, sizes map<string,double>, inner struct<x float, ok boolean>")
    body, error = avro.encode_record(avro.parse_schema(NESTED), {c: F.col(c) for c in df.columns})
    rows = df.select(body.alias("body"), error.alias("error")).collect()
    assert [r.body for r in rows] == [None] * 3
    assert [r.error for r in rows] == ["value_outside_schema"] * 2 + ["null_in_required_field"]


def test_published_reports_hold_the_interval_reports(spark, small):
    published = jobs.report_publish_job(spark, small).collect()
    counts, totals, faves = {}, {}, {}
    for r in jobs.token_report_job(spark, small).collect():
        counts.setdefault(r.batch_start, {})[r.favorite_color] = r.num
    for r in jobs.token_report_top_faves_job(spark, small).orderBy("batch_start", "position").collect():
        faves.setdefault(r.batch_start, []).append(r.fave)
    assert len(published) == len(counts)
    for r in published[:40]:
        assert bytes(r.value[:5]) == b"\0" + (500).to_bytes(4, "big")
        record, own = _java(spark, token_report.REPORT_SCHEMA, r.value[5:]), counts[r.batch_start]
        assert record["total"] == sum(own.values()) and record["faves"] == faves[r.batch_start]
        assert {k: v["num"] for k, v in record["counts"].items()} == own
        assert all(v["num"] > 0 and abs(v["share"] - v["num"] / record["total"]) < 1e-6 for v in record["counts"].values())
