"""Avro codec and framing against known byte strings."""

import json

import pytest
from pyspark.sql import functions as F

from eventflow.functions import avro
from eventflow.functions.framing import frame, unframe
from eventflow.plans import records
from eventflow.plans.registry import COLOR_RECORD_SCHEMA, RegisteredSchema, latest_schema

# Colour records and their Avro bodies as written by the Apache Avro Java library.
GOLDEN = [
    ("avrobytes", 1, "green", "126176726F62797465730002000A677265656E"),
    ("test-", 10, "yellow", "0A746573742D0014000C79656C6C6F77"),
    ("test-", None, "red", "0A746573742D020006726564"),
    ("test-", 7, None, "0A746573742D000E02"),
    ("", None, None, "000202"),
    ("o'k", -1, "grün", "066F276B0001000A6772C3BC6E"),
    ("x", 2147483647, "", "027800FEFFFFFF0F0000"),
    ("x", -2147483648, "", "027800FFFFFFFF0F0000"),
]
ROWS_SCHEMA = "record_id bigint, testing string, favorite_number int, favorite_color string"


@pytest.fixture(scope="module")
def golden_rows(spark):
    return spark.createDataFrame([(i, t, n, c) for i, (t, n, c, _) in enumerate(GOLDEN)], ROWS_SCHEMA)


def test_encode_matches_golden_bytes(spark, golden_rows):
    out = records.encode_rows(golden_rows, keep=["record_id"]).orderBy("record_id").collect()
    assert [r["body"].hex().upper() for r in out] == [g[3] for g in GOLDEN]
    assert all(r["error"] is None for r in out)


def test_encode_null_in_required_field(spark):
    df = spark.createDataFrame([(1, None, 3, "red")], ROWS_SCHEMA)
    r = records.encode_rows(df, keep=["record_id"]).first()
    assert r["body"] is None and r["error"] == "null_in_required_field"


def test_decoder_reads_golden_and_rejects_bad_bodies():
    schema = avro.parse_schema(COLOR_RECORD_SCHEMA)
    dec = avro.record_decoder(schema, ["testing", "favorite_number", "favorite_color"])
    for t, n, c, hexbody in GOLDEN:
        assert dec(bytes.fromhex(hexbody)) == ([t, n, c], None)
    assert dec(bytes.fromhex("1261"))[1] == "malformed_body"
    assert dec(bytes.fromhex("027804"))[1] == "malformed_body"
    assert dec(bytes.fromhex("000202FF"))[1] == "trailing_bytes"


def test_invalid_schema_rejected():
    bad = json.dumps({"namespace": "record", "type": "record", "name": "DefaultEventRecord",
                      "fields": [{"name": "test", "type": "string", "default": None}]})
    with pytest.raises(avro.AvroSchemaError):
        avro.parse_schema(bad)


def test_framing_headers(spark):
    df = spark.createDataFrame([(1, bytes.fromhex("AB")), (258, bytes.fromhex("AB"))], "id bigint, body binary")
    got = [r[0].hex() for r in df.select(frame("id", "body")).collect()]
    assert got == ["0000000001ab", "0000000102ab"]
    padded = spark.createDataFrame([(bytes.fromhex("0000000001000000ab"),), (bytes.fromhex("0000000002010000"),),
                                    (bytes.fromhex("01000000"),)], "value binary")
    parts = unframe("value", "padded")
    rows = padded.select(parts["schema_id"], parts["body"], parts["error"]).collect()
    assert rows[0][0] == 1 and rows[0][1] == b"\xab" and rows[0][2] is None
    assert rows[1][0] == 258 and rows[1][1] == b""
    assert rows[2][2] == "short_header" and rows[2][0] is None
    std = spark.createDataFrame([(bytes.fromhex("0100000001ab"),)], "value binary")
    sp = unframe("value", "standard")
    assert std.select(sp["error"]).first()[0] == "bad_magic"


def test_roundtrip_through_spark_decoder(spark, golden_rows):
    reg = {1: RegisteredSchema(1, COLOR_RECORD_SCHEMA, avro.parse_schema(COLOR_RECORD_SCHEMA), None)}
    enc = records.encode_rows(golden_rows, keep=["record_id"])
    framed = enc.select("record_id", F.lit(1).cast("bigint").alias("schema_id"), F.col("body"),
                        F.lit(None).cast("string").alias("error"))
    fields = [("testing", avro.spark_type("string")[0]), ("favorite_number", avro.spark_type(["int", "null"])[0]),
              ("favorite_color", avro.spark_type(["string", "null"])[0])]
    out = records.decode_bodies(framed, reg, fields).orderBy("record_id").collect()
    assert [(r["testing"], r["favorite_number"], r["favorite_color"]) for r in out] == \
        [(t, n, c) for t, n, c, _ in GOLDEN]
    assert {r["reason"] for r in out} == {"ok"}


def test_unknown_id_and_invalid_schema_reasons(spark):
    bad_text = '{"type": "record", "name": "L", "fields": [{"name": "test", "type": "string", "default": null}]}'
    reg = {5: RegisteredSchema(5, bad_text, None, "invalid default")}
    df = spark.createDataFrame([(5, b"\x00", None), (999, b"\x00", None)],
                               "schema_id bigint, body binary, error string")
    out = {r["schema_id"]: r["reason"] for r in records.decode_bodies(df, reg, []).collect()}
    assert out == {5: "invalid_schema", 999: "unknown_schema_id"}


def test_latest_version_wins_over_highest_id(spark):
    rows = [("colors-value", 1, 1, "a"), ("colors-value", 2, 258, "b"),
            ("notes-value", 1, 7, "c"), ("notes-value", 2, 1, "d")]
    reg = spark.createDataFrame(rows, "subject string, version int, id int, schema string")
    got = {r["topic"]: r["id"] for r in latest_schema(reg).collect()}
    assert got == {"colors": 258, "notes": 1}


def test_non_record_schema_reads_one_value():
    dec = avro.record_decoder(avro.parse_schema('{"type": "string"}'), ["testing"])
    assert dec(bytes.fromhex("0A68656C6C6F")) == ([None], None)
    assert dec(bytes.fromhex("0A68656C6C6F00"))[1] == "trailing_bytes"
    assert dec(bytes.fromhex("0A6865"))[1] == "malformed_body"
