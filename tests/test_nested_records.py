"""Nested Avro records and loads that follow a topic's schema."""

import json

from pyspark.sql import functions as F

from eventflow.functions import avro
from eventflow.plans import posts, record_jobs
from eventflow.plans.registry import COLOR_RECORD_SCHEMA, collect_registry
from eventflow.sources.tables import read_table
from eventflow.streaming import jobs as stream_jobs

NESTED = {"type": "record", "name": "shelf", "fields": [
    {"name": "weights", "type": {"type": "array", "items": "double"}},
    {"name": "tags", "type": {"type": "map", "values": ["null", "long"]}},
    {"name": "owner", "type": ["null", {"type": "record", "name": "owner", "fields": [
        {"name": "name", "type": "string"}, {"name": "share", "type": "float"}]}]},
]}
VALUES = [[1.5, -0.0, 1e300], [("b", None), ("ä", -2**63), ("", 2**63 - 1)], {"name": "Zoë", "share": 0.25}]


def java_reencoded(spark, schema_text, body):
    """The body that the Avro Java library writes after reading ``body``."""
    lib = spark._jvm.org.apache.avro
    schema = lib.Schema.Parser().parse(schema_text)
    record = lib.generic.GenericDatumReader(schema).read(
        None, lib.io.DecoderFactory.get().binaryDecoder(bytearray(body), None))
    out = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = lib.io.EncoderFactory.get().binaryEncoder(out, None)
    lib.generic.GenericDatumWriter(schema).write(record, encoder)
    encoder.flush()
    return bytes(out.toByteArray())


def test_nested_record_round_trip_and_java_reader(spark):
    schema = avro.parse_schema(json.dumps(NESTED))
    names = [f["name"] for f in NESTED["fields"]]
    for values in (VALUES, [[], [], None]):
        body = avro.record_encoder(schema)(values)
        assert avro.record_decoder(schema, names)(body) == (values, None)
        again = java_reencoded(spark, json.dumps(NESTED), body)
        # The library may order a map's entries differently.
        decoded, error = avro.record_decoder(schema, names)(again)
        assert error is None and dict(decoded[1]) == dict(values[1]) and decoded[::2] == values[::2]
        assert avro.record_decoder(schema, names)(body[:-1])[1] == avro.MALFORMED
        assert avro.record_decoder(schema, names)(body + b"\0")[1] == avro.TRAILING


def test_blocks_with_sizes_and_oversized_numbers():
    longs = avro.parse_schema('{"type":"record","name":"r","fields":[{"name":"a","type":{"type":"array","items":"long"}}]}')
    decode = avro.record_decoder(longs, ["a"])
    assert decode(b"\x03\x04\x02\x04\x02\x06\x00") == ([[1, 2, 3]], None)  # two items with a size, then one
    assert decode(b"\x02" + b"\xff" * 9 + b"\x7f\x00") == ([None], avro.MALFORMED)  # more than 64 bits


def test_records_fitted_to_a_newer_schema():
    def record(*fields):
        return avro.parse_schema(json.dumps({"type": "record", "name": "r", "fields": list(fields)}))
    a, wide = {"name": "a", "type": "int"}, {"name": "a", "type": "long"}
    new, bare = {"name": "n", "type": ["null", "string"], "default": None}, {"name": "n", "type": "string"}
    assert avro.fitted_decoder(record(a), record(new, wide))(b"\x06") == ([None, 3], None)
    assert avro.fitted_decoder(record(a, bare), record(a))(b"\x06\x02x") == ([3], None)
    assert avro.fitted_decoder(record(a), record(a, bare))(b"\x06")[1] == avro.MISSING_FIELD
    assert avro.fitted_decoder(record(wide), record(a))(b"\x06")[1] == avro.OTHER_TYPE
    assert avro.fitted_decoder(record(new), record(bare))(b"\x00")[1] == avro.NULL_IN_REQUIRED


def test_upgraded_topic_decodes_to_the_loaded_table(spark, small):
    rows = {(r["partition"], r["offset"]): r for r in record_jobs.nested_topic_load_job(spark, small).collect()}
    upgraded = record_jobs.topic_schema_upgrade_job(spark, small).collect()
    assert len(upgraded) == len(rows) > 0
    schemas = collect_registry(read_table(spark, small, "added_schemas"))
    newest = schemas[int.from_bytes(upgraded[0]["value"][1:5], "big")]
    assert {bytes(r["value"][:5]) for r in upgraded} == {b"\0" + newest.id.to_bytes(4, "big")}
    assert {r["upgraded"] for r in upgraded} == {True, False}
    names = [f["name"] for f in avro.record_fields(newest.parsed)]
    for r in upgraded:
        values, error = avro.record_decoder(newest.parsed, names)(bytes(r["value"][5:]))
        loaded = rows[r["partition"], r["offset"]].asDict(recursive=True)
        assert error is None
        for name, value in zip(names, values):
            got = loaded[name]
            if name == "labels":
                value, got = sorted(value, key=lambda kv: kv[0].encode()), [(e["key"], e["value"]) for e in got]
            assert got == value, name


def test_topic_load_keeps_fields_that_only_newer_records_have(spark, small):
    loaded = stream_jobs.topic_to_table_job(spark, small)
    valid = record_jobs.decoded_all(spark, small).where("reason = 'ok' AND topic = 'colors'")
    fields = ["partition", "offset", "testing", "favorite_number", "favorite_color", "origin"]
    got = loaded.select(F.col("src_partition"), F.col("src_offset"), *fields[2:])
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, valid.select(fields).collect())))
    assert loaded.where("origin IS NOT NULL").count() > 0
    assert loaded.select("id").distinct().count() == loaded.count()


def test_headerless_load_takes_exactly_the_bodies_that_decode(spark, small):
    decode = avro.record_decoder(avro.parse_schema(COLOR_RECORD_SCHEMA), ["testing", "favorite_color", "favorite_number"])
    raw = {(r["partition"], r["offset"]): bytes(r["value"]) for r in read_table(spark, small, "bare_messages").collect()}
    expected = {k: tuple(v) for k, (v, error) in ((k, decode(b)) for k, b in raw.items()) if error is None}
    loaded = stream_jobs.headerless_load_job(spark, small).collect()
    assert len(loaded) == len(expected) < len(raw)
    assert {(r["src_partition"], r["src_offset"]): tuple(r)[1:4] for r in loaded} == expected


def test_second_replay_restores_nothing_twice(spark, small, tmp_path):
    registry = read_table(spark, small, "schema_versions").unionByName(read_table(spark, small, "added_schemas"))
    letters = read_table(spark, small, "dead_letters")
    for run in range(2):
        outcomes = record_jobs.replay_rejects(spark, letters, registry, f"{tmp_path}/restored", f"{tmp_path}/left-{run}")
    restored = spark.read.parquet(f"{tmp_path}/restored")
    assert restored.count() == outcomes.where("outcome = 'ok'").count() > 0
    assert spark.read.parquet(f"{tmp_path}/left-1").count() == outcomes.where("outcome <> 'ok'").count()


def test_relay_returns_every_line_unchanged(spark, small):
    rows = stream_jobs.relay_roundtrip_job(spark, small)
    assert rows.count() == rows.where("same").count() == read_table(spark, small, "relay_lines").count()


def test_phrase_companions_against_counting_by_hand(spark):
    # Posts made up for this test.
    rows = [("en", "Data science, science and tea"), ("en", "tea"), ("en", "science of DATA"), ("de", "data science tea"),
            ("en", None), ("en", "and so on"), (None, "data science")]
    found = posts.phrase_companions(spark.createDataFrame(rows, "lang string, text string"), "data science", ["en"])
    got = {r["word"]: (r["together"], r["posts"], r["lift"]) for r in found.collect()}
    assert got == {"and": (1, 2, 1.0), "tea": (1, 2, 1.0), "of": (1, 1, 2.0)}
    assert posts.phrase_companions(spark.createDataFrame(rows, "lang string, text string"), "green", ["en"]).count() == 0
