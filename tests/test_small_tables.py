"""Jobs over small tables that the test makes up, with results known by hand."""

import tempfile

import pytest

from eventflow.plans import record_jobs, text_jobs
from eventflow.sources.tables import read_table
from eventflow.sources.topics import MESSAGE_SCHEMA


@pytest.fixture
def tables(spark, small):
    """A text topic and a record topic of made-up messages beside the given schemas."""
    root = tempfile.mkdtemp(prefix="small-tables-")
    registry = read_table(spark, small, "schema_versions")
    registry.write.parquet(f"{root}/schema_versions.parquet")
    number = registry.where("subject = 'avrofix-value'").orderBy("version", ascending=False).first()["id"]
    head = b"\x00" + number.to_bytes(4, "big")
    # A text, then a number and a colour, each after the number of its type: 0 for a value, 1 (written 2) for null.
    bodies = [b"\x02a\x00\x0e\x00\x06red", b"\x00\x02\x02", b"\x04bc\x00\x01\x02", b"\x02a\x02\x00\x00"]
    for name, topic, values in (("record_messages", "avrofix", [head + b for b in bodies]),
                                ("line_messages", "sparktest", [b"red Red", "red grün".encode(), b"\xff"])):
        rows = [(None, v, topic, 0, i, None, 0) for i, v in enumerate(values)]
        spark.createDataFrame([*rows, rows[0]], MESSAGE_SCHEMA).write.parquet(f"{root}/{name}.parquet")
    return root


def test_upper_case_keeps_tokens_apart(spark, tables):
    assert {tuple(r) for r in text_jobs.upper_case_job(spark, tables).collect()} == {
        ("red", "RED", 2), ("Red", "RED", 1), ("grün", "GRÜN", 1)}


def test_records_are_flattened_by_name(spark, tables):
    rows = record_jobs.flatten_record_job(spark, tables).select("offset", "testing", "favorite_color", "favorite_number")
    assert sorted(tuple(r) for r in rows.collect()) == [
        (0, "a", "red", 7), (1, "", None, None), (2, "bc", None, -1), (3, "a", "", None)]


@pytest.mark.parametrize("fallback", [None, "none"])
def test_first_non_null_colour(spark, tables, fallback):
    rows = record_jobs.first_non_null_job(spark, tables, fallback).collect()
    assert {r.offset: r.favorite_color for r in rows} == {0: "red", 1: fallback, 2: fallback, 3: ""}


def test_table_has_the_columns_of_the_newest_schema(spark, tables):
    assert [tuple(r) for r in record_jobs.table_create_job(spark, tables).orderBy("ordinal").collect()] == [
        (1, "id", "bigint", False), (2, "testing", "string", False),
        (3, "favorite_number", "int", True), (4, "favorite_color", "string", True)]
