"""Tables that gain columns: old rows stay, new rows keep every field, and a second run adds nothing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans import record_jobs
from eventflow.sources import target
from eventflow.sources.tables import read_table, table_path
from eventflow.streaming import jobs
from eventflow.streaming.loads import SRC, load_topic

COLUMNS = ["testing", "favorite_color", "favorite_number", "origin", "test", *SRC]


def test_topics_in_either_order_fill_the_same_table(spark, small):
    decoded = record_jobs.decoded_all(spark, small, keep_value=False).where("reason = 'ok' AND topic IN ('colors', 'notes')")
    new = decoded.withColumnsRenamed({c.removeprefix("src_"): c for c in SRC}).select(*COLUMNS)
    old = read_table(spark, small, "loaded_colors").withColumns({c: F.lit(None).cast("string") for c in ("origin", "test")})
    expected = sorted(map(repr, old.select(*COLUMNS).unionByName(new).collect()))
    for topics in (("colors", "notes"), ("notes", "colors")):
        rows = jobs.evolving_table_load_job(spark, small, topics)
        assert sorted(map(repr, rows.select(*COLUMNS).collect())) == expected
    assert new.count() > 0


def test_ids_continue_and_a_second_run_appends_nothing(spark, small, tmp_path):
    old = read_table(spark, small, "loaded_colors")
    target.store_table(f"{tmp_path}/t", old, SRC)
    for expected in (True, False):
        added = load_topic(spark, table_path(small, "record_messages"), read_table(spark, small, "schema_versions"),
                           f"{tmp_path}/t", f"{tmp_path}/w", f"{tmp_path}/c", "notes", add_fields=True)
        assert (added.count() > 0) == expected
    ids = [r.id for r in target.read_rows(spark, f"{tmp_path}/t").where("load <> 'stored'").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > old.agg(F.max("id")).first()[0]


def test_columns_are_added_once_and_keep_their_type(spark, tmp_path):
    path = f"{tmp_path}/t"
    target.create_table(spark, path, T.StructType.fromDDL("id bigint NOT NULL, a string NOT NULL"))
    for _ in range(2):
        columns = target.add_columns(spark, path, [("b", T.IntegerType())])
        assert [(f.name, f.nullable) for f in columns] == [("id", False), ("a", True), ("b", True)]
    assert target.table_schema(spark, path) == columns
    with pytest.raises(ValueError):
        target.add_columns(spark, path, [("B", T.StringType())])
