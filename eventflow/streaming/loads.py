"""Loading a record topic into the relational target.

The stream drains the topic (available input at start, then stop; the
checkpoint makes the next run start after the last loaded message), decodes
each micro-batch by the schema id in each header, sets invalid messages
aside in a reject table, and appends valid rows with ids above every id
already in the target.  The registry is read and validated once, before the
stream starts.

* append mode: every valid message adds a row, even one loaded before.
* replay-safe mode: only messages whose (topic, partition, offset) is not yet
  in the target are inserted.

What the target holds is recorded beside it, batch by batch: the largest id
(``<target>_ids``) and the ranges of offsets loaded (``<target>_ranges``).  So
the work of a batch doesn't grow with the target.  A batch enters its ids and
ranges before it writes its rows; when it is replayed after a crash, it finds them
and writes the same rows.

With ``follow_schema`` the rows have the fields of the topic's newest schema
instead of the three colour fields: a record that lacks one takes its
default, and is rejected if there is none.  With ``add_fields`` rows keep every field
of their own schemas, and the table gains the columns that it lacks.  With ``schema`` values carry no
header, and all are decoded under that schema.

``existing`` is an optional frame of rows already in the target but stored
elsewhere (an earlier loader's table); it takes part in the id numbering and
in the replay-safe check, and is read once per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans import records
from eventflow.plans.record_jobs import table_create
from eventflow.plans.registry import collect_registry, field_union, given_schema, schema_for_topic
from eventflow.session import work_dir
from eventflow.sources import target
from eventflow.sources.tables import stream_parquet
from eventflow.sources.topics import MESSAGE_SCHEMA, for_topic
from eventflow.streaming.ledger import add_entry, entry_before, read_entry
from eventflow.streaming.once import RANGES, each_once, merged_ranges, offset_runs, unseen
from eventflow.streaming.runner import persisted, run_batches, run_id, write_batch

SRC = ["src_topic", "src_partition", "src_offset"]


def _last_id(spark: SparkSession, value: int) -> DataFrame:
    return spark.createDataFrame([(value,)], "last_id bigint")


def _loaded_ranges(rows: DataFrame) -> DataFrame:
    """Ranges of the messages that target rows came from; rows of unknown origin belong to none."""
    if "src_offset" not in rows.columns:
        return rows.sparkSession.createDataFrame([], RANGES)
    came_from = rows.where("src_offset IS NOT NULL").select(*[F.col(c).alias(c.removeprefix("src_")) for c in SRC])
    return merged_ranges(offset_runs(came_from))


def load_topic(spark: SparkSession, topic_path: str, registry: DataFrame | None, target_path: str,
               work: str, checkpoint: str, topic: str = "avrofix", framing: str = "standard",
               replay_safe: bool = False, existing: DataFrame | None = None,
               follow_schema: bool = False, schema: str | None = None, add_fields: bool = False) -> DataFrame:
    """Run one load; returns the rows this run appended."""
    own = given_schema(schema) if schema else None
    if own:
        framing, schemas = "none", {own.id: own}
        target.create_table(spark, target_path, target.columns_for_schema(own.parsed))
    else:
        table_create(spark, registry, topic, target_path)
        schemas = collect_registry(registry)
    wanted = schema_for_topic(registry, topic) if follow_schema else None
    fields = records.schema_columns(wanted) if wanted else field_union(schemas) if add_fields else records.TARGET_FIELDS
    first_batch: dict[str, int] = {}
    stream = for_topic(stream_parquet(spark, topic_path, MESSAGE_SCHEMA), topic)

    def row_schema() -> T.StructType:
        """Table columns plus the coordinates of the message each row came from."""
        return T.StructType(target.table_schema(spark, target_path).fields + [
            T.StructField("src_topic", T.StringType()), T.StructField("src_partition", T.IntegerType()),
            T.StructField("src_offset", T.LongType())])

    def loaded(rows: DataFrame) -> DataFrame:
        return rows.select("id", *[n for n, _ in fields if n in rows.columns or not add_fields], *SRC)

    ids, ranges = f"{target_path.rstrip('/')}_ids", f"{target_path.rstrip('/')}_ranges"
    if read_entry(spark, ranges) is None:  # rows from before there was a record
        rows = target.read_rows(spark, target_path)
        add_entry(_last_id(spark, records.max_id(rows)), ids, 0)
        add_entry(_loaded_ranges(rows), ranges, 0)
    elsewhere, least_id = None, 0
    if existing is not None:
        work_dir(spark)
        elsewhere, least_id = _loaded_ranges(existing).checkpoint(), records.max_id(existing)

    def insert(batch: DataFrame, batch_id: int) -> None:
        decoded = records.decode_messages(batch, registry, framing,
                                          fields=[n for n, _ in fields], schemas=schemas,
                                          default_schema_id=own and own.id, wanted=wanted)
        with persisted(decoded) as d:
            write_batch(records.rejects(d), f"{work}/rejects", batch_id)
            valid = d.where(F.col("reason") == "ok").drop("value", "body", "error")
            known = merged_ranges(entry_before(spark, ranges, batch_id), elsewhere)
            if replay_safe:
                valid = unseen(valid, known)
            before = entry_before(spark, ids, batch_id)
            base = max(least_id, before.first()["last_id"] if before is not None else 0)
            if read_entry(spark, ids, batch_id) is None:
                add_entry(_last_id(spark, base + valid.count()), ids, batch_id)
            add_entry(merged_ranges(known, offset_runs(valid)), ranges, batch_id)
            if add_fields:
                used = {r["schema_id"] for r in valid.select("schema_id").distinct().collect()}  # as many as the registry has at most
                if used:
                    target.add_columns(spark, target_path, field_union({i: schemas[i] for i in used}))
            rows = records.load_rows(valid, base, fields)
            target.write_batch_rows(target_path, run_id(spark), batch_id, target.columns_named(rows, row_schema()))

    insert_new = each_once(insert, f"{checkpoint.rstrip('/')}_seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first_batch.setdefault("id", batch_id)
        insert_new(batch, batch_id)

    load = run_batches(stream, handle, checkpoint).id
    if "id" not in first_batch:
        return loaded(spark.createDataFrame([], row_schema()))
    appended = target.read_rows(spark, target_path).where(
        (F.col("load") == F.lit(load)) & (F.col("batch_id") >= F.lit(first_batch["id"])))
    return loaded(appended)
