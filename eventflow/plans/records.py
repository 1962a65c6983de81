"""Record topics: Avro colour records framed with a schema id.

Decoding outcome of a message, first reason that applies:
short_header, bad_magic, unknown_schema_id, invalid_schema, malformed_body,
trailing_bytes, else ok.  Header checks are Spark expressions; the body walk
runs in ``mapInArrow`` with decoders built once per task from the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions import avro
from eventflow.functions.columns import bucket_start
from eventflow.functions.framing import frame, unframe
from eventflow.operators.keys import dense_number
from eventflow.plans.registry import (COLOR_RECORD_SCHEMA, RegisteredSchema,
                                      collect_registry, field_union, schema_for_topic)
from eventflow.session import ship_package
from eventflow.sources.topics import COORDINATES, distinct_messages, for_topic

# Columns of the relational target, in table order (colour before number).
TARGET_FIELDS = [("testing", T.StringType()), ("favorite_color", T.StringType()),
                 ("favorite_number", T.IntegerType())]


def unframe_messages(messages: DataFrame, framing: str = "standard") -> DataFrame:
    """topic, partition, offset, magic, schema_id, body, error per distinct message."""
    parts = unframe("value", framing)
    return distinct_messages(messages).select(
        "topic", "partition", "offset",
        parts["magic"].alias("magic"), parts["schema_id"].alias("schema_id"),
        parts["body"].alias("body"), parts["error"].alias("error"))


def decode_bodies(df: DataFrame, schemas: dict[int, RegisteredSchema],
                  fields: list[tuple[str, T.DataType]],
                  body_col: str = "body", id_col: str = "schema_id",
                  error_col: str | None = "error", wanted: RegisteredSchema | None = None) -> DataFrame:
    """Decode ``body_col`` by the schema its ``id_col`` names.

    Adds one column per entry of ``fields`` and a ``reason`` column; every
    other input column passes through unchanged.  ``error_col`` holds an
    earlier (header) failure that takes precedence.  With ``wanted``, whose fields
    ``fields`` then are, records are fitted to that schema and its defaults.
    """
    import pyarrow as pa

    ship_package(df.sparkSession)
    out_names = [n for n, _ in fields]
    in_schema = df.schema
    passthrough = [f.name for f in in_schema.fields]
    out_schema = T.StructType(list(in_schema.fields)
                              + [T.StructField(n, dt) for n, dt in fields]
                              + [T.StructField("reason", T.StringType())])
    table = {sid: (s.text, s.problem is None) for sid, s in schemas.items()}
    arrow_types = {n: _arrow_type(dt) for n, dt in fields}

    def run(batches):
        decoders = {}
        for sid, (text, ok) in table.items():
            if not ok:
                decoders[sid] = None
                continue
            try:
                own = avro.parse_schema(text)
                decoders[sid] = (avro.fitted_decoder(own, wanted.parsed) if wanted
                                 else avro.record_decoder(own, out_names))
            except avro.AvroSchemaError:
                decoders[sid] = None
        for batch in batches:
            bodies = batch.column(body_col).to_pylist()
            ids = batch.column(id_col).to_pylist()
            errs = batch.column(error_col).to_pylist() if error_col else [None] * len(bodies)
            cols = [[] for _ in out_names]
            reasons = []
            for body, sid, err in zip(bodies, ids, errs):
                values = None
                if err is not None:
                    reason = err
                elif sid is None or body is None:
                    reason = "short_header" if body is None else "unknown_schema_id"
                elif sid not in table:
                    reason = "unknown_schema_id"
                elif decoders[sid] is None:
                    reason = "invalid_schema"
                else:
                    values, problem = decoders[sid](body)
                    reason = problem or "ok"
                    if problem:
                        values = None
                reasons.append(reason)
                for i in range(len(out_names)):
                    cols[i].append(values[i] if values else None)
            arrays = [batch.column(n) for n in passthrough]
            arrays += [pa.array(c, type=arrow_types[n]) for n, c in zip(out_names, cols)]
            arrays.append(pa.array(reasons, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=passthrough + out_names + ["reason"])

    return df.mapInArrow(run, out_schema)


def _arrow_type(dt: T.DataType):
    import pyarrow as pa
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(_arrow_type(dt.keyType), _arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    return {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
            T.BooleanType: pa.bool_(), T.FloatType: pa.float32(), T.DoubleType: pa.float64(),
            T.BinaryType: pa.binary(), T.NullType: pa.null()}[type(dt)]


def schema_columns(schema: RegisteredSchema) -> list[tuple[str, T.DataType]]:
    """Name and Spark type of each field of a record schema."""
    return [(f["name"], avro.spark_type(f["type"])[0]) for f in avro.record_fields(schema.parsed)]


def decode_messages(messages: DataFrame, registry: DataFrame, framing: str = "standard",
                    fields: list[str] | None = None, schemas=None,
                    default_schema_id: int | None = None, keep_value: bool = True,
                    wanted: RegisteredSchema | None = None) -> DataFrame:
    """Distinct messages with schema_id, decoded fields and reason.

    ``fields`` selects output fields by name (default: the union over the
    registry).  With framing 'none', ``default_schema_id`` names the schema.
    Without ``keep_value`` the raw value is not carried through the decoder
    (only its body is), for jobs that need no reject table.  With ``wanted``, records
    are fitted to that schema: its fields, and its defaults where a record lacks one.
    """
    schemas = schemas if schemas is not None else collect_registry(registry)
    if wanted is not None:
        union = schema_columns(wanted)
    elif fields is None:
        union = field_union(schemas)
    else:
        types = dict(field_union(schemas))
        union = [(n, types.get(n, T.StringType())) for n in fields]
    parts = unframe("value", framing)
    sid = parts["schema_id"]
    if framing == "none":
        sid = F.lit(default_schema_id).cast("bigint")
    raw = ["value"] if keep_value else []
    framed = distinct_messages(messages).select(
        "topic", "partition", "offset", "timestamp", *raw,
        sid.alias("schema_id"), parts["body"].alias("body"), parts["error"].alias("error"))
    return decode_bodies(framed, schemas, union, wanted=wanted)


def upgrade_messages(messages: DataFrame, registry: DataFrame, newest: RegisteredSchema) -> DataFrame:
    """topic, partition, offset, value, reason, upgraded and new_value per distinct message.

    A valid message under another schema than ``newest`` is encoded anew under that one,
    with its defaults in new fields; one that is under it already keeps its value.
    """
    import pyarrow as pa

    ship_package(messages.sparkSession)
    schemas = collect_registry(registry)
    texts = {sid: s.text for sid, s in schemas.items() if s.problem is None}
    invalid = set(schemas) - set(texts)
    parts = unframe("value", "standard")
    framed = distinct_messages(messages).select("topic", "partition", "offset", "value",
                                                parts["schema_id"].alias("schema_id"), parts["error"].alias("error"))
    head = b"\0" + newest.id.to_bytes(4, "big")

    def run(batches):
        decoders = {sid: avro.fitted_decoder(avro.parse_schema(text), newest.parsed) for sid, text in texts.items()}
        encode = avro.record_encoder(newest.parsed)

        def one(value, sid, error):
            if error or sid not in decoders:
                return error or ("invalid_schema" if sid in invalid else "unknown_schema_id"), None, None
            values, problem = decoders[sid](value[5:])
            if problem:
                return problem, None, None
            return "ok", sid != newest.id, value if sid == newest.id else head + encode(values)

        for batch in batches:
            rows = [one(*r) for r in zip(*(batch[c].to_pylist() for c in ("value", "schema_id", "error")))]
            reason, upgraded, value = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("topic", "partition", "offset", "value")), pa.array(reason, pa.string()),
                 pa.array(upgraded, pa.bool_()), pa.array(value, pa.binary())],
                ["topic", "partition", "offset", "value", "reason", "upgraded", "new_value"])

    return framed.mapInArrow(run, "topic string, partition int, offset bigint, value binary, reason string, "
                                  "upgraded boolean, new_value binary")


def reject_report(decoded: DataFrame) -> DataFrame:
    """Messages per topic and decoding outcome."""
    return decoded.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def topic_table(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """Valid messages as rows: coordinates, schema_id and the union of fields."""
    return (decoded.where(F.col("reason") == "ok")
                   .select("topic", "partition", "offset", "schema_id", *fields))


def rejects(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("reason") != "ok")
                   .select("topic", "partition", "offset", "value", "reason"))


def color_number_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("favorite_color").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("favorite_number").alias("numbered"),
        F.min("favorite_number").alias("min_number"),
        F.max("favorite_number").alias("max_number"),
        F.avg(F.col("favorite_number").cast("double")).alias("mean_number"))


def record_version_mix(messages: DataFrame) -> DataFrame:
    parts = unframe("value", "standard")
    sid = F.when(parts["error"].isNull(), parts["schema_id"])
    return (distinct_messages(messages)
            .groupBy("topic", bucket_start("timestamp", 3600).alias("hour"), sid.alias("schema_id"))
            .agg(F.count(F.lit(1)).alias("messages")))


def field_profile(rows: DataFrame, schemas: dict[int, RegisteredSchema],
                  fields: list[str]) -> DataFrame:
    """Per topic and field present in a schema used in the topic: rows, nulls,
    distinct non-null values and the longest string."""
    spark = rows.sparkSession
    pairs = []
    for sid, s in schemas.items():
        if s.parsed is None:
            continue
        for f in avro.record_fields(s.parsed):
            if f["name"] in fields:
                pairs.append((sid, f["name"]))
    # One row per (registered id, field): bounded by the registry size.
    schema_fields = spark.createDataFrame(pairs, "schema_id bigint, field string")
    used = rows.select("topic", "schema_id").distinct()
    topic_fields = used.join(F.broadcast(schema_fields), "schema_id").select("topic", "field").distinct()
    string_fields = {n for n in fields if isinstance(rows.schema[n].dataType, T.StringType)}
    cells = rows.select("topic", F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(n).cast("string").alias("v"),
                 (F.char_length(F.col(n)) if n in string_fields else F.lit(None).cast("int")).alias("len"))
        for n in fields])).alias("c")).select("topic", "c.*")
    stats = cells.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("nulls"),
        F.countDistinct("v").alias("distinct_values"),
        F.max("len").cast("int").alias("max_length"))
    return stats.join(topic_fields, ["topic", "field"]).select(
        "topic", "field", "rows", "nulls", "distinct_values", "max_length")


def repair_padded_frames(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Re-frame messages valid only under the padded header into the standard header."""
    schemas = collect_registry(registry)
    std = decode_messages(messages, registry, "standard", fields=[], schemas=schemas)
    # ``value`` is kept: the repaired value is built from it.
    padded_parts = unframe("value", "padded")
    bad = std.where(F.col("reason") != "ok").select(
        "topic", "partition", "offset", "timestamp", "value",
        padded_parts["schema_id"].alias("schema_id"), padded_parts["body"].alias("body"),
        padded_parts["error"].alias("error"))
    fixed = (decode_bodies(bad, schemas, [])
             .where(F.col("reason") == "ok")
             .select("topic", "partition", "offset",
                     frame("schema_id", "body").alias("new_value")))
    return (std.select("topic", "partition", "offset", "value")
               .join(fixed, COORDINATES, "left")
               .select("topic", "partition", "offset",
                       F.col("new_value").isNotNull().alias("repaired"),
                       F.coalesce("new_value", "value").alias("value")))


def encode_rows(rows: DataFrame, schema_text: str = COLOR_RECORD_SCHEMA,
                keep: list[str] | None = None) -> DataFrame:
    """Avro body (no header) and error per row, fields taken by name."""
    parsed = avro.parse_schema(schema_text)
    columns = {f["name"]: F.col(f["name"]) for f in avro.record_fields(parsed)
               if f["name"] in rows.columns}
    body, error = avro.encode_record(parsed, columns)
    return rows.select(*(keep or []), body.alias("body"), error.alias("error"))


def publishable(rows: DataFrame, registry: DataFrame, topic: str) -> tuple[DataFrame, DataFrame, RegisteredSchema]:
    """(messages, rejects, schema) for typed rows under the topic's newest schema.

    Identical repeated rows are published once; rows that violate the schema
    go to the rejects with their error.
    """
    schema = schema_for_topic(registry, topic)
    columns = {f["name"]: F.col(f["name"]) for f in avro.record_fields(schema.parsed)
               if f["name"] in rows.columns}
    body, error = avro.encode_record(schema.parsed, columns)
    encoded = rows.distinct().select("*", body.alias("_body"), error.alias("_error"))
    good = encoded.where(F.col("_error").isNull()).select(
        "*", frame(F.lit(schema.id), F.col("_body")).alias("value"), F.lit(topic).alias("topic"))
    bad = encoded.where(F.col("_error").isNotNull()).withColumnRenamed("_error", "error")
    return good.drop("_body", "_error"), bad.drop("_body"), schema


def decode_published(messages: DataFrame, registry: DataFrame, keep: list[str],
                     fields: list[str]) -> DataFrame:
    schemas = collect_registry(registry)
    types = dict(field_union(schemas))
    parts = unframe("value", "standard")
    framed = messages.select(*keep, parts["schema_id"].alias("schema_id"),
                             parts["body"].alias("body"), parts["error"].alias("error"))
    return decode_bodies(framed, schemas, [(n, types[n]) for n in fields])


def surrogate_ids(messages: DataFrame, max_existing: Column | int, topic: str = "avrofix") -> DataFrame:
    """Dense ids m + 1, m + 2, ... over distinct messages ordered by (partition, offset)."""
    msgs = distinct_messages(for_topic(messages, topic)).select("partition", "offset")
    numbered = dense_number(msgs, ["partition", "offset"], alias="i")
    m = max_existing if isinstance(max_existing, Column) else F.lit(max_existing)
    return numbered.select("partition", "offset", (m + F.col("i")).cast("bigint").alias("id"))


def max_id(table: DataFrame | None, column: str = "id") -> int:
    if table is None:
        return 0
    row = table.agg(F.max(column).alias("m")).collect()[0]
    return int(row["m"] or 0)


def load_rows(decoded_valid: DataFrame, base_id: int,
              fields: list[tuple[str, T.DataType]] = TARGET_FIELDS) -> DataFrame:
    """Target rows for valid decoded messages, ids dense above ``base_id``."""
    cols = decoded_valid.columns
    rows = decoded_valid.select(
        *[(F.col(n) if n in cols else F.lit(None)).cast(dt).alias(n) for n, dt in fields],
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"))
    numbered = dense_number(rows, ["src_topic", "src_partition", "src_offset"], alias="_i")
    return numbered.select((F.lit(base_id) + F.col("_i")).cast("bigint").alias("id"), *rows.columns)


def load_reconcile(valid: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per valid message: copies in the target, state, and whether all copies match."""
    coords = loaded.where(F.col("src_offset").isNotNull()).select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        F.col("testing").alias("l_testing"), F.col("favorite_color").alias("l_color"),
        F.col("favorite_number").alias("l_number"))
    v = valid.select("topic", "partition", "offset", "testing", "favorite_color", "favorite_number")
    match = (F.col("l_testing").eqNullSafe(F.col("testing"))
             & F.col("l_color").eqNullSafe(F.col("favorite_color"))
             & F.col("l_number").eqNullSafe(F.col("favorite_number")))
    per = (coords.join(v, COORDINATES)
                 .groupBy(*COORDINATES)
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.min(match.cast("int")).alias("all_match")))
    out = v.select(*COORDINATES).join(per, COORDINATES, "left")
    copies = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    state = (F.when(copies == 0, F.lit("missing")).when(copies == 1, F.lit("loaded"))
              .otherwise(F.lit("repeated")))
    return out.select("partition", "offset", copies.alias("copies"), state.alias("state"),
                      F.when(copies > 0, F.col("all_match") == 1).alias("matches"))
