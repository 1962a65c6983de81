"""The record decoder against the Apache Avro Java library shipped with Spark."""

from pyspark.sql import functions as F

from eventflow.plans import record_jobs
from eventflow.plans.registry import collect_registry
from eventflow.sources.tables import read_table


def _java_decode(spark, schema_text, body):
    jvm = spark._jvm
    avro = jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(schema_text)
    reader = avro.generic.GenericDatumReader(schema)
    decoder = avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    record = reader.read(None, decoder)
    out = {}
    for field in schema.getFields():
        v = record.get(field.name())
        out[field.name()] = None if v is None else (v.toString() if hasattr(v, "toString") and
                                                     not isinstance(v, (int, str)) else v)
    return out


def test_decoded_rows_match_java_reader(spark, small):
    registry = read_table(spark, small, "schema_versions")
    schemas = collect_registry(registry)
    decoded = record_jobs.decoded_all(spark, small, keep_value=False).where(F.col("reason") == "ok")
    raw = read_table(spark, small, "record_messages").dropDuplicates(["topic", "partition", "offset"])
    rows = decoded.join(raw.select("topic", "partition", "offset", "value"),
                        ["topic", "partition", "offset"]).collect()
    assert rows
    for r in rows:
        expected = _java_decode(spark, schemas[r["schema_id"]].text, bytes(r["value"])[5:])
        for name, value in expected.items():
            got = r[name]
            assert (str(got) if isinstance(got, str) else got) == value, (name, got, value)
