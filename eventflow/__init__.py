"""eventflow: message-stream ingestion and analysis on Spark.

Topics are tables in Spark's message layout (key, value, topic, partition,
offset, timestamp, timestampType); the same operators run on batch and
streaming DataFrames.  Sub-packages:

- ``sources``: reading and writing topics, line files, post captures, tables.
- ``functions``: column-level helpers (UTF-8 checks, Avro binary codec,
  message framing, JSON envelopes, time buckets).
- ``operators``: DataFrame -> DataFrame building blocks (tokenizing, counting,
  reports, topic health, dense numbering).
- ``plans``: whole jobs over stored tables (records, posts, graphs,
  language identification, sketches).
- ``streaming``: Structured Streaming jobs with checkpointed progress.
"""

__all__ = ["session"]
