"""Message framing: a magic byte and a schema id placed before an Avro body.

Three framings occur on record topics:

* ``standard``: byte 0, then the schema id as 4 bytes big-endian, then the body.
* ``padded``: byte 0, three padding bytes, the id as 4 bytes little-endian,
  then the body.  This is what packing the header with native byte order and
  alignment produces on a little-endian 64-bit machine.
* ``none``: the body alone.

Splitting and stamping are plain binary expressions (substring, hex, conv).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.functions.columns import byte_at, bytes_as_unsigned, col_of, int_to_bytes_be

HEADER_SIZES = {"standard": 5, "padded": 8, "none": 0}


def frame(schema_id, body) -> Column:
    """Standard framing of ``body`` under ``schema_id``."""
    return F.concat(F.unhex(F.lit("00")), int_to_bytes_be(col_of(schema_id), 4), col_of(body))


def unframe(value, framing: str = "standard") -> dict[str, Column]:
    """Columns magic, schema_id, body, error for a framed ``value``.

    error is 'short_header' when the value is shorter than the header (magic,
    schema_id and body are then null), else 'bad_magic' when the magic byte
    is not 0, else null.
    """
    if framing not in HEADER_SIZES:
        raise ValueError(f"unknown framing {framing!r}")
    v = col_of(value)
    if framing == "none":
        return {"magic": F.lit(None).cast("int"), "schema_id": F.lit(None).cast("bigint"),
                "body": v, "error": F.lit(None).cast("string")}
    size = HEADER_SIZES[framing]
    short = F.octet_length(v) < size
    magic = byte_at(v, 1)
    if framing == "standard":
        sid = bytes_as_unsigned(v, 2, 4)
    else:
        sid = bytes_as_unsigned(v, 5, 4, little_endian=True)
    body = F.substring(v, size + 1, 2147483647)
    error = F.when(short, F.lit("short_header")).when(magic != 0, F.lit("bad_magic"))
    return {"magic": F.when(~short, magic),
            "schema_id": F.when(~short, sid),
            "body": F.when(~short, body),
            "error": error}

