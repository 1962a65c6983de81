"""Small column expressions: UTF-8 text of bytes, time buckets, byte access.

Time buckets are computed on epoch microseconds, so they do not depend on the
session time zone: a bucket of width w starts at a multiple of w since
1970-01-01 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value) -> Column:
    """Binary value as a string column; bytes are kept even when not valid UTF-8."""
    return col_of(value).cast("string")


def is_valid_utf8(value) -> Column:
    return F.is_valid_utf8(utf8_text(value))


def bucket_start(ts, width_seconds: float) -> Column:
    """Start of the width-second bucket holding ``ts`` (epoch-aligned, UTC)."""
    width = int(round(width_seconds * 1_000_000))
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def byte_at(value, pos: int) -> Column:
    """Unsigned byte at 1-based ``pos`` of a binary column, as int (null past the end)."""
    b = F.substring(col_of(value), pos, 1)
    return F.when(F.length(b) == 1, F.conv(F.hex(b), 16, 10).cast("int"))


def bytes_as_unsigned(value, pos: int, n: int, little_endian: bool = False) -> Column:
    """n bytes from 1-based ``pos`` read as an unsigned integer (bigint)."""
    v = col_of(value)
    if little_endian:
        hexes = [F.hex(F.substring(v, pos + i, 1)) for i in reversed(range(n))]
        h = F.concat(*hexes)
    else:
        h = F.hex(F.substring(v, pos, n))
    return F.conv(h, 16, 10).cast("bigint")


def int_to_bytes_be(n, width: int = 4) -> Column:
    """Unsigned integer column as ``width`` big-endian bytes."""
    return F.unhex(F.lpad(F.hex(col_of(n).cast("bigint")), 2 * width, "0"))


def is_one_json_value(c: Column) -> Column:
    """True when the whole text is one JSON value; Spark's parsers ignore what follows the first.

    As an element the text must leave an array with the right length, both
    alone and before another element; text that closes the array itself fails one of the two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))
