"""Helpers shared by the corpus operators: byte-level words and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.session import new_run_dir, ship_package

_UPPER = bytes(range(65, 91))
#: Lower-cases A-Z and keeps every other byte.
FOLD = bytes(b + 32 if b in _UPPER else b for b in range(256))
#: Lower-cases A-Z, keeps digits and non-ASCII bytes, and blanks the rest.
ALNUM = bytes(FOLD[b] if bytes([b]).isalnum() or b >= 128 else 32 for b in range(256))


def alnum_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(ALNUM).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return), A-Z lower-cased."""
    return text.translate(FOLD).split()


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after a lost executor,
    read the written rows instead of computing them again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df`` (64 MB at most, by Spark's default)."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def arrow_batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def extended(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` with the columns of ``ddl`` after its own."""
    return StructType(df.schema.fields + StructType.fromDDL(ddl).fields)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x
