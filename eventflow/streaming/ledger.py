"""Small running records of what a stream has written, one entry per batch.

An entry holds all that the next batch has to know, such as the end of each topic partition,
so a batch reads the newest entry and never the output itself.  Entries are numbered and named after the
streaming query and batch that made them: a replayed batch finds its own entry and repeats the same
offsets.  Several streams may share a record, one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.sources.tables import write_once
from eventflow.streaming.runner import run_id


def _entries(spark: SparkSession, root: str) -> dict[str, int]:
    """The number of each entry by the query and batch that made it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return {maker: int(number) for number, _, maker in (n.partition("-") for n in names if n[0] not in "._")}


def _read(spark: SparkSession, root: str, entries: dict[str, int], maker: str | None) -> DataFrame | None:
    return spark.read.parquet(f"{root}/{entries[maker]:012d}-{maker}") if maker in entries else None


def read_entry(spark: SparkSession, root: str, batch_id: int | None = None, own: bool = False) -> DataFrame | None:
    """The newest entry (with ``own``, of the current query), or the one that the current query made for a batch.

    None if there is none.
    """
    entries, query = _entries(spark, root), f"{run_id(spark)}-"
    if batch_id is not None:
        return _read(spark, root, entries, f"{query}{batch_id}")
    makers = [m for m in entries if m.startswith(query) or not own]
    return _read(spark, root, entries, max(makers, key=entries.get, default=None))


def entry_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest entry that is older than the current query's entry for a batch, or the newest if it has none yet."""
    entries = _entries(spark, root)
    own = entries.get(f"{run_id(spark)}-{batch_id}")
    makers = [m for m, number in entries.items() if own is None or number < own]
    return _read(spark, root, entries, max(makers, key=entries.get, default=None))


def add_entry(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write the current query's entry for a batch, unless it is there, and read it back."""
    spark = df.sparkSession
    entries, maker = _entries(spark, root), f"{run_id(spark)}-{batch_id}"
    if maker not in entries:
        number = 1 + max(entries.values(), default=0)
        write_once(df, f"{root}/{number:012d}-{maker}")
    return read_entry(spark, root, batch_id)
