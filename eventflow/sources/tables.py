"""Access to the stored Parquet tables a job reads.

A table is either a single Parquet file ``<folder>/<name>.parquet`` or a folder
of Parquet files.  Streaming reads need a folder, so a single file is streamed
through its parent folder with a glob filter on its name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def _path_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_parquet(spark: SparkSession, path: str, schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet folder, or of one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _path_is_file(spark, path):
        parent, _, base = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``; the schema comes from the stored files."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return stream_parquet(spark, path, schema, max_files_per_trigger)


def try_read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder that may not exist yet; None when it is missing."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def write_once(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write ``df`` as ``folder`` unless an earlier attempt has finished that.

    Each attempt writes to a folder of its own that readers skip, and a rename
    publishes it whole; what a crashed attempt left is never read.  When the folder is
    there already, ``df`` is still computed, because a streaming query
    can only commit the state of a batch whose plan has run.
    """
    spark = df.sparkSession
    if path_exists(spark, folder):
        df.write.format("noop").mode("overwrite").save()
        return
    parent, _, name = folder.rstrip("/").rpartition("/")
    # Readers skip names that start with an underscore and hold no equals sign.
    attempt = f"{parent}/_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(attempt)
    source, goal = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, folder))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, goal):
        raise OSError(f"{attempt} could not be published as {folder}")
