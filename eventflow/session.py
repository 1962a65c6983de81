"""Session settings and the shared work folder.

Every job that must materialize data (checkpoints, staged batches, sink
output, stream progress) writes below the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session that has none gets a folder
of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Java's full Unicode case mapping (for example 'ß' -> 'SS') without the
    # ICU tables, whose first use costs tens of seconds per executor JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "eventflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialized data, from the session's settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="eventflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python inside tasks (Arrow-batched decoders, pandas UDFs,
    stateful stream functions) pickle functions by module reference, so the
    executors need the package.  It is zipped on the driver and distributed
    with ``addPyFile``; installing the package on the executors works too.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_eventflow_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    out = os.path.join(tempfile.mkdtemp(prefix="eventflow-pkg-"), "eventflow.zip")
    with open(out, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(out)
    sc._eventflow_shipped = True


#: Parts that ``spread`` makes of each file split; a split holds up to 128 MB of compressed columns.
PARTS_PER_SPLIT = 8


def spread(df):
    """Deal a batch input evenly over tasks before per-row work such as JSON parsing or encoding.

    A small file (one row group) would otherwise put that work into one task.  The
    number of parts grows with the input's file splits, so a part stays small
    however large the input or its row groups are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, PARTS_PER_SPLIT * df.rdd.getNumPartitions()))
