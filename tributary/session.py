"""Session helpers: building a session, reading tables, and scratch locations.

Every job in the library takes a ``SparkSession`` and a data folder (or DataFrames) as
arguments.  Output that a job must persist (summary tables, exports, checkpoints) goes to
a folder below the cluster's shared checkpoint directory, ``spark.checkpoint.dir``, so it
survives the loss of any executor and is visible to all of them.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tributary", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on.

    * UTC session time zone, so month truncation and timestamp text agree everywhere.
    * Adaptive execution with partition coalescing and skew-join splitting on.
    * Streaming state kept in RocksDB, so large keyed state does not fill the heap.
    * No web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (running counts) lives in RocksDB on local disk, not on the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The library never invents a machine-local folder.  When the setting is missing it falls
    back to a folder below the session's warehouse directory (``spark.sql.warehouse.dir``),
    which on a cluster is shared storage as well, and records that choice in the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tributary/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result below the shared checkpoint folder and read it back.

    Later steps read the files whichever executors are lost, and the planner knows their size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once for each Spark context.

    The archive is written below the shared checkpoint folder through Hadoop's file system, so
    that folder may be in any store that Spark reads.
    """
    context = spark.sparkContext
    if any(path.endswith("/tributary.zip") for path in context.listFiles):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tributary", os.path.relpath(full, root)))
    target = f"{work_dir(spark, 'pyfiles')}/tributary.zip"
    write_bytes(spark, target, archive.getvalue())
    context.addPyFile(target)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one small file through Hadoop's file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place)
    try:
        out.write(content)
    finally:
        out.close()
