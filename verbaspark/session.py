"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "verbaspark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; session time is UTC because every timestamp in the data is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; jobs cut
    lineage and write intermediate tables there.  When it is unset and the
    session runs in local mode, a fresh local folder is used instead; on a
    cluster an unset value is an error, since a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="verbaspark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for tables a job writes.

    With ``fresh`` a unique run folder is added so that concurrent or repeated
    runs never touch each other's output.
    """
    root = checkpoint_root(spark).rstrip("/")
    segs = ["verbaspark", *parts]
    if fresh:
        segs.append(uuid.uuid4().hex[:12])
    return "/".join([root, *segs])


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for a curated table built from ``source``.

    Rerunning a job on the same input writes to the same folder, so its
    overwrite replaces the same partitions; another input gets another folder.
    """
    import hashlib
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)  # the former is the same in every session
    return "/".join([root.rstrip("/"), "verbaspark", "tables", name, tag])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back, for steps that use it more than once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship(module: str) -> None:
    """Send a module's Python functions to the executors with the job, where the package may not be installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])
