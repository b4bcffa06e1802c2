"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffles, splits skewed join partitions and
# turns sort-merge joins into broadcast joins only once the real (measured) size is known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session for local runs and tests; on a cluster, use the cluster's own session."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names a shared, fault-tolerant folder, is used as given, and must be set. A local
    run or a test without it gets a fresh local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for tables a job writes to cut lineage."""
    return os.path.join(ensure_checkpoint_dir(spark), name)


def checkpointed(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage (survives executor loss).

    The frame is persisted first: writing a reliable checkpoint is a second job over the same data, which
    would otherwise compute the frame again."""
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``quarry`` importable in Python workers (as ``--py-files`` would), once per application.

    Jobs that run Python in tasks (Arrow-batched UDFs, ``mapInPandas``) pickle functions of this
    package by reference, so workers must be able to import it. The package is zipped on the driver and
    added with ``addPyFile``, which distributes it to every executor."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("quarry", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


BYTES_PER_PARTITION = 32 * 1024 * 1024
LEAST_BYTES = 1024 * 1024


def compact(df, bytes_per_partition: int = BYTES_PER_PARTITION, spread_by: str | None = None):
    """Cache ``df`` and read it in about ceil(cached bytes / bytes_per_partition) partitions.

    Iterative fits (MLlib optimisers, boosting rounds) run one Spark job per iteration over the same
    frame; matching the partition count to the data size keeps per-task overhead proportional to the
    work, for a small frame and for a large one alike. Where few bytes take long, ``spread_by`` names a column by
    which the rows are dealt over all cores, unless there are less than ``LEAST_BYTES`` for each."""
    held = df.cache()
    held.count()
    # Once the cache is filled, the plan of a frame over it knows the real size.
    size = int(held.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    parts = max(1, -(-size // bytes_per_partition))
    current = held.rdd.getNumPartitions()
    if spread_by:
        parts = max(parts, min(df.sparkSession.sparkContext.defaultParallelism, size // LEAST_BYTES))
        if parts > current:
            return held.repartition(parts, spread_by)
    return held.coalesce(parts) if parts < current else held
