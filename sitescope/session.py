"""Session helpers: a local session for tests and the shared folders jobs write to."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(master: str = "local[8]", app: str = "sitescope", **extra: str) -> SparkSession:
    """Build (or reuse) a local session with settings fit for small inputs."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**LOCAL_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    return spark.sparkContext.getCheckpointDir()


def shared_output_root(spark: SparkSession) -> str:
    """A shared folder for job outputs: the checkpoint folder if set, else the warehouse."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared output root for one run of one job."""
    return f"{shared_output_root(spark)}/sitescope-out/{name}/{uuid.uuid4().hex}"


def release_finished_steps(spark: SparkSession) -> None:
    """Let Spark delete shuffle and checkpoint files that no DataFrame needs any more.

    Spark deletes them when the driver's garbage collector finds their frames
    unused, which in a long loop can come after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and cut its lineage.

    With a checkpoint folder (a shared, fault-tolerant location) the data is
    checkpointed there; without one the frame is persisted, which still avoids
    recomputation and is rebuilt from lineage if an executor is lost.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        return df.checkpoint(eager=True)
    persisted = df.persist()
    persisted.count()
    return persisted
