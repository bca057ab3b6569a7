"""Spark session helpers.

The library never reads the wall clock and never picks a machine-local
scratch folder on its own: recoverable state (stream checkpoints, staged
tables, lineage cuts) lives under the shared folder named by the session
setting ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "pathoflow",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    UTC session time zone (report days are UTC calendar dates), adaptive
    query execution with skew-join splitting, and no web UI.  A checkpoint
    folder is only set when one is given and the session has none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        set_checkpoint_root(spark, checkpoint_dir)
    return spark


def set_checkpoint_root(spark: SparkSession, path: str) -> None:
    """Name the shared checkpoint folder for this session (tests, local runs)."""
    spark.conf.set(CHECKPOINT_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(path)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for recoverable state")
    return value
