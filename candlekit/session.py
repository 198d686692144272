"""Session settings and the shared working folder for jobs that write tables."""

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master="local[*]", app_name="candlekit", shuffle_partitions=8, extra=None):
    """A session with the settings the jobs assume: UTC clock, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # streaming aggregations keep one state row per key for all history (late rows are
        # never dropped), so state lives in RocksDB on local disk rather than on the JVM heap
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark):
    """The shared folder the cluster names for checkpoints, as configured on the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write working tables need a shared folder"
        )
    return root.rstrip("/")


def fresh_workspace(spark, label):
    """A new, unused folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/candlekit/{label}-{uuid.uuid4().hex}"


def portable_worker_code():
    """Serialize this package's functions by value when they run in Python workers.

    Executors then need no installed copy of the package to run ``mapInPandas`` and
    ``applyInPandas`` steps built from it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
