"""Spark session configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that can only be applied at session startup.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # With one class loader and a larger cache, generated code shared between jobs is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # One client can hold a large share of any table, so splitting a skewed join is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_LOCAL_DEFAULT_CONF = {
    # Raw JSON is compressed 10x and expensive to parse, so even small partitions justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a local folder on the driver is faster than launching a task to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library's jobs. Jobs produce the same results in any session.

    Settings from `conf`, `spark-submit` or the cluster take precedence over this module's defaults.
    """
    overrides = dict(conf or {})
    builder = SparkSession.builder.appName("spendloom").config(
        map=_STARTUP_CONF | overrides
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    explicit_conf = dict(sc.getConf().getAll()) | overrides
    for name, value in (
        _DEFAULT_CONF | _LOCAL_DEFAULT_CONF
        if sc.master.startswith("local")
        else _DEFAULT_CONF
    ).items():
        if name not in explicit_conf:
            spark.conf.set(name, value)
    return spark
