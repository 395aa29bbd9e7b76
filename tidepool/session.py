"""Session settings the library relies on, and the shared folder for state and staged tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, adaptive execution (partition coalescing and skew
# splitting), and the RocksDB state store that keyed streaming state needs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows may hold whole texts: smaller batches keep Python workers small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "tidepool",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build or fetch a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


RUNTIME_KEYS = ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.coalescePartitions.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.streaming.stateStore.providerClass",
                "spark.sql.execution.arrow.maxRecordsPerBatch")


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session (UTC clock, adaptive
    execution, RocksDB state store)."""
    for key in RUNTIME_KEYS:
        if spark.conf.get(key, None) != DEFAULT_CONF[key]:
            spark.conf.set(key, DEFAULT_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged inputs and lineage cuts live under it, so they survive the
    loss of any executor.  The setting is read from the session; it must be set.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or \
        sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (``addPyFile`` of a zip), once per
    session.  Operators that run Python on executors call it; on a cluster that already
    ships the package with ``--py-files`` it only adds a small archive."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tidepool_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    # The archive only has to exist on the driver's machine: Spark serves it to the executors.
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="tidepool-")), "tidepool.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    sc._tidepool_shipped = True


def pickle_by_value(module_name: str) -> None:
    """Serialise the functions and classes of one module by value, so Python processes that
    Spark starts outside the executors (the state processor's driver-side runner) need not
    import this package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
