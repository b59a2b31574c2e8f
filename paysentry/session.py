"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "paysentry",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    AQE is on so shuffle partitions coalesce and skewed joins split at run time;
    streaming state lives in RocksDB (spills to disk instead of the heap); the
    session zone is UTC so displayed times match the stored UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints and default outputs under it, so they survive the
    loss of an executor.  When the setting is absent the folder defaults to
    ``_paysentry_work`` inside the session's warehouse folder, which is shared
    storage on a cluster, and the session's checkpoint folder is set to it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_paysentry_work"
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    return shared_dir(spark)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder for one job run."""
    return f"{shared_dir(spark)}/paysentry/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ensure_package_on_executors(spark: SparkSession) -> None:
    """Make ``paysentry`` importable in the executors' Python workers.

    Jobs that run pandas functions on executors need the package there.  When
    it is not installed cluster-wide, a zip of the package is written to the
    shared work folder once per application and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target_dir = f"{shared_dir(spark)}/paysentry/pyfiles-{uuid.uuid4().hex[:12]}"
    local = target_dir.startswith("/") or target_dir.startswith("file:")
    zip_name = "paysentry.zip"
    if local:
        path = target_dir.replace("file:", "", 1) if target_dir.startswith("file:") else target_dir
        os.makedirs(path, exist_ok=True)
        zip_path = f"{path}/{zip_name}"
    else:
        import tempfile

        zip_path = f"{tempfile.mkdtemp(prefix='paysentry-')}/{zip_name}"
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
