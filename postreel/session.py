"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The archive stream keeps one state row per record id: RocksDB keeps that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "postreel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="postreel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "postreel", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Python workers may start in any directory, so the package is zipped into
    the shared folder and added with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = run_folder(spark, "pyfiles")
    if "://" in folder:
        # A shared root given as a URI (HDFS, object store) is not a file
        # system path: build the archive next to the driver instead;
        # addPyFile copies it to every executor.
        folder = tempfile.mkdtemp(prefix="postreel-pyfiles-")
    target = os.path.join(folder, "postreel.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(target)
    _SHIPPED.add(app)


def save_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and read it back.

    This cuts the lineage (a lost executor recomputes from the saved files,
    not from the archive), and the saved table carries its real size, so a
    join against it can be planned as a broadcast only when it is small.
    """
    folder = os.path.join(run_folder(spark, purpose), "table")
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
