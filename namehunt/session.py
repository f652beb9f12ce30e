"""Session construction and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps, adaptive execution with skew
#: splitting, and Arrow batches for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "namehunt",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because lineage cuts and job
    outputs have to survive the loss of any executor.  In local mode, where it
    is often unset, a fresh folder is created and registered instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="namehunt-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


#: Rows sent to a Python worker at a time.  Texts can be long, so Spark's default of 10,000 takes much memory.
BATCH_ROWS = 2048


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application, and keep their batches small.

    Installed copies (under site-packages) are left alone; a source checkout
    is zipped and added with ``addPyFile``, as ``--py-files`` would do.
    """
    import zipfile

    import namehunt

    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)
    sc = spark.sparkContext
    app = sc.applicationId
    pkg_dir = os.path.dirname(os.path.abspath(namehunt.__file__))
    if app in _SHIPPED or "site-packages" in pkg_dir:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="namehunt-pkg-"), "namehunt.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
