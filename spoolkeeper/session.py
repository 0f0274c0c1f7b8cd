"""Session settings and working folders shared by every job.

All jobs work in UTC and need duplicate JSON keys to be legal (the archive
format accepts any RFC 8259 document, and RFC 8259 allows repeated keys).
Outputs that must survive executor loss (ledgers, quarantine, registry,
written objects) go below one shared root: the cluster's
``spark.checkpoint.dir``. Only a local session may leave it unset: it gets a
temporary folder, recorded so that its later jobs reuse it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_KEY = "spoolkeeper.work.root"


SHIPPED_KEY = "spoolkeeper.package.shipped"


def ensure_settings(spark: SparkSession) -> None:
    """Pin the SQL settings the operators rely on and make the package
    importable by the Python workers of every executor."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Bodies, lines and texts may be long: what Python workers get at a time is bounded by its size.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per session (addPyFile)."""
    if spark.conf.get(SHIPPED_KEY, None) == "true":
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="spoolkeeper-pkg-")
    archive = os.path.join(out, "spoolkeeper.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_KEY, "true")


def build_session(master: str = "local[8]", app: str = "spoolkeeper") -> SparkSession:
    """A session configured the way the jobs expect; used by tests and scripts."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_settings(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared root for job outputs: the cluster checkpoint folder when set."""
    root = spark.conf.get(WORK_ROOT_KEY, None)
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all machines of the cluster share.")
        root = tempfile.mkdtemp(prefix="spoolkeeper-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    root = root.rstrip("/")
    spark.conf.set(WORK_ROOT_KEY, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
