"""Session settings and shared folders.

Jobs read the settings they depend on from the session: JSON parsing that
keeps the last of repeated object keys, and the shared checkpoint folder
named by `spark.checkpoint.dir`, where lineage is cut and job outputs land.
A machine-local temporary folder is used only in local mode when the setting
is absent (tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.strata.warehouse"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes that a Python worker gets at once. It holds them several times over, and Spark's own bound is 64 MB.
BATCH_BYTES = 4 << 20


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session configured as the jobs expect (tests, benchmarks, examples)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


_SHIPPED: set = set()


def _ship_package(spark: SparkSession) -> None:
    """In local mode, make this package importable by Python workers (once per SparkContext).

    On a cluster the package is installed on the executors or passed with
    `spark-submit --py-files`, as any Python dependency of a Spark job.
    """
    sc = spark.sparkContext
    ident = id(sc._jsc)
    if ident in _SHIPPED or not _is_local(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="strata-pkg-"), "strata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(ident)


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: repeated JSON keys keep their last value,
    Python workers get documents in small batches, and the package is available to them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    _ship_package(spark)
    return spark


def python_partitions(spark: SparkSession) -> int:
    """Partition count for stages that run Python per row.

    Python costs far more per byte than JVM code, so these stages get an
    explicit hash repartition that adaptive execution does not coalesce.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode a temp folder when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running strata jobs")
        configured = tempfile.mkdtemp(prefix="strata-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Folder for the tables jobs write: `spark.strata.warehouse`, else under the checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    root = checkpoint_root(spark)
    path = os.path.join(root, "warehouse") if "://" not in root else root.rstrip("/") + "/warehouse"
    spark.conf.set(WAREHOUSE_CONF, path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run's tables, never reused."""
    base = warehouse_root(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
