"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job relies on: UTC for displaying instants, adaptive
# execution for partition coalescing and skewed-join splitting at scale.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "true",
    # Checkout rows hold long repeated text that files and shuffles compress up to sixty-fold.
    # At Spark's usual sizes one task would sort gigabytes of them.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Generated methods above 8000 bytes of bytecode are never JIT-compiled by the
    # JVM; the wide fact projection would run interpreted.  Above this limit Spark
    # falls back to per-operator code, which the JIT compiles.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need; safe to call repeatedly."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one set on
    the SparkContext).  Only a local-mode session without one gets a fresh local
    folder, because no executor elsewhere would need to read it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="facetwise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by pandas functions
    that run on executors).  The package is zipped once per SparkContext into the
    shared folder and added with ``addPyFile``, which hands it to every executor."""
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc._jsc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{new_work_dir(spark, 'pyfiles')}/facetwise.zip"
    from facetwise import storage

    storage.write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(id(sc._jsc))
