"""Session helpers: where jobs keep their tables and checkpoints.

Jobs write result tables and cut lineage under one shared folder. On a cluster that folder is
the one the session names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``);
it must be visible to every executor. Only a local-mode session without such a setting gets a
fresh temporary folder, because there the driver and the executors share one machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and written tables, shared by all executors."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random child folder; its parent is the configured root.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def output_dir(spark: SparkSession, job: str, out_dir: str | None, data_dir: str) -> str:
    """Folder holding the tables a job writes: ``out_dir`` if given, else one under the shared root.

    The default folder belongs to the job and its input folder, so that runs on other inputs leave
    its tables alone.
    """
    if out_dir:
        return out_dir.rstrip("/")
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tessera/{job}/{source}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this call, for intermediate tables of one run."""
    return f"{shared_dir(spark)}/tessera-scratch/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the shared folder and read it back.

    Cuts the lineage like a checkpoint, but later readers take only the columns they need, and the
    planner knows the table's real size, so it broadcasts the table only when it is small.
    ``options`` are those of the Parquet writer.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query within when it ends, not when the driver collects garbage.

    For jobs that store a chain of large tables; a query that runs again has to shuffle again.
    """
    before = spark.conf.get(_FILE_CLEANUP, None)
    spark.conf.set(_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FILE_CLEANUP)
        else:
            spark.conf.set(_FILE_CLEANUP, before)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored Parquet table ``name`` from folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def default_partitions(spark: SparkSession) -> int:
    """Partition count for range and hash layouts: the session's shuffle partition setting."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks of a local-mode session (once per application).

    Operators that run NumPy or pandas inside tasks call this. In local mode it zips the package
    and hands it to ``SparkContext.addPyFile``. On a cluster the package is expected on the
    executors already (installed, or passed with ``--py-files``), so nothing is done there.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-pkg-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

