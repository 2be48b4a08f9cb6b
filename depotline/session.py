"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    # Times in the sources carry no zone; every conversion assumes UTC.
    "spark.sql.session.timeZone": "UTC",
    # A payload that repeats a key keeps its last value instead of failing.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Where few keys are looked up in a stored table, most of its rows are left out before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def small_loads(spark: SparkSession, rows: int, limit: int = 5_000_000):
    """For a series of loads that read few ``rows`` in all: their plans run
    without being compiled first, which would take longer than running them."""
    key = "spark.sql.codegen.wholeStage"
    before = spark.conf.get(key)
    if rows < limit:
        spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a private folder of its own, since nothing else can reach it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder that every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="depotline-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/depotline/{purpose}-{uuid.uuid4().hex[:16]}"


def write_table(df: DataFrame, folder: str, part: str | None = None) -> None:
    """Write Parquet files, which every warehouse table consists of, packed densely."""
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(part) if part else writer).parquet(folder)


def computed_once(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to a folder of their own, for plans that read them several times."""
    folder = run_folder(df.sparkSession, purpose)
    write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession, package: str = "depotline") -> None:
    """Make a package importable by the Python workers of a local session.

    Python data sources run on the workers and import their module there. A
    cluster has the package installed on every node; a local session running
    from a source checkout gets it shipped once as a zip.
    """
    import importlib
    import os
    import zipfile

    if not spark.sparkContext.master.startswith("local"):
        return
    flag = f"spark.depotline.shipped.{package}"
    if spark.conf.get(flag, None) == "true":
        return
    root = os.path.dirname(os.path.abspath(importlib.import_module(package).__file__))
    base = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="depotline-code-"), f"{package}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(flag, "true")
