"""Spark session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit this workload: adaptive execution re-plans joins at run
# time (broadcasting per-file tables while they are small, splitting skewed
# partitions when they are not).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chamberflux") -> SparkSession:
    """A local session for development and tests (UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a
    local session may go without: it gets a temporary folder. On a cluster every
    executor would write to its own disk, so the setting is required there.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chamberflux-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder path of the work folder for one run of a job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


class Workspace:
    """Intermediate tables of one job, written to the shared work folder.

    A staged table survives lost executors and gives later steps a short plan
    with known sizes. ``close`` deletes the folders that this object made; call
    it (or leave the ``with`` block) once the job's result has been written.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read back; zstd keeps the tables about a third smaller than the default codec."""
        path = fresh_folder(self.spark, name)
        self.folders.append(path)
        df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> str:
        """Keep the table staged last when this object is closed; returns its folder."""
        return self.folders.pop()

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self.folders:
            path = jvm.org.apache.hadoop.fs.Path(self.folders.pop())
            path.getFileSystem(conf).delete(path, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()
