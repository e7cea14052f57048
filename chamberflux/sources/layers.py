"""Tables derived from the log lines, kept for later jobs over the same files.

Splitting and parsing every line is most of the work of a flux job, and its outcome
depends on the log files alone. So the first job over them leaves these tables in the
shared work folder, and later ones read them::

    {work folder}/scanned-<id>/                      a table, as any job writes it
    {work folder}/log-layers-<stamp>/scanned-<id>    empty file: this table belongs to that stamp

The stamp covers path, size and modification time of every input file and the code that
made the tables, so changed input or changed rules start afresh. Tables of an old stamp
stay until the owner of the work folder removes them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflux.session import Workspace, work_dir


class SharedLayers:
    """Finds and publishes tables derived from the files under ``source``.

    Make it before the source is read: a file that arrives in between then changes the
    stamp by the time a table is published, which keeps that table private. ``rules``
    stands for the code that derives the tables.
    """

    def __init__(self, spark: SparkSession, source: str, rules: str = ""):
        self.spark = spark
        self.source = source
        self.rules = rules
        self.stamp = self._current_stamp()

    def _current_stamp(self) -> str:
        # Only the listing is read; the files' content column is pruned away.
        files = self.spark.read.format("binaryFile").load(self.source)
        one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        count, size, total = files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(one)).first()
        return hashlib.sha256(f"{self.source}\n{self.rules}\n{count} {size} {total}".encode()).hexdigest()[:32]

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([work_dir(self.spark).rstrip("/"), *parts]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def find(self, name: str) -> DataFrame | None:
        """The table that an earlier job published for the present files, if it still exists."""
        marks, files = self._path(f"log-layers-{self.stamp}", f"{name}-*")
        for folder in sorted(status.getPath().getName() for status in files.globStatus(marks) or ()):
            if files.exists(self._path(folder, "_SUCCESS")[0]):
                return self.spark.read.parquet(self._path(folder)[0].toString())
        return None

    def publish(self, work: Workspace) -> None:
        """Leave the table that ``work`` staged last to later jobs, unless the files have changed since."""
        if self._current_stamp() == self.stamp:
            mark, files = self._path(f"log-layers-{self.stamp}", work.release().rsplit("/", 1)[1])
            files.create(mark, True).close()
