"""Versioned snapshot tables on plain Parquet.

Parquet has no atomic in-place update. A snapshot table is a folder of
numbered versions ``v=000001``, ``v=000002``, ...; each write goes to a new
version and is committed by the writer's success marker. Readers take the
newest committed version, so a job that stops half-way leaves an uncommitted
folder that nobody reads, and the next run writes the version after it. A
version being read is never overwritten.

Version folders are listed through Hadoop's file system API, so the table
may live on any file system the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="
COMMIT_MARKER = "_SUCCESS"
TAG_FOLDER = "_tags"


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own: list[int] = []  # versions written through this object

    # Hadoop file system access ------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX) \
                    and name[len(VERSION_PREFIX):].isdigit():
                out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:06d}"

    def _committed(self, version: int) -> bool:
        fs, jvm = self._fs()
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.version_path(version)}/{COMMIT_MARKER}")
        return bool(fs.exists(marker))

    def committed(self) -> list[int]:
        return [v for v in self.versions() if self._committed(v)]

    def current_version(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    # Reading and writing --------------------------------------------------------
    def read(self, schema: T.StructType | None = None,
             version: int | None = None) -> DataFrame | None:
        """The newest committed version (or ``version``); None when there is none."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.version_path(v))

    def write_next(self, df: DataFrame, tag: str | None = None) -> int:
        """Write ``df`` as the version after every existing one; returns its number.

        ``tag`` (for example the id of the run or micro-batch that produced the
        version) is stored in a small file, so a reader can learn it without
        scanning the table. It is written before the data: it counts only once
        the version is committed, and no committed version lacks its tag.
        """
        taken = self.versions()
        version = (taken[-1] + 1) if taken else 1
        path = self.version_path(version)
        if tag is not None:
            fs, jvm = self._fs()
            out = fs.create(jvm.org.apache.hadoop.fs.Path(self._tag_path(version)), True)
            try:
                out.write(bytearray(tag.encode("utf-8")))
            finally:
                out.close()
        df.write.mode("errorifexists").parquet(path)
        self._own.append(version)
        return version

    def remove_own(self, before: int) -> None:
        """Removes the versions lower than ``before`` that this object wrote, and no others."""
        fs, jvm = self._fs()
        for version in [v for v in self._own if v < before]:
            for path in (self.version_path(version), self._tag_path(version)):
                fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
            self._own.remove(version)

    def current_tag(self) -> str | None:
        """The tag of the newest committed version, if it has one."""
        v = self.current_version()
        return None if v is None else self.tag(v)

    def version_with_tag(self, tag: str) -> int | None:
        """The newest committed version written with ``tag``."""
        return next((v for v in reversed(self.versions())
                     if self._committed(v) and self.tag(v) == tag), None)

    def _tag_path(self, version: int) -> str:
        return f"{self.path}/{TAG_FOLDER}/{version:06d}"

    def tag(self, version: int) -> str | None:
        fs, jvm = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(self._tag_path(version))
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()
