"""File-system access through Hadoop, valid for every storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFs:
    """Existence checks, markers and listings under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.root = self._path(root)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.child(*parts)))

    def is_file(self, *parts: str) -> bool:
        p = self.child(*parts)
        return bool(self.fs.exists(p)) and bool(self.fs.getFileStatus(p).isFile())

    def touch(self, *parts: str) -> None:
        self.fs.create(self.child(*parts), False).close()

    def write_text(self, text: str, *parts: str) -> None:
        """Write a new file that appears whole or not at all."""
        draft = self.child(*parts[:-1], f".{parts[-1]}")
        out = self.fs.create(draft, False)
        out.write(text.encode())
        out.close()
        if not self.fs.rename(draft, self.child(*parts)):
            raise OSError(f"{self.child(*parts).toString()} could not be written")

    def read_text(self, *parts: str) -> str:
        source = self.fs.open(self.child(*parts))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def subfolders(self, *parts: str) -> list[str]:
        folder = self.child(*parts)
        if not self.fs.exists(folder):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(folder) if s.isDirectory()]

    def files(self, *parts: str) -> list[str]:
        """Names of the files in one folder; none if the root is no folder."""
        folder = self.child(*parts)
        if self.is_file() or not self.fs.exists(folder):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(folder) if s.isFile()]

    def data_files(self) -> list[str]:
        """Files directly under the root that Spark would read."""
        return [n for n in self.files() if not n.startswith(("_", "."))]


def path_exists(spark: SparkSession, path: str) -> bool:
    return HadoopFs(spark, path).exists()
