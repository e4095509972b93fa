"""Directory operations on any file system accessible to Spark."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI, resolved by Hadoop with the session's connectors and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, hadoop_path = self.resolve()
        return fs.makeQualified(hadoop_path).toString()

    def hidden_sibling(self, suffix: str) -> Folder:
        """Return the sibling path ``.<name>.<suffix>``, which Spark's readers ignore."""
        parent, _, name = self.uri().rpartition("/")
        return Folder(self.spark, f"{parent}/.{name}.{suffix}")

    def exists(self) -> bool:
        fs, hadoop_path = self.resolve()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, hadoop_path = self.resolve()
        if not fs.exists(hadoop_path):
            return []
        # Concatenate in the JVM: fetching thousands of names one by one would take seconds.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def create(self) -> Folder:
        fs, hadoop_path = self.resolve()
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {self.path}")
        return self

    def move_to(self, target: Folder) -> None:
        fs, hadoop_path = self.resolve()
        if not fs.rename(hadoop_path, target.resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the small UTF-8 file at this path."""
        fs, hadoop_path = self.resolve()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        fs, hadoop_path = self.resolve()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` to an Arrow file system and path, as tasks cannot call Hadoop."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
