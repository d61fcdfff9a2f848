"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import codecs
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from stockgap.session import new_scratch_dir


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def any_name(self) -> str | None:
        """Return one entry name without listing the whole directory, or None if it is empty."""
        entries = self._fs.listStatusIterator(self._path)
        return entries.next().getPath().getName() if entries.hasNext() else None

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as ``ddate=*/bucket=*``."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        paths = (status.getPath().toString().split("/") for status in matches)
        return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in paths)

    def uri(self) -> str:
        """Return the fully qualified URI, percent-encoded for Arrow file systems."""
        return quote(self._fs.makeQualified(self._path).toUri().toString(), safe="%/:@")

    def files(self) -> Iterator[dict]:
        """Yield ``file_name`` and ``modified_ms`` for each file, skipping undecodable names.

        Arrow lists the directory in one call, whereas Hadoop needs several calls per file.
        """
        arrow_fs, path = FileSystem.from_uri(self.uri())
        for entry in arrow_fs.get_file_info(FileSelector(path)):
            if entry.is_file:
                with suppress(UnicodeDecodeError):
                    yield {
                        "file_name": entry.base_name,
                        "modified_ms": entry.mtime_ns // 10**6,
                    }

    def hides_non_ascii_names(self) -> bool:
        """Return whether listings omit non-ASCII names (local disk under the POSIX locale)."""
        encoding = self.spark._jvm.System.getProperty("sun.jnu.encoding", "UTF-8")
        return (
            self._fs.getUri().getScheme() == "file"
            and codecs.lookup(encoding).name == "ascii"
        )

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._fs.createNewFile(self._path)

    def read_note(self) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, text: str) -> None:
        """Write a small text file, overwriting any existing file."""
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def move_to(self, target: Location) -> None:
        """Move this file to ``target``, which must not exist. Across file systems, only copy it."""
        if target.exists():
            raise FileExistsError(target.path)
        target._fs.mkdirs(target._path.getParent())
        if not self._fs.getUri().equals(target._fs.getUri()):
            file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
            delete_source, conf = False, self._fs.getConf()
            file_util.copy(
                self._fs, self._path, target._fs, target._path, delete_source, conf
            )
        elif not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a temporary subdirectory, deleted on success and kept for recovery on error."""
        temp_dir = self / f"{prefix}.{uuid.uuid4().hex}"
        yield temp_dir
        temp_dir._fs.delete(temp_dir._path, True)


def output_location(spark: SparkSession, output_dir: str | None = None) -> Location:
    """Return ``output_dir`` as a Location, or a new shared scratch directory for a trial run."""
    return Location(spark, output_dir or new_scratch_dir(spark, "trial"))
