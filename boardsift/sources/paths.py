"""Lightweight file operations on any file system that Spark can access."""

import copy
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(self._settings)
        self.is_mounted = self._files.getScheme() == "file"
        if self.is_mounted:
            # Use the raw file system to avoid checksum sidecar files, which go stale when a file is edited.
            self._files = self._files.getRawFileSystem()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child._path = self._new_path(self._path, f"./{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def plain_path(self) -> str:
        """The absolute path, without scheme or host."""
        return unquote(urlsplit(self.uri).path).rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists() or not len(statuses := self._files.listStatus(self._path)):
            return []
        # Fetch all paths as one string, "{<parent>/a,<parent>/b}", to avoid several JVM calls per entry.
        jvm = self._spark._jvm
        parent = statuses[0].getPath().getParent().toString().rstrip("/")
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]

    def walk(
        self, known_file_counts: Mapping[str, int] | None = None
    ) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time (epoch milliseconds).

        `known_file_counts` maps directories ("" or "a/b/") to the number of files the caller already has.
        A directory with exactly that many entries is skipped, which saves several JVM calls per file.
        """
        pending_dirs = [""]
        while pending_dirs:
            current_dir = pending_dirs.pop()
            statuses = self._files.listStatus(
                (self / current_dir)._path if current_dir else self._path
            )
            if known_file_counts and len(statuses) == known_file_counts.get(
                current_dir
            ):
                continue
            for status in statuses:
                relative_path = current_dir + status.getPath().getName()
                if status.isDirectory():
                    pending_dirs.append(f"{relative_path}/")
                else:
                    yield relative_path, status.getLen(), status.getModificationTime()

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> "TemporaryFolder":
        """Create a directory that is deleted on context or application exit. It must not already exist."""
        return TemporaryFolder(self)

    def read_bytes(self) -> bytes:
        """Read a small file into memory as bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file into memory as UTF-8 text."""
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def move_to(self, target: "SharedPath") -> None:
        """Move this file to `target`, overwriting any existing file. The parent directory must exist."""
        try:
            if self._files.rename(self._path, target._path):
                return
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
        # HDFS and object stores require an explicit OVERWRITE option to replace a file.
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._path, target._path, options)


class TemporaryFolder:
    """Context manager that creates a new directory and deletes it on exit.

    Existing paths are rejected, so it only ever deletes a directory that it created.
    """

    def __init__(self, path: SharedPath):
        if path.exists():
            raise FileExistsError(path.uri)
        path.make_folder()
        path._files.deleteOnExit(path._path)
        self._own = path

    def __enter__(self) -> SharedPath:
        return self._own

    def __exit__(self, *_) -> None:
        self._own._files.delete(self._own._path, True)
        self._own._files.cancelDeleteOnExit(self._own._path)
