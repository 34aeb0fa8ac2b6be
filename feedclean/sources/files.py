"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession

# Paths created by this run. Nothing else is ever deleted.
_created_paths: set[str] = set()


def load_label(load_id: str | None) -> str:
    """Return a path-safe hash of ``load_id``, or a random label if no ID is given."""
    return sha256(load_id.encode()).hexdigest()[:32] if load_id else uuid4().hex


class Folder:
    """A directory identified by URI. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self.uri).getFileSystem(hadoop_conf)

    def _path(self, path: str):
        return self._new_path(self.uri_of(path))

    def uri_of(self, path: str) -> str:
        return f"{self.uri}/{path}"

    def full_uri(self) -> str:
        """Return the absolute URI including its scheme, as it appears in Spark file paths."""
        return self._system.makeQualified(self._path("")).toString().rstrip("/")

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def make(self, path: str = "") -> None:
        self._system.mkdirs(self._path(path))

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield relative paths matching a pattern such as ``year=*/month=*``, in reverse order."""
        depth = pattern.count("/") + 1
        for status in reversed(self._system.globStatus(self._path(pattern)) or []):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def last_number(self, pattern: str, last_known: int = 0) -> int:
        """Return the highest ``n`` for which ``pattern.format(n)`` exists, or 0 if there is none.

        Assumes contiguous numbering from 1. Exponential search from ``last_known`` takes O(log n)
        existence checks and avoids a directory listing.
        """
        step = 1
        while self.exists(pattern.format(last_known + step)):
            last_known, step = last_known + step, step * 2
        while step := step // 2:
            if self.exists(pattern.format(last_known + step)):
                last_known += step
        return last_known

    def claim(self, path: str) -> str:
        """Register a path the caller is about to create and return its URI. It must not exist."""
        if self.exists(path):
            raise FileExistsError(self.uri_of(path))
        _created_paths.add(self.uri_of(path))
        return self.uri_of(path)

    def _is_own(self, path: str) -> bool:
        segments = path.split("/")
        prefixes = ("/".join(segments[: depth + 1]) for depth in range(len(segments)))
        return any(self.uri_of(prefix) in _created_paths for prefix in prefixes)

    def discard(self, path: str) -> bool:
        """Delete a file or directory created by this run. Return False for any other path."""
        if is_owned := self._is_own(path):
            self._system.delete(self._path(path), True)
            _created_paths.discard(self.uri_of(path))
        return is_owned

    def rename(self, path: str, new_path: str) -> None:
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            error_cls = FileExistsError if self.exists(new_path) else OSError
            raise error_cls(
                f"Cannot rename {self.uri_of(path)} to {self.uri_of(new_path)}"
            )
        if self._is_own(path):
            _created_paths.add(self.uri_of(new_path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
