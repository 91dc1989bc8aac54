"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the text matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


class Folder:
    """A directory on the file system resolved from its path. Child names may contain slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of paths matching the glob pattern, in ascending order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, without overwriting an existing file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def create_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        destination = self._child(new_name)
        if self._files.exists(destination):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), destination):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        path = self._path_class(f"{escape_glob(self.path)}/{pattern}")
        return self._files.globStatus(path) or []
