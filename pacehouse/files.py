"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from pacehouse.session import new_work_folder


class Folder:
    """A directory in shared storage. ``path`` is absolute, and names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(location).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subdirectory's sorted, non-hidden entries, or an empty list if it is missing."""
        if not self.exists(subfolder):
            return []
        entries = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TempFolder(Folder):
    """A randomly named temporary directory under the shared working directory.

    It is deleted by `remove` or when the application exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_work_folder(spark, "scratch"))
        self._fs.mkdirs(self._at(""))
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._at(""))
        self._fs.delete(self._at(""), True)


class CommitLog(Folder):
    """An append-only log of immutable JSON entries, numbered consecutively from 0."""

    _FILE = "entry.json"

    def last_number(self, last_known: int = -1) -> int:
        """Return the latest entry number, or -1 if the log is empty.

        Uses exponential search from ``last_known`` to avoid a directory listing.
        """
        step = 1
        while step:
            if self.exists(self._name(last_known + step)):
                last_known, step = last_known + step, step * 2
            else:
                step //= 2
        return last_known

    def read(self, number: int) -> Any:
        """Read and deserialize a log entry."""
        with closing(
            self._fs.open(self._at(f"{self._name(number)}/{self._FILE}"))
        ) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def claim(self, number: int, content: Any) -> bool:
        """Commit an entry atomically. Return False if the entry number is already taken.

        Entries are directories because a file rename can overwrite a concurrent writer's commit.
        A second directory rename either fails or nests inside the first, so exactly one succeeds.
        """
        temp_dir = f".draft-{uuid.uuid4().hex}"
        name = self._name(number)
        with closing(self._fs.create(self._at(f"{temp_dir}/{self._FILE}"))) as stream:
            stream.write(json.dumps(content).encode())
        if not self.exists(name) and self._fs.rename(
            self._at(temp_dir), self._at(name)
        ):
            temp_dir = f"{name}/{temp_dir}"
            if not self.exists(temp_dir):
                return True
        self._fs.delete(self._at(temp_dir), True)
        return False

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}"
