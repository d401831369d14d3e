"""Directory and metadata file utilities for Hadoop-compatible file systems."""

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.isDirectory(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of files and subdirectories."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._to_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._to_path(self._path, name)):
            raise OSError(f"could not publish {name} in {self._path.toString()}")

    def new_temporary_subfolder(self) -> str:
        """Create an empty, uniquely named subdirectory that is deleted on application exit."""
        temp_dir = self._to_path(self._path, f"visitcast-interim-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()


class Journal:
    """A commit log of numbered JSON files. The latest entry is the current state of the table or job.

    Jobs write their data before committing an entry, so interrupted work is never marked complete.
    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/_journal")
        self._last_seen = -1

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        entry_id = self._last_number()
        return (
            json.loads(self._folder.read_text(_format_entry_filename(entry_id)))
            if entry_id >= 0
            else {}
        )

    def append(self, entry: dict[str, Any]) -> None:
        self._folder.publish_text(
            _format_entry_filename(self._last_number() + 1),
            json.dumps(entry, default=str),
        )

    def _last_number(self) -> int:
        """Return the latest entry ID. List files only on a cache miss, since streams add an entry per batch."""
        entry_id = self._last_seen
        if entry_id < 0 or not self._folder.holds(_format_entry_filename(entry_id)):
            filenames = (
                name for name in self._folder.names() if name.endswith(".json")
            )
            entry_id = max(
                (int(name.removesuffix(".json")) for name in filenames), default=-1
            )
        while self._folder.holds(_format_entry_filename(entry_id + 1)):
            entry_id += 1
        self._last_seen = entry_id
        return entry_id


def _format_entry_filename(entry_id: int) -> str:
    return f"{entry_id:010d}.json"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors reach: `spark.checkpoint.dir`.

    Only a session on a single machine may lack it. That gets a temporary folder, which goes when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(Folder(spark, tempfile.gettempdir()).new_temporary_subfolder())
    return sc.getCheckpointDir()


def generate_run_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory for a run's output."""
    return f"{get_shared_folder(spark)}/visitcast-{purpose}-{uuid.uuid4().hex}"
