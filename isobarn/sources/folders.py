"""Read and write small control files on any file system accessible to the Spark session."""

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

_TAIL_BYTES = 64 << 10


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path resolved with the session's Hadoop configuration. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The absolute path, with its scheme."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def measure(self) -> tuple[int, int]:
        """Return the number of files at or below the path and their total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def stamp(self) -> list[int]:
        """Return the file's size and modification time."""
        status = self._files.getFileStatus(self._path)
        return [status.getLen(), status.getModificationTime()]

    def tail_digest(self) -> str:
        """Return a digest of the end of the file, where the Parquet footer stores column sizes and statistics."""
        stream = self._files.open(self._path)
        try:
            stream.seek(max(self.stamp()[0] - _TAIL_BYTES, 0))
            return hashlib.sha256(bytes(stream.readAllBytes())).hexdigest()[:32]
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise FileExistsError if it already exists."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._path.toUri().getScheme() == "file" and _try_hard_link(
            temp_path.toUri().getPath(), target_path.toUri().getPath()
        ):
            self._files.delete(temp_path, False)
        elif self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


def _try_hard_link(source_path: str, target_path: str) -> bool:
    """Create a hard link if the mount allows it. Unlike a rename, this never overwrites a concurrent writer's file."""
    try:
        os.link(source_path, target_path)
    except FileExistsError:
        raise
    except OSError:
        return False
    return True
