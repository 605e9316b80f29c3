"""File system utilities for any storage configured in Spark, including atomic output commits."""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

SUCCESS_MARKER = "_SUCCESS"

log = logging.getLogger(__name__)


class Storage:
    """Wrapper for the Hadoop file system at ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_complete(self, folder: str) -> bool:
        """Return whether ``folder`` contains the success marker of a completed write."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, excluding those Spark treats as hidden."""
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted entry names in ``folder`` that match the glob ``pattern``."""
        entries = self._fs.globStatus(self._path(f"{folder}/{pattern}")) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents if they are missing."""
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if ``target`` exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def uri(self, path: str) -> str:
        """Return a fully qualified URI for ``path`` that ``pyarrow.fs`` can resolve on any node."""
        qualified_uri = self._fs.makeQualified(self._path(path)).toUri().toASCIIString()
        return re.sub(r"\As3[an]:", "s3:", qualified_uri)

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, data: bytes) -> None:
        """Atomically create a small file."""
        temp_path = _make_hidden_sibling_path(path, "draft")
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(data)
        self.rename(temp_path, path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def set_aside(self, folder: str) -> None:
        """Quarantine a partially written folder under a hidden name for later inspection."""
        target = _make_hidden_sibling_path(folder, "unfinished")
        log.warning("%s was left unfinished; keeping it as %s", folder, target)
        self.rename(folder, target)

    @contextmanager
    def staging(self, target: str) -> Iterator[str]:
        """Yield a unique hidden staging path next to ``target``; delete it recursively on exit."""
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        staging_path = _make_hidden_sibling_path(target, "staging")
        try:
            yield staging_path
        finally:
            self._fs.delete(self._path(staging_path), True)

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a staging path for Spark to write to, and rename it to ``target`` on success.

        The success marker is written last, because object stores rename a folder file by file.
        """
        with self.staging(target) as staging_path:
            yield staging_path
            self._fs.delete(self._path(f"{staging_path}/{SUCCESS_MARKER}"), False)
            self.rename(staging_path, target)
            self._fs.createNewFile(self._path(f"{target}/{SUCCESS_MARKER}"))


def _make_hidden_sibling_path(path: str, prefix: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f".{prefix}-{uuid.uuid4().hex}"
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age.

    With the default ``maxFileAge``, Spark skips late files over a week older than the newest file.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def prepare_output_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a restarted job must still write ``folder``, quarantining partial output."""
    storage = Storage(spark, folder)
    if storage.is_complete(folder):
        return False
    if storage.exists(folder):
        storage.set_aside(folder)
    return True
