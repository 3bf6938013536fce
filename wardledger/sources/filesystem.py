"""Directory listing and small-file I/O via the Hadoop FileSystem API, supporting any path Spark can read."""

import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

_CHUNK_BYTES = 1024


class FileEntry(NamedTuple):
    """A file or subfolder, with its size in bytes and modification time in epoch milliseconds."""

    name: str
    is_folder: bool
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry as hidden."""
        return self.name.startswith(("_", "."))


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop.fs.Path
        unqualified_path = self._new_path(path)
        self._system = unqualified_path.getFileSystem(self._settings)
        self.path = self._system.makeQualified(unqualified_path).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def entries(
        self, subfolder: str = "", with_hidden: bool = False
    ) -> list[FileEntry]:
        """List entries sorted by name, by default excluding those that Spark treats as hidden."""
        if not self._system.exists(self._at(subfolder)):
            return []
        all_entries = (
            FileEntry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._system.listStatus(self._at(subfolder))
        )
        return sorted(
            entry for entry in all_entries if with_hidden or not entry.is_hidden
        )

    def lines(self, name: str) -> Iterator[bytes]:
        """Lazily yield the lines of a plain or compressed file."""
        stream = self._system.open(self._at(name))
        codec = self._codecs.getCodec(self._at(name))
        try:
            stream, partial_line = (
                codec.createInputStream(stream) if codec else stream
            ), b""
            # Grow the read size with the buffered partial line so that very long lines need few reads.
            while chunk := bytes(stream.readNBytes(_CHUNK_BYTES + len(partial_line))):
                *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
                yield from complete_lines
            yield partial_line
        finally:
            stream.close()

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file or subfolder into another folder."""
        source = (self._unchecked, self._at(name))
        destination = (target._unchecked, target._at(new_name))
        self._hadoop.fs.FileUtil.copy(*source, *destination, False, self._settings)

    @cached_property
    def _codecs(self):
        return self._hadoop.io.compress.CompressionCodecFactory(self._settings)

    @property
    def _unchecked(self):
        """The raw file system, bypassing local checksum files, whose paths are invalid for names with a colon."""
        return (
            self._system.getRawFileSystem()
            if self.path.startswith("file:")
            else self._system
        )

    def make(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder if it does not exist."""
        self._system.mkdirs(self._at(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists.

        HDFS enforces this atomically, so only one of two concurrent writers succeeds. On a local disk or object
        store the existence check precedes the rename, which stops a later writer but not a simultaneous one.
        """
        if self._system.exists(self._at(new_name)):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")
