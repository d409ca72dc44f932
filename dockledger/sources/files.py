"""File utilities for any file system accessible from the Spark session."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from dockledger.errors import StoreError


class FilePrefix(NamedTuple):
    """The first ``size`` bytes of a file."""

    path: str
    size: int


class FileSystem:
    """Wrapper around a location's Hadoop file system, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.hadoop = self.path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.path(path))

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so it resolves the same on every node."""
        return self.hadoop.makeQualified(self.path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self.hadoop.getContentSummary(self.path(path)).getLength()

    def part_files(self, folder: str) -> list[FilePrefix]:
        """List the non-empty Spark part files in a folder, in partition order."""
        statuses = (
            self.hadoop.listStatus(self.path(folder)) if self.exists(folder) else []
        )
        files = [
            FilePrefix(status.getPath().toString(), status.getLen())
            for status in statuses
        ]
        parts = [
            file
            for file in files
            if file.size and re.search(r"/part-[^/]+\Z", file.path)
        ]
        return sorted(parts, key=lambda part: (len(part.path), part.path))

    def concatenate(self, path: str, chunks: Iterable[str | FilePrefix]) -> None:
        """Concatenate strings and file prefixes into one file, streaming through a small buffer."""
        copy = self._spark._jvm.org.apache.commons.io.IOUtils.copyLarge
        with closing(self.hadoop.create(self.path(path))) as target:
            for chunk in chunks:
                if isinstance(chunk, str):
                    target.write(chunk.encode())
                    continue
                with closing(self.hadoop.open(self.path(chunk.path))) as source:
                    copy(source, target, 0, chunk.size)

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob, or None if nothing matches."""
        matches = self.hadoop.globStatus(self.path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def make_folder(self, path: str) -> None:
        self.hadoop.mkdirs(self.path(path))

    def read_text(self, path: str) -> str:
        with closing(self.hadoop.open(self.path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.concatenate(path, [text])

    def replace_text(self, path: str, text: str) -> None:
        """Atomically create or overwrite a file by writing a temporary file and renaming it."""
        folder, _, name = self.qualified(path).rpartition("/")
        if self.hadoop.getUri().getScheme() == "file":
            # Hadoop's local rename would delete the old file first and also move a checksum file.
            write_file_atomically(
                *resolve_arrow_filesystem(f"{folder}/{name}"), text.encode()
            )
            return
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        fs_package = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            fs_package.Options.Rename, 1
        )
        options[0] = fs_package.Options.Rename.OVERWRITE
        context = fs_package.FileContext.getFileContext(
            self.hadoop.getUri(), self.hadoop.getConf()
        )
        context.rename(self.path(temp_path), self.path(path), options)

    def rename(self, source: str, target: str) -> None:
        """Rename a file, raising ``StoreError`` if the target exists or the rename fails."""
        if self.exists(target) or not self.hadoop.rename(
            self.path(source), self.path(target)
        ):
            raise StoreError(
                f"cannot create {target}; another run may have written it first"
            )


def resolve_arrow_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified location to an Arrow file system and path, without a Spark session."""
    uri_match = re.fullmatch(r"(?s)([a-z][a-z0-9+.-]*):(//[^/]*)?(/.*)", location)
    scheme, authority, path = (
        uri_match.groups("") if uri_match else ("file", "", location)
    )
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{authority}{quote(path)}")


def write_file_atomically(
    fs: arrow_fs.FileSystem, path: str, content: bytes | memoryview
) -> None:
    """Write a file atomically, so a failed or repeated task never exposes a partial file."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, path)
