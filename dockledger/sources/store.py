"""Versioned output locations with atomic commits.

Spark's overwrite mode deletes the old output before the new output is complete. Instead, each run
writes to its own folder and commits by adding a small version file that lists the current data::

    <location>/data/000000002-9f1c2a7e/records/...
    <location>/versions/000000002.json

Readers use the highest version. A web page cannot list a folder, so it reads the copy in
``<location>/current.json``. Uncommitted writes are never visible, and earlier data is never modified
or deleted. Each location supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockledger.errors import StoreError
from dockledger.execution import empty_dataframe
from dockledger.sources.files import FileSystem

log = logging.getLogger(__name__)

# Compact a table's newest parts once this many are of similar size.
MERGED_PARTS = 8
# Compaction treats all parts up to this size as equally sized.
SMALL_PART_BYTES = 1 << 20


@dataclass(frozen=True)
class Version:
    """A point-in-time snapshot of a location. Version 0 represents an empty location."""

    spark: SparkSession
    location: str
    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        return name in self.parts

    def paths(self, name: str) -> list[str]:
        """Return the files or folders that make up the named dataset."""
        if not self.has(name):
            raise StoreError(f"{name} has not been published in {self.location}")
        return [f"{self.location}/{part}" for part in self.parts[name]]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.paths(name))

    def table_so_far(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
        if not self.has(name):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self.paths(name))


def get_current_version(spark: SparkSession, location: str) -> Version:
    """Return the latest committed version of a location."""
    fs = FileSystem(spark, location)
    latest_path = fs.last_match(f"{location}/versions/*.json")
    if latest_path is None:
        return Version(spark, location)
    return Version(spark, location, **json.loads(fs.read_text(latest_path)))


class Draft:
    """The next, uncommitted version of a location. Datasets it does not write are unchanged."""

    def __init__(self, spark: SparkSession, location: str):
        self.base = get_current_version(spark, location)
        self.files = FileSystem(spark, location)
        self._number = self.base.number + 1
        self._folder = f"data/{self._number:09d}-{uuid.uuid4().hex[:8]}"
        self._parts = dict(self.base.parts)

    def path(self, name: str) -> str:
        """Return the path for ``name`` in this draft's data folder."""
        return f"{self.base.location}/{self.relative_path(name)}"

    def relative_path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def replace(self, name: str) -> str:
        """Mark the named dataset as replaced and return the path to write it to."""
        self._parts[name] = [self.relative_path(name)]
        return self.path(name)

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a Parquet table and return a DataFrame that reads it back."""
        path = self.replace(name)
        rows.write.parquet(path)
        return self.base.spark.read.schema(rows.schema).parquet(path)

    def extend_table(
        self,
        name: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a Parquet table as a new part, with size-tiered compaction.

        The append itself does not read existing parts. The newest ``MERGED_PARTS`` or more parts
        are compacted into one, applying ``compact`` if given, once none exceeds half of their total
        size. A row is therefore rewritten only when its part doubles in size, and large older parts
        are left untouched.
        """
        self.write_table(name, rows)
        parts = self._parts[name] = self.base.parts.get(name, []) + self._parts[name]
        paths = [f"{self.base.location}/{part}" for part in parts]
        sizes = [max(self.files.size(path), SMALL_PART_BYTES) for path in paths]
        for start in range(len(parts) - MERGED_PARTS + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                merged_df = self.base.spark.read.schema(rows.schema).parquet(
                    *paths[start:]
                )
                (compact(merged_df) if compact else merged_df).write.parquet(
                    self.path(f"{name}.merged")
                )
                self._parts[name] = [
                    *parts[:start],
                    self.relative_path(f"{name}.merged"),
                ]
                return

    def commit(self, **facts: Any) -> Version:
        """Commit the draft as the current version. ``facts`` holds small metadata such as counts."""
        spark = self.base.spark
        location = self.base.location
        metadata = {
            "number": self._number,
            "parts": self._parts,
            "facts": self.base.facts | facts,
        }
        pending_path = f"{location}/versions/{uuid.uuid4().hex}.pending"
        metadata_json = json.dumps(metadata, indent=2)
        self.files.write_text(pending_path, metadata_json)
        self.files.rename(pending_path, f"{location}/versions/{self._number:09d}.json")
        self.files.replace_text(f"{location}/current.json", metadata_json)
        log.info("Committed version %d of %s", self._number, location)
        return Version(spark, location, **metadata)
