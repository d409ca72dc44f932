"""Distributed file listing on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and they keep the
listing on the driver. This module lists every file and builds the result directly as a DataFrame.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockledger.sources.files import FileSystem, resolve_arrow_filesystem

LISTING_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, location string"
)

_ENTRY_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("size_bytes", pa.int64()),
    ]
)


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Recursively list the files in the given folders under ``root``, skipping missing folders.

    ``file_path`` is relative to the root. ``location`` is the qualified path that tasks can open.
    """
    root_uri = FileSystem(spark, root).qualified(root).rstrip("/")

    def list_partition_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for folder in (
            folders[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            fs, path = resolve_arrow_filesystem(f"{root_uri}/{folder}")
            file_infos = fs.get_file_info(
                FileSelector(path, allow_not_found=True, recursive=True)
            )
            entries = [
                {
                    "file_path": folder + info.path.removeprefix(path),
                    "modified_at": info.mtime,
                    "size_bytes": info.size,
                }
                for info in file_infos
                if info.is_file
            ]
            yield from pa.Table.from_pylist(entries, _ENTRY_SCHEMA).to_batches(10_000)

    folder_ids_df = spark.range(len(folders), numPartitions=max(len(folders), 1))
    return folder_ids_df.mapInArrow(
        list_partition_files, from_arrow_schema(_ENTRY_SCHEMA)
    ).withColumns(
        {
            "modified_at": F.col("modified_at").cast("timestamp_ntz"),
            "location": F.concat(F.lit(f"{root_uri}/"), "file_path"),
        }
    )


def read_file(location: str) -> bytes:
    fs, path = resolve_arrow_filesystem(location)
    with fs.open_input_file(path) as stream:
        return stream.read()
