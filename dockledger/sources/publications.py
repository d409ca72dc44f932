"""Write the dashboard's JSON files and read them back with explicit schemas."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.numbers import sum_or_zero
from dockledger.sources import documents
from dockledger.sources.documents import LABEL_LISTS, RECORD_KEYS
from dockledger.sources.files import (
    FilePrefix,
    write_file_atomically,
    resolve_arrow_filesystem,
)
from dockledger.sources.store import Draft, Version

RECORDS = "records"
LABELS = "labels.json"
SERIES = "efficiency.json"
DOCUMENTS, DOCUMENT_INDEX = "documents", "index"

_SEPARATOR = ",\n"
_RECORD_SCHEMA = ", ".join(
    f"`{key}` {'double' if name == 'weight' else 'string'}"
    for name, key in RECORD_KEYS.items()
)
_LABELS_SCHEMA = ", ".join(f"{name} array<string>" for name in LABEL_LISTS)


def write_records(draft: Draft, records: DataFrame) -> None:
    """Write records as JSON Lines in parallel."""
    records.select(documents.page_record()).write.json(draft.replace(RECORDS))


def write_labels(draft: Draft, labels_df: DataFrame) -> None:
    """Write ``dimension`` and ``label`` rows as one JSON object containing both sorted lists."""
    folder = draft.path(f"{LABELS}.fragments")
    label_json = F.regexp_extract(F.to_json(F.array("label")), r"(?s)\A\[(.*)\]\z", 1)
    sorted_df = labels_df.orderBy("dimension", "label").select("dimension", label_json)
    sorted_df.write.partitionBy("dimension").text(folder, "none", lineSep=_SEPARATOR)

    chunks = []
    for prefix, name in zip("{,", LABEL_LISTS, strict=True):
        chunks += [
            f'{prefix}"{name}":',
            *_get_json_array_parts(draft, f"{folder}/dimension={name}"),
        ]
    draft.files.concatenate(draft.replace(LABELS), [*chunks, "}"])


def write_efficiency(
    draft: Draft, series: DataFrame, order: Sequence[Column | str]
) -> None:
    """Write the series as a single JSON array of points."""
    folder = draft.path(f"{SERIES}.fragments")
    points_df = series.orderBy(*order).select(
        documents.to_page_json(F.struct(*documents.POINT_KEYS))
    )
    points_df.write.text(folder, "none", lineSep=_SEPARATOR)
    draft.files.concatenate(draft.replace(SERIES), _get_json_array_parts(draft, folder))


def write_documents(
    draft: Draft, documents_df: DataFrame, key: str, keep_others: bool = False
) -> None:
    """Write each row's JSON ``payload`` to its own file, plus an index mapping key to ``file``.

    Tasks write directly into the draft; its version file is the only commit point. With
    ``keep_others``, the write is an upsert: keys absent from the input keep their previous document.
    """
    slug = F.regexp_replace(F.lower(F.substring(key, 1, 60)), "[^a-z0-9]+", "-")
    # The hash prevents collisions between keys that differ only in case or path-unsafe characters.
    file_name = F.format_string(
        "%s-%s.json", slug, F.substring(F.sha2(key, 256), 1, 32)
    )
    draft.files.make_folder(draft.path(DOCUMENTS))
    write_partition = partial(
        _write_files, draft.files.qualified(draft.path(DOCUMENTS))
    )
    payloads_df = documents_df.select(key, file_name.alias("name"), "payload")
    written_df = payloads_df.mapInArrow(
        write_partition, payloads_df.drop("payload").schema
    )

    file_path = F.concat(F.lit(f"{draft.relative_path(DOCUMENTS)}/"), "name")
    index_df = written_df.select(key, file_path.alias("file"))
    if keep_others and draft.base.has(DOCUMENT_INDEX):
        index_df = index_df.unionByName(
            draft.base.table(DOCUMENT_INDEX).join(documents_df, key, "left_anti")
        )
    draft.write_table(DOCUMENT_INDEX, index_df)


def read_records(version: Version) -> DataFrame:
    """Read the published records. Raises if they are missing, since the dashboard requires them."""
    reader = version.spark.read.schema(_RECORD_SCHEMA)
    return reader.json(version.paths(RECORDS), mode="FAILFAST").toDF(*RECORD_KEYS)


def read_labels(version: Version) -> DataFrame:
    """Read both published label lists as a single row."""
    reader = version.spark.read.schema(_LABELS_SCHEMA)
    return reader.json(version.paths(LABELS), multiLine=True, mode="FAILFAST")


def read_efficiency(version: Version) -> DataFrame:
    """Read the published points with their ``position``. A missing or invalid file yields no rows."""
    paths = version.paths(SERIES) if version.has(SERIES) else []
    series_df = documents.parse_efficiency(
        documents.read_document_files(version.spark, paths)
    )
    return documents.explode_with_position(series_df, "points")


def describe_published(version: Version) -> DataFrame:
    """Compute ``row_count`` and ``weight`` for each dashboard ``dataset`` from its published files."""

    def summarize_dataset(name: str, df: DataFrame, weight_col: str) -> DataFrame:
        return df.agg(F.lit(name), F.count("*"), sum_or_zero(weight_col))

    list_sizes_df = read_labels(version).agg(
        *(F.sum(F.size(name)).alias(name) for name in LABEL_LISTS)
    )
    label_counts_df = list_sizes_df.unpivot(
        [], list(LABEL_LISTS), "dataset", "row_count"
    )
    return (
        summarize_dataset("records", read_records(version), "weight")
        .union(label_counts_df.withColumn("weight", F.lit(None)))
        .union(summarize_dataset("efficiency", read_efficiency(version), "bio_weight"))
        .toDF("dataset", "row_count", "weight")
    )


def _write_files(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_filesystem(location)
    for batch in batches:
        for name, payload in zip(batch["name"].to_pylist(), batch["payload"]):
            write_file_atomically(fs, f"{folder}/{name}", payload.as_buffer())
        yield batch.drop_columns("payload")


def _get_json_array_parts(draft: Draft, folder: str) -> list[str | FilePrefix]:
    """Return a folder's ordered part files as JSON array chunks, without the trailing separator."""
    parts = draft.files.part_files(folder)
    trimmed_tail = [
        part._replace(size=part.size - len(_SEPARATOR)) for part in parts[-1:]
    ]
    return ["[", *parts[:-1], *trimmed_tail, "]"]
