"""Find and remove exact and near-duplicate passages across documents.

All seeds are joined across the corpus. The ``stretches`` module pairs document segments that share
seeds, and ``chaining`` then aligns each pair.

Words are split on ASCII whitespace, ASCII-lowercased and compared by 64-bit hash.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import (
    Materializer,
    broadcast_if_small,
    scratch_tables,
    written,
)
from dockledger.llm.arrays import split
from dockledger.llm.chaining import (
    MatchConfig,
    Passage,
    SourceIndex,
    HashedText,
    find_maximal_passages,
)
from dockledger.llm.documents import (
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    iter_text_chunks,
    total,
    with_duplicate_stats,
    filter_by_ids,
)
from dockledger.llm.spans import (
    collect_edits,
    apply_edits,
    drop_nested_spans,
    replace_text,
)
from dockledger.llm.stretches import find_covering_passages, find_shared_segments
from dockledger.llm.words import Words, between_spaces

# A head segment is replicated once per batch of roughly this many alignment pairs.
PAIRS_PER_BATCH = 64
# Pairs are batched by target segment, or by source if the source is larger than this.
LONG_SOURCE_BYTES = 20_000

_BATCHES_PER_TASK = 2_000
_ROWS_PER_BATCH = 10_000
_ALIGNMENT_COLUMNS = [
    "stretch",
    "doc_id",
    "source_doc_id",
    *Passage._fields,
    "start_char",
    "end_char",
]


class _Segment(NamedTuple):
    """A segment in a batch. ``starts`` and ``ends`` are its words' offsets in the document."""

    head: int
    batch: int
    stretch: int
    doc_id: int
    first_word: int
    text: HashedText
    starts: np.ndarray
    ends: np.ndarray


def find_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller id.

    In ``doc_id`` it spans ``start_word`` to ``end_word`` (``start_char`` to ``end_char`` in code
    points), and in ``source_doc_id`` it spans ``source_start_word`` to ``source_end_word``; ends are
    exclusive. ``edits`` counts differing words, and ``identity`` is the fraction that match. Nested
    passages are dropped. Every word of an exact repeat of at least ``min_words`` words is covered.

    Null and short texts yield no passages, and repeats within one text are ignored. Rows with a
    null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    texts = deduplicate_by_id(select_id_and_text(documents))
    with scratch_tables(documents.sparkSession) as materialize:
        profiles = map_texts(
            texts,
            _profile_texts,
            "size bigint, start_char bigint, end_char bigint, digest binary",
        )
        doc_stats = with_duplicate_stats(
            profiles.filter(F.col("size") >= matching.min_words), materialize
        )
        duplicates = doc_stats.filter(F.col("doc_id") != F.col("first_id"))
        num_words = total(doc_stats, F.col("size") / F.col("copies"))
        segments = find_shared_segments(
            filter_by_ids(texts, duplicates, materialize, "anti"),
            num_words,
            matching,
            materialize,
        )
        schema = ", ".join(f"{name} bigint" for name in _ALIGNMENT_COLUMNS)
        long_sources = segments.filter(F.octet_length("text") > LONG_SOURCE_BYTES)
        long_sources = broadcast_if_small(
            materialize(long_sources.selectExpr("stretch AS source", "stretch AS head"))
        )

        def align_pairs(pairs: DataFrame) -> DataFrame:
            keyed_pairs = pairs.join(long_sources, "source", "left")
            keyed_pairs = keyed_pairs.withColumn("head", F.coalesce("head", "stretch"))
            return _build_alignment_batches(
                segments, keyed_pairs, materialize
            ).mapInArrow(partial(_align, matching), schema)

        aligned = find_covering_passages(
            segments, align_pairs, matching, materialize
        ).drop("stretch")

        full_matches = duplicates.selectExpr(
            *"doc_id first_id 0 size 0 size 0 start_char end_char".split()
        )
        tiebreakers = ["edits", "source_doc_id", "source_start"]
        passages = drop_nested_spans(aligned.union(full_matches), "doc_id", tiebreakers)
        return written(
            passages.selectExpr(
                "doc_id",
                "source_doc_id",
                "start AS start_word",
                "end AS end_word",
                "start_char",
                "end_char",
                "source_start AS source_start_word",
                "source_end AS source_end_word",
                "edits",
                "1 - edits / greatest(end - start, source_end - source_start) AS identity",
            )
        )


def remove_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document, with the spans from ``find_repeated_passages`` removed.

    Each passage is kept in the lowest-id document that has it. Rows with a null id are unchanged.
    """
    spans = find_repeated_passages(documents, matching).selectExpr(
        "doc_id AS key", "start_char AS start", "end_char AS end", "'' AS replacement"
    )
    edited_text = apply_edits(F.col("text"), F.col("edits"))
    cleaned = replace_text(
        deduplicate_by_id(documents),
        F.col("doc_id"),
        collect_edits(spans, "key"),
        edited_text,
    )
    return cleaned.union(documents.filter(F.col("doc_id").isNull()))


def _profile_texts(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Return each text's word count, the character span of its words (if any), and their digest."""
    words = Words(texts, between_spaces)
    starts = np.append(words.starts, 0)[words.firsts[:-1]] - words.origins[:-1]
    ends = np.append(0, words.ends)[words.firsts[1:]] - words.origins[:-1]
    digests = [
        hashlib.sha256(hashes).digest() for hashes in split(words.hashes, words.counts)
    ]
    return words.counts, starts, ends, digests


def _build_alignment_batches(
    segments: DataFrame, pairs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Group segments into batches, each holding a ``head`` segment and segments paired with it."""
    num_batches = F.ceil(F.count("*") / PAIRS_PER_BATCH).alias("batches")
    batch_counts = materialize(pairs.groupBy("head").agg(num_batches))
    heads = batch_counts.selectExpr(
        "head AS stretch", "head", "explode(sequence(0, batches - 1)) AS batch"
    )
    paired_id_expr = "if(head = source, stretch, source)"
    paired_segments = pairs.join(batch_counts, "head").selectExpr(
        paired_id_expr, "head", f"pmod(xxhash64({paired_id_expr}), batches) AS batch"
    )
    batched_segments = heads.union(paired_segments).join(
        segments.drop("places", "keys"), "stretch"
    )
    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    batch_keys = ["head", "batch"]
    num_partitions = max(
        2 * num_cores, total(batch_counts, "batches") // _BATCHES_PER_TASK
    )
    return batched_segments.repartition(
        num_partitions, *batch_keys
    ).sortWithinPartitions(*batch_keys, "stretch")


def _iter_segments(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[_Segment]:
    for chunk, texts in iter_text_chunks(batches):
        words = Words(texts, between_spaces)
        seeds, _ = words.windows(matching.seed_words)
        shifts = (chunk["first_char"].to_numpy() - words.origins[:-1]).repeat(
            words.counts
        )
        starts = words.starts + shifts
        ends = words.ends + shifts
        metadata = zip(
            *(chunk[name].to_numpy().tolist() for name in _Segment._fields[:5])
        )
        for row, (low, high) in zip(metadata, pairwise(words.firsts.tolist())):
            num_seeds = max(high - low - matching.seed_words + 1, 0)
            text = HashedText(words.hashes[low:high], seeds[:num_seeds])
            seeds = seeds[num_seeds:]
            yield _Segment(*row, text, starts[low:high], ends[low:high])


def _align_batch(
    matching: MatchConfig, segments: Iterable[_Segment]
) -> Iterator[tuple]:
    """Yield ``(segment, source, passages)`` for one batch. Sources must precede their targets."""
    sources, head, head_index = [], None, None
    for segment in segments:
        if segment.stretch < segment.head:
            sources.append(segment)
        elif segment.stretch == segment.head:
            head = segment
            source_indexes = [SourceIndex(source.text, matching) for source in sources]
            for i, passages in find_maximal_passages(segment.text, source_indexes):
                yield segment, sources[i], passages
        else:
            head_index = head_index or SourceIndex(head.text, matching)
            for _, passages in find_maximal_passages(segment.text, [head_index]):
                yield segment, head, passages


def _align(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(rows, np.int64).T), names=_ALIGNMENT_COLUMNS
        )

    rows = []
    for _, segments in groupby(
        _iter_segments(matching, batches), lambda segment: (segment.head, segment.batch)
    ):
        for target, source, passages in _align_batch(matching, segments):
            ids = target.stretch, target.doc_id, source.doc_id
            for start, end, source_start, source_end, edits in passages:
                word_span = start + target.first_word, end + target.first_word
                source_span = (
                    source_start + source.first_word,
                    source_end + source.first_word,
                )
                char_span = target.starts.item(start), target.ends.item(end - 1)
                rows.append((*ids, *word_span, *source_span, edits, *char_span))
            if len(rows) >= _ROWS_PER_BATCH:
                yield to_record_batch(rows)
                rows = []
    if rows:
        yield to_record_batch(rows)
