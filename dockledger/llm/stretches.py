"""Choosing which parts of which documents to align, without missing a repeated passage.

A stretch is a part of a text in which seeds that other documents have follow each other closely
enough for a passage. Every passage lies within one stretch, and its source within another.

A stretch is first aligned with the first holders of its seeds, so a passage in a million documents
gives a million pairs, not their square. While it has uncovered words that a passage could reach,
ever more holders are tried, until those words are covered or the holders are used up.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockledger.execution import Materializer, broadcast_if_small
from dockledger.llm.arrays import flatten_list_array, parent_indices, find_runs, split
from dockledger.llm.chaining import MatchConfig
from dockledger.llm.documents import iter_text_chunks
from dockledger.llm.packs import find_shared_keys
from dockledger.llm.words import Words, between_spaces

# A seed's holders are joined in blocks of about this many, and each pass takes in this many times
# more of them than the one before. Neither limits how many are tried in the end.
HOLDERS_PER_BLOCK = 32
GROWTH_FACTOR = 16

# Holders are screened by a sketch of their seeds, of this many 64-bit words, and then by the seeds
# themselves. A stretch with more runs of seeds than this, or a holder with more kinds of them, is
# too large to go to every block; its pairs are compared afterwards, kind by kind.
SKETCH_WORDS = 8
MAX_PREFILTER_RUNS = 256
MAX_PREFILTER_KINDS = 256

_PAIR_KEY = ["stretch", "source"]
_SEGMENT_SCHEMA = (
    "doc_id bigint, first_word bigint, first_char bigint, text string, "
    "places array<bigint>, keys array<bigint>"
)
_PENDING_SEGMENT_SCHEMA = (
    "stretch bigint, doc_id bigint, places array<bigint>, kinds array<bigint>, "
    "holders array<bigint>, probes array<int>, hole_starts array<bigint>, hole_ends array<bigint>, "
    "runs array<struct<kind: bigint, start: bigint, end: bigint, goal: bigint>>"
)


class _UncoveredRanges(NamedTuple):
    """The ranges of a stretch's words that no passage covers yet, in order."""

    starts: np.ndarray
    ends: np.ndarray

    def meet(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.starts.searchsorted(ends) > self.ends.searchsorted(
            starts, side="right"
        )


def find_shared_segments(
    texts: DataFrame, words: float, matching: MatchConfig, store: Materializer
) -> DataFrame:
    """The stretches of texts that have about this many words, numbered in the order of the corpus.

    Each has its ``text``, where that begins, and the ``places`` and ``keys`` of its shared seeds.
    """
    shared = store(find_shared_keys(texts, partial(_seeds, matching), words))
    listed = shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    cut = store(
        _map_rows(
            texts.join(listed, "doc_id"),
            partial(_extract_segments, matching),
            _SEGMENT_SCHEMA,
        )
    )
    ordered = cut.orderBy("doc_id", "first_word")
    return store(ordered.withColumn("stretch", F.monotonically_increasing_id()))


def find_covering_passages(
    stretches: DataFrame,
    align: Callable[[DataFrame], DataFrame],
    matching: MatchConfig,
    store: Materializer,
) -> DataFrame:
    """All passages that ``align`` gives until no earlier document could cover another word.

    It takes pairs of ``stretch`` and ``source``, and gives ``stretch``, ``start`` and ``end``.
    """
    seeds = _build_seed_postings(stretches, store)
    later = seeds.where("later")
    evidence = later.groupBy("stretch", F.col("first").alias("source")).count()
    tried = store(
        evidence.where(F.col("count") >= matching.seed_words).select(*_PAIR_KEY)
    )
    found = store(align(tried))

    end = F.element_at("places", -1) + matching.seed_words
    extents = stretches.select(
        "stretch", F.col("first_word").alias("start"), end.alias("end")
    )
    covered = store(extents.join(found, extents.columns, "semi").select("stretch"))
    uncovered = later.join(broadcast_if_small(covered), "stretch", "anti")
    listed = F.sort_array(F.collect_list(F.struct("place", "kind", "holders"))).alias(
        "own"
    )
    grouped = uncovered.groupBy("stretch", "doc_id").agg(listed)
    waiting = grouped.selectExpr(
        "stretch",
        "doc_id",
        "own.place AS places",
        "own.kind AS kinds",
        "own.holders AS holders",
    )
    held = seeds.selectExpr(
        "kind", "block", "stretch AS source", "doc_id AS source_doc_id"
    )
    held, limit = held.distinct(), HOLDERS_PER_BLOCK
    while not (
        waiting := store(_find_pending_segments(waiting, found, matching))
    ).isEmpty():
        wanted = store(waiting.select(F.explode("kinds").alias("kind")).distinct())
        held = store(held.join(broadcast_if_small(wanted), "kind", "semi"))
        untried = store(
            _generate_candidate_pairs(waiting, held, limit, matching).join(
                tried, _PAIR_KEY, "anti"
            )
        )
        pairs = store(_filter_candidate_pairs(waiting, held, untried, matching))
        if not pairs.isEmpty():
            found = found.union(store(align(pairs)))
            tried = tried.union(pairs)
        waiting = waiting.where(f"exists(probes, n -> holders[n] > {limit})")
        if waiting.isEmpty():
            break
        limit *= GROWTH_FACTOR
    return found


def _build_seed_postings(stretches: DataFrame, store: Materializer) -> DataFrame:
    """Every shared seed of a stretch, with its number of ``holders`` and the ``first`` of them.

    Seeds with the same holders, such as those of a common line, are of one ``kind``. Holders fall
    into blocks by where their id lies between the first and the last, which needs no sorting.
    """
    postings = stretches.selectExpr(
        "stretch", "doc_id", "explode(array_distinct(keys)) AS key"
    )
    facts = postings.groupBy("key").agg(
        F.bit_xor(F.xxhash64("stretch")).alias("kind"),
        F.count("*").alias("holders"),
        F.min("stretch").alias("first"),
        F.min("doc_id").alias("low"),
        F.max("doc_id").alias("high"),
    )
    own = stretches.selectExpr("stretch", "doc_id", "inline(arrays_zip(places, keys))")
    own = own.toDF("stretch", "doc_id", "place", "key")
    doc_id, low, high = (
        F.col(name).cast("double") for name in ("doc_id", "low", "high")
    )
    rank = (F.col("holders") - 1) * ((doc_id - low) / (high - low + 1))
    placed = own.join(store(facts.where("low < high")), "key").withColumns(
        {"block": F.floor(rank / HOLDERS_PER_BLOCK), "later": F.expr("doc_id > low")}
    )
    return store(placed.drop("key", "low", "high"))


def _find_pending_segments(
    waiting: DataFrame, found: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The stretches in which another passage could cover more, with their holes and probes."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    covered = waiting.join(found.groupBy("stretch").agg(spans), "stretch", "left")
    borders = (
        F.coalesce(f"spans.{side}", F.array()).alias(side) for side in ("start", "end")
    )
    rows = covered.select("stretch", "doc_id", "places", "kinds", "holders", *borders)
    return _map_rows(rows, partial(_plan_probes, matching), _PENDING_SEGMENT_SCHEMA)


def _sketch_position(kind: Column) -> tuple[Column, Column]:
    """The word of a sketch that stands for a kind of seed, and its bit in that word."""
    word = F.pmod(F.shiftright(kind, 6), F.lit(SKETCH_WORDS))
    bit = kind.bitwiseAND(63)
    return word.cast("int"), bit.cast("int")


def _build_sketches(held: DataFrame) -> DataFrame:
    """For each source, a ``sketch`` of its kinds of seeds, and unless they are many their list."""
    word, bit = _sketch_position(F.col("kind"))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = [
        F.bit_or(F.when(word == n, mask).otherwise(0)) for n in range(SKETCH_WORDS)
    ]
    listed = F.when(F.count("*") <= MAX_PREFILTER_KINDS, F.collect_list("kind"))
    return held.groupBy("source").agg(
        F.array(words).alias("sketch"), listed.alias("source_kinds")
    )


def _source_may_extend_coverage(rule: MatchConfig) -> Column:
    """Like ``_could_fill``, for the ``runs`` that a source may have.

    It is exact where both ``runs`` and ``source_kinds`` are listed, and otherwise loses no pair.
    """

    def cluster(end: Column, goal: Column) -> Column:
        return F.struct(
            end.cast("bigint").alias("end"), goal.cast("bigint").alias("goal")
        )

    def fills(so_far: Column) -> Column:
        return so_far["end"] >= so_far["goal"]

    def extend(so_far: Column, run: Column) -> Column:
        word, bit = _sketch_position(run["kind"])
        unlisted = F.array_contains("source_kinds", run["kind"]).eqNullSafe(False)
        lacking = (F.bit_get(F.col("sketch")[word], bit) == 0) | unlisted
        apart = run["start"] - so_far["end"] > rule.max_gap
        goal = F.when(apart, run["goal"]).otherwise(so_far["goal"])
        return F.when(lacking | fills(so_far), so_far).otherwise(
            cluster(run["end"], goal)
        )

    nothing = cluster(F.lit(-rule.max_gap - 1), F.lit(0))
    return F.col("runs").isNull() | F.aggregate("runs", nothing, extend, fills)


def _generate_candidate_pairs(
    waiting: DataFrame, held: DataFrame, limit: int, matching: MatchConfig
) -> DataFrame:
    """Pairs with the first ``limit`` holders of each probe, but for those their seeds rule out.

    A pair is ``certain`` if it was judged by all its common seeds and not just by a sketch.
    """
    size = min(limit, HOLDERS_PER_BLOCK * GROWTH_FACTOR)
    probes = waiting.withColumn("n", F.explode("probes")).selectExpr(
        "stretch",
        "doc_id",
        "runs",
        "kinds[n] AS kind",
        f"explode(sequence(0, (least(holders[n], {limit}) - 1) DIV {size})) AS block",
    )
    tasks = 2 * waiting.sparkSession.sparkContext.defaultParallelism
    block = ["kind", "block"]
    merged = held.withColumn("block", F.expr(f"block DIV {size // HOLDERS_PER_BLOCK}"))
    asked = merged.join(probes.select(block).distinct(), block, "semi")
    met = probes.repartition(tasks, *block).join(
        asked.join(_build_sketches(held), "source"), block
    )
    possible = met.where(
        F.expr("source_doc_id < doc_id") & _source_may_extend_coverage(matching)
    )
    certain = F.expr("runs IS NOT NULL AND source_kinds IS NOT NULL").alias("certain")
    return (
        possible.select(*_PAIR_KEY, certain).repartition(tasks, *_PAIR_KEY).distinct()
    )


def _filter_candidate_pairs(
    waiting: DataFrame, held: DataFrame, pairs: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Those of some candidates whose common seeds allow a passage that reaches into a hole."""
    certain = pairs.where("certain").select(*_PAIR_KEY)
    doubtful = pairs.where("NOT certain")
    if doubtful.isEmpty():
        return certain
    kinds = waiting.selectExpr("stretch", "explode(array_distinct(kinds)) AS kind")
    common = doubtful.join(kinds, "stretch").join(held, ["source", "kind"], "semi")
    listed = common.groupBy(*_PAIR_KEY).agg(
        F.sort_array(F.collect_list("kind")).alias("common")
    )
    alike = listed.groupBy("stretch", "common").agg(
        F.collect_list("source").alias("sources")
    )
    rows = alike.join(waiting, "stretch").select(
        "stretch", "sources", "common", "places", "kinds", "hole_starts", "hole_ends"
    )
    kept = _map_rows(
        rows,
        partial(_filter_candidate_batches, matching),
        "stretch bigint, sources array<bigint>",
    )
    return certain.union(kept.select("stretch", F.explode("sources")))


def _seeds(
    matching: MatchConfig, texts: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield Words(texts, between_spaces).windows(matching.seed_words)


def _extract_segments(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    for chunk, texts in iter_text_chunks(batches):
        words, rows = Words(texts, between_spaces), []
        seeds = split(*words.windows(matching.seed_words))
        for number, (doc_id, shared) in enumerate(
            _iter_rows(chunk.select(["doc_id", "keys"]))
        ):
            own, shared = seeds[number], np.sort(shared)
            places = np.flatnonzero(
                shared.take(shared.searchsorted(own), mode="clip") == own
            )
            first = words.firsts[number]
            origin = words.origins[number]
            for start, end, offset, count in zip(*_cluster_seeds(places, matching)):
                if end - start >= matching.min_equal:
                    low = words.starts[first + start] - origin
                    high = words.ends[first + end - 1] - origin
                    inside = places[offset : offset + count]
                    rows.append(
                        (
                            doc_id,
                            start,
                            low,
                            texts[number][low:high],
                            inside,
                            own[inside],
                        )
                    )
        yield rows


def _plan_probes(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    # A chain over a hole has a part over it that is long enough and stays within this distance.
    reach = matching.min_words + matching.max_gap + matching.seed_words
    for batch in batches:
        rows = []
        for stretch, doc_id, places, kinds, holders, starts, ends in _iter_rows(batch):
            lows = np.append(places[0], np.maximum.accumulate(ends))
            highs = np.append(starts, places[-1] + matching.seed_words)
            holes = _UncoveredRanges(lows[lows < highs], highs[lows < highs])
            near = holes.meet(places - reach, places + matching.seed_words + reach)
            places = places[near]
            kinds = kinds[near]
            holders = holders[near]
            probes = _select_probes(places, holders, holes, matching)
            if len(probes):
                probes = probes[np.unique(kinds[probes], return_index=True)[1]].astype(
                    np.int32
                )
                runs = _find_seed_runs(places, kinds, holes, matching)
                rows.append(
                    (stretch, doc_id, places, kinds, holders, probes, *holes, runs)
                )
        yield rows


def _find_seed_runs(
    places: np.ndarray, kinds: np.ndarray, holes: _UncoveredRanges, rule: MatchConfig
) -> list | None:
    """The kind, start and end of each run of seeds of one kind, unless there are too many.

    Its goal is how far a cluster that begins with it must reach to be a passage over a hole.
    """
    firsts, counts = find_runs(kinds, parent_indices(_cluster_seeds(places, rule)[-1]))
    if len(firsts) > MAX_PREFILTER_RUNS:
        return None
    starts = places[firsts]
    ends = places[firsts + counts - 1] + rule.seed_words
    next_holes = np.append(holes.starts, ends[-1])[
        holes.ends.searchsorted(starts, side="right")
    ]
    goals = np.maximum(starts + rule.min_words, next_holes + 1)
    return list(
        zip(*(column.tolist() for column in (kinds[firsts], starts, ends, goals)))
    )


def _select_probes(
    places: np.ndarray, holders: np.ndarray, holes: _UncoveredRanges, rule: MatchConfig
) -> np.ndarray:
    """Some rare seeds, one of which is in every passage that could reach into a hole.

    Seeds are spared, the commonest first, as long as the spared ones cannot make such a passage.
    """
    bands = np.log2(holders).astype(int)
    spared = np.zeros(len(places), bool)
    for band in np.unique(bands)[::-1]:
        trial = np.flatnonzero(spared | (bands == band))
        spared[trial[~_may_extend_coverage(places[trial], holes, rule)]] = True
    return np.flatnonzero(~spared)


def _filter_candidate_batches(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    for batch in batches:
        yield [
            (stretch, sources)
            for stretch, sources, common, places, kinds, *holes in _iter_rows(batch)
            if _may_extend_coverage(
                places[np.isin(kinds, common)], _UncoveredRanges(*holes), matching
            ).any()
        ]


def _may_extend_coverage(
    places: np.ndarray, holes: _UncoveredRanges, rule: MatchConfig
) -> np.ndarray:
    """For each seed, whether its cluster is as long as a passage and reaches into a hole."""
    starts, ends, _, counts = _cluster_seeds(places, rule)
    return np.repeat(
        (ends - starts >= rule.min_words) & holes.meet(starts, ends), counts
    )


def _cluster_seeds(places: np.ndarray, rule: MatchConfig) -> tuple[np.ndarray, ...]:
    """Part seeds at the gaps that no passage crosses: each part's words, first seed and size."""
    breaks = np.diff(places, prepend=places[:1]) > rule.max_gap + rule.seed_words
    firsts, counts = find_runs(np.cumsum(breaks))
    return places[firsts], places[firsts + counts - 1] + rule.seed_words, firsts, counts


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch, with its lists as NumPy arrays."""
    columns = (
        (
            split(*flatten_list_array(column))
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in pa.table(batch).columns
    )
    return zip(*columns)


def _map_rows(frame: DataFrame, compute: Callable, columns: str) -> DataFrame:
    """Like ``mapInArrow``, for a function that gives lists of rows in place of batches."""
    schema = StructType.fromDDL(columns)
    layout = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(None, compute(batches)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=layout)

    return frame.mapInArrow(apply, schema)
