"""Encode and decode batches of text with a SentencePiece vocabulary.

The distinct words of a batch are concatenated and indexed by a suffix array. Looking up every piece
in it gives all lattice edges at once. The edges are sorted by position and relaxed, vectorised
across all words. A unigram model selects the highest-scoring (Viterbi) path. A BPE model has no
additive scores, so an edge is relaxed only if the merge order allows it to follow the preceding
piece.
"""

import re
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from dockledger.errors import InputError
from dockledger.llm.arrays import (
    to_list_array,
    to_code_points,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    from_code_points,
)
from dockledger.llm.documents import chunk_ranges
from dockledger.llm.merge_order import MergeOrder
from dockledger.llm.suffix_array import find_occurrences

SPACE = "▁"

# Byte budget for the distinct words indexed by one suffix array.
LATTICE_BYTES = 256 << 10

# A unigram model scores an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10

_PIECE_TYPE = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """An array-backed vocabulary. ``scores``, ``lengths`` and ``surfaces`` are indexed by token id.

    ``merge_order`` is None for a unigram model, and ``byte_ids`` is None without byte fallback.
    """

    normaliser: SentencePieceProcessor
    has_prefix: bool
    patterns: np.ndarray
    pattern_ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    surfaces: pa.BinaryArray
    unknown: int
    byte_ids: np.ndarray | None
    merge_order: MergeOrder | None

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids, matching the output of the SentencePiece library."""
        words, word_counts = _words(
            pa.array(map(self.normaliser.normalize, texts), pa.string())
        )
        dict_encoded = words.dictionary_encode()
        slices = starmap(
            dict_encoded.dictionary.slice,
            chunk_ranges(dict_encoded.dictionary, LATTICE_BYTES),
        )
        empty_ids = pa.array([], pa.list_(pa.int32()))
        ids = pa.concat_arrays([empty_ids, *map(self._encode_words, slices)]).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(word_counts)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each id list to text. Null and out-of-range ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        surfaces = to_list_array(self.surfaces.take(flat_ids), lengths)
        joined = pc.if_else(
            ids.is_valid(), pc.binary_join(surfaces, b""), None
        ).to_pylist()
        prefix = b" " * self.has_prefix
        return [
            None if text is None else text.removeprefix(prefix).decode(errors="replace")
            for text in joined
        ]

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        code_points = to_code_points("".join(words.to_pylist()))
        lengths = pc.utf8_length(words).to_numpy()
        word_ends = lengths_to_offsets(lengths)[1:]
        path = self._relax(*self._edges(code_points, word_ends.repeat(lengths)))
        positions = np.flatnonzero(path >= 0)
        ids = path[positions]
        is_unknown = path[positions] == self.unknown

        token_counts = np.ones(len(ids), np.int64)
        if self.byte_ids is None:
            word_indices = parent_indices(lengths)[positions]
            token_counts[1:] = ~(
                is_unknown[1:]
                & is_unknown[:-1]
                & (word_indices[1:] == word_indices[:-1])
            )
            ids = ids.repeat(token_counts)
        else:
            unknown_chars = code_points[positions[is_unknown]]
            token_counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_chars, side="right"
            )
            ids = ids.repeat(token_counts)
            ids[is_unknown.repeat(token_counts)] = self.byte_ids[
                list(from_code_points(unknown_chars).encode())
            ]
        id_ends = lengths_to_offsets(token_counts)[
            np.searchsorted(positions, word_ends)
        ]
        return to_list_array(ids, np.diff(id_ends, prepend=0))

    def _edges(
        self, code_points: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each edge's start and piece id, and the lengths of independent lattice segments."""
        starts, pattern_indices = find_occurrences(code_points, self.patterns)
        pieces = self.pattern_ids[pattern_indices]
        ends = starts + self.lengths[pieces]
        within_word = ends <= word_ends[starts]
        starts = starts[within_word]
        ends = ends[within_word]
        pieces = pieces[within_word]

        max_ends = np.zeros(len(code_points), np.int64)
        np.maximum.at(max_ends, starts, ends)
        unknown_positions = np.flatnonzero(max_ends == 0)
        is_segment_end = np.maximum.accumulate(max_ends) <= np.arange(
            1, len(code_points) + 1
        )
        return (
            np.append(starts, unknown_positions),
            np.append(pieces, np.full(len(unknown_positions), self.unknown, np.int32)),
            np.diff(np.flatnonzero(is_segment_end), prepend=-1),
        )

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, segment_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the id of the best-path piece that ends at each code point, or -1 if none does."""
        steps = concat_ranges(0, segment_lengths).astype(
            np.min_scalar_type(segment_lengths.max())
        )[starts]
        order = np.argsort(steps, kind="stable")
        prev_positions = starts[order] - 1
        pieces = pieces[order]
        ends = prev_positions + self.lengths[pieces]
        offsets = lengths_to_offsets(segment_lengths)

        best_pieces = np.full(offsets[-1], -1, np.int32)
        best_scores = np.full(offsets[-1], -np.inf)
        merge_cache: dict[int, bool] = {}
        for step, (low, high) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(steps)).tolist())
        ):
            prev = prev_positions[low:high]
            piece = pieces[low:high]
            end = ends[low:high]
            if self.merge_order is None:
                path_scores = self.scores[piece] + (best_scores[prev] if step else 0)
                accepted = path_scores > best_scores[end]
                best_scores[end[accepted]] = path_scores[accepted]
            else:
                accepted = (
                    self.merge_order.allows(best_pieces[prev], piece, merge_cache)
                    if step
                    else slice(None)
                )
            best_pieces[end[accepted]] = piece[accepted]

        path = np.full_like(best_pieces, -1)
        segment_starts = offsets[:-1]
        cursors = offsets[1:] - 1
        while len(cursors):
            path[cursors] = best_pieces[cursors]
            cursors = cursors - self.lengths[best_pieces[cursors]]
            segment_starts, cursors = (
                segment_starts[cursors >= segment_starts],
                cursors[cursors >= segment_starts],
            )
        return path


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model whose pieces do not cross word boundaries (the default).

    The SentencePiece library is used only to read the file and to normalise text.
    """
    processor = SentencePieceProcessor(model_file=path)
    model = ModelProto.FromString(processor.serialized_model_proto())
    vocab = {
        entry.piece: i
        for i, entry in enumerate(model.pieces)
        if entry.type == _PIECE_TYPE.NORMAL
    }
    _validate_model(model, vocab)

    scores = np.array([entry.score for entry in model.pieces])
    lengths = np.array([len(entry.piece) for entry in model.pieces])
    scores[processor.unk_id()] = scores[list(vocab.values())].min() - UNKNOWN_PENALTY
    lengths[processor.unk_id()] = 1
    merges = (
        MergeOrder(vocab, scores)
        if model.trainer_spec.model_type == TrainerSpec.BPE
        else None
    )
    patterns = sorted(
        piece for piece, i in vocab.items() if merges is None or merges.reachable[i]
    )
    byte_ids = np.array(
        processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
    )
    return PieceModel(
        normaliser=processor,
        has_prefix=model.normalizer_spec.add_dummy_prefix,
        patterns=np.array(patterns),
        pattern_ids=np.array([vocab[piece] for piece in patterns], np.int32),
        scores=scores,
        lengths=lengths,
        surfaces=pa.array(
            [_surface_bytes(entry, model) for entry in model.pieces], pa.binary()
        ),
        unknown=processor.unk_id(),
        byte_ids=byte_ids if model.trainer_spec.byte_fallback else None,
        merge_order=merges,
    )


def _validate_model(model: ModelProto, vocab: dict[str, int]) -> None:
    if (
        model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or any(
            entry.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for entry in model.pieces
        )
        or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in vocab)
        or not set("".join(vocab)) <= vocab.keys()
    ):
        raise InputError(
            "only unigram and BPE models are supported, without user-defined or unused pieces, with"
            " pieces inside words, and with every letter of a piece in the vocabulary"
        )


def _surface_bytes(piece: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if piece.type == _PIECE_TYPE.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_surfaces = {
        _PIECE_TYPE.CONTROL: "",
        _PIECE_TYPE.UNKNOWN: model.trainer_spec.unk_surface,
    }
    return special_surfaces.get(piece.type, piece.piece.replace(SPACE, " ")).encode()


def _words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split normalised texts before each run of space markers; return words and per-text counts."""
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    marker = SPACE.encode()
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-3] = (
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_word_start[len(marker) :] &= ~is_word_start[: -len(marker)]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))
