"""Encoding texts into SentencePiece ids and decoding them, with the same results as the sentencepiece library."""

from __future__ import annotations

import math
import re
import struct
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldbench.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    struct_array,
)

# A worker remembers the ids of this many segments, if they are no longer than this.
_MAX_REMEMBERED, _MAX_REMEMBERED_BYTES = 500_000, 64
_ROWS_PER_DECODE = 256

# The mark that stands for a space inside pieces.
SPACE_MARKER = "▁"
# Piece types and the model type, as numbered in the model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_MAX_CACHED_PAIRS = 300_000


class Tokenizer:
    """Column functions for the model in a file on the submitting machine. They shuffle nothing and suit streams.

    A null text counts as empty, and an empty one has only the begin and end ids, or no ids without ``markers``.
    Texts are encoded whole at any length. Every row is handled by itself, so repeated rows, other columns and empty
    tables need no rule. Of two merges with the same score the left one comes first.
    """

    def __init__(self, model_path: str, markers: bool = True) -> None:
        self._model = SentencePieceModel(Path(model_path).read_bytes())
        self._markers = markers
        self._surfaces = pa.array(self._model.surfaces, pa.large_binary())
        self._opens_word = np.array(self._model.opens_word)
        self._remembered: dict[bytes, bytes] = {}

        # Text may be cut before a character whose first byte follows the byte before it in no piece.
        data, offsets = to_byte_buffer(self._surfaces)
        inner = np.setdiff1d(np.arange(len(data)), offsets)
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[data[inner - 1], data[inner]] = False
        self._may_cut[:, 0x80:0xC0] = False

    def encode(self, text: Column) -> Column:
        """The text's ids, as an array of ints."""
        return self._map_remembering(self._encode, "array<int>", text)

    def count(self, text: Column) -> Column:
        """The number of ids that ``encode`` gives."""
        return self._map_remembering(self._count, "bigint", text)

    def decode(self, ids: Column) -> Column:
        """The text of an array of ids. A stray byte is U+FFFD; nulls and ids that the model lacks are skipped."""

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_DECODE):
                    yield self._decode(batch[start : start + _ROWS_PER_DECODE])

        known = F.filter(ids, lambda i: i.between(0, len(self._surfaces) - 1)).cast(
            "array<int>"
        )
        return F.arrow_udf(run, "string")(known)

    def round_trip(self, text: Column) -> Column:
        """Both directions in one pass: the ``ids`` as little-endian 32-bit integers, and their ``decoded`` text."""

        def compute(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            packed = from_byte_buffer(
                ids.values.to_numpy().astype("<u4").view(np.uint8),
                4 * ids.offsets.to_numpy(),
            )
            return struct_array(ids=packed.cast(pa.binary()), decoded=self._decode(ids))

        return self._map_remembering(compute, "ids binary, decoded string", text)

    def _map_remembering(
        self, compute: Callable[[pa.Array], pa.Array], result_type: str, text: Column
    ) -> Column:
        """``map_texts``, with the remembered segments and pairs handed on from each task of a worker to its next.

        A Python worker keeps its own copy of a broadcast value between tasks. Losing that copy changes no result.
        """
        memories = SparkSession.active().sparkContext.broadcast(({}, defaultdict(dict)))

        def run(texts: pa.Array) -> pa.Array:
            self._remembered, self._model.compatible = memories.value
            if sum(map(len, self._model.compatible.values())) >= _MAX_CACHED_PAIRS:
                self._model.compatible.clear()
            return compute(texts)

        return map_texts(run, result_type, text)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        packed_ids, codes, first_segments = self._segments(texts)
        data, offsets = to_byte_buffer(packed_ids.take(codes))
        ids = data.view(np.int32)
        bounds = offsets[first_segments] // 4
        if self._markers:
            markers = np.tile([self._model.begin_id, self._model.end_id], len(texts))
            ids = np.insert(ids, np.repeat(bounds, 2)[1:-1], markers)
            bounds = bounds + 2 * np.arange(len(bounds))
        return pa.ListArray.from_arrays(bounds, ids)

    def _count(self, texts: pa.Array) -> pa.Array:
        packed_ids, codes, first_segments = self._segments(texts)
        n_ids = pc.binary_length(packed_ids).to_numpy() // 4
        return pa.array(segment_sums(n_ids[codes], first_segments) + 2 * self._markers)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Cut the texts wherever no piece can span, and encode each distinct segment once.

        Returns the packed ids of the distinct segments, every segment's index among them, and each text's first one.
        """
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        if self._model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, text_offsets = to_byte_buffer(texts)
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        segments = from_byte_buffer(data, cuts).dictionary_encode()
        recall = self._remembered.get
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [recall(segment) or self._packed_ids(segment) for segment in distinct],
            pa.large_binary(),
        )
        return (
            packed_ids,
            segments.indices.to_numpy(),
            np.searchsorted(cuts, text_offsets),
        )

    def _packed_ids(self, segment: bytes) -> bytes:
        packed = array("i", self._model.ids_of(segment.decode())).tobytes()
        if len(self._remembered) >= _MAX_REMEMBERED:
            self._remembered.clear()
        if len(segment) <= _MAX_REMEMBERED_BYTES:
            self._remembered[segment] = packed
        return packed

    def _decode(self, lists: pa.ListArray) -> pa.Array:
        ids = lists.flatten().to_numpy()
        bounds = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        starts = offsets[bounds[:-1]]
        ends = offsets[bounds[1:]]
        # A begin or end id has no bytes, but no character continues across it.
        after_markers, data = offsets[:-1][offsets[:-1] == offsets[1:]], np.append(
            data, np.uint8(0)
        )
        data[after_markers[data[after_markers] >> 6 == 2]] = 0xFF
        if self._model.adds_space:
            filled = np.flatnonzero(starts < ends)
            first_visible = np.searchsorted(offsets, starts[filled], "right") - 1
            starts[filled] += self._opens_word[ids[first_visible]]
        return pa.array(
            [
                _decode_utf8(data[start:end].tobytes())
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


class SentencePieceModel:
    """A merge-type model with byte fallback that leaves text unnormalised. Other models raise ``ValueError``.

    ``surfaces`` holds the bytes that each id decodes to. Spaces stand as themselves, not as ``SPACE_MARK``.
    """

    def __init__(self, content: bytes) -> None:
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        names = [entry[1].decode() for entry in entries]
        kinds = [entry.get(3, _NORMAL) for entry in entries]
        needs = {
            "merge-type encoding": trainer.get(3) == _BPE_MODEL_TYPE,
            "byte fallback": trainer.get(35),
            "spaces before words": not trainer.get(24),
            "text left as it is": not (
                normaliser.get(2) or normaliser.get(4, 1) or dict(fields).get(5)
            ),
            "no user-defined or unused pieces": set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        }
        if unmet := [need for need, is_met in needs.items() if not is_met]:
            raise ValueError(
                f"This model is not supported; needed: {', '.join(unmet)}."
            )

        self.adds_space = bool(normaliser.get(3, 1))
        self.begin_id = trainer.get(41, 1)
        self.end_id = trainer.get(42, 2)
        unknown = trainer.get(44, " ⁇ ".encode())
        self.surfaces = [
            _piece_to_bytes(name, kind, unknown) for name, kind in zip(names, kinds)
        ]
        self.opens_word = [
            kind == _NORMAL and name.startswith(SPACE_MARKER)
            for name, kind in zip(names, kinds)
        ]
        self._byte_ids = {
            self.surfaces[i][0]: i for i, kind in enumerate(kinds) if kind == _BYTE
        }
        self._ids = {
            self.surfaces[i].decode(): i
            for i, kind in enumerate(kinds)
            if kind == _NORMAL
        }
        self._scores = {
            piece: struct.unpack("<f", entries[i].get(2, bytes(4)))[0]
            for piece, i in self._ids.items()
        }
        self.compatible: dict[str, dict[str, bool]] = defaultdict(dict)

        # A piece that its own text does not merge into can occur in no encoding.
        reachable = {
            piece
            for piece in self._ids
            if len(piece) > 1 and self.merge(piece) == [piece]
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in reachable:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                (prefix for prefix in prefixes if prefix in reachable), piece[0]
            )
        self._automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """The encoding by its definition: keep joining the neighbours that form the best piece, leftmost first."""
        parts = list(text)
        score_of, never = self._scores.get, -math.inf
        scores = [score_of(left + right, never) for left, right in pairwise(parts)]
        while scores and (best := max(scores)) > never:
            position = scores.index(best)
            parts[position] += parts.pop(position + 1)
            del scores[position]
            if position > 0:
                scores[position - 1] = score_of(
                    parts[position - 1] + parts[position], never
                )
            if position < len(scores):
                scores[position] = score_of(
                    parts[position] + parts[position + 1], never
                )
        return parts

    def split(self, segment: str) -> list[str]:
        """What ``merge`` gives for a text that is not empty, found by backtracking in time linear in its length.

        A sequence of pieces is the encoding of its text exactly if every two neighbours, merged anew, come out as
        themselves. So take the longest piece that is compatible with the last one, and step back at a dead end.
        A prefix has only one encoding, hence a position that has failed once is never tried again.
        """
        longest = list(segment)
        size = len(segment)
        compatible = self.compatible
        for last, (reach, piece) in self._automaton.iter(segment):
            longest[last - reach] = piece
        failed = bytearray(size // 8 + 1)
        pieces, position, piece = [], 0, longest[0]
        while True:
            end = position + len(piece)
            is_compatible = not pieces or compatible[pieces[-1]].get(piece)
            if is_compatible is None:
                is_compatible = compatible[pieces[-1]][piece] = self.merge(
                    pieces[-1] + piece
                ) == [pieces[-1], piece]
            if is_compatible and not failed[end >> 3] & 1 << (end & 7):
                pieces.append(piece)
                if end == size:
                    return pieces
                position, piece = end, longest[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def ids_of(self, segment: str) -> list[int]:
        """The ids of the segment's pieces. A character that is no piece gives the ids of its bytes."""
        ids = []
        for piece in self.split(segment):
            try:
                ids.append(self._ids[piece])
            except KeyError:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


def _piece_to_bytes(name: str, kind: int, unknown: bytes) -> bytes:
    if kind == _BYTE:
        return bytes([int(name[1:-1], 16)])
    return {
        _NORMAL: name.replace(SPACE_MARKER, " ").encode(),
        _UNKNOWN: unknown,
        _CONTROL: b"",
    }[kind]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The number and value of each field of a protocol buffer message."""
    position = 0

    def integer() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        number, wire_type = divmod(integer(), 8)
        if wire_type == 0:
            yield number, integer()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or integer()
            yield number, message[position : position + size]
            position += size
