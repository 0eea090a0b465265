"""Vectorized word tokenization and sliding-window operations on batches of texts, using flat arrays."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbench.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordBatch:
    """The words (``WORD_PATTERN`` matches) in a batch of non-null texts. Word indices are global to the batch.

    ``data`` holds the concatenated, newline-terminated texts as bytes, and ``text_offsets`` each text's byte offset.
    ``starts`` and ``ends`` hold each word's byte range, ``offsets`` each text's first word index and ``counts`` each
    text's word count.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        return from_byte_buffer(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the dictionary of distinct words."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches. Words are hashed in 8-byte chunks."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (uint64_view[starts] << excess_bits)
                + remaining.view(np.uint64) * HASH_STEP
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every ``size``-word window within a single text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range ``[start, stop)``, including the whitespace between words."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[starts].tolist(), self.ends[stops - 1].tolist()
            )
        ]


def normalize_texts(texts: pa.Array, delimiters: bytes) -> pa.Array:
    """Lowercase ASCII letters and replace each ASCII character in ``delimiters`` with a newline."""
    old = string.ascii_uppercase.encode() + delimiters
    new = string.ascii_lowercase.encode() + b"\n" * len(delimiters)
    data, offsets = to_byte_buffer(texts)
    return from_byte_buffer(
        np.frombuffer(data.tobytes().translate(bytes.maketrans(old, new)), np.uint8),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``size`` hashes."""
    width = 1
    while width < size:
        shift = min(width, size - width)
        hashes = mix64(hashes[:-shift] * HASH_STEP + hashes[shift:])
        width = width + shift
    return hashes


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    width = 1
    while width < size:
        shift = min(width, size - width)
        values = np.minimum(values[:-shift], values[shift:])
        width = width + shift
    return values


def window_ranks(codes: np.ndarray, size: int) -> np.ndarray:
    """Return the dense rank of each sliding window of ``size`` codes, computed exactly without hashing.

    Each iteration packs as many ranks of shorter windows as fit into one integer sort key.
    """
    if len(codes) < size:
        return np.zeros(0, np.int64)
    ranks, width = codes.astype(np.int64), 1
    while width < size:
        bits = max(int(ranks.max()).bit_length(), 1)
        next_width = min(size, width * (63 // bits))
        keys = np.zeros(len(codes) - next_width + 1, np.int64)
        for shift in [*range(0, next_width - width, width), next_width - width]:
            keys = keys << bits | ranks[shift : shift + len(keys)]
        ranks = np.unique(keys, return_inverse=True)[1]
        width = next_width
    return ranks
