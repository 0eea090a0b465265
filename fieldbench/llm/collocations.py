"""Exact n-gram (phrase) counts and collocation extraction for a text corpus.

Each shard of texts gets a bidirectional FM-index over its word ids, which enumerates each distinct phrase once, with
its count and extension counts. Phrases are hash-partitioned into buckets, shuffled as compressed partial counts and
aggregated by their string value, so hash collisions cannot affect a count. Each shard emits a phrase only once,
regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    find_run_boundaries,
    iter_shards,
    sanitize_text,
)
from fieldbench.llm.language import UNDETERMINED
from fieldbench.llm.tables import checkpoint_and_release
from fieldbench.llm.words import HASH_STEP, WordBatch, normalize_texts, mix64
from fieldbench.operators.skew import join_skewed_groups
from fieldbench.runtime import ensure_min_partitions

# Phrases never span any of these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
SCORE_SCALE = 1_000_000

_COUNT_COLUMNS = ("count", "left_extensions", "right_extensions")
_PARTIAL_COUNTS_SCHEMA = "lang string, bucket bigint, phrases binary, tallies binary"
_BUCKETS_PER_TASK = 4
_LEFT, _RIGHT = 0, 1
# Sentinel symbol that separates segments. Word ids start at 1.
_DELIMITER_SYMBOL = 0


def count_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Count each ``phrase`` of up to ``max_words`` words per ``lang``, keeping those with ``count >= min_count``.

    Texts are split into segments at ``SEGMENT_DELIMITERS`` and then into words at spaces and tabs. ASCII letters are
    lowercased, and overlapping occurrences are all counted. ``left_extensions`` and ``right_extensions`` count the
    occurrences that have an adjacent word on that side within the same segment. The empty phrase holds the language's
    total word count and has no extensions.

    Null text is treated as empty and a null language as ``UNDETERMINED``. Each task indexes about ``shard_bytes`` at a
    time, but never splits a text. Duplicate rows are all counted, other columns are ignored, and empty input returns
    an empty result.
    """
    lang = F.coalesce(
        F.make_valid_utf8(column(lang_col).cast("string")), F.lit(UNDETERMINED)
    )
    texts = docs.select(
        lang.alias("lang"), sanitize_text(column(text_col)).alias("text")
    )
    n_buckets = (F.floor(F.sum(F.octet_length("text")) / shard_bytes) + 1).alias(
        "n_buckets"
    )
    lang_stats = checkpoint_and_release(
        texts.groupBy("lang").agg(F.count("*").alias("size"), n_buckets)
    )
    ((total_buckets,),) = lang_stats.agg(F.sum("n_buckets")).collect()
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        (total_buckets or 0) // _BUCKETS_PER_TASK,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text", shard_bytes):
            for language in shard["lang"].unique():
                lang_rows = shard.filter(pc.equal(shard["lang"], language))
                yield from _encode_partial_counts(
                    language,
                    lang_rows["text"],
                    max_words,
                    lang_rows["n_buckets"][0].as_py(),
                )

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        phrases, counts = _merge_partial_counts(batches)
        is_frequent = counts[:, 0] >= min_count
        columns = [
            pa.repeat(key[0], int(is_frequent.sum())),
            phrases.filter(is_frequent).cast(pa.string()),
        ]
        yield pa.record_batch(
            [*columns, *counts[is_frequent].T.copy()],
            ["lang", "phrase", *_COUNT_COLUMNS],
        )

    partial_counts = join_skewed_groups(
        ensure_min_partitions(texts), lang_stats, "lang", ["text"]
    ).mapInArrow(count_partition, _PARTIAL_COUNTS_SCHEMA)
    buckets = partial_counts.repartition(n_tasks, "lang", "bucket").groupBy(
        "lang", "bucket"
    )
    return buckets.applyInArrow(
        aggregate_bucket,
        "lang string, phrase string, "
        + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )


def find_collocations(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Return the multi-word, non-nested phrases from ``count_phrases``, each with its collocation ``score``.

    Each two-way split of a phrase scores ``SCORE_SCALE * count**2 / (first_count * rest_count)``, computed exactly and
    rounded down. The lowest-scoring split is used, with ties going to the earliest. ``language_words`` is added for
    measures such as mutual information. A phrase is dropped as nested if a longer phrase accounts for at least
    ``nested_percent`` percent of its occurrences.
    """
    words = F.split("key.phrase", " ")
    count = F.col("count")
    slot = F.col("slot")
    n_words = F.size(words)
    counts = checkpoint_and_release(
        counts.select(F.struct("lang", "phrase").alias("key"), *_COUNT_COLUMNS)
    )

    def explode_subphrases(phrases: DataFrame) -> DataFrame:
        """Emit one row per subphrase: the empty phrase in slot 0, then each split's prefix, then each suffix."""
        split_points = F.sequence(F.lit(1), n_words - 1)
        prefixes = F.transform(
            split_points, lambda split: F.array_join(F.slice(words, 1, split), " ")
        )
        suffixes = F.transform(
            split_points,
            lambda split: F.array_join(F.slice(words, split + 1, n_words), " "),
        )
        subphrases = F.posexplode(F.concat(F.lit([""]), prefixes, suffixes)).alias(
            "slot", "part"
        )
        exploded = phrases.filter(n_words > 1).select(
            "key", *_COUNT_COLUMNS, subphrases
        )
        return exploded.withColumn(
            "part", F.struct("key.lang", F.col("part").alias("phrase"))
        )

    # Only one-word extensions need checking, as longer ones cannot be more frequent. They contain the phrase as their
    # longest prefix or suffix, which are the two middle slots.
    max_extension_count = F.max(
        F.when(slot.between(n_words - 1, n_words), count)
    ).alias("in_longer")
    subphrase_stats = (
        explode_subphrases(counts)
        .groupBy(F.col("part").alias("key"))
        .agg(F.count("*").alias("size"), max_extension_count)
    )
    enriched = checkpoint_and_release(
        counts.join(subphrase_stats.hint("shuffle_hash"), "key", "left")
    )
    non_nested = enriched.filter(
        100 * F.coalesce("in_longer", F.lit(0)) < nested_percent * count
    )
    subphrase_counts = enriched.filter(F.col("size") > 0).select(
        F.col("key").alias("part"), "size", count.alias("part_count")
    )

    grouped = join_skewed_groups(
        explode_subphrases(non_nested), subphrase_counts, "part", ["key"]
    ).groupBy("key", *_COUNT_COLUMNS)
    counts_by_slot = grouped.agg(
        F.sort_array(F.collect_list(F.struct(slot, "part_count")))["part_count"].alias(
            "parts"
        )
    )

    def score_split(split: Column) -> Column:
        first_count = F.get("parts", split)
        rest_count = F.get("parts", n_words - 1 + split)
        return F.struct(
            _collocation_score(count, first_count, rest_count).alias("score"),
            split,
            first_count.alias("first"),
            rest_count.alias("rest"),
        )

    return counts_by_slot.withColumn(
        "weakest",
        F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), score_split)),
    ).select(
        "key.*",
        *_COUNT_COLUMNS,
        F.col("weakest.first").alias("first_count"),
        F.col("weakest.rest").alias("rest_count"),
        F.get("parts", 0).alias("language_words"),
        "weakest.score",
    )


def _collocation_score(
    count: Column, first_count: Column, rest_count: Column
) -> Column:
    count, first_count, rest_count = (
        value.cast("decimal(19, 0)") for value in (count, first_count, rest_count)
    )
    return F.call_function("div", count * count * SCORE_SCALE, first_count * rest_count)


class _SuffixIntervals(NamedTuple):
    """Suffix intervals of equal-length phrases. Each spans ``sizes`` rows from ``starts[side]`` in that side's BWT."""

    starts: dict[int, np.ndarray]
    sizes: np.ndarray


class _FMIndex:
    """Bidirectional FM-index over a circular text, for phrases of up to ``depth`` symbols.

    The Burrows-Wheeler transform (BWT) of the text gives the symbols that precede a phrase, and the BWT of the
    reversed text gives those that follow it. Rotations are sorted by their first ``depth`` symbols only.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._first_column = np.sort(symbols)
        self._rows_by_symbol, self._breaks_before = {}, {}
        for side, text in ((_LEFT, symbols), (_RIGHT, symbols[::-1])):
            bwt = text[_argsort_rotations(text, depth) - 1]
            self._rows_by_symbol[side] = _stable_argsort(bwt)
            self._breaks_before[side] = lengths_to_offsets(bwt == _DELIMITER_SYMBOL)

    def root(self) -> _SuffixIntervals:
        return _SuffixIntervals(
            dict.fromkeys((_LEFT, _RIGHT), np.zeros(1, np.int64)),
            np.array([len(self._first_column)]),
        )

    def extend(
        self, intervals: _SuffixIntervals, side: int
    ) -> tuple[_SuffixIntervals, np.ndarray, np.ndarray]:
        """Extend each phrase by one word on ``side``, returning the new intervals, parent indices and added symbols.

        This is one backward search step, vectorized over all phrases and symbols. BWT rows ordered by symbol map
        one-to-one onto the sorted rotations (LF mapping), so each run with the same symbol and phrase is a new
        interval. In the opposite BWT, the extensions of a phrase partition its interval in symbol order.
        """
        deltas = np.zeros(len(self._first_column) + 1, np.int32)
        phrase_ids = np.arange(1, len(intervals.sizes) + 1)
        deltas[intervals.starts[side]] = phrase_ids
        deltas[intervals.starts[side] + intervals.sizes] -= phrase_ids
        parent_by_row = (
            np.cumsum(deltas, dtype=np.int32)[self._rows_by_symbol[side]] - 1
        )
        run_bounds = find_run_boundaries(self._first_column, parent_by_row)
        has_parent = parent_by_row[run_bounds[:-1]] >= 0
        starts = run_bounds[:-1][has_parent]
        sizes = np.diff(run_bounds)[has_parent]
        parents = parent_by_row[starts]
        symbols = self._first_column[starts]

        parent_order = _stable_argsort(parents)
        opposite_starts = (
            intervals.starts[1 - side] - lengths_to_offsets(intervals.sizes)[:-1]
        )[parents]
        opposite_starts[parent_order] += lengths_to_offsets(sizes[parent_order])[:-1]
        is_word = symbols != _DELIMITER_SYMBOL
        return (
            _SuffixIntervals(
                {side: starts[is_word], 1 - side: opposite_starts[is_word]},
                sizes[is_word],
            ),
            parents[is_word],
            symbols[is_word],
        )

    def extensions(self, intervals: _SuffixIntervals, side: int) -> np.ndarray:
        """Count the occurrences of each phrase that have a word, rather than a delimiter, on ``side``."""
        delimiter_ranks = self._breaks_before[side]
        starts = intervals.starts[side]
        return intervals.sizes - (
            delimiter_ranks[starts + intervals.sizes] - delimiter_ranks[starts]
        )


def _argsort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    symbol_bits = int(symbols.max()).bit_length()
    keys = symbols.astype(np.int64)
    for shift in range(1, depth):
        if int(keys.max()).bit_length() + symbol_bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << symbol_bits | np.roll(symbols, -shift)
    return np.argsort(keys)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 31-bit values, using ``np.sort`` on packed keys because it is much faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _count_shard_phrases(
    words: WordBatch, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct space-terminated phrases, their hashes and ``_COUNT_COLUMNS`` for each length from 0."""
    codes, vocabulary = words.coded()
    follows_delimiter = np.zeros(len(codes) + 1, bool)
    follows_delimiter[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    index = _FMIndex(
        np.insert(codes + 1, np.flatnonzero(follows_delimiter), _DELIMITER_SYMBOL),
        max_words,
    )
    padded_words = pc.binary_join_element_wise(vocabulary, "", " ")
    word_hashes = WordBatch(vocabulary).hashes()

    intervals = index.root()
    phrases = pa.array([""])
    hashes = np.zeros(1, np.uint64)
    yield pa.array([" "]), hashes, np.array([[len(codes), 0, 0]], np.uint32)
    for length in range(max_words):
        side = _RIGHT if length % 2 else _LEFT
        intervals, parents, symbols = index.extend(intervals, side)
        parts = padded_words.take(symbols - 1), phrases.take(parents)
        phrases = pc.binary_join_element_wise(
            *(parts if side == _LEFT else parts[::-1]), ""
        )
        hashes = mix64(hashes[parents] * HASH_STEP + word_hashes[symbols - 1])
        counts = (
            intervals.sizes,
            index.extensions(intervals, _LEFT),
            index.extensions(intervals, _RIGHT),
        )
        yield phrases, hashes, np.stack(
            counts, axis=1, dtype=np.uint32, casting="unsafe"
        )


def _encode_partial_counts(
    lang: pa.Scalar, texts: pa.Array, max_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count phrases and emit one row per bucket, with its newline-delimited phrases and count matrix compressed."""
    words = WordBatch(normalize_texts(texts, SEGMENT_DELIMITERS))
    if not len(words.starts):
        return
    phrases, hashes, counts = zip(*_count_shard_phrases(words, max_words))
    buckets = (np.concatenate(hashes) % np.uint64(n_buckets)).view(np.int64)
    order = _stable_argsort(buckets)
    buckets, counts = buckets[order], np.concatenate(counts)[order]
    lines, offsets = to_byte_buffer(pa.concat_arrays(phrases).take(order))
    lines = lines.copy()
    lines[offsets[1:] - 1] = ord("\n")

    bounds = find_run_boundaries(buckets)
    compress = zstandard.ZstdCompressor(1).compress
    columns = {
        "lang": pa.repeat(lang, len(bounds) - 1),
        "bucket": buckets[bounds[:-1]],
        "phrases": [
            compress(lines[offsets[start] : offsets[stop] - 1])
            for start, stop in pairwise(bounds)
        ],
        "tallies": [compress(counts[start:stop]) for start, stop in pairwise(bounds)],
    }
    yield pa.record_batch(columns)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray]:
    """Sum a bucket's partial counts by phrase, holding only the running totals and one batch in memory."""
    decompress = zstandard.ZstdDecompressor().decompress
    phrases = pa.array([], pa.large_binary())
    totals = np.zeros((0, len(_COUNT_COLUMNS)), np.int64)
    for batch in batches:
        lines = pa.array(
            map(decompress, batch["phrases"].to_pylist()), pa.large_binary()
        )
        counts = np.frombuffer(
            b"".join(map(decompress, batch["tallies"].to_pylist())), np.uint32
        )
        encoded = pa.concat_arrays(
            [phrases, pc.split_pattern(lines, "\n").flatten()]
        ).dictionary_encode()
        codes, stacked_counts = encoded.indices.to_numpy(), np.concatenate(
            [totals, counts.reshape(-1, len(_COUNT_COLUMNS))]
        )
        phrases = encoded.dictionary
        totals = np.column_stack(
            [np.bincount(codes, values) for values in stacked_counts.T]
        )
    return phrases, totals.astype(np.int64)
