"""Exact cross-document passage deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word n-grams, so identical windows share a minimiser, as do most
adjacent windows. Consecutive windows with the same minimiser are shuffled to its bucket as a single compressed
string, a super-k-mer. Within a bucket, windows are sorted by their words; hashes are used only for partitioning.

A passage shared by many documents causes bucket skew. Skewed buckets are salted: each sub-bucket deduplicates
locally and forwards only the first occurrence of each window. These are repartitioned by longer minimisers, which
separate the passage's different contexts, and any remaining skew is handled by a window-level join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import bind, column
from fieldbench.llm.batches import (
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    find_run_boundaries,
    iter_slices,
    struct_array,
    sanitize_text,
    iter_group_batches,
)
from fieldbench.llm.tables import checkpoint_and_release, with_struct_fields
from fieldbench.llm.words import (
    WORD_PATTERN,
    WordBatch,
    window_hashes,
    window_minima,
    window_ranks,
)
from fieldbench.operators.skew import (
    join_as_struct,
    join_skewed_groups,
    temp_column_name,
)
from fieldbench.runtime import ensure_min_partitions

# Minimiser lengths for the first and second partitioning passes, as fractions of the window size.
MINIMISER_FRACTIONS = (0.16, 0.64)
# Sample count, sample length and size of the compression dictionary. These affect shuffle size, never results.
_DICTIONARY_EXCERPTS = 2_000
_EXCERPT_CHARACTERS = 500
_DICTIONARY_BYTES = 2**16


def find_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    bucket_words: int = 200_000,
) -> DataFrame:
    """Return ``doc_id, starts, ends``: maximal word spans covered by windows that also occur under a smaller id.

    A window is ``window`` consecutive words, compared without normalisation. Spans are zero-based and end-exclusive.
    Documents without repeats are omitted. ``bucket_words`` is the target salted bucket size and does not affect results.
    """
    passages = docs.select(
        column(id_col).cast("bigint").alias("id"),
        F.lit(0).alias("start"),
        sanitize_text(column(text_col)).alias("text"),
    ).filter(F.col("id").isNotNull())
    dictionary = _build_compression_dictionary(passages)
    passages = ensure_min_partitions(passages)
    span_dfs = []
    for fraction in MINIMISER_FRACTIONS:
        pass_result = _partition_and_sort(
            passages, window, max(1, int(fraction * window)), bucket_words, dictionary
        )
        span_dfs.append(pass_result.filter(F.col("text").isNull()).drop("text"))
        passages = pass_result.filter(F.col("text").isNotNull()).drop("end")
        if passages.isEmpty():
            break
    else:
        span_dfs.append(_find_repeated_windows_by_join(passages, window))

    spans_by_doc = reduce(DataFrame.unionByName, span_dfs).groupBy(
        F.col("id").alias("doc_id")
    )
    bounds = spans_by_doc.agg(
        *[
            F.sort_array(F.collect_list(bound)).alias(f"all_{bound}s")
            for bound in ("start", "end")
        ]
    )
    starts = F.col("all_starts")
    ends = F.col("all_ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return checkpoint_and_release(
        bounds.select(
            "doc_id", merged_starts.alias("starts"), merged_ends.alias("ends")
        )
    )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    bucket_words: int = 200_000,
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, and add the original word count ``n_words`` and ``n_removed``.

    Words are removed with their trailing whitespace; all other text is unchanged. Windows are matched against the
    original texts, so the document with the smallest id keeps every occurrence of a passage. Null texts stay null
    with zero words, and texts shorter than a window are never modified. Rows with a null id are excluded from
    matching. Rows that share an id are not deduplicated against each other and have the same word positions removed.
    Input rows and columns are preserved, but existing columns with the two new names are overwritten. ``docs`` may
    be empty.
    """
    repeats_col = temp_column_name()
    text = column(text_col)
    with_repeats = join_as_struct(
        docs,
        column(id_col),
        find_repeats(docs, id_col, text_col, window, bucket_words),
        repeats_col,
    )
    inputs = (
        text,
        text.isNotNull(),
        F.col(repeats_col)["starts"],
        F.col(repeats_col)["ends"],
    )
    deduplicated = map_texts(
        _remove_spans, "text string, n_words bigint, n_removed bigint", *inputs
    )
    return with_struct_fields(with_repeats, deduplicated, text=text_col).drop(
        repeats_col
    )


def _build_compression_dictionary(passages: DataFrame) -> bytes:
    """Train a zstd dictionary on the corpus, since strings as short as super-k-mers compress poorly without one."""
    sample_modulus = passages.count() // _DICTIONARY_EXCERPTS + 1
    midpoint = (F.length("text") / 2).cast("int") + 1
    excerpts = passages.filter(F.xxhash64("id") % sample_modulus == 0).select(
        F.substring("text", midpoint, _EXCERPT_CHARACTERS)
    )
    samples = [text.encode() for (text,) in excerpts.take(_DICTIONARY_EXCERPTS) if text]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        return b""


def _partition_and_sort(
    passages: DataFrame,
    window: int,
    minimiser_words: int,
    bucket_words: int,
    dictionary: bytes,
) -> DataFrame:
    """Return word spans as ``id, start, end, text``; ``text`` is null for repeats and set for unresolved spans."""

    def iter_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, WordBatch, tuple[np.ndarray, ...]]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = WordBatch(batch["text"][row_slice])
                yield batch[row_slice], words, _super_kmers(
                    words, window, minimiser_words
                )

    def count_super_kmer_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, (minimisers, _, span_starts, span_ends) in iter_super_kmers(batches):
            yield pa.record_batch(
                {"minimiser": minimisers, "n_words": span_ends - span_starts}
            )

    def compress_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        for (
            rows,
            words,
            (minimisers, text_idx, span_starts, span_ends),
        ) in iter_super_kmers(batches):
            compressed = pa.array(
                [
                    compressor.compress(text)
                    for text in words.passages(span_starts, span_ends)
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "minimiser": minimisers,
                    **_locate_words(rows, words, text_idx, span_starts),
                    "packed": compressed,
                }
            )

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        for rows in iter_group_batches(batches, "bucket", "packed"):
            bucket_sizes = np.diff(find_run_boundaries(rows["bucket"].to_numpy()))
            rows = rows.filter(
                pc.or_(np.repeat(bucket_sizes > 1, bucket_sizes), rows["is_salted"])
            )
            texts = [
                decompressor.decompress(compressed)
                for compressed in rows["packed"].to_numpy(zero_copy_only=False)
            ]
            yield _sort_windows(rows, WordBatch(pa.array(texts, pa.binary())), window)

    bucket_stats = passages.mapInArrow(
        count_super_kmer_words, "minimiser bigint, n_words bigint"
    ).groupBy("minimiser")
    bucket_stats = bucket_stats.agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("n_words") / bucket_words).alias("n_salts"),
    )
    super_kmers = passages.mapInArrow(
        compress_super_kmers, "minimiser bigint, id bigint, start int, packed binary"
    )
    salted = join_skewed_groups(
        super_kmers,
        checkpoint_and_release(bucket_stats.filter(F.col("n_salts") > 1)),
        "minimiser",
        ["id", "start"],
        "left",
    )
    bucket = F.xxhash64(
        "minimiser", F.pmod(F.xxhash64("id", "start"), F.col("n_salts"))
    )
    is_salted = F.col("n_salts").isNotNull()
    salted = salted.select(
        "id", "start", "packed", bucket.alias("bucket"), is_salted.alias("is_salted")
    )
    buckets = salted.repartition("bucket").sortWithinPartitions("bucket")
    return checkpoint_and_release(
        buckets.mapInArrow(
            find_bucket_repeats, "id bigint, start int, end int, text string"
        )
    )


def _super_kmers(
    words: WordBatch, window: int, minimiser_words: int
) -> tuple[np.ndarray, ...]:
    """Return the minimiser, text index, and start and end word index of each run of windows sharing a minimiser."""
    window_starts, text_idx = words.windows(window)
    hashes = window_hashes(words.hashes(), minimiser_words)
    minimisers = window_minima(hashes, window - minimiser_words + 1)[
        window_starts
    ].view(np.int64)
    # Repetitive text can keep the same minimiser indefinitely, so also split runs every 4,096 words.
    runs = find_run_boundaries(
        text_idx, minimisers, window_starts - words.offsets[text_idx] >> 12
    )
    return (
        minimisers[runs[:-1]],
        text_idx[runs[:-1]],
        window_starts[runs[:-1]],
        window_starts[runs[1:] - 1] + window,
    )


def _locate_words(
    rows: pa.RecordBatch, words: WordBatch, text_idx: np.ndarray, word_idx: np.ndarray
) -> dict[str, np.ndarray]:
    """Map word indices in a batch of passages to document ids and word positions within those documents."""
    starts = rows["start"].to_numpy()[text_idx] + word_idx - words.offsets[text_idx]
    return {"id": rows["id"].to_numpy()[text_idx], "start": starts.astype(np.int32)}


def _sort_windows(
    rows: pa.RecordBatch, words: WordBatch, window: int
) -> pa.RecordBatch:
    """Sort the windows of complete buckets and return the repeated spans, plus unresolved spans from salted buckets."""
    window_starts, text_idx = words.windows(window)
    ranks = window_ranks(words.coded()[0], window)[window_starts]
    ids = rows["id"].to_numpy()[text_idx]
    min_ids = np.full(len(words.starts), np.iinfo(np.int64).max)
    duplicates = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    np.minimum.at(min_ids, ranks[duplicates], ids[duplicates])
    is_repeat = ids > min_ids[ranks]

    runs = find_run_boundaries(text_idx, is_repeat)
    first_idx, last_idx = runs[:-1], runs[1:] - 1
    should_emit = (
        is_repeat[first_idx]
        | rows["is_salted"].to_numpy(zero_copy_only=False)[text_idx[first_idx]]
    )
    first_idx = first_idx[should_emit]
    span_ends = window_starts[last_idx[should_emit]] + window
    texts = np.full(len(first_idx), None)
    is_unresolved = ~is_repeat[first_idx]
    texts[is_unresolved] = np.array(
        words.passages(
            window_starts[first_idx[is_unresolved]], span_ends[is_unresolved]
        ),
        object,
    )
    locations = _locate_words(
        rows, words, text_idx[first_idx], window_starts[first_idx]
    )
    ends = (locations["start"] + span_ends - window_starts[first_idx]).astype(np.int32)
    return pa.record_batch(
        {**locations, "end": ends, "text": pa.array(texts, pa.string())}
    )


def _find_repeated_windows_by_join(passages: DataFrame, window: int) -> DataFrame:
    """Return ``id, start, end`` of repeated windows, using an aggregation and a salted join that tolerate any skew."""
    windows = bind(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lambda words: F.transform(
            F.sequence(F.lit(1), F.size(words) - window + 1),
            lambda i: F.array_join(F.slice(words, i, window), " "),
        ),
    )
    rows = passages.select(
        "id", "start", F.posexplode(windows).alias("offset", "words")
    )
    rows = rows.select("id", "words", (F.col("start") + F.col("offset")).alias("start"))
    counts = rows.groupBy("words").agg(
        F.count("*").alias("size"), F.min("id").alias("least_id")
    )
    duplicates = join_skewed_groups(
        rows,
        checkpoint_and_release(counts.filter(F.col("size") > 1)),
        "words",
        ["id", "start"],
    )
    repeats = duplicates.filter(F.col("id") > F.col("least_id"))
    return repeats.select("id", "start", (F.col("start") + window).alias("end"))


def _remove_spans(
    texts: pa.Array, is_present: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.StructArray:
    words = WordBatch(texts)
    n_spans = starts.value_lengths().fill_null(0).to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), n_spans)
    span_starts, span_ends = (
        np.minimum(bounds.flatten().to_numpy(), words.counts[text_idx])
        for bounds in (starts, ends)
    )

    def to_byte_offsets(positions: np.ndarray) -> np.ndarray:
        """Map word positions to byte offsets; one past a text's last word maps to the newline ``WordBatch`` appends."""
        word_starts = np.append(words.starts, len(words.data))[
            words.offsets[text_idx] + positions
        ]
        return np.minimum(word_starts, words.text_offsets[text_idx + 1] - 1)

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_offsets[1:] - 1] = False
    for start, end in zip(to_byte_offsets(span_starts), to_byte_offsets(span_ends)):
        keep_mask[start:end] = False
    cleaned_texts = from_byte_buffer(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.text_offsets)),
    ).cast(pa.string())
    n_removed = segment_sums(span_ends - span_starts, lengths_to_offsets(n_spans))
    return struct_array(
        text=pc.if_else(is_present, cleaned_texts, None),
        n_words=words.counts,
        n_removed=n_removed,
    )
