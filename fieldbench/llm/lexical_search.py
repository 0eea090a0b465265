"""Exact top-k BM25 search over a sharded inverted index.

Within a shard, each posting list has a sparse table that returns the maximum impact in any interval of documents.
Summing these maxima over a query's terms gives an upper bound on the score of every document in the interval. The
branch-and-bound search takes the intervals with the highest bounds first, scores the highest-impact document in each
and splits the interval there. It stops when no interval can beat the kth score, so most documents are never scored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    find_run_boundaries,
    iter_shards,
    iter_slices,
    sanitize_text,
)
from fieldbench.llm.tables import checkpoint_and_release
from fieldbench.llm.words import WordBatch, normalize_texts
from fieldbench.operators.ordering import top_k
from fieldbench.operators.skew import join_skewed_groups
from fieldbench.runtime import ensure_min_partitions

INDEX_SCHEMA = (
    "shard bigint, term string, n_docs bigint, n_uses bigint, postings binary"
)
# Every non-alphanumeric ASCII character is a term delimiter.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Sentinel term that never occurs in a text. Its row stores the shard's document ids and lengths.
_DOC_LIST_TERM = ""
# Target number of (shard, query block) pairs per task on large inputs.
_PAIRS_PER_TASK = 32
# Number of intervals split in the first search step, and the lookup budget that caps the size of each step.
_FIRST_STEP, _LOOK_UPS_PER_STEP = 16, 2**13
# Multiplicative hash constant: an odd number near 2**32 / golden ratio. Multiplying by it permutes document ordinals,
# and multiplying by its modular inverse restores them.
_SHUFFLE, _PLACE_MASK = 0x9E3779B1, 2**32 - 1
_SHUFFLE_INVERSE = pow(_SHUFFLE, -1, 2**32)


@dataclass(frozen=True)
class BM25:
    """Fixed-point BM25 scoring, so that scores and ties are identical on every machine."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the inverse document frequency of a term found in ``doc_freq`` documents, scaled by 1,000."""
        return F.floor(1000 * F.log(F.lit(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, doc_lengths: np.ndarray, n_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return the length normalization factor for each document length (in terms), scaled by 100."""
        return (
            100
            - self.b_percent
            + doc_lengths.astype(object) * (self.b_percent * n_docs) // total_terms
        ).astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by 1,000,000."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def index_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Build a full-text inverted index without a shuffle, with one ``INDEX_SCHEMA`` row per shard and term.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``postings`` stores the
    shard-local document ordinal for each of the term's ``n_uses`` occurrences. A shard holds about ``shard_bytes``
    of text, or a single longer text. Rows with a null id are dropped, and null or empty texts produce no terms.
    Every other row is indexed as a separate document, including duplicates. Other columns are ignored, and empty
    input returns an empty result.
    """
    docs_df = docs.select(
        column(id_col).cast("bigint").alias("id"),
        sanitize_text(column(text_col)).alias("text"),
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            iter_shards(batches, "text", shard_bytes), first_shard_id
        ):
            yield from _build_posting_lists(shard_id, shard.sort_by("id"))

    return ensure_min_partitions(docs_df.filter(F.col("id").isNotNull())).mapInArrow(
        index_partition, INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "query_id",
    text_col: str = "text",
    ranking: BM25 = BM25(),
    block_terms: int = 50_000,
) -> DataFrame:
    """Search a materialized index and return each query's top ``k`` documents as ``query_id, rank, doc_id, score``.

    Only positive scores are returned, and ties are broken by ascending id. A term is weighted by its frequency in
    the full query text. Queries are joined to shards in blocks of about ``block_terms`` terms, and only the posting
    lists for those terms are shuffled.

    Query rows are deduplicated, and different texts with the same id (including null) form a single query. A null or
    empty text matches nothing. Other columns are ignored, and either input may be empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one document per query.")
    corpus_stats = index.filter(F.col("term") == _DOC_LIST_TERM).agg(
        F.count("*"), F.sum("n_docs"), F.sum("n_uses")
    )
    n_shards, n_docs, total_terms = (total or 0 for total in corpus_stats.first())
    query_terms = _extract_query_terms(queries, id_col, text_col)
    n_blocks = max(1, math.ceil(query_terms.count() / block_terms))
    query_terms = query_terms.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
    )

    distinct_terms = checkpoint_and_release(
        query_terms.select("term", F.lit(n_shards).alias("size")).distinct()
    )
    doc_freqs = join_skewed_groups(
        index.select("term", "shard", "n_docs"),
        distinct_terms,
        "term",
        ["shard"],
        is_partial=True,
    )
    weights = doc_freqs.groupBy("term").agg(
        ranking.weight(F.sum("n_docs"), n_docs).alias("weight")
    )
    weighted_terms = (
        query_terms.select("block", "term")
        .distinct()
        .join(weights.filter(F.col("weight") > 0), "term")
    )
    # Key each block's queries by the sentinel term, so the join attaches them to every shard's document list.
    query_blocks = query_terms.groupBy("block").agg(
        F.collect_list(F.struct("query_id", "term", "repeats")).alias("queries")
    )
    lookups = weighted_terms.unionByName(
        query_blocks.withColumn("term", F.lit(_DOC_LIST_TERM)), allowMissingColumns=True
    )
    lookups = checkpoint_and_release(lookups.withColumn("size", F.lit(n_shards)))
    matched_postings = join_skewed_groups(
        index.drop("n_uses"), lookups, "term", ["shard"], is_partial=True
    ).drop("size")

    def search_shard(table: pa.Table) -> pa.Table:
        is_doc_list = pc.equal(table["term"], _DOC_LIST_TERM)
        doc_list = table.filter(is_doc_list)
        posting_lists = table.drop_columns("queries").filter(pc.invert(is_doc_list))
        doc_ids, doc_lengths = np.frombuffer(
            doc_list["postings"][0].as_py(), np.int64
        ).reshape(2, -1)
        shard = _IndexShard(
            posting_lists,
            ranking.length_norms(doc_lengths, n_docs, total_terms),
            ranking,
        )
        query_ids, ordinals, scores = shard.answer(doc_list["queries"][0].values, k)
        return pa.table(
            {"query_id": query_ids, "doc_id": doc_ids[ordinals], "score": scores}
        )

    # Set the partition count explicitly: searching is far more expensive than the input size suggests to Spark.
    n_pairs = n_shards * n_blocks
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(1, min(4 * n_pairs, 8 * n_cores), n_pairs // _PAIRS_PER_TASK)
    grouped_postings = matched_postings.repartition(n_tasks, "block", "shard").groupBy(
        "block", "shard"
    )
    shard_hits = grouped_postings.applyInArrow(
        search_shard, "query_id bigint, doc_id bigint, score bigint"
    )
    top_hits = top_k(
        shard_hits, [F.desc("score"), F.asc("doc_id")], k, "rank", ["query_id"]
    )
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _extract_query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Tokenize the queries and return their checkpointed term frequencies as ``query_id, term, repeats``."""
    texts = queries.select(
        column(id_col).cast("bigint").alias("query_id"),
        sanitize_text(column(text_col)).alias("text"),
    )
    normalized = F.translate(
        "text",
        string.ascii_uppercase + _SEPARATORS.decode(),
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    terms = texts.distinct().select(
        "query_id",
        F.explode(F.array_remove(F.split(normalized, " "), "")).alias("term"),
    )
    return checkpoint_and_release(
        terms.groupBy("query_id", "term").agg(F.count("*").alias("repeats"))
    )


def _build_posting_lists(
    shard_id: int, shard: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the index rows for a shard of documents sorted by id, or nothing if the shard has no terms."""
    term_chunks, doc_lengths = [], []
    for row_slice in iter_slices(shard["text"]):
        words = WordBatch(normalize_texts(shard["text"][row_slice], _SEPARATORS))
        term_chunks.append(words.strings())
        doc_lengths.append(words.counts)
    doc_lengths = np.concatenate(doc_lengths)
    if not doc_lengths.any():
        return
    doc_ids = shard["id"].to_numpy()[doc_lengths > 0]
    doc_lengths = doc_lengths[doc_lengths > 0]
    encoded_terms = pa.chunked_array(term_chunks).dictionary_encode().combine_chunks()
    occurrences = encoded_terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.arange(len(doc_lengths)), doc_lengths
    )
    occurrences.sort()
    term_offsets = find_run_boundaries(occurrences >> 32)
    ordinals = occurrences.astype(np.min_scalar_type(len(doc_lengths)))

    def build_batch(
        terms: pa.Array, *values: pa.Array | np.ndarray | list
    ) -> pa.RecordBatch:
        names = ["shard", "term", "n_docs", "n_uses", "postings"]
        return pa.record_batch(
            [np.full(len(terms), shard_id), terms.cast(pa.string()), *values], names
        )

    doc_list = np.concatenate([doc_ids, doc_lengths]).tobytes()
    yield build_batch(
        pa.array([_DOC_LIST_TERM]), [len(doc_lengths)], [len(occurrences)], [doc_list]
    )
    postings = from_byte_buffer(ordinals, term_offsets * ordinals.itemsize).cast(
        pa.binary()
    )
    yield build_batch(
        encoded_terms.dictionary,
        np.diff(np.searchsorted(find_run_boundaries(occurrences), term_offsets)),
        np.diff(term_offsets),
        postings,
    )


class _RangeMaxTable:
    """Sparse table for range maximum queries over concatenated lists, sorted by descending length.

    Level ``j`` stores the maximum of every window of ``2**j`` values, and only covers lists at least that long.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        levels = [values]
        max_length = int(lengths.max(initial=0))
        for half in 2 ** np.arange(max_length.bit_length() - 1):
            end = lengths[lengths >= 2 * half].sum()
            levels.append(
                np.maximum(
                    levels[-1][: end - 2 * half + 1], levels[-1][half : end - half + 1]
                )
            )
        self._table = np.concatenate(levels)
        level_by_size = np.log2(np.arange(max_length + 1).clip(1)).astype(np.int64)
        self._level_start = lengths_to_offsets([len(level) for level in levels])[
            level_by_size
        ]
        self._run = 2**level_by_size

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the maximum of each range, or 0 if it is empty. Each range must lie within a single list."""
        sizes = stops - starts
        level_start = self._level_start[sizes]
        left_max, right_max = (
            self._table.take(level_start + offset, mode="clip")
            for offset in (starts, stops - self._run[sizes])
        )
        return np.maximum(left_max, right_max) * (sizes > 0)


class _IndexShard:
    """A searchable subset of one shard's posting lists. Documents are identified by their ordinal in id order."""

    def __init__(
        self, posting_lists: pa.Table, norms: np.ndarray, ranking: BM25
    ) -> None:
        posting_lists = posting_lists.sort_by([("n_docs", "descending")])
        self._terms = posting_lists["term"]
        self._weights = posting_lists["weight"].to_numpy()
        self._n_docs = len(norms)
        data, offsets = to_byte_buffer(posting_lists["postings"].combine_chunks())
        ordinals = data.view(np.min_scalar_type(len(norms)))
        occurrences = (
            np.repeat(
                np.arange(len(posting_lists)) << 32,
                np.diff(offsets) // ordinals.itemsize,
            )
            | ordinals
        )
        run_boundaries = find_run_boundaries(occurrences)
        self._postings = occurrences[run_boundaries[:-1]]
        ordinals = self._postings & _PLACE_MASK
        # Break impact ties by hashed ordinal, so a run of duplicates is bisected instead of scanned one at a time.
        packed_impacts = (
            ranking.impacts(np.diff(run_boundaries), norms[ordinals]) << 32
            | ordinals * _SHUFFLE & _PLACE_MASK
        )
        self._maxima = _RangeMaxTable(
            packed_impacts, posting_lists["n_docs"].to_numpy()
        )

    def answer(
        self, query_terms: pa.StructArray, k: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the query ids, ordinals and scores of the top ``k`` hits, given ``query_id, term, repeats`` rows."""
        entries = pa.Table.from_struct_array(query_terms)
        entries = entries.append_column(
            "list", pc.index_in(entries["term"], self._terms)
        )
        entries = entries.filter(pc.is_valid(entries["list"])).sort_by("query_id")
        query_ids = entries["query_id"].combine_chunks()
        term_ids = entries["list"].to_numpy().astype(np.int64)
        weights = self._weights[term_ids] * entries["repeats"].to_numpy()
        query_offsets = find_run_boundaries(
            query_ids.dictionary_encode("encode").indices.to_numpy()
        )
        results = [
            self._best(term_ids[start:stop], weights[start:stop], k)
            for start, stop in zip(query_offsets, query_offsets[1:])
        ]
        query_indices = np.repeat(
            query_offsets[:-1], np.array([len(hits) for hits in results], np.int64)
        )
        scores, ordinals = np.concatenate(
            [np.zeros((0, 2), np.int64), *results]
        ).T.copy()
        return query_ids.take(query_indices), ordinals, scores

    def _best(self, term_ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` (score, ordinal) rows. Pending intervals are (upper bound, start, pivot, end) rows."""
        top_hits = np.zeros((0, 2), np.int64)
        cutoff = (0, 0)
        intervals = self._bounded(term_ids, weights, np.array([[0, self._n_docs]]))[
            :, 0
        ]
        step_size = _FIRST_STEP
        max_step_size = max(1, _LOOK_UPS_PER_STEP // len(term_ids))
        while True:
            upper_bounds = intervals[:, 0]
            starts = intervals[:, 1]
            intervals = intervals[
                (upper_bounds > cutoff[0])
                | (upper_bounds == cutoff[0]) & (starts < cutoff[1])
            ]
            if not len(intervals):
                return top_hits
            step_size = min(step_size, max_step_size)
            order = np.argsort(-intervals[:, 0])
            _, starts, pivots, ends = intervals[order[:step_size]].T
            splits = self._bounded(
                term_ids, weights, np.column_stack([starts, pivots, pivots + 1, ends])
            )
            intervals = np.concatenate(
                [intervals[order[step_size:]], splits[:, 0], splits[:, 2]]
            )
            step_size = step_size + len(splits)

            # The upper bound of a single-document interval is that document's exact score.
            top_hits = np.concatenate([top_hits, splits[:, 1, :2]])
            top_hits = top_hits[np.lexsort((top_hits[:, 1], -top_hits[:, 0]))[:k]]
            if len(top_hits) == k:
                cutoff = top_hits[-1]

    def _bounded(
        self, term_ids: np.ndarray, weights: np.ndarray, split_points: np.ndarray
    ) -> np.ndarray:
        """Return the intervals between each row's ``split_points``. The pivot is the highest-impact document."""
        positions = np.searchsorted(
            self._postings, (term_ids << 32)[:, None, None] | split_points
        )
        maxima = self._maxima.of(positions[..., :-1], positions[..., 1:])
        term_bounds = weights[:, None, None] * (maxima >> 32)
        pivot_entries = np.take_along_axis(
            maxima, term_bounds.argmax(axis=0)[None], axis=0
        )[0]
        pivots = pivot_entries * _SHUFFLE_INVERSE & _PLACE_MASK
        return np.stack(
            [
                term_bounds.sum(axis=0),
                split_points[:, :-1],
                pivots,
                split_points[:, 1:],
            ],
            axis=2,
        )
