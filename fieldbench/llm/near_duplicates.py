"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Documents that share an LSH bucket are candidates. Buckets are never capped or expanded into all pairs:

1. Documents with identical shingles are deduplicated.
2. Each bucket's hub is the member with the most bucket collisions. Every candidate is verified against its best
   hub, which resolves a cluster of close duplicates of any size with one comparison per member.
3. Buckets with the same hub form a candidate group (the ``family`` column). If a group still spans several
   components (``part``), the members not linked to the hub become probes (``is_asking``) and are compared with all
   members, block by block. This ensures that no link between two candidates is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.llm.batches import (
    map_texts,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    find_run_boundaries,
    struct_array,
    sanitize_text,
    iter_group_batches,
)
from fieldbench.llm.tables import checkpoint_and_release
from fieldbench.llm.words import HASH_STEP, WordBatch, mix64, window_hashes
from fieldbench.operators.skew import (
    join_as_struct,
    join_skewed_groups,
    temp_column_name,
)
from fieldbench.runtime import ensure_min_partitions

# Floating-point tolerance: a similarity at most this far below the threshold still counts as a match.
_TOLERANCE = 1e-9
_BLOCK_BYTES = 2**20

_SAMPLES_PER_STEP = 2**15
_COLUMNS_PER_MATMUL = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_registers)**bands``. With the
    defaults, this false negative rate is 1 in 17,000 at 0.8 and 1 in 30 billion at 0.9. Each task compares blocks of
    about ``block_documents`` documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_documents: int = 512


def cluster_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return ``doc_id, class_id`` for every document, where ``class_id`` is the minimum id in its cluster.

    Two documents are linked if the probability Jaccard similarity of the weighted shingles of their full texts meets
    the threshold, and clusters are the resulting connected components. Words are not normalized. Texts shorter than
    one shingle, including empty texts, are linked only if their words are identical. Null texts are never linked.
    Rows with a null id are dropped. Rows that share an id are treated as one document, which merges the clusters of
    their texts. Other columns are ignored, and empty input returns an empty result.
    """
    docs_df = docs.select(
        column(id_col).cast("bigint").alias("id"), column(text_col).alias("text")
    )
    docs_df = docs_df.filter(F.col("id").isNotNull())
    texts = docs_df.filter(F.col("text").isNotNull()).withColumn(
        "text", sanitize_text(F.col("text"))
    )
    sketches = checkpoint_and_release(
        ensure_min_partitions(texts)
        .select("id", _compute_sketch(similarity).alias("sketch"))
        .select("id", "sketch.*")
    )
    unique_sketches = checkpoint_and_release(
        sketches.groupBy("fingerprint").agg(
            F.count("*").alias("size"),
            F.min("id").alias("first"),
            F.first("buckets").alias("buckets"),
        )
    )
    duplicate_groups = unique_sketches.filter(F.col("size") > 1).drop("buckets")
    exact_links = join_skewed_groups(
        sketches.drop("buckets"), duplicate_groups, "fingerprint", ["id"]
    ).select("id", "first")

    hubs = _find_hubs(
        unique_sketches.select(
            F.col("first").alias("id"), F.explode("buckets").alias("bucket")
        )
    )
    candidates = checkpoint_and_release(
        join_as_struct(texts, F.col("id"), hubs, "found", "inner").select(
            "text", "found.*"
        )
    )
    hub_links = _link_to_hubs(candidates, similarity)
    links = exact_links.union(hub_links).union(
        _link_within_groups(candidates, hub_links, similarity)
    )

    roots = connected_components(links).toDF("id", "root")
    clusters = docs_df.select("id").distinct().join(roots.hint("merge"), "id", "left")
    return clusters.select(
        F.col("id").alias("doc_id"), F.coalesce("root", "id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the rows with the minimum id in each near-duplicate cluster and those with a null id, with all columns."""
    clusters = cluster_near_duplicates(docs, id_col, text_col, similarity)
    duplicate_ids = checkpoint_and_release(
        clusters.filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    )
    match_col = temp_column_name()
    return (
        join_as_struct(docs, column(id_col), duplicate_ids, match_col)
        .filter(F.col(match_col).isNull())
        .drop(match_col)
    )


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    """Compute a fingerprint of the text's weighted shingles and the LSH bucket for each band of its signature."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, similarity.shingle_words)
        signatures = shingles.signatures(similarity.bands * similarity.band_registers)
        buckets = np.tile(np.arange(similarity.bands, dtype=np.uint64), len(texts))
        for register_values in signatures.reshape(len(buckets), -1).T:
            buckets = mix64(buckets * HASH_STEP + register_values)
        hash_counts = np.column_stack([shingles.hashes.view(np.int64), shingles.counts])
        digests = [
            hashlib.sha256(hash_counts[shingles.of(text_idx)]).digest()[:16]
            for text_idx in range(len(texts))
        ]
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * similarity.bands, buckets.view(np.int64)
        )
        return struct_array(
            fingerprint=pa.array(digests, pa.binary()), buckets=bucket_lists
        )

    return map_texts(
        sketch_batch, "fingerprint binary, buckets array<bigint>", F.col("text")
    )


def _find_hubs(memberships: DataFrame) -> DataFrame:
    """For each ``id`` that shares a bucket, return its buckets' ``hubs`` and the most central one as ``best_hub``."""
    shared_buckets = checkpoint_and_release(
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    collisions_by_id = join_skewed_groups(
        memberships, shared_buckets, "bucket", ["id"]
    ).groupBy("id")
    members = checkpoint_and_release(
        collisions_by_id.agg(
            F.sum("size").alias("centrality"), F.collect_set("bucket").alias("buckets")
        )
    )
    members = members.select("id", "centrality", F.explode("buckets").alias("bucket"))
    most_central = F.max(F.struct("centrality", "id"))
    hubs = checkpoint_and_release(
        members.groupBy("bucket").agg(
            F.count("*").alias("size"), most_central.alias("hub")
        )
    )
    hubs_by_id = join_skewed_groups(
        members.drop("centrality"), hubs, "bucket", ["id"]
    ).groupBy("id")
    return checkpoint_and_release(
        hubs_by_id.agg(
            F.max("hub")["id"].alias("best_hub"), F.collect_set("hub.id").alias("hubs")
        )
    )


def _link_to_hubs(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``first, second`` links from each candidate to its best hub, if the two are near duplicates."""
    members = candidates.select(
        "id",
        "text",
        F.explode(F.array_distinct(F.array("best_hub", "id"))).alias("family"),
    )
    members = members.withColumns(
        {"part": F.col("id"), "is_asking": F.col("id") == F.col("family")}
    )
    return _verify_candidate_pairs(
        members, _find_candidate_groups(members, similarity), similarity
    )


def _link_within_groups(
    candidates: DataFrame, hub_links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links between components, each of which is a hub with its linked candidates or an unlinked candidate."""
    component = (
        F.when(F.col("joined").isNotNull(), F.col("best_hub"))
        .otherwise(F.col("id"))
        .alias("part")
    )
    flagged_candidates = join_as_struct(
        candidates,
        F.col("id"),
        checkpoint_and_release(hub_links.select("first").distinct()),
        "joined",
    )
    members = (
        checkpoint_and_release(
            flagged_candidates.select("id", "text", "hubs", component)
        )
        .withColumn("family", F.explode("hubs"))
        .drop("hubs")
    )
    members = members.withColumn("is_asking", F.col("part") != F.col("family"))

    large_groups = _find_candidate_groups(members, similarity).filter(
        F.col("asking_blocks") > 1
    )
    isolated_members = _find_isolated_members(
        join_skewed_groups(members, large_groups, "family", ["id"], is_partial=True),
        similarity,
    )
    members = members.join(isolated_members, ["family", "id"], "left_anti")
    return _verify_candidate_pairs(
        members, _find_candidate_groups(members, similarity), similarity
    )


def _find_candidate_groups(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the groups that span multiple components, with block counts for their probe and non-probe members."""
    block_fraction = F.greatest(
        F.lit(1 / similarity.block_documents), F.octet_length("text") / _BLOCK_BYTES
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least(block_fraction, F.lit(1))).otherwise(0))
        )

    groups = members.groupBy("family").agg(
        F.count("*").alias("size"),
        (F.min("part") < F.max("part")).alias("is_split"),
        count_blocks(F.col("is_asking")).alias("asking_blocks"),
        count_blocks(~F.col("is_asking")).alias("other_blocks"),
    )
    return checkpoint_and_release(groups.filter(F.col("is_split")).drop("is_split"))


def _find_isolated_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``family, id`` for probes whose total overlap with all other components is too small to match any.

    Boilerplate shared by many otherwise different documents puts them in one large group. This filter prunes such
    a group in linear time.
    """

    def compute_weighted_shingles(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, similarity.shingle_words)
        entries = struct_array(
            hash=shingles.hashes.view(np.int64), weight=shingles.weights
        )
        return pa.ListArray.from_arrays(shingles.offsets, entries)

    def explode_shingles(df: DataFrame) -> DataFrame:
        entries = map_texts(
            compute_weighted_shingles,
            "array<struct<hash: bigint, weight: double>>",
            F.col("text"),
        )
        df = df.select("family", "id", "part", entries.alias("entries")).select(
            "*", F.inline("entries")
        )
        return df.select(
            "family",
            "id",
            "part",
            "weight",
            F.xxhash64("family", "hash").alias("shingle"),
        )

    members = checkpoint_and_release(
        members.select("family", "id", "part", "is_asking", "text")
    )
    is_shared = F.min("part") < F.max("part")
    shingle_counts = (
        explode_shingles(members)
        .groupBy("shingle")
        .agg(F.count("*").alias("size"), is_shared.alias("is_shared"))
    )
    repeated_shingles = checkpoint_and_release(shingle_counts.filter(F.col("size") > 1))
    probe_shingles = join_skewed_groups(
        explode_shingles(members.filter(F.col("is_asking"))),
        repeated_shingles,
        "shingle",
        ["id"],
        "left",
    )
    shared_weights = probe_shingles.groupBy("family", "id").agg(
        F.sum(F.when(F.col("is_shared"), F.col("weight"))).alias("weight")
    )
    return checkpoint_and_release(
        shared_weights.filter(
            F.coalesce("weight", F.lit(0)) < similarity.threshold - 2 * _TOLERANCE
        ).drop("weight")
    )


def _verify_candidate_pairs(
    members: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with all of its members and return the links. A tile is one pair of blocks."""
    n_probe_blocks = F.col("asking_blocks")
    n_other_blocks = F.col("other_blocks")
    is_probe = F.col("is_asking")
    id_hash = F.xxhash64("id", F.lit("block"))
    block = F.when(is_probe, F.pmod(id_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + F.pmod(id_hash, n_other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_probe_blocks - 1 + F.when(is_probe, n_other_blocks).otherwise(0)
    )
    block_assignments = join_skewed_groups(
        members, groups, "family", ["id"], is_partial=True
    ).withColumn("block", block)
    block_assignments = block_assignments.withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile_key = F.xxhash64(
        "family", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tiles_df = block_assignments.select(
        tile_key.alias("tile"),
        "part",
        "text",
        (F.col("block") <= F.col("partner")).alias("is_left"),
        (F.col("block") >= F.col("partner")).alias("is_right"),
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_group_batches(batches, "tile", "text"):
            tiles = (
                batch[start:stop]
                for start, stop in pairwise(
                    find_run_boundaries(batch["tile"].to_numpy())
                )
            )
            links = np.array(
                [link for tile in tiles for link in _find_tile_links(tile, similarity)],
                np.int64,
            )
            yield pa.record_batch(
                list(links.reshape(-1, 2).T.copy()), ["first", "second"]
            )

    tiles_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return checkpoint_and_release(
        tiles_df.mapInArrow(verify_partition, "first bigint, second bigint")
    )


def _find_tile_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of right-to-left links between matching components, at most one per component."""
    components, labels = np.unique(tile["part"].to_numpy(), return_inverse=True)
    if len(components) < 2:
        return
    row_components = components[labels].tolist()
    is_left, is_right = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    shingles = Shingles(tile["text"], similarity.shingle_words)
    right_indices = np.flatnonzero(is_right)
    is_candidate = (
        shingles.similarity_bounds(is_left, is_right)
        >= similarity.threshold - 2 * _TOLERANCE
    )
    for left, candidate_mask in zip(np.flatnonzero(is_left), is_candidate):
        for right in right_indices[
            candidate_mask & (labels[right_indices] != labels[left])
        ]:
            if (
                labels[right] != labels[left]
                and shingles.similarity(left, right)
                >= similarity.threshold - _TOLERANCE
            ):
                labels[labels == labels[right]] = labels[left]
                yield row_components[right], row_components[left]


class Shingles:
    """The distinct shingles of each text in a batch, sorted by hash, with weights that sum to 1 per text.

    A shingle that occurs ``n`` times has a weight proportional to ``1 + ln n``, so a repeated line counts for more
    without dominating. A text with fewer than ``size`` words, including an empty text, forms a single shingle.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = WordBatch(texts)
        lengths = np.maximum(words.counts, size)
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = window_hashes(padded, size)[
            concat_ranges(starts[:-1], lengths - size + 1)
        ]
        for text_hashes in np.split(hashes, np.cumsum(lengths - size + 1)):
            text_hashes.sort()
        text_indices = np.repeat(np.arange(len(texts)), lengths - size + 1)
        run_boundaries = find_run_boundaries(text_indices, hashes)

        self.hashes = hashes[run_boundaries[:-1]]
        self.owners = text_indices[run_boundaries[:-1]]
        self.counts = np.diff(run_boundaries)
        self.offsets = find_run_boundaries(self.owners)
        weights = 1 + np.log(self.counts)
        self.weights = weights / segment_sums(weights, self.offsets)[self.owners]

    def of(self, text_idx: int) -> slice:
        return slice(self.offsets[text_idx], self.offsets[text_idx + 1])

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures (Ertl, 2020).

        Two texts agree in a register with probability equal to their similarity. Each shingle is a Poisson process,
        seeded by its hash and with its weight as the rate, whose arrivals are assigned to random registers. Each
        register keeps the shingle that arrives first. A process stops once its time exceeds the maximum across its
        text's registers, which for most shingles of a long text happens on the first arrival.
        """
        min_times = np.full((len(self.offsets) - 1) * n_registers, np.inf)
        register_values = np.zeros(len(min_times), np.uint64)
        hashes = self.hashes
        text_indices = self.owners
        rates = self.weights
        last_times = np.zeros(len(self.hashes))
        n_drawn = 0
        while len(hashes):
            n_samples = min(max(1, _SAMPLES_PER_STEP // len(hashes)), n_registers)
            random_bits = mix64(
                hashes
                + HASH_STEP
                * np.arange(n_drawn + 1, n_drawn + n_samples + 1, dtype=np.uint64)[
                    :, None
                ]
            )
            registers = text_indices * n_registers + (
                (random_bits & 0xFFFFFF) * n_registers >> 24
            ).view(np.int64)
            times = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / rates
            )
            for arrivals in times:
                arrivals += last_times
                last_times = arrivals
            np.minimum.at(min_times, registers.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[registers])
            register_values[registers.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            active = np.flatnonzero(
                last_times
                < min_times.reshape(-1, n_registers).max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            text_indices = text_indices[active]
            rates = rates[active]
            last_times = last_times[active]
            n_drawn += n_samples
        return register_values.reshape(-1, n_registers)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the probability Jaccard similarity of two texts.

        This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. Sorting the shared
        shingles by ``y / x`` reduces the inner sum to two cumulative sums. For texts with no repeated shingles, the
        result equals the standard Jaccard similarity (Moulton and Jiang, 2018).
        """
        left = self.of(left_idx)
        right = self.of(right_idx)
        _, left_matches, right_matches = np.intersect1d(
            self.hashes[left], self.hashes[right], True, return_indices=True
        )
        x = self.weights[left][left_matches]
        y = self.weights[right][right_matches]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        x_sums = 1 - x.sum() + np.cumsum(x)
        y_sums = 1 - np.cumsum(y)
        return float(np.sum(1 / (x_sums / x + y_sums / y)))

    def similarity_bounds(
        self, is_left: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        """Compute an upper bound on the similarity of every left-right pair of texts using matrix multiplication.

        If the shared shingles have total weight ``a`` in one text and ``b`` in the other, the similarity is at most
        ``ab / (a + b - ab)``. The bound is exact when no shingle repeats.
        """
        shared_hashes = np.intersect1d(
            self.hashes[is_left[self.owners]], self.hashes[is_right[self.owners]]
        )
        unique_hashes, doc_freqs = np.unique(self.hashes, return_counts=True)
        shared_hashes = shared_hashes[
            doc_freqs[np.searchsorted(unique_hashes, shared_hashes)] > 1
        ]
        entries = np.flatnonzero(np.isin(self.hashes, shared_hashes))
        columns = np.searchsorted(shared_hashes, self.hashes[entries])
        a, b = np.zeros((2, is_left.sum(), is_right.sum()))
        for start in range(0, len(shared_hashes), _COLUMNS_PER_MATMUL):
            weights = np.zeros(
                (len(is_left), min(_COLUMNS_PER_MATMUL, len(shared_hashes) - start))
            )
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_MATMUL)
            weights[self.owners[entries[in_chunk]], columns[in_chunk] - start] = (
                self.weights[entries[in_chunk]]
            )
            left, right = weights[is_left], weights[is_right]
            a += left @ np.sign(right).T
            b += np.sign(left) @ right.T
        return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list. The root is the component's minimum node and has no row.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014). The number of iterations grows
    logarithmically with component size, and no task collects a node's full adjacency list.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    edges = checkpoint_and_release(
        edges.filter(F.col("node") != F.col("other")).distinct()
    )
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_stats = _aggregate_neighbours(symmetric_edges)
        # Converged: every component is a star once each node with a smaller neighbour has no other neighbours.
        if neighbour_stats.filter(
            (F.col("least") < F.col("node")) & (F.col("size") > 1)
        ).isEmpty():
            return edges.toDF("node", "root")
        large_star = join_skewed_groups(
            symmetric_edges.filter(F.col("other") > F.col("node")),
            neighbour_stats,
            "node",
            ["other"],
        )
        edges = checkpoint_and_release(
            large_star.select("other", "least").toDF("node", "other").distinct()
        )

        smaller_neighbour_stats = _aggregate_neighbours(edges)
        small_star = join_skewed_groups(
            edges, smaller_neighbour_stats, "node", ["other"]
        ).filter(F.col("other") != F.col("least"))
        small_star = small_star.select("other", "least")
        edges = checkpoint_and_release(
            smaller_neighbour_stats.select("node", "least")
            .union(small_star)
            .toDF("node", "other")
            .distinct()
        )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's out-degree and the minimum id among the node and its neighbours."""
    return checkpoint_and_release(
        edges.groupBy("node").agg(
            F.count("*").alias("size"), F.min(F.least("node", "other")).alias("least")
        )
    )
