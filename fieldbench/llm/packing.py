"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.llm.tables import checkpoint_and_release

_PLACEMENT_SCHEMA = """
    doc_id bigint, token_start bigint, n_tokens int,
    sequence_id bigint, sequence_offset int, sequence_length int, sequence_tokens int"""


def sequence_costs(
    lengths: Iterable[int], overhead: float = 256, attention_length: float = 16_384
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term, which equals the token
    count at ``attention_length``. With the defaults, the cost per token is lowest at a length of 2,048.
    """
    return {
        length: overhead + length + length**2 / attention_length for length in lengths
    }


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float],
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign every token to a sequence. ``costs`` maps each allowed sequence length to its cost.

    Only documents that exceed the maximum length are split, into chunks of that length plus a remainder. Chunks are
    hash-partitioned into shards of about ``shard_pieces`` chunks, each packed with ``best_fit_decreasing``. The
    result has one row per chunk: the ``n_tokens`` tokens of ``doc_id`` starting at ``token_start`` are placed at
    ``sequence_offset`` in ``sequence_id``, which has capacity ``sequence_length`` and holds ``sequence_tokens`` tokens.

    Chunks of equal length are placed in id order, so the result does not depend on input row order. A document with
    a null, zero or negative length gets one row with zero tokens and null sequence columns. Rows are deduplicated on
    id (including null) and length. Other columns are ignored, and empty input returns an empty result.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones.")
    max_length, length = max(costs), F.col("length")
    doc_lengths = documents.select(
        column(id_col).cast("bigint").alias("doc_id"),
        column(length_col).cast("bigint").alias("length"),
    )
    doc_lengths = checkpoint_and_release(
        doc_lengths.withColumn("length", F.greatest(length, F.lit(0))).distinct()
    )
    chunks = doc_lengths.filter(length > 0).withColumn(
        "token_start", F.explode(F.sequence(F.lit(0), length - 1, F.lit(max_length)))
    )
    n_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    shard_id = F.pmod(F.xxhash64("doc_id", "length", "token_start"), F.lit(n_shards))
    n_tokens = F.least(length - F.col("token_start"), F.lit(max_length)).cast("int")

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        sizes = table["n_tokens"].to_numpy()
        bins, offsets, capacities = (
            np.array(values, np.int32)
            for values in best_fit_decreasing(sizes.tolist(), costs)
        )
        placement_columns = {
            "sequence_id": bins.astype(np.int64) * n_shards + table["shard"].to_numpy(),
            "sequence_offset": offsets,
            "sequence_length": capacities[bins],
            "sequence_tokens": np.bincount(bins, sizes).astype(np.int32)[bins],
        }
        return pa.table(
            {name: table[name] for name in ("doc_id", "token_start", "n_tokens")}
            | placement_columns
        )

    shards = chunks.select(
        "doc_id", "token_start", n_tokens.alias("n_tokens"), shard_id.alias("shard")
    ).groupBy("shard")
    empty_docs = doc_lengths.filter(length == 0).select(
        "doc_id", length.alias("token_start"), F.lit(0).alias("n_tokens")
    )
    return shards.applyInArrow(pack_shard, _PLACEMENT_SCHEMA).unionByName(
        empty_docs, allowMissingColumns=True
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset and each bin's capacity. ``sizes`` must be sorted in descending order.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If it fits in none, a
    new bin is opened with the capacity that has the lowest cost per token, given the tokens left to fill it.
    Finally, every bin is shrunk to the cheapest capacity that holds its contents.
    """
    bins, offsets, loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect.bisect_left(free_spaces, size)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        else:
            free_space = _cheapest_capacity(costs, size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets, [_cheapest_capacity(costs, load, load) for load in loads]


def assemble_sequences(
    placements: DataFrame,
    tokens: DataFrame,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Build the sequences planned by ``pack_documents`` from a table with one array of token ids per document.

    Each row has a ``sequence_id``, ``sequence_length``, unpadded ``token_ids``, and the ``doc_ids`` and ``offsets`` of
    its chunks, which a trainer uses to build the attention mask. Documents with a null id or no tokens are dropped.
    """
    chunk = F.struct(
        "sequence_id", "sequence_length", "sequence_offset", "token_start", "n_tokens"
    )
    chunks_by_doc = (
        placements.filter(F.col("n_tokens") > 0)
        .groupBy("doc_id")
        .agg(F.collect_list(chunk).alias("pieces"))
    )
    documents = tokens.select(
        column(id_col).alias("doc_id"), column(ids_col).alias("ids")
    ).dropDuplicates(["doc_id"])
    chunks = documents.join(chunks_by_doc, "doc_id").select(
        "doc_id", "ids", F.inline("pieces")
    )
    chunk_token_ids = F.slice(
        "ids", F.col("token_start").cast("int") + 1, F.col("n_tokens")
    )
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("sequence_offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = (
        chunks.withColumn("ids", chunk_token_ids)
        .groupBy("sequence_id", "sequence_length")
        .agg(sorted_chunks)
    )
    return sequences.select(
        "sequence_id",
        "sequence_length",
        F.flatten("parts.ids").alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.sequence_offset").alias("offsets"),
    )


def _cheapest_capacity(
    costs: Mapping[int, float], min_capacity: int, available_tokens: int
) -> int:
    """Return the capacity >= ``min_capacity`` with the lowest cost per token, given ``available_tokens`` to fill it."""
    return min(
        (cost / min(capacity, available_tokens), capacity)
        for capacity, cost in costs.items()
        if capacity >= min_capacity
    )[1]
