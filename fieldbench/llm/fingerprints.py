"""Document fingerprinting with FracMinHash sketches, implemented with native Spark expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Because this depends only on the hash
itself, sketches can be merged by union, and a short text's sketch is a subset of the sketch of any text that contains
it. Unlike fixed-size sketches, they can therefore estimate containment between texts of very different lengths
(Irber et al., 2022).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import bind, column
from fieldbench.llm.batches import sanitize_text
from fieldbench.llm.tables import checkpoint_and_release
from fieldbench.llm.words import SPACE_PATTERN
from fieldbench.operators.skew import join_skewed_groups
from fieldbench.runtime import ensure_min_partitions

_GREATEST_HASH, _HEX_DIGITS = 2**63 - 1, 16


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches that keep about one in ``scale`` shingles. Only sketches with equal settings are comparable."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if min(self.scale, self.shingle_words) < 1:
            raise ValueError(f"The scale and the shingle size must be positive: {self}")

    def sketch(self, text: Column) -> Column:
        """Return the sorted array of retained shingle hashes for the full text, without truncating it.

        Words are split on any whitespace and are not normalized. A text shorter than one shingle, including an empty
        or null one, counts as a single shingle. If no hash is below the threshold, the minimum hash is kept, so a
        sketch is never empty and short texts remain distinguishable. Rows are processed independently, so identical
        texts have identical sketches, and other columns and empty tables need no special handling.
        """

        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle = [
                    F.get(words, start + offset) for offset in range(self.shingle_words)
                ]
                return F.xxhash64(*shingle).bitwiseAND(_GREATEST_HASH)

            last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle_at)

        return self.retain(
            bind(
                F.array_remove(F.split(sanitize_text(text), SPACE_PATTERN), ""),
                hash_shingles,
            )
        )

    def retain(self, hashes: Column) -> Column:
        """Build a sketch from an array of hashes, or downsample a finer-scale sketch to this scale."""

        def apply_threshold(values: Column) -> Column:
            below_threshold = F.filter(
                values, lambda value: value <= _GREATEST_HASH // self.scale
            )
            return F.sort_array(
                F.array_union(below_threshold, F.array(F.array_min(values)))
            )

        return bind(hashes, apply_threshold)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a single sketch of the union of their texts' shingles."""
        return self.retain(F.concat(*sketches))

    def containment_in_corpus(
        self,
        docs: DataFrame,
        corpus: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Estimate the fraction of each document's shingles found in ``corpus``, as ``doc_id, n_hashes, containment``.

        The corpus sketches are merged into a table of distinct hashes, so the corpus can be of any size. Rows with the
        same id, including null, are treated as one document. Other columns are ignored, and an empty corpus gives a
        containment of 0.
        """
        exploded_hash = F.explode_outer(self.sketch(column(text_col))).alias("hash")
        doc_hashes = checkpoint_and_release(
            ensure_min_partitions(docs)
            .select(column(id_col).alias("doc_id"), exploded_hash)
            .distinct()
        )
        corpus_hashes = (
            ensure_min_partitions(corpus)
            .select(exploded_hash)
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        hash_lookup = checkpoint_and_release(
            doc_hashes.groupBy("hash")
            .agg(F.count("*").alias("size"))
            .join(corpus_hashes, "hash", "left")
        )
        grouped = join_skewed_groups(
            doc_hashes, hash_lookup, "hash", ["doc_id"]
        ).groupBy("doc_id")
        matched_fraction = F.count("is_known") / F.count("*")
        return grouped.agg(
            F.count("*").alias("n_hashes"), matched_fraction.alias("containment")
        )


def containment(sketch: Column, other: Column) -> Column:
    """Estimate the fraction (0 to 1) of the first text's distinct shingles that also occur in the other text.

    For a sketch of ``n`` hashes, the standard error is at most ``0.5 / sqrt(n)``.
    """
    return F.size(F.array_intersect(sketch, other)) / F.size(sketch)


def jaccard_similarity(sketch: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of the two texts' shingle sets."""
    return F.size(F.array_intersect(sketch, other)) / F.size(
        F.array_union(sketch, other)
    )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def from_hex(fingerprint: Column) -> Column:
    """Decode a hex string produced by ``to_hex`` back into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("bigint"))
