import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fieldbench.llm.near_duplicates import (
    Shingles,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import create_documents_df, generate_text, words_of
from tests.support import assert_rows_equal, largest_join_keys

UNEVEN_REPEAT_TEXTS = [
    generate_text(1, 12)
    + f" {generate_text(2, 6)}" * n
    + " "
    + generate_text(3 + n % 2, 9)
    for n in (1, 2, 9, 30)
]


def compute_shingle_weights(text: str) -> dict:
    words = words_of(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    shared = [(a, b, n) for (a, b), n in weight_pair_counts.items() if a and b]
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pair_counts.items())
        for a, b, n in shared
    )


def brute_force_clusters(texts: dict) -> dict:
    weights, clusters = {
        n: compute_shingle_weights(text)
        for n, text in texts.items()
        if text is not None
    }, {n: n for n in texts}
    for a, b in combinations(weights, 2):
        if clusters[a] != clusters[b] and not weights[a].keys().isdisjoint(weights[b]):
            if probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9:
                target_id, source_id = sorted((clusters[a], clusters[b]))
                clusters = {
                    n: target_id if cluster_id == source_id else cluster_id
                    for n, cluster_id in clusters.items()
                }
    return clusters


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "x", "y"])
    return " ".join(words)


def test_similarity_upper_bound_and_minhash_estimate_agree_with_reference():
    shingles = Shingles(pa.array(UNEVEN_REPEAT_TEXTS), 5)
    all_docs_mask = np.ones(4, bool)
    signatures = shingles.signatures(8192)
    bounds = shingles.similarity_bounds(all_docs_mask, all_docs_mask)
    for a, b in combinations(range(4), 2):
        exact = probability_jaccard(
            compute_shingle_weights(UNEVEN_REPEAT_TEXTS[a]),
            compute_shingle_weights(UNEVEN_REPEAT_TEXTS[b]),
        )
        assert (
            shingles.similarity(a, b) == pytest.approx(exact)
            and exact <= bounds[a, b] + 1e-12
        )
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.02)


def test_signature_is_independent_of_batch():
    single = Shingles(pa.array(UNEVEN_REPEAT_TEXTS[2:3]), 5)
    batched = Shingles(
        pa.array([generate_text(9, 50_000), "", *UNEVEN_REPEAT_TEXTS]), 5
    )
    assert (single.signatures(192)[0] == batched.signatures(192)[4]).all()


def test_clusters_match_brute_force_with_skew_chains_and_shared_passages(
    spark, at_scale
):
    rng = random.Random(9)
    texts = [
        apply_random_edits(generate_text("original", 120), n % 6, rng)
        for n in range(90)
    ] + [generate_text("copy", 40)] * 30
    texts += [
        generate_text("licence", 80) + " " + generate_text(n, rng.randrange(5, 30))
        for n in range(60)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 120, 8)
    ]
    texts += UNEVEN_REPEAT_TEXTS + [generate_text(f"alone {n}", 50) for n in range(20)]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 50 < len(set(expected.values())) < 150
    assert_rows_equal(
        cluster_near_duplicates(
            create_documents_df(spark, texts),
            similarity=SimilarityConfig(block_documents=8),
        ),
        expected.items(),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    threshold_words = [f"w{n}" for n in range(14)]
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "a\tb",
        "a b c",
        long_text,
        long_text + " more",
    ]
    texts += [" ".join(threshold_words), " ".join(threshold_words[:12])]
    docs_df = create_documents_df(
        spark, [*texts, (None, "a b"), (6, "a b c")]
    ).withColumns({"id": F.lit(1), "class_id": F.lit(2)})
    assert_rows_equal(
        cluster_near_duplicates(docs_df), enumerate([0, 1, 2, 2, 4, 4, 6, 7, 7, 9, 9])
    )
    deduplicated_df = drop_near_duplicates(docs_df).drop("text")
    assert_rows_equal(
        deduplicated_df, [(doc_id, 1, 2) for doc_id in (0, 1, 2, 4, 6, 6, 7, 9, None)]
    )


def test_large_cluster_does_not_cause_join_skew(spark, like_a_cluster):
    docs_df = create_documents_df(
        spark, [f"{generate_text(1, 60)} {n}" for n in range(5_000)]
    )
    with largest_join_keys() as max_key_counts:
        clusters_df = cluster_near_duplicates(docs_df)
    assert_rows_equal(clusters_df, [(n, 0) for n in range(5_000)])
    assert 0 < max(max_key_counts) < 1_200
