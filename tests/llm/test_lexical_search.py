import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldbench.llm import lexical_search
from fieldbench.llm.lexical_search import BM25, index_documents, search
from fieldbench.llm.tables import checkpoint_and_release
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_search(
    docs, queries, k: int, k1_tenths: int = 8, b_percent: int = 75
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    n_docs = len(term_freqs)
    n_tokens = sum(doc_terms.total() for _, doc_terms in term_freqs)
    doc_freqs = Counter(term for _, doc_terms in term_freqs for term in doc_terms)

    def compute_score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = (
            100 - b_percent + b_percent * doc_terms.total() * n_docs // n_tokens
        )
        return sum(
            query_terms[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * doc_terms[term]
                // (1000 * doc_terms[term] + k1_tenths * length_norm)
            )
            for term in query_terms.keys() & doc_terms.keys()
        )

    result = []
    for query_id in {query_id for query_id, _ in queries}:
        query_terms = Counter(
            term
            for row_id, text in set(queries)
            if row_id == query_id
            for term in tokenize(text)
        )
        ranked = sorted(
            (-compute_score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in term_freqs
        )[:k]
        result += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return result


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(n, rng.randint(1, 80)) for n in range(600)] + [
        "kiki Riri, ÉTÉ_9"
    ] * 300
    texts += [None, "", "--- \0", generate_text("long", 50_000)]
    rows = list(zip(rng.sample(range(-500, 5_000), len(texts)), texts))
    return [*rows, rows[0], (None, "kiki"), (2**62 + 1, "lonely")]


@pytest.mark.parametrize(
    ("shard_bytes", "k", "ranking"),
    [(8_000, 10, BM25()), (2**24, 3, BM25(12, 40))],
    ids=str,
)
def test_search_matches_brute_force(spark, at_scale, corpus, shard_bytes, k, ranking):
    queries = [(n, generate_text(n, 3 * n + 1)) for n in range(12)] + [
        (20, "RIRI riri ÉtÉ 9"),
        (21, "lonely"),
        (22, "unknown"),
    ]
    queries += [
        (23, None),
        (24, ""),
        (25, generate_text("long", 5_000)),
        queries[3],
        (4, "kiki"),
        (None, "tamo"),
    ]
    docs_df = (
        create_documents_df(spark, corpus)
        .toDF("a.b", "body")
        .withColumns({"id": F.lit(1), "text": F.lit("kiki")})
    )
    index = checkpoint_and_release(index_documents(docs_df, "a.b", "body", shard_bytes))
    queries_df = spark.createDataFrame(
        queries, "query_id bigint, text string"
    ).withColumn("term", F.lit("kiki"))
    expected = reference_bm25_search(
        corpus, queries, k, ranking.k1_tenths, ranking.b_percent
    )
    assert_rows_equal(
        search(index, queries_df, k, ranking=ranking, block_terms=500), expected
    )


@pytest.mark.parametrize("n_copies", [0, 3_000])
def test_search_prunes_most_documents(monkeypatch, n_copies):
    texts = [generate_text(n, 60) for n in range(2_000)] + [
        generate_text(7, 60)
    ] * n_copies
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    _, posting_lists = lexical_search._build_posting_lists(0, batch)
    idf_weights = np.floor(
        1000
        * np.log((2 * len(texts) + 2) / (2 * posting_lists["n_docs"].to_numpy() + 1))
    ).astype(np.int64)
    posting_lists = pa.table(posting_lists).append_column("weight", [idf_weights])
    shard = lexical_search._IndexShard(posting_lists, np.full(len(texts), 100), BM25())
    step_sizes = []
    original_bounded = shard._bounded
    monkeypatch.setattr(
        shard,
        "_bounded",
        lambda *args: step_sizes.append(len(args[-1])) or original_bounded(*args),
    )

    query = " ".join(texts[7].split()[:8])
    query_terms = pa.array(
        [
            {"query_id": 1, "term": term, "repeats": n}
            for term, n in Counter(query.split()).items()
        ]
    )
    _, doc_indices, scores = shard.answer(query_terms, 10)
    assert list(zip(doc_indices, scores)) == [
        row[2:] for row in reference_bm25_search(enumerate(texts), [(1, query)], 10)
    ]
    assert sum(step_sizes) < len(texts) / 4 and len(step_sizes) < 40


def test_empty_inputs_return_no_results(spark):
    docs_df = create_documents_df(spark, ["kiri"])
    empty_df = create_documents_df(spark, [])
    assert (
        search(
            checkpoint_and_release(index_documents(empty_df)), docs_df, id_col="doc_id"
        ).collect()
        == []
    )
    assert (
        search(
            checkpoint_and_release(index_documents(docs_df)), empty_df, id_col="doc_id"
        ).collect()
        == []
    )
