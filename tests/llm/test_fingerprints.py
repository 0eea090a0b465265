import pytest
import xxhash
from pyspark.sql import functions as F
from fieldbench.llm.fingerprints import (
    Sketcher,
    containment,
    from_hex,
    jaccard_similarity,
    to_hex,
)
from tests.llm.corpus import create_documents_df, generate_text, words_of
from tests.support import assert_rows_equal, collect_tuples


def plain_sketch(*texts: str | None, scale: int = 8, size: int = 5) -> list[int]:
    hashes = set()
    for words in map(words_of, texts):
        for start in range(max(len(words) - size, 0) + 1):
            # Spark seeds the hash of each value with the previous hash, starting from 42.
            hash_value = 42
            for word in words[start : start + size]:
                hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
            hashes.add(hash_value % 2**63)
    return sorted(
        hash_value for hash_value in hashes if hash_value * scale < 2**63
    ) or [min(hashes)]


def test_sketches_match_reference(spark):
    texts = [None, "", " \n", "one", "a b\tc\r\nd e", "a b c d e", "la " * 500]
    texts += [generate_text(1, 300), generate_text(2, 100_000, "дора")]
    docs_df = create_documents_df(spark, [*texts, (0, None)]).withColumn("x", F.lit(1))
    sketch = Sketcher().sketch(F.col("text"))
    expected = [
        (doc_id, plain_sketch(text)) for doc_id, text in [*enumerate(texts), (0, None)]
    ]
    assert_rows_equal(docs_df.select("doc_id", sketch), expected)
    assert_rows_equal(docs_df.select("doc_id", from_hex(to_hex(sketch))), expected)
    assert create_documents_df(spark, []).select(sketch).collect() == []


def test_merges_and_downsamples_sketches_without_source_text(spark):
    pairs = [
        (generate_text(1, 400), generate_text(2, 50)),
        ("too short", "for a hash below the threshold"),
        (generate_text(3, 90), None),
    ]
    sketch_a, sketch_b = (Sketcher(4).sketch(F.col(name)) for name in "ab")
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    result_df = pairs_df.select(
        Sketcher(4).merge(sketch_a, sketch_b), Sketcher(32).retain(sketch_a)
    )
    assert collect_tuples(result_df) == [
        (plain_sketch(a, b, scale=4), plain_sketch(a, scale=32)) for a, b in pairs
    ]


def test_containment_detects_excerpt_despite_low_jaccard_similarity(spark):
    page = generate_text("page", 1_000)
    unrelated_page = generate_text("other", 1_000)
    book = " ".join(
        [generate_text("before", 60_000), page, generate_text("after", 40_000)]
    )
    doc_sketch = Sketcher().sketch(F.col("text"))
    book_sketch = Sketcher().sketch(F.lit(book))
    docs_df = create_documents_df(
        spark, [page, f"{page} {unrelated_page}", unrelated_page]
    )
    containments, similarities = zip(
        *collect_tuples(
            docs_df.select(
                containment(doc_sketch, book_sketch),
                jaccard_similarity(doc_sketch, book_sketch),
            ).toDF("a", "b")
        )
    )
    assert containments == (1, pytest.approx(0.5, abs=0.1), pytest.approx(0, abs=0.02))
    assert similarities[0] == pytest.approx(0.01, abs=0.003)


def test_containment_in_corpus_matches_reference(spark, at_scale):
    corpus = [generate_text(seed, 200) for seed in range(5)]
    texts = [
        corpus[0] + " " + corpus[1],
        corpus[2] + " " + generate_text("new", 200),
        None,
        *[corpus[3]] * 40,
    ]
    corpus_hashes = set().union(*map(plain_sketch, corpus))
    expected = [
        (doc_id, len(sketch), len(corpus_hashes & set(sketch)) / len(sketch))
        for doc_id, sketch in enumerate(map(plain_sketch, texts))
    ]
    docs_df = create_documents_df(spark, [*texts, (0, texts[0])]).withColumn(
        "hash", F.lit(0)
    )
    assert_rows_equal(
        Sketcher().containment_in_corpus(docs_df, create_documents_df(spark, corpus)),
        expected,
    )
    assert_rows_equal(
        Sketcher().containment_in_corpus(docs_df, create_documents_df(spark, [])),
        [(*row[:2], 0.0) for row in expected],
    )
