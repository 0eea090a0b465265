import random

import pytest
from pyspark.sql import functions as F
from fieldbench.llm.repeated_passages import find_repeats, remove_repeats
from tests.llm.corpus import create_documents_df, generate_text, words_of
from tests.support import assert_rows_equal, collect_tuples


def reference_retained_words(texts: list[str], window: int) -> list[list[str]]:
    first_doc_by_ngram, retained_words = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram.setdefault(
                tuple(words[start : start + window]), doc_id
            )
            < doc_id
        ]
        removed_positions = {
            start + n for start in duplicate_starts for n in range(window)
        }
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return retained_words


@pytest.mark.parametrize("window, bucket_words", [(50, 10**6), (50, 300), (12, 40)])
def test_matches_brute_force_with_shared_passages_and_skewed_buckets(
    spark, at_scale, window, bucket_words
):
    rng = random.Random(11)
    shared_passages = [
        generate_text(f"passage {n}", n) for n in (10, 35, 49, 50, 51, 130)
    ] + ["la " * 70, "la lu " * 40]

    def generate_document(seed: int) -> str:
        parts = [
            (
                generate_text(f"{seed} {n}", rng.randrange(40))
                if n % 2
                else rng.choice(shared_passages)
            )
            for n in range(4)
        ]
        return rng.choice([" ", "\n", " \t"]).join(words_of(" ".join(parts)))

    texts = (
        [generate_document(seed) for seed in range(120)]
        + [generate_document(0)] * 40
        + ["la " * 9000]
    )
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(30)]
    rng.shuffle(texts)
    deduplicated_rows = sorted(
        collect_tuples(
            remove_repeats(
                create_documents_df(spark, texts),
                window=window,
                bucket_words=bucket_words,
            )
        )
    )
    assert [
        words_of(text) for _, text, _, _ in deduplicated_rows
    ] == reference_retained_words(texts, window)
    assert all(
        len(words_of(text)) == n_words - n_removed
        for _, text, n_words, n_removed in deduplicated_rows
    )


def test_handles_whitespace_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        "a b c a b c",
        " x\na  b c\ty \n",
        "x a b c ",
        "a b",
        None,
        "",
        (None, "a b c"),
        (0, "a b c a b c"),
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"n_words": F.lit("old"), "starts": F.lit(7)}
    )
    expected = [(0, texts[0], 6, 7, 0)] * 2 + [
        (1, " x\ny \n", 5, 7, 3),
        (2, "", 4, 7, 4),
        (3, "a b", 2, 7, 0),
    ]
    expected += [(4, None, 0, 7, 0), (5, "", 0, 7, 0), (None, "a b c", 3, 7, 0)]
    assert_rows_equal(remove_repeats(docs_df, window=3), expected)


def test_finds_repeated_passage_at_end_of_long_text(spark):
    texts = [
        generate_text("a", 300_000) + " x " + generate_text("shared", 60),
        generate_text("b", 300_000) + " y " + generate_text("shared", 60),
    ]
    assert collect_tuples(find_repeats(create_documents_df(spark, texts))) == [
        (1, [300_001], [300_061])
    ]
