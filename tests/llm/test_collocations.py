import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from fieldbench.llm.collocations import count_phrases, find_collocations
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, collect_tuples

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COUNTS_SCHEMA = "lang string, phrase string, count bigint, left_extensions bigint, right_extensions bigint"
EXTENSION_COLUMNS = ["left_extensions", "right_extensions"]


def reference_phrase_counts(rows, max_words: int, min_count: int) -> list[tuple]:
    counts = Counter()
    left_extensions = Counter()
    right_extensions = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n\v\f\r]", (text or "").translate(ASCII_LOWER)
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang, ""] += len(words)
            for start in range(len(words)):
                for stop in range(start + 1, min(start + max_words, len(words)) + 1):
                    key = lang, " ".join(words[start:stop])
                    counts[key] += 1
                    left_extensions[key] += start > 0
                    right_extensions[key] += stop < len(words)
    return [
        (*key, count, left_extensions[key], right_extensions[key])
        for key, count in counts.items()
        if count >= min_count
    ]


def reference_phrase_scores(phrase_counts: list[tuple]) -> list[tuple]:
    counts = {(lang, phrase): count for lang, phrase, count, _, _ in phrase_counts}
    result = []
    for lang, phrase, count, *extensions in phrase_counts:
        words = phrase.split(" ")
        containing_counts = [
            n
            for (other_lang, other_phrase), n in counts.items()
            if other_lang == lang and f" {phrase} " in f" {other_phrase} "
        ]
        if len(words) > 1 and sum(2 * n >= count for n in containing_counts) == 1:
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            prefix_count, suffix_count = min(
                split_counts, key=lambda pair: 10**6 * count**2 // (pair[0] * pair[1])
            )
            score = 10**6 * count**2 // (prefix_count * suffix_count)
            result.append(
                (
                    lang,
                    phrase,
                    count,
                    *extensions,
                    prefix_count,
                    suffix_count,
                    counts[lang, ""],
                    score,
                )
            )
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    tokens = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new york",
        "new york city",
        "x y",
        "\0",
        ".",
        "!?",
        "\r\n",
        "\t",
        "a,b",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(1, 60))) for _ in range(150)]
    edge_cases = [
        (None, "kiri"),
        ("", None),
        (" . ", "silent"),
        ("la " * 40, "echo"),
        *[("so it goes", "kiri")] * 30,
    ]
    return [
        (text, rng.choice(["kiri", "kiri", "", None, "und"])) for text in texts
    ] + edge_cases


@pytest.mark.parametrize(
    ("max_words", "min_count", "shard_bytes"), [(3, 1, 2_000), (14, 2, 2**20)]
)
def test_counts_and_extensions_match_reference(
    spark, at_scale, rows, max_words, min_count, shard_bytes
):
    rows = [*rows, (generate_text("long", 20_000), "kiri")]
    docs_df = spark.createDataFrame(rows, "body string, `la.ng` string").withColumns(
        {"text": F.lit(1), "size": F.lit(1)}
    )
    counts_df = count_phrases(
        docs_df, "body", "la.ng", max_words, min_count, shard_bytes
    )
    assert_rows_equal(counts_df, reference_phrase_counts(rows, max_words, min_count))


def test_collocations_match_reference(spark, at_scale, rows):
    phrase_counts = reference_phrase_counts(rows, 4, 3)
    expected = reference_phrase_scores(phrase_counts)
    assert_rows_equal(
        find_collocations(spark.createDataFrame(phrase_counts, COUNTS_SCHEMA)), expected
    )
    assert {"so it goes"} == {
        phrase for _, phrase, *_ in expected if "it" in phrase.split()
    }


def test_scores_are_exact_beyond_64_bits_and_use_first_lowest_scoring_split(spark):
    scale = 10**13
    counts = {
        "": 99 * scale,
        "a": 3 * scale + 1,
        "b": 9 * scale,
        "c": 4 * scale,
        "a b": 3 * scale + 2,
        "b c": 4 * scale,
    }
    rows = [
        ("x", phrase, count, 0, 0)
        for phrase, count in (counts | {"a b c": 3 * scale}).items()
    ]
    result_df = find_collocations(spark.createDataFrame(rows, COUNTS_SCHEMA))
    assert collect_tuples(result_df.select("phrase", "first_count", "score")) == [
        ("a b c", 3 * scale + 1, 749_999)
    ]
