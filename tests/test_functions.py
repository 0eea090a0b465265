"""Compare column functions with plain Python equivalents, using fixed examples and generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldbench.functions import rendering, text, urls, vectors
from fieldbench.functions.numeric import binarize, floor_divmod, row_mean
from fieldbench.runtime import create_small_table
from tests.support import NAN

hypothesis_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def apply(spark, function, values, data_type="string") -> list:
    df = create_small_table(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, cases: dict, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def text_lists_strategy(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=12).map("".join),
        min_size=30,
        max_size=60,
    )


def test_parse_amount(spark):
    valid = {
        "$1,299.50 CAD": 1299.5,
        "340g": 340,
        "\xa02 lb\n": 2,
        "-.5": -0.5,
        "+3.": 3,
        "1e2oz": 100,
        "1k$g": 1,
    }
    invalid = [
        "5 lbs",
        "2 KG",
        "From $20",
        "12d",
        "1e999",
        "NaN",
        "inf",
        "0x10",
        "1_0",
        ".",
        "",
        None,
    ]
    invalid.append("\N{FULLWIDTH DIGIT ONE}")
    assert_function_outputs(spark, text.parse_amount, valid | dict.fromkeys(invalid))


def test_extracts_numbers_from_text(spark):
    assert_function_outputs(
        spark,
        text.first_count,
        {"1,234 reviews of 9": 1234, "none": 0, "9" * 19: 0, None: 0},
    )
    assert_function_outputs(
        spark,
        text.star_rating,
        {"4.5 star rating": "4.5", "top 10, 3Stars": "3", "star 5": ""},
    )


def test_url_host_extraction_and_allowlist(spark):
    assert_function_outputs(
        spark,
        urls.host,
        {"HTTP://A.Example:80?x=/y": "a.example:80", "a.example/b": "", "x://#": ""},
    )
    rejected_urls = ["https://aXexample/", "https://a.example", "HTTP://a.example/"]
    expected = {"http://a.example/": True} | dict.fromkeys(rejected_urls, False)
    assert_function_outputs(
        spark, lambda url: urls.has_allowed_host(url, ["a.example"]), expected
    )


def test_money_rounds_like_python(spark):
    amounts = [0.125, 0.375, 2.675, 1.005, 1234567.891, -0.5, 0.0]
    assert_function_outputs(
        spark,
        rendering.money,
        {amount: f"${amount:.2f}" for amount in amounts},
        "double",
    )


def test_numeric_functions_handle_missing_and_negative_values(spark):
    assert_function_outputs(
        spark, lambda x: binarize(x, 87), {87.0: 1, 86.9: 0, NAN: 0, None: 0}, "double"
    )
    assert_function_outputs(
        spark,
        lambda x: row_mean([x, F.lit(None), x * 2]),
        {2.0: 3.0, None: None},
        "double",
    )
    assert_function_outputs(
        spark,
        lambda x: F.struct(*floor_divmod(x, -2)),
        {7.0: divmod(7, -2), -7.0: divmod(-7, -2)},
        "double",
    )


def test_arange_and_linspace(spark):
    assert_function_outputs(
        spark,
        lambda stop: vectors.arange(F.lit(1), stop, F.lit(2)),
        {7: [1, 3, 5], 1: [], -3: []},
        "int",
    )
    assert_function_outputs(
        spark, lambda stop: vectors.linspace(F.lit(0), stop, 3), {1: [0, 0.5, 1]}, "int"
    )


@hypothesis_settings
@given(
    text_lists_strategy(
        "<", ">", "<br>", "<BR>", "<li>", "\n", "\r", "\xa0", " ", "a", "$1", "\\"
    )
)
def test_tag_stripping_and_cleaning(spark, values):
    stripped = [
        re.sub("<.*?>", "", re.sub("<br>|<li>", "\n", value)) for value in values
    ]
    assert apply(spark, text.strip_tags, values) == stripped
    assert apply(spark, text.clean_text, values) == [
        " ".join(value.split()) for value in values
    ]
    assert apply(spark, text.trim_white_space, values) == [
        value.strip() for value in values
    ]


@hypothesis_settings
@given(
    text_lists_strategy(
        "a", "aa", "\N{CUT OF MEAT}", "\n", " ", "\N{COMBINING ACUTE ACCENT}"
    )
)
def test_searching_and_slicing_by_code_point(spark, values):
    assert apply(spark, lambda x: text.stepped_slice(x, 1, 3), values) == [
        value[1::3] for value in values
    ]
    assert apply(spark, lambda x: text.count_occurrences(x, "aa"), values) == [
        value.count("aa") for value in values
    ]
    longest = [max(value.split(), key=len, default=None) for value in values]
    assert (
        apply(spark, lambda x: text.longest_string(text.split_words(x)), values)
        == longest
    )
