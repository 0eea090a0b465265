import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents_df
from tests.support import collect_tuples


def test_recomputes_length_column_only_if_present_and_numeric(spark):
    # The token is a dummy value, not a real credential.
    docs_df = create_documents_df(spark, ["token=0123456789abcdef"])
    masked_row = (0, "token=[REDACTED]")
    cases = [
        ({}, masked_row),
        ({"n_chars": F.lit("mine")}, (*masked_row, "mine")),
        ({"n_chars": F.lit(22)}, (*masked_row, 16)),
    ]
    for columns, expected in cases:
        result_df = corpus_pipeline.mask_credentials(
            spark, docs_df.withColumns(columns), "."
        )
        assert (
            collect_tuples(result_df) == [expected]
            and result_df.dtypes == docs_df.withColumns(columns).dtypes
        )


def test_unlabelled_input_drops_only_documents_without_letters(spark):
    rows = [(1, "kiri", None), (2, "123", None), (3, None, None)]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert collect_tuples(
        corpus_pipeline.keep_identified_languages(spark, docs_df, ".")
    ) == [(1, "kiri", None)]


def test_empty_input_returns_no_rows(spark, empty_data):
    assert corpus_pipeline.run(spark, empty_data).collect() == []
