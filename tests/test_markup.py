"""Tests for batch HTML parsing. All pages here are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fieldbench.functions import markup
from tests.support import collect_stream


def test_full_batch_is_never_materialised_as_python_objects(spark, monkeypatch):
    monkeypatch.setattr(markup, "SLICE_BYTES", 2**13)
    page_type = to_arrow_type(
        spark.range(0).select(markup.parse_html(F.lit(""))).schema[0].dataType
    )
    pages = pa.array(
        [
            None,
            *(
                "".join(f'<p id="{n}-{k}">text {n}</p>' for k in range(40))
                for n in range(1000)
            ),
        ]
    )
    tracemalloc.start()
    try:
        batches = list(markup._parse_html_batches(pages, ["id"], page_type))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < pages.nbytes
    assert pa.concat_arrays(batches).field("texts").to_pylist() == [
        [],
        *([f"text {n}"] * 40 for n in range(1000)),
    ]


def test_streaming_parse_preserves_row_alignment_across_slices(spark, tmp_path):
    text = F.concat(
        F.col("id").cast("string"), F.repeat(F.lit(" "), markup.SLICE_BYTES // 3)
    )
    pages_df = spark.range(0, 20, 1, 1).withColumn(
        "html", F.concat(F.lit("<p>"), text, F.lit("</p>"))
    )
    pages_df.write.parquet(str(tmp_path / "pages"))
    stream_df = spark.readStream.schema(pages_df.schema).parquet(
        str(tmp_path / "pages")
    )
    parsed_df = stream_df.select(
        "id", F.trim(markup.parse_html(F.col("html"))["texts"][0]).alias("text")
    )
    assert sorted(collect_stream(parsed_df)) == [(n, str(n)) for n in range(20)]
