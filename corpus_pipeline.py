"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All stages but the last
preserve the input columns, including any extra ones. Every stage processes texts of any length without truncation
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fieldbench import cli
from fieldbench.llm.credentials import mask_secrets
from fieldbench.llm.jobs import pack_documents, write_sequences
from fieldbench.llm.language import UNDETERMINED, train_language_model
from fieldbench.llm.near_duplicates import drop_near_duplicates
from fieldbench.llm.repeated_passages import remove_repeats
from fieldbench.runtime import new_run_dir, ensure_min_partitions
from fieldbench.sources.files import escape_glob_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language ID model trained on the corpus, and fill in missing ``lang`` values.

    Texts that are null or contain no letters are always dropped. If no document is labelled, all others are kept.
    Ties between languages are broken alphabetically. Duplicate rows are either all kept or all dropped.
    """
    identified_df = (
        train_language_model(docs)
        .identify(ensure_min_partitions(_pack_row(docs)))
        .filter(~F.col("rejected"))
    )
    return _unpack_row(
        identified_df,
        lang=F.coalesce("document.lang", F.nullif("lang_pred", F.lit(UNDETERMINED))),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with a null id or text are kept, as are all rows that share a retained id. Empty texts count as duplicates
    of each other.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a lower id, and drop documents that lose all words.

    Null texts, empty texts and rows with a null id are unchanged. Rows with the same id are not deduplicated against
    each other. ``n_chars`` is recomputed if it is numeric.
    """
    deduplicated_df = remove_repeats(_pack_row(docs))
    remaining_df = deduplicated_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return _unpack_with_updated_text(remaining_df)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text, using a single mask for overlapping matches.

    All rows are kept, including duplicates. Null and empty texts are unchanged. ``n_chars`` is recomputed if it is
    numeric.
    """
    return _unpack_with_updated_text(
        ensure_min_partitions(_pack_row(docs)).withColumn(
            "text", mask_secrets(F.col("text"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, returning one row per packed chunk.

    Null and empty texts still get BOS and EOS tokens. Duplicate rows are packed once, and ties in length are broken
    by id.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    with_sequences: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under the stage's name and reading it back.

    Also writes ``stage_counts``, the per-language document counts for the input and after each stage before packing.
    If ``with_sequences`` is set, the last stage also writes the training sequences with their token ids.
    """
    run_dir = output_dir or new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{escape_glob_path(sf_dir)}/documents.parquet")
    stage_langs_df = docs.select(F.lit("input").alias("stage"), "lang")
    last_stage = STAGES[-1][0]
    for name, stage in STAGES:
        result_df = (
            write_sequences(docs, run_dir)
            if with_sequences and name == last_stage
            else stage(spark, docs, sf_dir)
        )
        result_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(
            f"{escape_glob_path(run_dir)}/{name}"
        )
        if name != last_stage:
            stage_langs_df = stage_langs_df.union(docs.select(F.lit(name), "lang"))
    count_exprs = [
        F.count_if(F.col("stage") == name).alias(name)
        for name in ["input", *dict(STAGES[:-1])]
    ]
    stage_langs_df.groupBy("lang").agg(*count_exprs).write.parquet(
        f"{run_dir}/stage_counts"
    )
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the original row in a struct so operators cannot overwrite its columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _unpack_row(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    document = F.col("document").withField("text", F.col("text"))
    for name, value in overrides.items():
        document = document.withField(name, value)
    return packed_df.select(document.alias("document")).select("document.*")


def _unpack_with_updated_text(packed_df: DataFrame) -> DataFrame:
    length_overrides = {
        field.name: F.length("text").try_cast(field.dataType)
        for field in packed_df.schema["document"].dataType
        if field.name == "n_chars" and isinstance(field.dataType, NumericType)
    }
    return _unpack_row(packed_df, **length_overrides)


if __name__ == "__main__":
    cli.main(available={"run": run})
