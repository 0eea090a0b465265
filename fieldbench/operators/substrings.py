"""Substring matching for large sets of literal terms, using an inverted index on each term's rarest n-gram.

A text that contains a term also contains all of its n-grams, so each term only needs to be indexed under one: the
n-gram with the lowest document frequency. Each text's n-grams are joined to the index to find candidate terms, and only
those are verified. The n-gram length is chosen per term, so short terms do not reduce the selectivity of longer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.operators.skew import join_skewed_groups, temp_column_name
from fieldbench.runtime import checkpoint, ensure_min_partitions

# Each term uses the largest of these n-gram lengths that does not exceed its own length.
NGRAM_LENGTHS = (0, 1, 2, 3, 5, 8)


def match_terms(
    df: DataFrame,
    texts: list[Column],
    terms_df: DataFrame,
    term_column: str,
    label_column: str,
) -> DataFrame:
    """Return each input row once per distinct label that has a term occurring in any of the row's ``texts``.

    ``term_column`` and ``label_column`` refer to ``terms_df`` and may be the same column. Matching is literal, with no
    length limit. Null texts and terms never match, and the empty term matches every non-null text. Duplicate rows are
    preserved, but identical texts are searched only once. ``df`` is read twice, so checkpoint it if it is expensive.
    """
    row_column = temp_column_name()
    passthrough_columns = [column(name) for name in df.columns if name != label_column]
    rows_df = df.select(
        F.array_compact(F.array(*texts)).alias("texts"),
        F.struct(*passthrough_columns).alias(row_column),
    )
    distinct_texts_df = rows_df.groupBy("texts").agg(F.count("*").alias("size"))
    distinct_texts_df = checkpoint(
        ensure_min_partitions(distinct_texts_df).withColumn(
            "text_no", F.monotonically_increasing_id()
        )
    )
    valid_terms_df = terms_df.select(
        column(term_column).alias("term"), column(label_column).alias("label")
    ).dropna(subset="term")

    candidates_df = find_candidate_terms(distinct_texts_df, valid_terms_df).join(
        distinct_texts_df, "text_no"
    )
    matches_df = candidates_df.filter(
        F.exists("texts", lambda text: text.contains(F.col("term")))
    )
    labels_df = matches_df.groupBy("text_no").agg(
        F.collect_set("label").alias("labels")
    )
    text_labels_df = checkpoint(
        distinct_texts_df.join(labels_df, "text_no", "left").drop("text_no")
    )
    return join_skewed_groups(rows_df, text_labels_df, "texts", [row_column]).select(
        f"{row_column}.*", F.explode("labels").alias(label_column)
    )


def find_candidate_terms(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Pair each ``text_no`` with the distinct ``terms_df`` rows whose rarest n-gram occurs in its ``texts``.

    ``texts_df`` must be materialized.
    """
    ngram_length = F.array_max(
        F.filter(F.lit(list(NGRAM_LENGTHS)), lambda n: n <= F.length("term"))
    )
    distinct_terms_df = checkpoint(
        terms_df.distinct().withColumn("gram_length", ngram_length)
    )
    lengths = [
        n for (n,) in distinct_terms_df.select("gram_length").distinct().collect()
    ] or [0]

    def extract_all_ngrams(text: Column) -> Column:
        return F.concat(*[_ngrams(text, n) for n in lengths])

    text_ngrams = F.array_distinct(F.flatten(F.transform("texts", extract_all_ngrams)))
    text_ngrams_df = texts_df.select("text_no", F.explode(text_ngrams).alias("gram"))
    frequencies_df = text_ngrams_df.groupBy("gram").agg(F.count("*").alias("n_texts"))
    term_ngrams = F.coalesce(
        *[F.when(F.col("gram_length") == n, _ngrams(F.col("term"), n)) for n in lengths]
    )
    term_ngrams_df = distinct_terms_df.withColumn(
        "gram", F.explode(F.array_distinct(term_ngrams))
    )

    # ``size`` counts terms per n-gram for the first skew join, and texts per n-gram for the second.
    ngram_stats_df = (
        term_ngrams_df.groupBy("gram")
        .agg(F.count("*").alias("size"))
        .join(frequencies_df, "gram", "left")
    )
    term_stats_df = join_skewed_groups(
        term_ngrams_df, checkpoint(ngram_stats_df), "gram", ["term"]
    )
    rarest_ngram = F.min(
        F.struct(F.coalesce("n_texts", F.lit(0)).alias("size"), "gram")
    ).alias("rarest")
    index_df = (
        term_stats_df.groupBy(terms_df.columns)
        .agg(rarest_ngram)
        .select(*terms_df.columns, "rarest.*")
        .filter(F.col("size") > 0)
    )
    return join_skewed_groups(
        text_ngrams_df, checkpoint(index_df), "gram", ["text_no"], is_partial=True
    ).drop("gram", "size")


def _ngrams(text: Column, length: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
