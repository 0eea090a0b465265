import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldbench.operators import skew
from fieldbench.operators.substrings import find_candidate_terms, match_terms
from fieldbench.plans import offers, offers_sql
from fieldbench.runtime import checkpoint
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_to_tables,
    largest_join_keys,
    read_table_rows,
)


def test_match_terms_equals_brute_force_search(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = random.Random(0)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices("aab .\n😀é", k=rng.randint(0, max_length)))

    rows = [
        (n, random_string(30), rng.choice([None, random_string(8)])) for n in range(200)
    ]
    rows += [
        (200, None, None),
        (201, random_string(9_000), ""),
        rows[0],
        *[(n, "a hot name", None) for n in range(300, 900)],
    ]
    terms = [(random_string(10), n % 150) for n in range(200)]
    terms += [(None, 1), ("", 2), (rows[201][1][5:900], 3), ("hot name", 500)]
    df = spark.createDataFrame(rows, "size int, texts string, term string")
    terms_df = spark.createDataFrame(terms, "`the.term` string, kind int")
    with largest_join_keys() as key_counts:
        matches_df = match_terms(
            df, [F.col("texts"), F.col("term")], terms_df, "the.term", "kind"
        )

    def find_matching_kinds(texts) -> set[int]:
        return {
            kind
            for term, kind in terms
            for text in texts
            if None not in (term, text) and term in text
        }

    assert_rows_equal(
        matches_df,
        [(*row, kind) for row in rows for kind in find_matching_kinds(row[1:])],
    )
    assert max(key_counts) < 50


def test_single_character_term_does_not_reduce_selectivity_of_other_terms(spark):
    def make_terms_df(count: int, length: int):
        return spark.range(count).select(
            "id",
            F.left(F.sha1(F.col("id").cast("string")), F.lit(length)).alias("term"),
        )

    texts_df = checkpoint(
        make_terms_df(2_000, 30).select(
            F.col("id").alias("text_no"), F.array("term").alias("texts")
        )
    )
    terms_df = make_terms_df(50_000, 9).drop("id")
    candidates_df = find_candidate_terms(
        texts_df, terms_df.union(spark.createDataFrame([("a",)], "term string"))
    )
    assert (
        find_candidate_terms(texts_df, terms_df).count()
        == candidates_df.filter(F.col("term") != "a").count()
        == 2_000
    )


def test_price_watch_matches_reference_sql(spark, damaged_data, tmp_path):
    rows = read_table_rows(damaged_data, "scraped_offers")
    names = [(row["product_name"] or "").lower() for row in rows[:80]] + [
        (rows[0]["business_name"] or "").lower()
    ]
    terms = [
        name[start:stop]
        for name in names
        for start, stop in ((0, 1), (2, 6), (1, 12), (0, None))
    ]
    data = append_to_tables(tmp_path, scraped_offers=rows)
    pq.write_table(
        pa.table({"term": [*terms, None, "", "Coffee", ".*", "nowhere"]}),
        tmp_path / "watch_list.parquet",
    )
    result_df = offers.offer_price_watch(
        spark, data, str(tmp_path / "watch_list.parquet")
    )
    assert_matches_sql(result_df, data, offers_sql.PRICE_WATCH_SQL)


def test_price_watch_handles_empty_offers_and_terms(spark, empty_data, tmp_path):
    empty_offers_df = spark.read.parquet(f"{empty_data}/scraped_offers.parquet")
    terms_df = spark.createDataFrame([("a",)], ["term"])
    assert_rows_equal(
        offers.watch_prices(empty_offers_df, terms_df, str(tmp_path / "one")),
        [("a", 0, 0, None, None)],
    )
    assert_rows_equal(
        offers.watch_prices(empty_offers_df, terms_df.limit(0), str(tmp_path / "none")),
        [],
    )
