import numpy as np
import pandas as pd
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fieldbench.operators.encoding import LevelDictionary
from tests.support import largest_join_keys


def test_sparse_vectors_match_dense_one_hot_encoding(spark, tmp_path):
    rows = [
        (0, "é", "x", 1.5),
        (1, "Z", None, 0.0),
        (2, "", "x", None),
        (3, None, "a b", -2.0),
        (4, "new", "new", 1.0),
    ]
    df = spark.createDataFrame(
        rows, "id int, `the.kind` string, key string, amount double"
    )
    LevelDictionary.learn(
        df.where("id < 4"), ["the.kind", "key"], str(tmp_path / "levels")
    )
    encoded_df = LevelDictionary.load(spark, str(tmp_path / "levels")).encode(
        df, ["id", "key"], ["amount"]
    )

    pdf = pd.DataFrame(rows, columns=df.columns)
    dense = pd.get_dummies(pdf[["the.kind", "key"]][:4], dtype=float).reindex(
        range(5), fill_value=0
    )
    actual = sorted(encoded_df.collect())
    assert [row[:2] for row in actual] == [(row[0], row[2]) for row in rows]
    assert all(isinstance(row.features, SparseVector) for row in actual)
    np.testing.assert_array_equal(
        [row.features.toArray() for row in actual], dense.assign(amount=pdf.amount)
    )


def test_high_cardinality_column_with_hot_key_and_nulls_avoids_join_skew(
    spark, tmp_path, like_a_cluster
):
    bucket = F.col("id") % 3
    level = F.when(bucket == 0, F.format_string("%06d", "id")).when(bucket == 1, "hot")
    df = spark.range(90_000).withColumn("level", level)
    with largest_join_keys() as key_counts:
        encoded_df = LevelDictionary.learn(
            df, ["level"], str(tmp_path / "levels")
        ).encode(df, ["id"])
    vector = F.unwrap_udt("features")
    expected = F.when(bucket == 0, F.col("id") / 3).when(bucket == 1, 30_000)
    is_correct = (vector["size"] == 30_001) & F.get(vector["indices"], 0).eqNullSafe(
        expected
    )
    assert encoded_df.where(is_correct).count() == 90_000 and max(key_counts) < 1_200


def test_mllib_trains_on_encoded_vectors(spark, tmp_path):
    df = spark.range(40).withColumns(
        {"kind": F.col("id") % 4, "label": F.col("id") % 4 * 10.0}
    )
    encoded_df = LevelDictionary.learn(df, ["kind"], str(tmp_path / "levels")).encode(
        df, ["id", "label"]
    )
    model = LinearRegression(fitIntercept=False).fit(encoded_df)
    np.testing.assert_allclose(model.coefficients.toArray(), [0, 10, 20, 30], atol=1e-9)
