from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fieldbench import cli
from fieldbench.plans.gas import gas_direction_features
from fieldbench.runtime import (
    CHECKPOINT_DIR_KEY,
    collect_bounded,
    new_run_dir,
    get_shared_dir,
    ensure_min_partitions,
)
from fieldbench.sources import upsert
from fieldbench.sources.upsert import UpsertTable
from tests.support import assert_rows_equal, read_parquet_rows


def test_upsert_prefers_highest_version_then_last_write_and_isolates_snapshots(
    spark, tmp_path
):
    schema = "key int, version int, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["version"])
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, 5, "c")], schema))
    snapshot_df = table.read()
    table.upsert(
        spark.createDataFrame([(2, 4, "old"), (3, 5, None), (5, 1, "e")], schema)
    )
    table.upsert(spark.createDataFrame([], schema))
    assert_rows_equal(
        table.read(), [(1, 5, "a"), (2, 5, "b"), (3, 5, None), (5, 1, "e")]
    )
    assert_rows_equal(snapshot_df, [(1, 5, "a"), (2, 5, "b"), (3, 5, "c")])


@pytest.mark.parametrize("n_rows", [100, 100_000])
def test_small_upsert_and_compaction_cost_is_independent_of_table_size(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(upsert, "MAX_DELTAS", 3)
    table = UpsertTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.upsert(spark.range(n_rows).withColumn("value", F.lit(0)))
    for value, key in enumerate([7, 8, 7, 9], start=1):
        table.upsert(
            spark.range(key, key + 1, numPartitions=1).withColumn("value", F.lit(value))
        )
    assert sorted(
        len(read_parquet_rows(directory)) for directory in (tmp_path / "data").iterdir()
    ) == [1, 1, 1, 1, 2, n_rows]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert_rows_equal(table.read().filter("value > 0"), [(7, 3), (8, 2), (9, 4)])
    assert table.read().count() == n_rows


def test_results_are_never_overwritten(spark, sample_data, damaged_data, tmp_path):
    n_rows = gas_direction_features(spark, damaged_data, str(tmp_path)).count()
    with pytest.raises(AnalysisException, match="already exists"):
        gas_direction_features(spark, sample_data, str(tmp_path))
    assert len(read_parquet_rows(tmp_path / "features")) == n_rows > 0


def test_run_dir_is_under_configured_checkpoint_dir(spark):
    assert new_run_dir(spark, "job").startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_ensure_min_partitions_skips_shuffle_with_enough_partitions(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert ensure_min_partitions(df) is df


def test_cli_passes_options_and_writes_results(spark, damaged_data, tmp_path, capsys):
    cli.main(
        [
            "document_text_search",
            "--data",
            damaged_data,
            "--output",
            str(tmp_path),
            "--needle",
            "no such text",
        ]
    )
    assert {row["n_matches"] for row in read_parquet_rows(tmp_path / "result")} == {0}
    options = ["--methods", "chi-square", "lgbm", "--n-selected", "15"]
    cli.main(
        [
            "player_feature_vote",
            "--data",
            damaged_data,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert (tmp_path / "report" / "ranking.txt").read_text("utf-8").count(
        "(Score: 1)"
    ) == 15
    assert "vote_rank" in capsys.readouterr().out
