"""Streaming jobs must match a single batch run when rows arrive out of order across several files and runs."""

import datetime
import os

import pytest

from fieldbench.plans.gas_sql import CURRENT_MARKET_SQL
from fieldbench.sources.files import Folder
from fieldbench.streaming import incremental
from fieldbench.streaming.results_sql import MOMENTUM_SQL
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_to_tables,
    read_parquet_rows,
    read_table_rows,
    collect_tuples,
)

STREAMS = {
    incremental.gas_market_stream_upsert: "gas_market",
    incremental.gas_momentum_stream: "gas_market",
    incremental.offer_stream_top_deals: "scraped_offers",
    incremental.review_stream_export: "fetched_pages",
    incremental.score_stream_daily_metrics: "model_scores",
    incremental.house_price_stream_scoring: "house_prices",
}

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


def delete_last_commit(output_dir):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


@parametrize_streams
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, damaged_data, tmp_path, monkeypatch, job
):
    expected = collect_tuples(job(spark, damaged_data))
    rows = read_table_rows(damaged_data, STREAMS[job])
    data = append_to_tables(
        tmp_path / "in [1]",
        deal_keywords=read_table_rows(damaged_data, "deal_keywords"),
    )
    output_dir = tmp_path / "out"
    monkeypatch.setitem(incremental.SOURCE_OPTIONS, "maxFilesPerTrigger", 1)

    # The price model is fitted in the first run, so that run's input must include all training years.
    training_rows = [
        row
        for row in rows
        if (row.get("transaction_date") or 0) < 2023 and "house_id" in row
    ]
    append_to_tables(data, **{STREAMS[job]: rows[0::3] + training_rows})
    assert 0 < job(spark, data, str(output_dir)).count() < len(expected)
    for batch in (rows[1::3], rows[2::3]):
        append_to_tables(data, **{STREAMS[job]: batch})
    assert_rows_equal(job(spark, data, str(output_dir)), expected)
    delete_last_commit(output_dir)
    assert_rows_equal(job(spark, data, str(output_dir)), expected)


@parametrize_streams
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).count() == 0


def test_file_with_old_modification_time_is_ingested(spark, damaged_data, tmp_path):
    rows = read_table_rows(damaged_data, "gas_market")
    table_dir = tmp_path / "in" / "gas_market.parquet"
    incremental.gas_market_stream_upsert(
        spark,
        append_to_tables(table_dir.parent, gas_market=rows[:100]),
        str(tmp_path / "out"),
    )
    existing_files = set(table_dir.iterdir())
    data = append_to_tables(table_dir.parent, gas_market=rows[100:])
    (backdated_file,) = set(table_dir.iterdir()) - existing_files
    os.utime(backdated_file, (1e9, 1e9))
    market_df = incremental.gas_market_stream_upsert(spark, data, str(tmp_path / "out"))
    assert_matches_sql(market_df, data, CURRENT_MARKET_SQL)


def test_upsert_failing_before_commit_is_retried_on_restart(
    spark, damaged_data, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Folder, "rename", raise_os_error)
        incremental.gas_market_stream_upsert(spark, damaged_data, str(tmp_path))
    resumed_df = incremental.gas_market_stream_upsert(
        spark, damaged_data, str(tmp_path)
    )
    assert_matches_sql(resumed_df, damaged_data, CURRENT_MARKET_SQL)


def test_correction_rewrites_only_affected_days(spark, tmp_path):
    def make_price_row(day, value, version=1):
        trade_date = datetime.date(2020, 1, 1) + datetime.timedelta(days=day)
        loaded_at = datetime.datetime(2022, 1, version)
        return {
            "hub_id": 1,
            "trade_date": trade_date,
            "loaded_at": loaded_at,
            "spot_price": value,
        }

    def ingest(*rows) -> list[int]:
        """Append the rows, run the stream, check it against SQL and return the day offsets it wrote."""
        data = append_to_tables(tmp_path / "in", gas_market=rows)
        existing_deltas = set(tmp_path.glob("out/momentum/data/*"))
        assert_matches_sql(
            incremental.gas_momentum_stream(spark, data, str(tmp_path / "out")),
            data,
            MOMENTUM_SQL,
        )
        written_rows = [
            row
            for delta in set(tmp_path.glob("out/momentum/data/*")) - existing_deltas
            for row in read_parquet_rows(delta)
        ]
        return sorted(
            (row["trade_date"] - datetime.date(2020, 1, 1)).days for row in written_rows
        )

    assert (
        len(
            ingest(
                *[
                    make_price_row(day, None if 60 < day < 130 else 2.0 + day % 7)
                    for day in range(300)
                ]
            )
        )
        == 300
    )
    assert ingest(make_price_row(20, 9.0, version=2)) == list(range(20, 31))
    assert ingest(make_price_row(60, 0.5, version=2)) == list(range(60, 140))
    assert ingest(make_price_row(125, 3.0, version=2), make_price_row(300, None)) == [
        *range(125, 140),
        300,
    ]
    assert ingest(make_price_row(500, 4.0)) == [500]
    assert ingest() == ingest(make_price_row(20, 1.0)) == []


def test_uses_rocksdb_state_store(spark, damaged_data, tmp_path):
    incremental.score_stream_daily_metrics(spark, damaged_data, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
