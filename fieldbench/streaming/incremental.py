"""Streaming jobs that incrementally update market tables, deal rankings, review exports, house prices and metrics.

Each run processes the files added since the previous run in micro-batches, then stops. Results and checkpoints are
stored in ``output_dir``, so reusing the directory resumes the job. There are no watermarks, so late data is never
dropped. Replaying a batch after a failure is idempotent.

The file source accepts a directory or a glob, but not a single file. Table paths therefore use the glob
``{name.parquet}``, which matches both layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.numeric import number
from fieldbench.models.linear import (
    COEFFICIENT_SCHEMA,
    LinearModel,
    coefficient_table,
    fit_linear,
)
from fieldbench.operators import deals, evaluate
from fieldbench.operators.ordering import get_latest_records, top_k
from fieldbench.operators.prepare import drop_incomplete
from fieldbench.operators.timeseries import (
    MOMENTUM_COLUMNS,
    MOMENTUM_SPANS,
    DailySeries,
)
from fieldbench.plans import houses, scores
from fieldbench.plans.gas import DAY, HUB, KEY_COLUMNS, get_latest_market_data
from fieldbench.plans.offers import OFFER_ARRIVAL_ORDER, offers_to_deals
from fieldbench.plans.reviews import select_export_columns, extract_review_rows
from fieldbench.runtime import default_settings, new_run_dir, create_small_table
from fieldbench.sources.delimited import CSV_DIALECT
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.tables import SCHEMAS
from fieldbench.sources.upsert import UpsertTable

# By default Spark ignores a new file whose timestamp is a week older than the newest it has seen.
SOURCE_OPTIONS = {"maxFilesPerTrigger": 1000, "maxFileAge": "36500d"}
# Duplicates can arrive at any time, so deduplicating streams keep every id in state. Use RocksDB to hold that state
# on executor disk rather than on the heap, unless the session configures its own state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
FIRST_UNSEEN_YEAR = 2023

# Sort files by day first so that reads of recent days can skip older data.
_DAY_HUB_COLUMNS = [DAY, HUB]
_PRICE_COLUMNS = [*KEY_COLUMNS, "loaded_at", "spot_price"]
_LOOKBACK_ROWS = max(MOMENTUM_SPANS)
_DEFAULT_LOOKBACK_DAYS = 3 * _LOOKBACK_ROWS

_HOUSE_PREDICTIONS_SCHEMA = (
    "house_id bigint, in_training boolean, actual double, predicted double"
)
_DEAL_RANKING_SCHEMA = """
    offer_date date, category string, deal_rank int, offer_id bigint, product_name string, unit_price double,
    total_cost double, scraped_at timestamp_ntz"""


def gas_market_stream_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert market data by hub and day, keeping the latest ``loaded_at``, and return the resulting table."""
    market_stream = (
        spark.readStream.schema(SCHEMAS["gas_market"])
        .options(**SOURCE_OPTIONS)
        .parquet(escape_glob_path(data_dir) + "/{gas_market.parquet}")
    )
    output_dir = output_dir or new_run_dir(spark, "gas_market_stream_upsert")
    market_table = UpsertTable(
        spark,
        f"{output_dir}/market",
        get_latest_market_data(market_stream).schema,
        _DAY_HUB_COLUMNS,
        ["loaded_at"],
    )
    query = (
        market_stream.writeStream.foreachBatch(
            lambda batch_df, _: market_table.upsert(get_latest_market_data(batch_df))
        )
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return market_table.read()


def gas_momentum_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each hub's returns and momentum, recomputing the days affected by late or corrected prices."""
    market_stream = (
        spark.readStream.schema(SCHEMAS["gas_market"])
        .options(**SOURCE_OPTIONS)
        .parquet(escape_glob_path(data_dir) + "/{gas_market.parquet}")
    )
    output_dir = output_dir or new_run_dir(spark, "gas_momentum_stream")
    schema = _with_momentum(market_stream.select(*_PRICE_COLUMNS)).schema
    momentum_table = UpsertTable(
        spark, f"{output_dir}/momentum", schema, _DAY_HUB_COLUMNS
    )

    def upsert_momentum(batch_df: DataFrame, batch_id: int) -> None:
        prices_df = get_latest_market_data(batch_df).select(*_PRICE_COLUMNS).persist()
        try:
            momentum_table.upsert(
                compute_momentum_updates(momentum_table.read(), prices_df)
            )
        finally:
            prices_df.unpersist()

    query = (
        market_stream.writeStream.foreachBatch(upsert_momentum)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return momentum_table.read().select(*KEY_COLUMNS, "filled_price", *MOMENTUM_COLUMNS)


def compute_momentum_updates(existing_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the momentum rows to insert or update for the new prices in ``prices_df``.

    Each hub is recomputed from its earliest new day. A short lookback window of existing rows is enough history,
    because their prices are already forward-filled from older rows.
    """
    if existing_df.isEmpty():
        return _with_momentum(prices_df)
    history_df = _read_lookback_history(
        existing_df, prices_df.groupBy(HUB).agg(F.min(DAY).alias("first_new_day"))
    )
    affected_df = history_df.filter(~_is_before_first_new_day()).select(
        *existing_df.columns
    )
    lookback_df = top_k(
        history_df.filter(_is_before_first_new_day()),
        [F.desc(DAY)],
        _LOOKBACK_ROWS,
        "rows_back",
        [HUB],
    )
    lookback_df = lookback_df.withColumn("spot_price", F.col("filled_price")).select(
        *_PRICE_COLUMNS, "rows_back"
    )
    latest_df = get_latest_records(
        affected_df.select(*_PRICE_COLUMNS).unionByName(prices_df),
        KEY_COLUMNS,
        ["loaded_at"],
    )
    combined_df = latest_df.unionByName(lookback_df, allowMissingColumns=True)
    recomputed_df = (
        _with_momentum(combined_df)
        .filter(F.col("rows_back").isNull())
        .select(*existing_df.columns)
    )
    return recomputed_df.subtract(affected_df)


def _read_lookback_history(
    existing_df: DataFrame, changed_hubs_df: DataFrame
) -> DataFrame:
    """Return existing rows for the changed hubs, starting one lookback period before the earliest ``first_new_day``.

    Older files are scanned only if a hub has too few lookback rows in that range, because it is new or has a long gap.
    """
    ((cutoff_date,),) = changed_hubs_df.agg(
        F.date_sub(F.min("first_new_day"), _DEFAULT_LOOKBACK_DAYS)
    ).collect()
    is_recent = F.col(DAY) >= F.lit(cutoff_date)
    recent_df = existing_df.filter(is_recent).join(changed_hubs_df, HUB)
    complete_hubs_df = (
        recent_df.filter(_is_before_first_new_day())
        .groupBy(HUB)
        .count()
        .filter(F.col("count") >= _LOOKBACK_ROWS)
    )
    incomplete_hubs_df = changed_hubs_df.join(complete_hubs_df, HUB, "left_anti")
    return (
        recent_df
        if incomplete_hubs_df.isEmpty()
        else recent_df.unionByName(
            existing_df.filter(~is_recent).join(incomplete_hubs_df, HUB)
        )
    )


def _is_before_first_new_day() -> Column:
    return F.col(DAY) < F.col("first_new_day")


def _with_momentum(prices_df: DataFrame) -> DataFrame:
    return DailySeries([HUB], DAY).with_momentum(prices_df, "spot_price")


def offer_stream_top_deals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the cheapest deals per day and category, assigning late offers to their event date.

    An offer that drops out of a ranking can never re-enter it, so the rankings are the only state needed:
    a duplicate is either deduplicated against its ranked copy or falls below the cutoff again.
    """
    keywords_df = spark.read.schema(SCHEMAS["deal_keywords"]).parquet(
        f"{escape_glob_path(data_dir)}/deal_keywords.parquet"
    )
    offers_stream = (
        spark.readStream.schema(SCHEMAS["scraped_offers"])
        .options(**SOURCE_OPTIONS)
        .parquet(escape_glob_path(data_dir) + "/{scraped_offers.parquet}")
    )
    output_dir = output_dir or new_run_dir(spark, "offer_stream_top_deals")
    rankings_table = UpsertTable(
        spark,
        f"{output_dir}/rankings",
        _DEAL_RANKING_SCHEMA,
        ["offer_date", "category", "deal_rank"],
    )

    def upsert_rankings(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = rankings_table.read().drop("deal_rank")
        dated_deals_df = offers_to_deals(batch_df).withColumn(
            "offer_date", F.col("scraped_at").cast("date")
        )
        new_deals_df = (
            deals.categorise_deals(dated_deals_df, keywords_df)
            .select(*existing_df.columns)
            .persist()
        )
        try:
            affected_df = existing_df.join(
                new_deals_df.select("offer_date").distinct(), "offer_date", "left_semi"
            )
            candidates_df = new_deals_df.unionByName(affected_df).distinct()
            rankings_table.upsert(
                deals.rank_cheapest_deals(
                    candidates_df, OFFER_ARRIVAL_ORDER, by=["offer_date"]
                )
            )
        finally:
            new_deals_df.unpersist()

    query = (
        offers_stream.writeStream.foreachBatch(upsert_rankings)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rankings_table.read().drop("scraped_at")


def review_stream_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append reviews from newly fetched restaurant pages to a Parquet table and a CSV export, and return the table.

    The CSV has the same five columns as the batch export. It is streamed from the table with a separate checkpoint.
    """
    fetches_stream = (
        spark.readStream.schema(SCHEMAS["fetched_pages"])
        .options(**SOURCE_OPTIONS)
        .parquet(escape_glob_path(data_dir) + "/{fetched_pages.parquet}")
    )
    reviews_stream = extract_review_rows(
        fetches_stream.filter(F.col("crawler") == "review"), keep_empty=False
    )
    output_dir = output_dir or new_run_dir(spark, "review_stream_export")
    query = (
        reviews_stream.writeStream.format("parquet")
        .option("path", f"{output_dir}/review_table")
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    export_stream = select_export_columns(
        spark.readStream.schema(reviews_stream.schema).parquet(
            f"{output_dir}/review_table"
        )
    )
    export_query = (
        export_stream.writeStream.format("csv")
        .options(path=f"{output_dir}/reviews", **CSV_DIALECT)
        .option("checkpointLocation", f"{output_dir}/export_progress")
        .trigger(availableNow=True)
        .start()
    )
    export_query.awaitTermination()
    return spark.read.schema(reviews_stream.schema).parquet(
        f"{output_dir}/review_table"
    )


def house_price_stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming sales with a linear model trained on earlier years, and return all predictions so far.

    The first run fits and saves the model; later runs reuse it. Nothing is scored until the fit has a unique solution.
    """
    output_dir = output_dir or new_run_dir(spark, "house_price_stream_scoring")
    in_training_period = F.col("transaction_date") < FIRST_UNSEEN_YEAR
    model_table = UpsertTable(
        spark, f"{output_dir}/model", COEFFICIENT_SCHEMA, ["term"]
    )
    if model_table.read().isEmpty():
        sales_df = spark.read.schema(SCHEMAS["house_prices"]).parquet(
            f"{escape_glob_path(data_dir)}/house_prices.parquet"
        )
        train_df = houses.get_complete_sales(
            sales_df.drop("district").filter(in_training_period)
        )
        model_table.upsert(
            coefficient_table(
                spark, fit_linear(train_df, houses.FEATURES, houses.TARGET)
            )
        )
    model = LinearModel.from_table(model_table.read())
    if model is None:
        return create_small_table(spark, [], _HOUSE_PREDICTIONS_SCHEMA)

    sales_stream = (
        spark.readStream.schema(SCHEMAS["house_prices"])
        .options(**SOURCE_OPTIONS)
        .parquet(escape_glob_path(data_dir) + "/{house_prices.parquet}")
    )
    actual = number(houses.TARGET)
    predictions_stream = drop_incomplete(sales_stream, houses.FEATURES).select(
        "house_id",
        (in_training_period & actual.isNotNull()).alias("in_training"),
        actual.alias("actual"),
        model.prediction().alias("predicted"),
    )

    with default_settings(spark, STATE_SETTINGS):
        query = (
            predictions_stream.dropDuplicates(["house_id"])
            .writeStream.format("parquet")
            .option("path", f"{output_dir}/predictions")
            .option("checkpointLocation", f"{output_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.schema(_HOUSE_PREDICTIONS_SCHEMA).parquet(
        f"{output_dir}/predictions"
    )


def score_stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each model's daily confusion counts, accuracy and F1, assigning late predictions to their event date."""
    predictions_stream = (
        spark.readStream.schema(SCHEMAS["model_scores"])
        .options(**SOURCE_OPTIONS)
        .parquet(escape_glob_path(data_dir) + "/{model_scores.parquet}")
    )
    valid_stream = scores.get_valid_predictions(
        predictions_stream, scores.DAILY_GROUP_KEYS
    )
    counts_stream = evaluate.confusion_counts(
        valid_stream, scores.predicts_positive(), scores.DAILY_GROUP_KEYS
    )
    metrics_stream = evaluate.binary_metrics(counts_stream).select(
        *counts_stream.columns, "accuracy", "f1_up"
    )

    output_dir = output_dir or new_run_dir(spark, "score_stream_daily_metrics")
    metrics_table = UpsertTable(
        spark, f"{output_dir}/metrics", metrics_stream.schema, scores.DAILY_GROUP_KEYS
    )
    with default_settings(spark, STATE_SETTINGS):
        query = (
            metrics_stream.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: metrics_table.upsert(batch_df))
            .option("checkpointLocation", f"{output_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return metrics_table.read()
