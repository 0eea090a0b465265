"""Compare every job that has a SQL equivalent against that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from fieldbench.plans import (
    gas,
    gas_sql,
    health,
    health_sql,
    houses,
    houses_sql,
    images,
    images_sql,
    matrices,
    matrices_sql,
    offers,
    offers_sql,
    pages,
    pages_sql,
    players,
    players_sql,
    scores,
    scores_sql,
)
from fieldbench.streaming import incremental, results_sql
from tests.support import assert_matches_sql, cluster_like

BATCH_JOBS = {
    gas.gas_direction_features: gas_sql.DIRECTION_FEATURES_SQL,
    gas.gas_time_split_summary: gas_sql.TIME_SPLIT_SUMMARY_SQL,
    gas.gas_expanding_folds: gas_sql.EXPANDING_FOLDS_SQL,
    gas.gas_standardised_features: gas_sql.STANDARDISED_FEATURES_SQL,
    houses.house_describe: houses_sql.DESCRIBE_SQL,
    houses.house_duplicate_count: houses_sql.DUPLICATE_COUNT_SQL,
    houses.house_correlations: houses_sql.CORRELATIONS_SQL,
    houses.house_histograms: houses_sql.HISTOGRAMS_SQL,
    houses.house_density_grid: houses_sql.DENSITY_GRID_SQL,
    houses.house_covariance: houses_sql.COVARIANCE_SQL,
    houses.house_trend_lines: houses_sql.TREND_LINES_SQL,
    houses.house_derived_measures: houses_sql.DERIVED_MEASURES_SQL,
    players.player_feature_matrix: players_sql.FEATURE_MATRIX_SQL,
    players.player_select_pearson: players_sql.PEARSON_SELECTION_SQL,
    players.player_select_chi2: players_sql.CHI_SQUARE_SELECTION_SQL,
    players.player_select_anova: players_sql.ANOVA_SELECTION_SQL,
    players.player_filter_vote_report: players_sql.FILTER_VOTE_REPORT_SQL,
    players.player_global_rank: players_sql.GLOBAL_RANK_SQL,
    players.player_top_by_nationality: players_sql.TOP_BY_NATIONALITY_SQL,
    players.player_nationality_stats: players_sql.NATIONALITY_STATS_SQL,
    players.player_skill_maps: players_sql.SKILL_MAPS_SQL,
    health.survey_column_profile: health_sql.COLUMN_PROFILE_SQL,
    health.survey_value_counts: health_sql.VALUE_COUNTS_SQL,
    health.survey_state_modes: health_sql.STATE_MODES_SQL,
    health.survey_state_moments: health_sql.STATE_MOMENTS_SQL,
    health.survey_state_percentiles: health_sql.STATE_PERCENTILES_SQL,
    health.survey_stratified_folds: health_sql.STRATIFIED_FOLDS_SQL,
    health.survey_mean_impute: health_sql.MEAN_IMPUTE_SQL,
    scores.score_confusion_matrix: scores_sql.CONFUSION_MATRIX_SQL,
    scores.score_classification_report: scores_sql.CLASSIFICATION_REPORT_SQL,
    scores.score_threshold_sweep: scores_sql.THRESHOLD_SWEEP_SQL,
    scores.score_best_threshold: scores_sql.BEST_THRESHOLD_SQL,
    scores.score_roc_curve: scores_sql.ROC_CURVE_SQL,
    scores.score_ranking_metrics: scores_sql.RANKING_METRICS_SQL,
    scores.score_baseline_comparison: scores_sql.BASELINE_COMPARISON_SQL,
    scores.score_model_alignment: scores_sql.MODEL_ALIGNMENT_SQL,
    offers.offer_normalize: offers_sql.NORMALIZED_OFFERS_SQL,
    offers.offer_top_deals: offers_sql.TOP_DEALS_SQL,
    offers.offer_budget_baskets: offers_sql.BUDGET_BASKETS_SQL,
    offers.offer_site_lookup: offers_sql.SITE_LOOKUP_SQL,
    offers.offer_catalog_changes: offers_sql.CATALOG_CHANGES_SQL,
    offers.offer_one_hot_features: offers_sql.ONE_HOT_FEATURES_SQL,
    pages.page_fetch_report: pages_sql.FETCH_REPORT_SQL,
    pages.page_url_routing: pages_sql.URL_ROUTING_SQL,
    pages.page_plain_text: pages_sql.PLAIN_TEXT_SQL,
    pages.document_text_search: pages_sql.TEXT_SEARCH_SQL,
    images.image_translate: images_sql.TRANSLATE_SQL,
    images.image_intensity_transforms: images_sql.INTENSITY_TRANSFORMS_SQL,
    images.image_histograms: images_sql.HISTOGRAMS_SQL,
    matrices.vector_arithmetic: matrices_sql.VECTOR_ARITHMETIC_SQL,
    matrices.vector_products: matrices_sql.VECTOR_PRODUCTS_SQL,
    matrices.vector_stats: matrices_sql.VECTOR_STATS_SQL,
    matrices.vector_list_edits: matrices_sql.LIST_EDITS_SQL,
    matrices.matrix_reindex: matrices_sql.REINDEX_SQL,
    matrices.matrix_multiply: matrices_sql.MULTIPLY_SQL,
}
STREAMS = {
    incremental.gas_market_stream_upsert: gas_sql.CURRENT_MARKET_SQL,
    incremental.gas_momentum_stream: results_sql.MOMENTUM_SQL,
    incremental.offer_stream_top_deals: results_sql.DAILY_TOP_DEALS_SQL,
    incremental.score_stream_daily_metrics: results_sql.DAILY_METRICS_SQL,
}


@pytest.fixture(scope="module", params=["sample_data", "damaged_data", "empty_data"])
def compare(request, spark):
    """Yield a function that checks a job against its SQL on one dataset; damaged data uses cluster-like settings."""
    data_dir = request.getfixturevalue(request.param)
    with cluster_like(spark) if request.param == "damaged_data" else nullcontext():
        yield lambda job, sql: assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def batch_outcomes(compare):
    """Run the batch comparisons concurrently, since scheduling overhead dominates jobs this small."""
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare, job, sql) for job, sql in BATCH_JOBS.items()}


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda job: job.__name__)
def test_batch_job_matches_sql(batch_outcomes, job):
    batch_outcomes[job].result()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streaming_job_matches_sql(compare, job):
    compare(job, STREAMS[job])
