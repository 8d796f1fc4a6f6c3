"""Registry of runnable jobs, keyed by name."""

from spendcast.plans import (
    audits,
    backtests,
    baseline,
    deliveries,
    features,
    forecasting,
    ingestion,
    insights,
    mapping_upkeep,
    model_runs,
    planning,
    preparation,
)
from spendcast.streaming import exports, scoring, spend

_JOBS = (
    ingestion.curate_purchases,
    ingestion.active_item_mapping,
    ingestion.correct_item_names,
    ingestion.quarantine_bad_lines,
    ingestion.lookup_item_lines,
    ingestion.read_history_export,
    deliveries.read_purchase_files,
    deliveries.read_mapping_files,
    deliveries.read_category_workbooks,
    deliveries.check_purchase_files,
    deliveries.infer_exam_file_types,
    deliveries.load_exam_files,
    deliveries.ingest_purchase_files,
    deliveries.merge_new_exports,
    preparation.daily_spend,
    preparation.series_profile,
    preparation.series_id_lists,
    preparation.daily_panel,
    preparation.weekly_panel,
    preparation.monthly_panel,
    preparation.week_of_month_totals,
    preparation.unselected_monthly_panel,
    preparation.preview_series,
    preparation.export_weekly_sorted,
    preparation.lookup_series_weeks,
    preparation.prepare_series,
    baseline.forecast_year_ago_weekly,
    baseline.repair_negative_weeks,
    baseline.repair_negative_weeks_nearest,
    baseline.count_negative_weeks,
    baseline.align_actuals_forecast,
    baseline.forecast_year_ago_monthly,
    baseline.spend_outlook_rollup,
    baseline.publish_forecast_vintages,
    forecasting.forecast_spend,
    forecasting.forecast_actuals,
    forecasting.forecast_by_level,
    forecasting.forecast_complete_months,
    forecasting.forecast_weekly_additive,
    forecasting.forecast_weekly_intervals,
    forecasting.forecast_monthly_additive,
    forecasting.forecast_zero_inflated,
    forecasting.forecast_daily_boosted,
    planning.forecast_from_deliveries,
    planning.allocate_budget,
    model_runs.run_custom_model,
    model_runs.failed_series_log,
    model_runs.check_model_routes,
    model_runs.forecast_by_route,
    model_runs.resume_forecast_run,
    backtests.backtest_baselines,
    backtests.choose_model_per_series,
    backtests.backtest_additive,
    backtests.recommend_model_routes,
    mapping_upkeep.unmapped_items,
    mapping_upkeep.mapping_conflicts,
    mapping_upkeep.suggest_name_fixes,
    mapping_upkeep.suggest_encoding_fixes,
    mapping_upkeep.suggest_item_mappings,
    mapping_upkeep.predict_item_category,
    mapping_upkeep.resolve_mapping_chains,
    mapping_upkeep.group_linked_items,
    mapping_upkeep.upsert_item_mapping,
    mapping_upkeep.mapping_change_impact,
    audits.stage_counts,
    audits.reconcile_spend,
    audits.category_reassignments,
    audits.repeated_lines,
    audits.cancelled_lines,
    audits.spend_spikes,
    audits.split_series_ids,
    audits.series_id_collisions,
    insights.forecast_coverage,
    insights.estimate_late_spend,
    insights.selection_history,
    insights.demand_patterns,
    insights.top_items_by_cost_center,
    insights.cluster_seasonal_shapes,
    insights.approx_series_counts,
    insights.approx_amount_quantiles,
    features.fit_preprocessor,
    features.prepare_features,
    features.feature_matrix,
    features.impute_features,
    features.unseen_categories,
    features.apply_saved_preprocessor,
    features.predict_math_score,
    features.prepare_purchase_features,
    spend.stream_curate_purchases,
    spend.stream_daily_spend,
    spend.stream_series_profile,
    spend.stream_month_close,
    spend.stream_overspend_alerts,
    exports.stream_purchase_files,
    scoring.stream_apply_preprocessor,
)

JOBS = {job.__name__: job for job in _JOBS}
