"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

from panelspark.plans import areas, build, checks, facts, reports
from panelspark.streaming import incremental, panels

JOBS = {
    "labour_status_fact": facts.labour_status_fact,
    "age_status": facts.age_status,
    "industry_employment_fact": facts.industry_employment_fact,
    "youth_national_fact": facts.youth_national_fact,
    "gender_unemployment_fact": facts.gender_unemployment_fact,
    "neet_by_province_fact": facts.neet_by_province_fact,
    "national_sector_totals_fact": facts.national_sector_totals_fact,
    "gdp_year_header": facts.gdp_year_header,
    "gdp_long": facts.gdp_long,
    "provincial_gdp_fact": facts.provincial_gdp_fact,
    "annual_labour_means": facts.annual_labour_means,
    "labour_gdp_annual_fact": facts.labour_gdp_annual_fact,
    "projections_fact": facts.projections_fact,
    "trend_summary_fact": facts.trend_summary_fact,
    "series_trend_fit": facts.series_trend_fit,
    "industry_trend_fit": facts.industry_trend_fit,
    "fact_tables_build": build.fact_tables_build,
    "fact_csv_reload": build.fact_csv_reload,
    "dim_date": reports.dim_date,
    "dim_province": reports.dim_province,
    "star_slice": reports.star_slice,
    "previous_quarter_rate": reports.previous_quarter_rate,
    "same_quarter_last_year_rate": reports.same_quarter_last_year_rate,
    "kpi_cards": reports.kpi_cards,
    "unemployment_trend": reports.unemployment_trend,
    "industry_mix": reports.industry_mix,
    "boundary_features": reports.boundary_features,
    "boundary_name_check": reports.boundary_name_check,
    "province_map": reports.province_map,
    "province_ranking": reports.province_ranking,
    "gdp_vs_unemployment": reports.gdp_vs_unemployment,
    "youth_vs_overall": reports.youth_vs_overall,
    "gender_gap": reports.gender_gap,
    "neet_summary": reports.neet_summary,
    "sector_trends": reports.sector_trends,
    "sector_trends_by_province": reports.sector_trends_by_province,
    "sector_growth_ranking": reports.sector_growth_ranking,
    "province_sector_matrix": reports.province_sector_matrix,
    "actuals_and_forecast": reports.actuals_and_forecast,
    "worsening_outlook": reports.worsening_outlook,
    "province_sector_share": reports.province_sector_share,
    "province_sector_yoy": reports.province_sector_yoy,
    "sector_share_change": reports.sector_share_change,
    "province_rate_volatility": reports.province_rate_volatility,
    "sector_concentration": reports.sector_concentration,
    "province_employment_forecast": reports.province_employment_forecast,
    "area_release_catalog": areas.area_release_catalog,
    "late_arrival_report": areas.late_arrival_report,
    "release_revision_diff": areas.release_revision_diff,
    "area_labour_gdp_annual": areas.area_labour_gdp_annual,
    "area_projections": areas.area_projections,
    "area_trend_summary": areas.area_trend_summary,
    "release_trend_stability": areas.release_trend_stability,
    "projection_backtest": areas.projection_backtest,
    "forecast_accuracy_by_step": areas.forecast_accuracy_by_step,
    "unmatched_gdp_report": areas.unmatched_gdp_report,
    "release_revision_summary": areas.release_revision_summary,
    "quarter_header_catalog": checks.quarter_header_catalog,
    "cell_number_parse": checks.cell_number_parse,
    "layout_cell_quarantine": checks.layout_cell_quarantine,
    "layout_completeness": checks.layout_completeness,
    "workbook_sheet_check": checks.workbook_sheet_check,
    "quarter_coverage_report": checks.quarter_coverage_report,
    "national_total_check": checks.national_total_check,
    "incremental_cell_ingest": incremental.incremental_cell_ingest,
    "release_revision_upsert": incremental.release_revision_upsert,
    "fact_tables_refresh": incremental.fact_tables_refresh,
    "streaming_labour_status": panels.streaming_labour_status,
    "streaming_sector_totals": panels.streaming_sector_totals,
    "employment_shift_share": reports.employment_shift_share,
    "balanced_employment_panel": reports.balanced_employment_panel,
    "quarterly_output_panel": areas.quarterly_output_panel,
    "sector_trend_outlook": reports.sector_trend_outlook,
    "dashboard_slice": reports.dashboard_slice,
    "key_findings": reports.key_findings,
    "seasonally_adjusted_panel": areas.seasonally_adjusted_panel,
    "common_quarter_outlook": areas.common_quarter_outlook,
    "trend_break_outlook": areas.trend_break_outlook,
    "output_unemployment_link": areas.output_unemployment_link,
    "survey_indicator_panel": checks.survey_indicator_panel,
    "labour_panel_history": incremental.labour_panel_history,
    "fact_store_compaction": incremental.fact_store_compaction,
}
