"""Report jobs: the tables behind the dashboard pages, computed from the facts of every workbook."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import facts as FA
from panelspark.operators import forecast as FC
from panelspark.operators import measures as M
from panelspark.operators.balancing import balanced_employment
from panelspark.operators.quality import province_sources
from panelspark.plans.build import stage_cells
from panelspark.sources import boundaries as B
from panelspark.sources import tables as T


def _cells(spark, d):
    return T.sheet_cells(spark, d)


def _labour(spark, d, provinces=None, **header):
    return FA.labour_status(_cells(spark, d), provinces, **header)


def _industry(spark, d, **header):
    return FA.industry_employment(_cells(spark, d), **header)


def _sectors(spark, d, **header):
    return FA.national_sector_totals(_cells(spark, d), **header)


def dim_date(spark: SparkSession, tables_dir: str, steps: int = FC.STEPS, **header: int) -> DataFrame:
    labour = _labour(spark, tables_dir, **header)
    return M.dim_date(labour, FC.projections(labour, steps=steps))


def dim_province(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Provinces of all province-level facts, from one scan of the cells."""
    return province_sources(_cells(spark, tables_dir), **header)


def star_slice(
    spark: SparkSession, tables_dir: str, provinces=M.SLICE_PROVINCES,
    first: dt.date = M.SLICE_FIRST, last: dt.date = M.SLICE_LAST, **header: int
) -> DataFrame:
    return M.star_slice(_labour(spark, tables_dir, provinces, **header), first, last)


def previous_quarter_rate(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.previous_quarter_rate(_labour(spark, tables_dir, **header))


def same_quarter_last_year_rate(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.same_quarter_last_year_rate(_labour(spark, tables_dir, **header))


def kpi_cards(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.kpi_cards(_labour(spark, tables_dir, **header))


def unemployment_trend(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.unemployment_trend(_labour(spark, tables_dir, **header))


def industry_mix(spark: SparkSession, tables_dir: str, date: dt.date | None = None, **header: int) -> DataFrame:
    return M.industry_mix(_industry(spark, tables_dir, **header), date)


def boundary_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.boundary_features(T.region_bounds(spark, tables_dir))


def boundary_name_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.boundary_name_check(T.region_bounds(spark, tables_dir))


def province_map(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    bounds = T.region_bounds(spark, tables_dir)
    return M.province_map(_labour(spark, tables_dir, **header), T.workbook_files(spark, tables_dir), bounds, B.boundary_features(bounds))


def province_ranking(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.province_ranking(_labour(spark, tables_dir, **header))


def gdp_vs_unemployment(spark: SparkSession, tables_dir: str, years: tuple[int, int] | None = None, **header: int) -> DataFrame:
    cells = _cells(spark, tables_dir)
    annual = FA.annual_labour_means(FA.labour_status(cells, **header)).drop("quarters_present")
    fact = FA.labour_gdp_annual(annual, FA.provincial_gdp(cells), T.workbook_files(spark, tables_dir))
    return M.gdp_vs_unemployment(fact, years)


def youth_vs_overall(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    cells = _cells(spark, tables_dir)
    return M.youth_vs_overall(FA.youth_national(cells, **header), FA.labour_status(cells, **header))


def gender_gap(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.gender_gap(FA.gender_unemployment(_cells(spark, tables_dir), **header))


def neet_summary(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.neet_summary(FA.neet_by_province(_cells(spark, tables_dir), **header))


def sector_trends(spark: SparkSession, tables_dir: str, base: dt.date | None = None, **header: int) -> DataFrame:
    return M.sector_trends(_industry(spark, tables_dir, **header), base)


def sector_trends_by_province(spark: SparkSession, tables_dir: str, base: dt.date | None = None, **header: int) -> DataFrame:
    return M.sector_trends_by_province(_industry(spark, tables_dir, **header), base)


def sector_growth_ranking(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.sector_growth_ranking(_sectors(spark, tables_dir, **header))


def province_sector_matrix(spark: SparkSession, tables_dir: str, date: dt.date | None = None, **header: int) -> DataFrame:
    return M.province_sector_matrix(_industry(spark, tables_dir, **header), date)


def actuals_and_forecast(
    spark: SparkSession, tables_dir: str, scenario: str = "Baseline", steps: int = FC.STEPS, **header: int
) -> DataFrame:
    labour = _labour(spark, tables_dir, **header)
    return M.actuals_and_forecast(labour, FC.projections(labour, steps=steps), scenario)


def worsening_outlook(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.worsening_outlook(FC.trend_summary(_labour(spark, tables_dir, **header)))


def province_sector_share(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.province_sector_share(_industry(spark, tables_dir, **header))


def province_sector_yoy(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.province_sector_yoy(_industry(spark, tables_dir, **header))


def sector_share_change(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.sector_share_change(_sectors(spark, tables_dir, **header))


def province_rate_volatility(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.province_rate_volatility(FA.labour_status_fact(_cells(spark, tables_dir), **header))


def sector_concentration(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return M.sector_concentration(_industry(spark, tables_dir, **header))


def province_employment_forecast(spark: SparkSession, tables_dir: str, steps: int = FC.STEPS, **header: int) -> DataFrame:
    return FC.employment_projections(_labour(spark, tables_dir, **header), steps=steps)


def employment_shift_share(
    spark: SparkSession, tables_dir: str, base: dt.date | None = None, end: dt.date | None = None, **header: int
) -> DataFrame:
    """Employment change by sector and province, split into overall, sector and province parts."""
    return M.employment_shift_share(_industry(spark, tables_dir, **header), base, end)


def balanced_employment_panel(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Employment by sector and province that adds up to the published sector and province totals."""
    read = lambda rows: rows(spark, tables_dir, **header)
    return balanced_employment(read(_industry), read(_labour), read(_sectors))


def sector_trend_outlook(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Worsening and improving sectors of each province by their relative employment trend."""
    fit = FC.fit_trends(_industry(spark, tables_dir, **header), ["source", "sector", "province"], "employed")
    return FC.sector_trend_outlook(fit)


def dashboard_slice(
    spark: SparkSession, tables_dir: str, provinces=M.SLICE_PROVINCES, first: dt.date = M.SLICE_FIRST,
    last: dt.date = dt.date(2027, 10, 1), steps: int = FC.STEPS, **header: int,
) -> DataFrame:
    """All facts behind the report, filtered by one province set and quarter range.

    The cells that the facts read are written once, by sheet, so the full cell table is scanned once.
    """
    cells = stage_cells(spark, _cells(spark, tables_dir), T.run_dir(spark, tables_dir, "slice"), header.get("header_row"))
    labour = FA.labour_status(cells, provinces, **header)
    fit = FC.unemployment_fit(labour)
    keys = ["source", "province"]
    facts = {
        "fact_labour_status": FA.with_rate_changes(labour),
        "fact_industry_employment": FA.industry_employment(cells, **header),
        "fact_neet_by_province": FA.neet_by_province(cells, **header),
        "fact_projections": FC.project(fit, keys, steps),
        "fact_youth_national": FA.youth_national(cells, **header),
        "fact_gender_unemployment": FA.gender_unemployment(cells, **header),
        "fact_national_sector_totals": FA.national_sector_totals(cells, **header),
        "fact_trend_summary": FC.summarise(fit, keys),
    }
    return M.dashboard_slice(facts, provinces, first, last)


def key_findings(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """The headline findings of every survey workbook; reads the cells once, as :func:`dashboard_slice`."""
    cells = stage_cells(spark, _cells(spark, tables_dir), T.run_dir(spark, tables_dir, "findings"), header.get("header_row"))
    labour = FA.labour_status(cells, **header)
    return M.key_findings(
        labour, FA.youth_national(cells, **header), FA.gender_unemployment(cells, **header),
        FA.industry_employment(cells, **header), FA.national_sector_totals(cells, **header), FC.trend_summary(labour),
    )
