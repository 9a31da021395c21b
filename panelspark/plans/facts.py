"""Fact-table jobs: each reads the input tables under ``tables_dir``, builds one fact and, where
the fact is a product, writes it as CSV (header row, replacing earlier output) under
``out_dir`` and returns the table as written.

``out_dir`` defaults to a new folder under the session's shared folder (``spark.checkpoint.dir``).

Facts of survey sheets take ``header_row``, ``first_col`` and ``last_col``, the place of the quarter
labels (see ``operators.extract.extract_quarterly``).  Facts of regional output sheets take ``last_year_col``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import facts as FA
from panelspark.operators import forecast as FC
from panelspark.operators import layouts as L
from panelspark.sources import tables as T
from panelspark.sources.sinks import export_fact


def fact_dir(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """The folder the caller names, whose facts are replaced, or a new one for this run."""
    return out_dir or T.run_dir(spark, tables_dir, "facts")


def _cells(spark, tables_dir):
    return T.sheet_cells(spark, tables_dir)


def labour_status_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **header: int) -> DataFrame:
    """Province labour-status panel with calendar columns and row-based rate changes."""
    df = FA.labour_status_fact(_cells(spark, tables_dir), **header)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_labour_status")


def age_status(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Labour status of all six age groups per quarter."""
    return FA.age_status(_cells(spark, tables_dir), **header)


def industry_employment_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **header: int) -> DataFrame:
    df = FA.industry_employment(_cells(spark, tables_dir), **header)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_industry_employment")


def youth_national_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **header: int) -> DataFrame:
    df = FA.youth_national(_cells(spark, tables_dir), **header)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_youth_national")


def gender_unemployment_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **header: int) -> DataFrame:
    df = FA.gender_unemployment(_cells(spark, tables_dir), **header)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_gender_unemployment")


def neet_by_province_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **header: int) -> DataFrame:
    df = FA.neet_by_province(_cells(spark, tables_dir), **header)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_neet_by_province")


def national_sector_totals_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **header: int) -> DataFrame:
    df = FA.national_sector_totals(_cells(spark, tables_dir), **header)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_national_sector_totals")


def gdp_year_header(spark: SparkSession, tables_dir: str, last_year_col: int = L.LAST_YEAR_COL) -> DataFrame:
    return FA.gdp_year_header(_cells(spark, tables_dir), last_year_col)


def gdp_long(spark: SparkSession, tables_dir: str, last_year_col: int = L.LAST_YEAR_COL) -> DataFrame:
    return FA.gdp_long(_cells(spark, tables_dir), last_year_col)


def provincial_gdp_fact(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, last_year_col: int = L.LAST_YEAR_COL
) -> DataFrame:
    df = FA.provincial_gdp(_cells(spark, tables_dir), last_year_col)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_provincial_gdp")


def annual_labour_means(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return FA.annual_labour_means(FA.labour_status(_cells(spark, tables_dir), **header))


def labour_gdp_annual(
    spark: SparkSession, tables_dir: str, last_year_col: int = L.LAST_YEAR_COL, **header: int
) -> DataFrame:
    """Annual labour means joined with the area's regional output (not written)."""
    cells = _cells(spark, tables_dir)
    annual = FA.annual_labour_means(FA.labour_status(cells, **header)).drop("quarters_present")
    return FA.labour_gdp_annual(annual, FA.provincial_gdp(cells, last_year_col), T.workbook_files(spark, tables_dir))


def labour_gdp_annual_fact(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, last_year_col: int = L.LAST_YEAR_COL, **header: int
) -> DataFrame:
    df = labour_gdp_annual(spark, tables_dir, last_year_col, **header)
    return export_fact(spark, df, fact_dir(spark, tables_dir, out_dir), "fact_unemployment_gdp_annual")


def projections(spark: SparkSession, tables_dir: str, steps: int = FC.STEPS, **header: int) -> DataFrame:
    """Projections ``steps`` quarters ahead (not written)."""
    return FC.projections(FA.labour_status(_cells(spark, tables_dir), **header), steps=steps)


def projections_fact(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, steps: int = FC.STEPS, **header: int
) -> DataFrame:
    return export_fact(spark, projections(spark, tables_dir, steps, **header), fact_dir(spark, tables_dir, out_dir), "fact_projections")


def trend_summary(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    return FC.trend_summary(FA.labour_status(_cells(spark, tables_dir), **header))


def trend_summary_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **header: int) -> DataFrame:
    return export_fact(spark, trend_summary(spark, tables_dir, **header), fact_dir(spark, tables_dir, out_dir), "fact_trend_summary")


def series_trend_fit(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Trend of every labour-status metric series per source and province."""
    labour = FA.labour_status(_cells(spark, tables_dir), **header)
    long = FC.long_metrics(labour, ["source", "province"], FA.LABOUR_METRICS)
    fit = FC.fit_trends(long, ["source", "province", "metric"], "value")
    return fit.select("source", "province", "metric", *FC.FIT_COLUMNS)


def industry_trend_fit(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Trend of every sector-by-province employment series."""
    industry = FA.industry_employment(_cells(spark, tables_dir), **header)
    fit = FC.fit_trends(industry, ["source", "sector", "province"], "employed")
    return fit.select("source", "sector", "province", *FC.FIT_COLUMNS)
