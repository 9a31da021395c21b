"""Jobs over the whole cell table and the file listing: data quality, and indicators of every sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import layouts as L
from panelspark.operators import quality as Q
from panelspark.operators.indicators import survey_indicators
from panelspark.sources import tables as T


def quarter_header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.header_catalog(T.sheet_cells(spark, tables_dir))


def cell_number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.number_parse(T.sheet_cells(spark, tables_dir))


def layout_cell_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of unusable read positions, written as a table and returned as written."""
    out = out_dir or T.run_dir(spark, tables_dir, "quarantine")
    Q.quarantine(T.sheet_cells(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/layout_cell_quarantine")
    return spark.read.parquet(f"{out}/layout_cell_quarantine")


def layout_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.completeness(T.sheet_cells(spark, tables_dir))


def workbook_sheet_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sheet_check(T.workbook_files(spark, tables_dir), T.sheet_cells(spark, tables_dir))


def quarter_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quarter_coverage(T.workbook_files(spark, tables_dir), T.sheet_cells(spark, tables_dir))


def national_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.national_total_check(T.sheet_cells(spark, tables_dir))


def survey_indicator_panel(
    spark: SparkSession, tables_dir: str, header_row: int = L.QUARTER_HEADER_ROW, first_col: int = L.FIRST_QUARTER_COL,
    last_col: int | None = None,
) -> DataFrame:
    """Every quarterly sheet of every survey workbook as one long table of indicator values."""
    return survey_indicators(T.sheet_cells(spark, tables_dir), header_row, first_col, last_col)
