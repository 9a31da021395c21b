"""The whole job: every workbook's cells and boundaries in, the ten fact tables out as CSV.

The cells the facts read (header rows and layout rows of the read sheets) are first written
once to the shared folder, partitioned by sheet.  Every fact then starts from that table
instead of rescanning the full cell table, and later facts start from earlier facts as
written, so an executor lost late in the job never recomputes the extraction.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import facts as FA
from panelspark.operators import forecast as FC
from panelspark.operators import layouts as L
from panelspark.operators.quality import READ_SHEETS, _survey_read_rows
from panelspark.sources import tables as T
from panelspark.sources.boundaries import boundary_name_check
from panelspark.sources.sinks import FACT_SCHEMAS, export_fact, read_fact, write_csv
from panelspark.plans.facts import fact_dir

log = logging.getLogger(__name__)

FACT_TABLES = list(FACT_SCHEMAS)


def read_rows(header_row: int | None = None) -> list[int]:
    rows = {header_row or L.QUARTER_HEADER_ROW} | {r for rs in _survey_read_rows().values() for r in rs}
    for h in L.GDP_SECTION_ROWS.values():
        rows |= {h + i for i in range(len(L.PROVINCES) + 1)}
    return sorted(rows)


def cells_of_interest(cells: DataFrame, header_row: int | None = None) -> DataFrame:
    """Cells of the read sheets at header and layout rows."""
    return cells.filter(F.col("sheet").isin(READ_SHEETS) & F.col("row").isin(read_rows(header_row)))


def stage_cells(spark: SparkSession, cells: DataFrame, work: str, header_row: int | None = None) -> DataFrame:
    path = f"{work}/cells_of_interest"
    cells_of_interest(cells, header_row).write.mode("overwrite").partitionBy("sheet").parquet(path)
    return spark.read.parquet(path)


def build_facts(spark: SparkSession, cells: DataFrame, files: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Build and write the ten facts from a cell table; returns each fact as written."""
    out = {}
    out["fact_labour_status"] = export_fact(spark, FA.labour_status_fact(cells), out_dir, "fact_labour_status")
    out["fact_industry_employment"] = export_fact(spark, FA.industry_employment(cells), out_dir, "fact_industry_employment")
    out["fact_youth_national"] = export_fact(spark, FA.youth_national(cells), out_dir, "fact_youth_national")
    out["fact_gender_unemployment"] = export_fact(spark, FA.gender_unemployment(cells), out_dir, "fact_gender_unemployment")
    out["fact_neet_by_province"] = export_fact(spark, FA.neet_by_province(cells), out_dir, "fact_neet_by_province")
    out["fact_national_sector_totals"] = export_fact(
        spark, FA.national_sector_totals(cells), out_dir, "fact_national_sector_totals"
    )
    gdp = export_fact(spark, FA.provincial_gdp(cells), out_dir, "fact_provincial_gdp")
    out["fact_provincial_gdp"] = gdp
    labour = out["fact_labour_status"]
    annual = FA.annual_labour_means(labour).drop("quarters_present")
    out["fact_unemployment_gdp_annual"] = export_fact(
        spark, FA.labour_gdp_annual(annual, gdp, files), out_dir, "fact_unemployment_gdp_annual"
    )
    fit = FC.unemployment_fit(labour).persist()
    out["fact_projections"] = export_fact(spark, FC.project(fit, ["source", "province"]), out_dir, "fact_projections")
    out["fact_trend_summary"] = export_fact(spark, FC.summarise(fit, ["source", "province"]), out_dir, "fact_trend_summary")
    fit.unpersist()
    return out


def fact_tables_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, write and count the ten fact tables; report boundary name mismatches.

    Returns one row per fact table: (table_name, row_count) of the rows written.
    """
    out = fact_dir(spark, tables_dir, out_dir)
    work = T.run_dir(spark, tables_dir, "build")
    cells = stage_cells(spark, T.sheet_cells(spark, tables_dir), work)
    facts = build_facts(spark, cells, T.workbook_files(spark, tables_dir), out)
    mismatches_path = f"{out}/boundary_name_mismatches"
    write_csv(boundary_name_check(T.region_bounds(spark, tables_dir)), mismatches_path)
    n_mismatch = spark.read.option("header", True).csv(mismatches_path).count()
    if n_mismatch:
        log.warning("boundary documents: %d region name mismatches, see %s", n_mismatch, mismatches_path)
    counts = [(name, facts[name].count()) for name in FACT_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def fact_csv_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exported labour-status CSV folder read back with its declared schema.

    ``out_dir`` is the folder that the whole job wrote.  The fact is built first only if it is not
    there.
    """
    out = fact_dir(spark, tables_dir, out_dir)
    if not T.path_exists(spark, f"{out}/fact_labour_status/_SUCCESS"):
        export_fact(spark, FA.labour_status_fact(T.sheet_cells(spark, tables_dir)), out, "fact_labour_status")
    return read_fact(spark, out, "fact_labour_status")
