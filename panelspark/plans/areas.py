"""Area jobs: releases of each publishing area, merged latest-revised panels and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import facts as FA
from panelspark.operators import forecast as FC
from panelspark.operators import layouts as L
from panelspark.operators import measures as M
from panelspark.operators import releases as R
from panelspark.operators.balancing import quarterly_output
from panelspark.operators.seasonal import seasonally_adjusted
from panelspark.sources import tables as T

AREA_KEYS = ("area_code", "province")


def _inputs(spark, d, **header):
    return FA.labour_status(T.sheet_cells(spark, d), **header), T.workbook_files(spark, d)


def area_release_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.release_catalog(T.workbook_files(spark, tables_dir), T.region_bounds(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_arrivals(T.workbook_files(spark, tables_dir))


def merged_panel(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Latest-revised province panel per area, by the release-order rule (batch form)."""
    labour, files = _inputs(spark, tables_dir, **header)
    return R.merge_latest_revision(labour, files).select(
        "area_code", "province", "date", "source", *FA.LABOUR_METRICS
    )


def release_revision_diff(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    labour, files = _inputs(spark, tables_dir, **header)
    return R.revision_diff(labour, files)


def area_labour_gdp_annual(
    spark: SparkSession, tables_dir: str, last_year_col: int = L.LAST_YEAR_COL, **header: int
) -> DataFrame:
    """Annual means of each area's merged panel joined with the area's regional output."""
    cells, files = T.sheet_cells(spark, tables_dir), T.workbook_files(spark, tables_dir)
    merged = R.merge_latest_revision(FA.labour_status(cells, **header), files)
    annual = FA.annual_labour_means(merged, AREA_KEYS).drop("quarters_present")
    gdp = FA.provincial_gdp(cells, last_year_col).withColumnRenamed("source", "output_source")
    joined = annual.join(FA.output_workbook_by_area(files), "area_code").join(gdp, ["output_source", "province", "year"])
    return FA.with_output_per_employed(joined).select(
        "area_code", "province", "year", *FA.ANNUAL_METRICS, *L.GDP_METRICS_ALPHABETICAL, "gdp_per_employed_person"
    )


def area_projections(spark: SparkSession, tables_dir: str, steps: int = FC.STEPS, **header: int) -> DataFrame:
    labour, files = _inputs(spark, tables_dir, **header)
    return FC.projections(R.merge_latest_revision(labour, files), AREA_KEYS, steps)


def area_trend_summary(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    labour, files = _inputs(spark, tables_dir, **header)
    return FC.trend_summary(R.merge_latest_revision(labour, files), AREA_KEYS)


def release_trend_stability(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    labour, files = _inputs(spark, tables_dir, **header)
    return R.trend_stability(FC.trend_summary(labour), files)


def projection_backtest(spark: SparkSession, tables_dir: str, steps: int = FC.STEPS, **header: int) -> DataFrame:
    labour, files = _inputs(spark, tables_dir, **header)
    return R.backtest(FC.projections(labour, steps=steps, with_step=True), labour, files)


def forecast_accuracy_by_step(spark: SparkSession, tables_dir: str, steps: int = FC.STEPS, **header: int) -> DataFrame:
    return R.accuracy_by_step(projection_backtest(spark, tables_dir, steps, **header))


def unmatched_gdp_report(
    spark: SparkSession, tables_dir: str, last_year_col: int = L.LAST_YEAR_COL, **header: int
) -> DataFrame:
    """Annual province rows of each survey source that the join with regional output drops."""
    cells, files = T.sheet_cells(spark, tables_dir), T.workbook_files(spark, tables_dir)
    annual = FA.annual_labour_means(FA.labour_status(cells, **header)).select("source", "province", "year")
    pairs = FA.output_pairing(files).select("source", "output_source")
    gdp_keys = FA.provincial_gdp(cells, last_year_col).select(
        F.col("source").alias("output_source"), "province", "year", F.lit(True).alias("_has")
    )
    joined = annual.join(pairs, "source", "left").join(gdp_keys, ["output_source", "province", "year"], "left")
    return joined.filter(F.col("_has").isNull()).select(
        "source", "province", "year",
        F.when(F.col("output_source").isNull(), F.lit("no_output_workbook")).otherwise(F.lit("no_output_year")).alias("reason"),
    )


def release_revision_summary(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    labour, files = _inputs(spark, tables_dir, **header)
    return R.revision_summary(labour, files)


def seasonally_adjusted_panel(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """Every labour metric of each area's merged panel without its recurring seasonal pattern."""
    labour, files = _inputs(spark, tables_dir, **header)
    series = FC.long_metrics(R.merge_latest_revision(labour, files), AREA_KEYS, FA.LABOUR_METRICS)
    return seasonally_adjusted(series, [*AREA_KEYS, "metric"])


def common_quarter_outlook(spark: SparkSession, tables_dir: str, horizon: int = FC.STEPS, **header: int) -> DataFrame:
    """All provinces of all areas projected to the same quarter and ranked there.

    The fitted lines, one row per series, are written first: the latest quarter of all series is read
    from them before any is projected.
    """
    labour, files = _inputs(spark, tables_dir, **header)
    path = f"{T.run_dir(spark, tables_dir, 'outlook')}/fits"
    FC.unemployment_fit(R.merge_latest_revision(labour, files), AREA_KEYS).write.parquet(path)
    fit = spark.read.parquet(path)
    latest = fit.agg(F.max("last_date")).first()[0]
    return FC.common_quarter_outlook(fit, AREA_KEYS, latest, horizon)


def trend_break_outlook(spark: SparkSession, tables_dir: str, **header: int) -> DataFrame:
    """The quarter in which each province's unemployment trend broke, and the outlook from there."""
    labour, files = _inputs(spark, tables_dir, **header)
    return FC.trend_breaks(R.merge_latest_revision(labour, files), AREA_KEYS)


def output_unemployment_link(
    spark: SparkSession, tables_dir: str, last_year_col: int = L.LAST_YEAR_COL, **header: int
) -> DataFrame:
    """How far unemployment moves with regional output in each area."""
    return M.output_unemployment_link(area_labour_gdp_annual(spark, tables_dir, last_year_col, **header))


def quarterly_output_panel(
    spark: SparkSession, tables_dir: str, last_year_col: int = L.LAST_YEAR_COL, **header: int
) -> DataFrame:
    """Each province's regional output per quarter, estimated from yearly output and employment."""
    files = T.workbook_files(spark, tables_dir)
    gdp = FA.provincial_gdp(T.sheet_cells(spark, tables_dir), last_year_col).withColumnRenamed("source", "output_source")
    output = FA.output_workbook_by_area(files).join(gdp, "output_source")
    return quarterly_output(merged_panel(spark, tables_dir, **header), output)
