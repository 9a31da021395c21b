"""The fact tables: labour status, age groups, industry, youth, gender, NEET, sector totals and
regional output, built from the cell table.

Every builder takes the cell table (and the file listing where needed) and returns a lazy
DataFrame; nothing is collected.  Windows are partitioned by workbook source first, and each
source contributes at most one row per layout entity and header column, so window partitions
are bounded by the sheet size, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.periods import with_calendar
from panelspark.operators import layouts as L
from panelspark.operators.extract import Position, extract_quarterly, extract_yearly_long, year_columns

LABOUR_METRICS = list(L.LABOUR_METRIC_OFFSETS)
AGE_METRICS = list(L.AGE_METRIC_OFFSETS)
ANNUAL_METRICS = ["unemployment_rate", "absorption_rate", "employed", "labour_force", "working_age_population"]
NATIONAL = "South Africa"


def labour_positions(provinces=None, metrics=None, include_national: bool = False) -> list[Position]:
    blocks = dict(L.LABOUR_BLOCK_ROWS)
    if provinces is not None:
        blocks = {p: r for p, r in blocks.items() if p in set(provinces)}
    if include_national:
        blocks = {NATIONAL: L.NATIONAL_BLOCK_ROW, **blocks}
    offsets = {m: o for m, o in L.LABOUR_METRIC_OFFSETS.items() if metrics is None or m in metrics}
    return [Position(start + off, (prov,), m) for prov, start in blocks.items() for m, off in offsets.items()]


def labour_status(cells: DataFrame, provinces=None, **header: int) -> DataFrame:
    """Province labour-status panel of 'Table 2.3': (source, province, date, nine metrics).

    One row per source, province and quarter column even when cells are missing; a value is the
    cell's number, text reads as null.  The national block is not part of it.  ``provinces``
    restricts the blocks read, which prunes the scan for sliced reports.
    """
    return extract_quarterly(
        cells, L.LABOUR_SHEET, ["province"], labour_positions(provinces), LABOUR_METRICS, rule="raw", **header
    )


def with_rate_changes(panel: DataFrame, keys=("source", "province")) -> DataFrame:
    """Row-based changes of the unemployment rate: previous row and four rows back."""
    w = Window.partitionBy(*keys).orderBy("date")
    rate = F.col("unemployment_rate")
    return panel.withColumn("unemployment_rate_qoq", rate - F.lag(rate, 1).over(w)).withColumn(
        "unemployment_rate_yoy", rate - F.lag(rate, 4).over(w)
    )


def labour_status_fact(cells: DataFrame, **header: int) -> DataFrame:
    """The labour-status fact: panel, calendar columns and row-based rate changes."""
    panel = with_calendar(labour_status(cells, **header))
    return with_rate_changes(panel).select(
        "source", "province", "date", *LABOUR_METRICS, "year", "quarter", "quarter_label",
        "unemployment_rate_qoq", "unemployment_rate_yoy",
    )


def age_status(cells: DataFrame, **header: int) -> DataFrame:
    """Labour status of the six age groups of 'Table2.2', the 15-64 total kept as its own group."""
    positions = [
        Position(start + off, (group,), m)
        for group, start in L.AGE_BLOCK_ROWS.items()
        for m, off in L.AGE_METRIC_OFFSETS.items()
    ]
    return extract_quarterly(cells, L.AGE_SHEET, ["age_group"], positions, AGE_METRICS, rule="raw", **header)


def industry_employment(cells: DataFrame, **header: int) -> DataFrame:
    """Employment (thousands) by sector and province of 'Table3.2'; text and missing cells read as null."""
    positions = [
        Position(start + 1 + i, (sector, province), "employed")
        for sector, start in L.INDUSTRY_BLOCK_ROWS.items()
        for i, province in enumerate(L.PROVINCES)
    ]
    return extract_quarterly(
        cells, L.INDUSTRY_SHEET, ["sector", "province"], positions, ["employed"], rule="raw", **header
    )


def youth_national(cells: DataFrame, **header: int) -> DataFrame:
    """National youth (15-34) series: the 15-24 and 25-34 bands summed, rate as a fraction.

    Each count is the sum of the two bands, nulls ignored and 0 when both are null; the rate is
    unemployed / labour_force, null when the labour force is 0.
    """
    positions = []
    for i, band in enumerate(L.YOUTH_BANDS):
        start = L.AGE_BLOCK_ROWS[band]
        for m in L.YOUTH_METRICS:
            positions.append(Position(start + L.AGE_METRIC_OFFSETS[m], (), f"{m}_{i}"))
    band_metrics = [p.metric for p in positions]
    wide = extract_quarterly(cells, L.AGE_SHEET, [], positions, band_metrics, rule="raw", **header)
    sums = [
        sum(F.coalesce(F.col(f"{m}_{i}"), F.lit(0.0)) for i in range(len(L.YOUTH_BANDS))).alias(m)
        for m in L.YOUTH_METRICS
    ]
    return (
        wide.select("source", "date", *sums)
        .withColumn("unemployment_rate", F.try_divide(F.col("unemployed"), F.col("labour_force")))
        .withColumn("age_group", F.lit(L.YOUTH_GROUP))
        .select("source", "date", *L.YOUTH_METRICS, "unemployment_rate", "age_group")
    )


def gender_unemployment(cells: DataFrame, **header: int) -> DataFrame:
    """Unemployment rate (percent) of women and men of 'Table 2'; unusable cells give no row."""
    positions = [Position(row, (gender,), "unemployment_rate") for gender, row in L.GENDER_ROWS.items()]
    panel = extract_quarterly(
        cells, L.GENDER_SHEET, ["gender"], positions, ["unemployment_rate"], rule="cleaned", keep_empty=False, **header
    )
    return with_calendar(panel).select(
        "source", "date", "gender", "unemployment_rate", "year", "quarter", "quarter_label"
    )


def neet_by_province(cells: DataFrame, **header: int) -> DataFrame:
    """Youth not in employment, education or training (thousands) per province of 'Table7c'."""
    positions = [
        Position(row, (province,), "neet_thousands") for province, row in L.province_rows(L.NEET_FIRST_ROW).items()
    ]
    panel = extract_quarterly(
        cells, L.NEET_SHEET, ["province"], positions, ["neet_thousands"], rule="cleaned", keep_empty=False, **header
    )
    return with_calendar(panel).select(
        "source", "province", "date", "year", "quarter", "quarter_label", "neet_thousands"
    )


def sector_totals(cells: DataFrame, **header: int) -> DataFrame:
    """National employment by sector of 'Table3.1' under the strict rule: (source, sector, date, value)."""
    positions = [
        Position(L.SECTOR_TOTALS_FIRST_ROW + i, (sector,), "employed_thousands")
        for i, sector in enumerate(L.SECTORS)
    ]
    return extract_quarterly(
        cells, L.SECTOR_TOTALS_SHEET, ["sector"], positions, ["employed_thousands"],
        rule="strict", keep_empty=False, **header
    )


def truncated_average_rank(value, partition, order_desc: bool = True):
    """Average rank of tied values, truncated to an integer (9, 9, 9, 5, 5, 1 give 2, 2, 2, 4, 4, 6)."""
    order = F.col(value).desc() if order_desc else F.col(value).asc()
    first = F.rank().over(Window.partitionBy(*partition).orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, value))
    return F.floor(first + (ties - 1) / 2).cast("int")


def with_sector_metrics(totals: DataFrame) -> DataFrame:
    """Yearly growth on the row four back, share of the date's total and the latest-date rank.

    All windows are keyed by source first, so one shuffle by source serves them all.
    """
    v = F.col("employed_thousands")
    by_series = Window.partitionBy("source", "sector").orderBy("date")
    df = (
        totals.repartition("source")
        .withColumn("_latest", F.max("date").over(Window.partitionBy("source")))
        .withColumn(
            "employed_yoy_growth", (F.try_divide(v, F.lag(v, 4).over(by_series)) - F.lit(1.0)) * F.lit(100.0)
        )
        .withColumn(
            "sector_share_pct",
            F.lit(100.0) * F.try_divide(v, F.sum(v).over(Window.partitionBy("source", "date"))),
        )
        .withColumn("_at_latest", F.col("date") == F.col("_latest"))
        .withColumn("_rank", truncated_average_rank("employed_thousands", ["source", "_at_latest"]))
        .withColumn(
            "rank_by_employment",
            F.max(F.when(F.col("_at_latest"), F.col("_rank"))).over(Window.partitionBy("source", "sector")),
        )
    )
    return with_calendar(df).select(
        "source", "sector", "date", "year", "quarter", "quarter_label", "employed_thousands",
        "employed_yoy_growth", "sector_share_pct", "rank_by_employment",
    )


def national_sector_totals(cells: DataFrame, **header: int) -> DataFrame:
    """The national sector fact: employment, growth, share and latest-quarter rank per sector."""
    return with_sector_metrics(sector_totals(cells, **header))


def gdp_year_header(cells: DataFrame, last_year_col: int = L.LAST_YEAR_COL) -> DataFrame:
    """Year columns of each section of the regional output sheet: (source, metric, col, year)."""
    return year_columns(cells, last_year_col).select("source", "metric", "col", "year")


def gdp_long(cells: DataFrame, last_year_col: int = L.LAST_YEAR_COL) -> DataFrame:
    """Regional output values in long form, one row per source, section, province and year column."""
    return extract_yearly_long(cells, last_year_col)


def provincial_gdp(cells: DataFrame, last_year_col: int = L.LAST_YEAR_COL) -> DataFrame:
    """Wide regional output fact: per source, province and year, the mean of each section's values.

    Two columns of one section may carry the same year; their values are averaged.  A row needs
    at least one value; the four measures come out in alphabetical order.
    """
    long = extract_yearly_long(cells, last_year_col).filter(F.col("value").isNotNull())
    return long.groupBy("source", "province", "year").agg(
        *[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in L.GDP_METRICS_ALPHABETICAL]
    ).select("source", "province", "year", *L.GDP_METRICS_ALPHABETICAL)


def annual_labour_means(labour: DataFrame, keys=("source", "province")) -> DataFrame:
    """Plain yearly means of five labour measures, nulls skipped; partial years as they stand."""
    return (
        labour.withColumn("year", F.year("date"))
        .groupBy(*keys, "year")
        .agg(*[F.avg(m).alias(m) for m in ANNUAL_METRICS], F.count(F.lit(1)).alias("quarters_present"))
        .select(*keys, "year", *ANNUAL_METRICS, "quarters_present")
    )


def output_workbook_by_area(files: DataFrame) -> DataFrame:
    """The regional output workbook of each area: latest modified_at, then greatest source."""
    return (
        files.filter(F.col("kind") == L.OUTPUT_KIND)
        .groupBy("area_code")
        .agg(F.max_by("source", F.struct("modified_at", "source")).alias("output_source"))
    )


def output_pairing(files: DataFrame) -> DataFrame:
    """Each survey source with the regional output workbook of its area: (source, output_source)."""
    surveys = files.filter(F.col("kind") == L.SURVEY_KIND).select("source", "area_code")
    return surveys.join(output_workbook_by_area(files), "area_code").select("source", "area_code", "output_source")


def with_output_per_employed(df: DataFrame) -> DataFrame:
    """Output per employed person in rand: (constant_price_rand * 1e6 / employed) / 1000."""
    per_person = F.try_divide(F.col("constant_price_rand") * F.lit(1000000.0), F.col("employed")) / F.lit(1000.0)
    return df.withColumn("gdp_per_employed_person", per_person)


def labour_gdp_annual(annual: DataFrame, provincial: DataFrame, files: DataFrame) -> DataFrame:
    """Annual labour means joined with the area's regional output on province and year.

    Years without output, and sources whose area has no output workbook, drop out.
    """
    pairs = output_pairing(files).select("source", "output_source")
    gdp = provincial.withColumnRenamed("source", "output_source")
    joined = annual.join(pairs, "source").join(gdp, ["output_source", "province", "year"])
    return with_output_per_employed(joined).select(
        "source", "province", "year", *ANNUAL_METRICS, *L.GDP_METRICS_ALPHABETICAL, "gdp_per_employed_person"
    )
