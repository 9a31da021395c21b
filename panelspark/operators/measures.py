"""Reporting measures over the fact tables: the tables behind dashboard visuals.

Each function takes fact DataFrames and returns the table a visual or card shows.  Calendar
measures (previous quarter, same quarter last year) look up an exact calendar offset with a
range frame over a quarter index, so a missing quarter never shifts the comparison.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.periods import quarter_index, quarter_key, quarter_label
from panelspark.operators import layouts as L

SLICE_PROVINCES = ("Gauteng", "Limpopo")
SLICE_FIRST = dt.date(2015, 1, 1)
SLICE_LAST = dt.date(2019, 10, 1)


def calendar_lag(value: str, keys: Sequence[str], quarters: int, date_col: str = "date"):
    """Value of the same series exactly ``quarters`` calendar quarters earlier, else null."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(quarter_index(F.col(date_col)))
        .rangeBetween(-quarters, -quarters)
    )
    return F.first(F.col(value)).over(w)


def dim_date(labour: DataFrame, projections: DataFrame | None = None) -> DataFrame:
    """Quarter spine from the first observed to the last projected quarter, no gaps."""
    dates = labour.select("date", F.lit(True).alias("observed"))
    if projections is not None:
        dates = dates.unionByName(projections.select("date", F.lit(False).alias("observed")))
    bounds = dates.agg(
        F.min(F.when(F.col("observed"), F.col("date"))).alias("first"),
        F.max(F.when(F.col("observed"), F.col("date"))).alias("last_observed"),
        F.max("date").alias("last"),
    )
    spine = bounds.filter(F.col("first").isNotNull()).select(
        F.explode(F.sequence(F.col("first"), F.greatest("last", "last_observed"), F.expr("INTERVAL 3 MONTHS"))).alias("date"),
        "last_observed",
    )
    d = F.col("date")
    return spine.select(
        d,
        F.date_sub(F.add_months(d, 3), 1).alias("quarter_end"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        quarter_label(d).alias("quarter_label"),
        quarter_key(d).alias("quarter_key"),
        (d > F.col("last_observed")).alias("is_projection"),
    )


def star_slice(labour: DataFrame, first: dt.date = SLICE_FIRST, last: dt.date = SLICE_LAST) -> DataFrame:
    """Labour rows in a quarter range with the date dimension's quarter key attached.

    The province set is applied by the caller when extracting, which prunes the scan.
    """
    return labour.filter(F.col("date").between(F.lit(first), F.lit(last))).select(
        "source", "province", "date", quarter_key(F.col("date")).alias("quarter_key"),
        "unemployment_rate", "employed", "labour_force",
    )


def previous_quarter_rate(labour: DataFrame) -> DataFrame:
    prev = calendar_lag("unemployment_rate", ["source", "province"], 1)
    return labour.select("source", "province", "date", "unemployment_rate", prev.alias("prev_quarter_rate")).withColumn(
        "change", F.col("unemployment_rate") - F.col("prev_quarter_rate")
    )


def same_quarter_last_year_rate(labour: DataFrame) -> DataFrame:
    prev = calendar_lag("unemployment_rate", ["source", "province"], 4)
    return labour.select("source", "province", "date", "unemployment_rate", prev.alias("last_year_rate")).withColumn(
        "change", F.col("unemployment_rate") - F.col("last_year_rate")
    )


def national_rates(labour: DataFrame) -> DataFrame:
    """Per source and date: mean of province rates, labour-force-weighted rate, employed total."""
    both = F.col("unemployed").isNotNull() & F.col("labour_force").isNotNull()
    return labour.groupBy("source", "date").agg(
        F.avg("unemployment_rate").alias("mean_rate"),
        (F.lit(100.0) * F.try_divide(F.sum(F.when(both, F.col("unemployed"))), F.sum(F.when(both, F.col("labour_force"))))).alias("weighted_rate"),
        F.count("unemployment_rate").alias("provinces"),
        F.sum("employed").alias("employed"),
    )


def unemployment_trend(labour: DataFrame) -> DataFrame:
    return national_rates(labour).select("source", "date", "mean_rate", "weighted_rate", "provinces")


def kpi_cards(labour: DataFrame) -> DataFrame:
    """Headline figures per source at its latest date: national rate, employed, and the rate's
    change on exactly one and four calendar quarters earlier."""
    nat = national_rates(labour)
    return (
        nat.withColumn("_latest", F.max("date").over(Window.partitionBy("source")))
        .withColumn("_q1", calendar_lag("weighted_rate", ["source"], 1))
        .withColumn("_q4", calendar_lag("weighted_rate", ["source"], 4))
        .filter(F.col("date") == F.col("_latest"))
        .select(
            "source", F.col("date").alias("latest_date"), F.col("weighted_rate").alias("unemployment_rate"),
            "employed", (F.col("weighted_rate") - F.col("_q1")).alias("change_qoq"),
            (F.col("weighted_rate") - F.col("_q4")).alias("change_yoy"),
        )
    )


def _at_date(df: DataFrame, date: dt.date | None) -> DataFrame:
    """Rows at the given date, or at each source's latest date in the table."""
    if date is not None:
        return df.filter(F.col("date") == F.lit(date))
    return df.withColumn("_latest", F.max("date").over(Window.partitionBy("source"))).filter(
        F.col("date") == F.col("_latest")
    ).drop("_latest")


def industry_mix(industry: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Employment and share per sector at one quarter, summed over provinces."""
    sectors = _at_date(industry, date).groupBy("source", "sector", "date").agg(F.sum("employed").alias("employed"))
    total = F.sum("employed").over(Window.partitionBy("source"))
    return sectors.withColumn("share_pct", F.lit(100.0) * F.try_divide(F.col("employed"), total)).select(
        "source", "sector", "date", "employed", "share_pct"
    )


def province_map(labour: DataFrame, files: DataFrame, bounds: DataFrame, features: DataFrame) -> DataFrame:
    """Mean rate per source and province with the geometry of the area's boundary document.

    The document is the area's one with the smallest path (even if it has no features); a
    repeated region takes its first feature.  Provinces without a geometry are kept.
    """
    means = labour.groupBy("source", "province").agg(F.avg("unemployment_rate").alias("mean_rate"))
    area = files.select("source", "area_code")
    doc = bounds.groupBy("area_code").agg(F.min("source").alias("doc"))
    shapes = features.groupBy(F.col("source").alias("doc"), "province").agg(
        F.min_by("geometry", "position").alias("geometry")
    )
    return (
        means.join(area, "source", "left")
        .join(doc, "area_code", "left")
        .join(shapes, ["doc", "province"], "left")
        .select("source", "province", "mean_rate", "geometry")
    )


def province_ranking(labour: DataFrame) -> DataFrame:
    """Provinces ranked by mean rate (1 highest, ties share the lowest rank), with the source's
    overall mean of all rates and the spread between the highest and lowest mean."""
    per = labour.groupBy("source", "province").agg(
        F.avg("unemployment_rate").alias("mean_rate"),
        F.sum("unemployment_rate").alias("_s"),
        F.count("unemployment_rate").alias("_c"),
    ).filter(F.col("mean_rate").isNotNull())
    src = Window.partitionBy("source")
    return per.select(
        "source", "province", "mean_rate",
        F.rank().over(src.orderBy(F.col("mean_rate").desc())).alias("rank"),
        (F.sum("_s").over(src) / F.sum("_c").over(src)).alias("overall_mean"),
        (F.max("mean_rate").over(src) - F.min("mean_rate").over(src)).alias("spread"),
    )


def gdp_vs_unemployment(annual: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    df = annual if years is None else annual.filter(F.col("year").between(years[0], years[1]))
    return df.groupBy("source", "province").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("unemployment_rate").alias("mean_unemployment_rate"),
        F.avg("gdp_per_employed_person").alias("mean_gdp_per_employed_person"),
        F.avg("constant_price_rand").alias("mean_constant_price_rand"),
    )


def youth_vs_overall(youth: DataFrame, labour: DataFrame) -> DataFrame:
    """Youth rate in percent (the fact holds a fraction) against the weighted national rate."""
    overall = unemployment_trend(labour).select("source", "date", F.col("weighted_rate").alias("overall_rate"))
    return (
        youth.select("source", "date", (F.col("unemployment_rate") * F.lit(100.0)).alias("youth_rate"))
        .join(overall, ["source", "date"])
        .withColumn("gap", F.col("youth_rate") - F.col("overall_rate"))
    )


def gender_gap(gender: DataFrame) -> DataFrame:
    g = gender.groupBy("source", "date").agg(
        F.max(F.when(F.col("gender") == "Women", F.col("unemployment_rate"))).alias("women_rate"),
        F.max(F.when(F.col("gender") == "Men", F.col("unemployment_rate"))).alias("men_rate"),
    )
    return g.withColumn("gap", F.col("women_rate") - F.col("men_rate"))


def neet_summary(neet: DataFrame) -> DataFrame:
    return neet.groupBy("source", "province").agg(
        F.max("date").alias("latest_date"),
        F.max_by("neet_thousands", "date").alias("latest_neet"),
        F.avg("neet_thousands").alias("mean_neet"),
        F.count(F.lit(1)).alias("quarters"),
    )


def with_change_since_base(df: DataFrame, keys: Sequence[str], base: dt.date | None = None) -> DataFrame:
    """Change of ``employed`` since a base quarter, by default the series' first non-null one."""
    w = Window.partitionBy(*keys)
    e = F.col("employed")
    base_date = F.lit(base) if base is not None else F.min(F.when(e.isNotNull(), F.col("date"))).over(w)
    out = (
        df.withColumn("_base_date", base_date)
        .withColumn("base_employed", F.max(F.when(F.col("date") == F.col("_base_date"), e)).over(w))
        .withColumn("change", e - F.col("base_employed"))
        .withColumn("change_pct", F.lit(100.0) * F.try_divide(F.col("change"), F.col("base_employed")))
    )
    return out.drop("_base_date")


def sector_trends(industry: DataFrame, base: dt.date | None = None) -> DataFrame:
    sums = industry.groupBy("source", "sector", "date").agg(F.sum("employed").alias("employed"))
    return with_change_since_base(sums, ["source", "sector"], base).select(
        "source", "sector", "date", "employed", "base_employed", "change", "change_pct"
    )


def sector_trends_by_province(industry: DataFrame, base: dt.date | None = None) -> DataFrame:
    return with_change_since_base(industry, ["source", "sector", "province"], base).select(
        "source", "sector", "province", "date", "employed", "base_employed", "change", "change_pct"
    )


def sector_growth_ranking(sector_fact: DataFrame) -> DataFrame:
    latest = _at_date(sector_fact, None).filter(F.col("employed_yoy_growth").isNotNull())
    rank = F.rank().over(Window.partitionBy("source").orderBy(F.col("employed_yoy_growth").desc()))
    return latest.select(
        "source", "sector", "date", "employed_thousands", "employed_yoy_growth", rank.alias("growth_rank")
    )


def province_sector_matrix(industry: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Employment cross-tab: one row per source and province, one column per sector (all ten)."""
    cols = [
        F.max(F.when(F.col("sector") == s, F.col("employed"))).alias(L.sector_column_name(s)) for s in L.SECTORS
    ]
    return _at_date(industry, date).groupBy("source", "province", "date").agg(*cols)


def actuals_and_forecast(labour: DataFrame, projections: DataFrame, scenario: str = "Baseline") -> DataFrame:
    history = labour.select(
        "source", "province", "date", F.lit(False).alias("is_projection"),
        F.col("unemployment_rate").alias("rate"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.lit(None).cast("string").alias("scenario"),
    )
    ahead = projections.filter(F.col("scenario") == scenario).select(
        "source", "province", "date", F.lit(True).alias("is_projection"),
        F.col("projected_rate").alias("rate"), F.col("projected_rate_lower").alias("lower"),
        F.col("projected_rate_upper").alias("upper"), "scenario",
    )
    return history.unionByName(ahead)


def worsening_outlook(summary: DataFrame, keys: Sequence[str] = ("source", "province")) -> DataFrame:
    group, entity = keys[0], keys[1]
    pos = F.row_number().over(
        Window.partitionBy(group).orderBy(F.col("projected_rate_2yrs").desc(), F.col(entity).asc())
    )
    return summary.filter(F.col("trend_direction") == "Worsening").select(
        group, entity, pos.alias("position"), "current_rate", "projected_rate_2yrs", "change_in_2yrs",
        "slope_per_quarter_pp",
    )


def province_sector_share(industry: DataFrame) -> DataFrame:
    total = F.sum("employed").over(Window.partitionBy("source", "province", "date"))
    return industry.withColumn("province_total", total).withColumn(
        "share_pct", F.lit(100.0) * F.try_divide(F.col("employed"), F.col("province_total"))
    ).select("source", "sector", "province", "date", "employed", "province_total", "share_pct")


def province_sector_yoy(industry: DataFrame) -> DataFrame:
    last = calendar_lag("employed", ["source", "sector", "province"], 4)
    return industry.withColumn("last_year", last).withColumn(
        "yoy_growth_pct", (F.try_divide(F.col("employed"), F.col("last_year")) - F.lit(1.0)) * F.lit(100.0)
    ).select("source", "sector", "province", "date", "employed", "last_year", "yoy_growth_pct")


def sector_share_change(sector_fact: DataFrame) -> DataFrame:
    src = Window.partitionBy("source")
    df = sector_fact.withColumn("_first", F.min("date").over(src)).withColumn("_last", F.max("date").over(src))
    share = F.col("sector_share_pct")
    g = df.groupBy("source", "sector").agg(
        F.max("_first").alias("first_date"),
        F.max("_last").alias("latest_date"),
        F.max(F.when(F.col("date") == F.col("_first"), share)).alias("first_share"),
        F.max(F.when(F.col("date") == F.col("_last"), share)).alias("latest_share"),
    )
    return g.withColumn("change_pp", F.col("latest_share") - F.col("first_share"))


def province_rate_volatility(labour_fact: DataFrame) -> DataFrame:
    """How noisy each province's rate is: count, mean, sample standard deviation and largest
    absolute size of its quarter-on-quarter changes (row-based, as in the labour fact)."""
    qoq = F.col("unemployment_rate_qoq")
    return labour_fact.groupBy("source", "province").agg(
        F.count(qoq).alias("changes"),
        F.avg(qoq).alias("mean_change"),
        F.stddev_samp(qoq).alias("change_sd"),
        F.max(F.abs(qoq)).alias("max_abs_change"),
    )


def sector_concentration(industry: DataFrame) -> DataFrame:
    """Herfindahl index of sector employment per province and quarter: the sum of squared sector
    shares (as fractions), from 1/10 for an even spread to 1 for a single sector."""
    e = F.col("employed")
    g = industry.groupBy("source", "province", "date").agg(
        F.count(e).alias("sectors"), F.sum(e).alias("total_employed"), F.sum(e * e).alias("_sq")
    )
    total = F.col("total_employed")
    return g.select(
        "source", "province", "date", "sectors", "total_employed",
        F.try_divide(F.col("_sq"), total * total).alias("hhi"),
    )


def employment_shift_share(industry: DataFrame, base: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Each province's employment change by sector, split into overall, sector and province parts.

    The overall part is what growth at the rate of the whole source would give, the sector part what the
    sector's own growth adds to that, and the province part the rest.  Only pairs of sector and province
    with employment at both dates count, by default the source's first and last.
    """
    src, sector = Window.partitionBy("source"), Window.partitionBy("source", "sector")
    dated = industry.withColumn("base_date", F.lit(base) if base else F.min("date").over(src)).withColumn(
        "end_date", F.lit(end) if end else F.max("date").over(src)
    )
    at = lambda date: F.max(F.when(F.col("date") == F.col(date), F.col("employed")))
    pairs = dated.groupBy("source", "sector", "province").agg(
        F.max("base_date").alias("base_date"), F.max("end_date").alias("end_date"),
        at("base_date").alias("base_employed"), at("end_date").alias("end_employed"),
    ).filter(F.col("base_employed").isNotNull() & F.col("end_employed").isNotNull())
    before, after = F.col("base_employed"), F.col("end_employed")
    growth = lambda w: F.try_divide(F.sum(after).over(w), F.sum(before).over(w)) - 1
    return (
        pairs.withColumn("_all", growth(src)).withColumn("_sector", growth(sector))
        .select(
            "source", "sector", "province", "base_date", "end_date", before, after, (after - before).alias("change"),
            (before * F.col("_all")).alias("overall_part"), (before * (F.col("_sector") - F.col("_all"))).alias("sector_part"),
            (after - before * (1 + F.col("_sector"))).alias("province_part"),
        )
    )


def dashboard_slice(facts: dict[str, DataFrame], provinces: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """The facts of a report, filtered by province set and quarter range, as one long table of measures.

    ``facts`` holds the fact tables by name.  A fact without provinces is filtered by quarter only, one
    without dates by province only.  Every column of type double is a measure; null values stay.
    """
    sliced = []
    for name, fact in facts.items():
        columns = set(fact.columns)
        if "province" in columns:
            fact = fact.filter(F.col("province").isin(list(provinces)))
        if "date" in columns:
            fact = fact.filter(F.col("date").between(F.lit(first), F.lit(last)))
        member = next((c for c in ("sector", "gender", "age_group", "scenario") if c in columns), None)
        measures = [f.name for f in fact.schema if f.dataType.simpleString() == "double"]
        sliced.append(fact.select(
            F.lit(name).alias("table_name"), "source",
            F.col("province") if "province" in columns else F.lit("All").alias("province"),
            (F.col(member) if member else F.lit("All")).alias("member"),
            (quarter_key(F.col("date")) if "date" in columns else F.lit(0)).alias("quarter_key"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("m"),
        ).select("table_name", "source", "province", "member", "quarter_key", "m.measure", "m.value"))
    return reduce(DataFrame.unionAll, sliced)


FINDINGS_BASE = dt.date(2012, 1, 1)  # the quarter that the youth gap and mining are compared with
CONTRACTION_YEARS = (2009, 2020)


def key_findings(
    labour: DataFrame, youth: DataFrame, gender: DataFrame, industry: DataFrame, sectors: DataFrame, summary: DataFrame
) -> DataFrame:
    """The headline findings of each survey workbook in one row; a finding without data is null.

    Each finding is worked out at its own grain and brought down to one row per source.  Those rows are
    put together by one grouping, not by joins.
    """
    ranked = province_ranking(labour).groupBy("source").agg(
        F.max("overall_mean").alias("overall_mean"), F.max("spread").alias("spread"),
        F.min_by("province", F.struct(-F.col("mean_rate"), "province")).alias("highest_province"),
        F.min_by("province", F.struct("mean_rate", "province")).alias("lowest_province"),
    )
    young = youth_vs_overall(youth, labour).groupBy("source").agg(
        F.avg("youth_rate").alias("youth_mean"), F.avg("gap").alias("youth_gap"),
        (F.max_by("gap", "date") - F.max(F.when(F.col("date") == F.lit(FINDINGS_BASE), F.col("gap")))).alias("youth_gap_change"),
    )
    women = gender_gap(gender).groupBy("source").agg(
        F.avg("gap").alias("women_gap"),
        F.avg(F.when(F.year("date").isin(list(CONTRACTION_YEARS)), F.col("gap"))).alias("women_gap_contraction"),
    )
    latest = F.max("date").over(Window.partitionBy("source"))
    mining = (
        industry.withColumn("_latest", latest).filter(F.col("sector") == "Mining").groupBy("source", "province").agg(
            F.max(F.when(F.col("date") == F.col("_latest"), F.col("employed"))).alias("now"),
            F.max(F.when(F.col("date") == F.lit(FINDINGS_BASE), F.col("employed"))).alias("then"))
        .groupBy("source").agg(F.count_if(F.col("now") < F.col("then")).cast("int").alias("mining_declines"))
    )
    first = F.min("date").over(Window.partitionBy("source"))
    value = F.col("employed_thousands")
    growing = (
        sectors.withColumn("_first", first).withColumn("_latest", latest).groupBy("source", "sector").agg(
            F.max(F.when(F.col("date") == F.col("_latest"), value)).alias("now"),
            F.max(F.when(F.col("date") == F.col("_first"), value)).alias("then"))
        .filter(F.col("now") > F.col("then"))
        .groupBy("source").agg(F.array_sort(F.collect_list("sector")).alias("growing_sectors"))
    )
    worse = worsening_outlook(summary).groupBy("source").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "province"))), lambda p: p["province"]).alias("worsening_provinces")
    )
    parts = [labour.select("source").distinct().withColumn("_listed", F.lit(True)), ranked, young, women, mining, growing, worse]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    found = every.groupBy("source").agg(*[F.max(c).alias(c) for c in every.columns if c != "source"]).filter("_listed")
    none = F.array().cast("array<string>")
    return found.select(
        "source", "overall_mean", "spread", "highest_province", "lowest_province", "youth_mean", "youth_gap",
        "youth_gap_change", "women_gap", "women_gap_contraction", F.coalesce("mining_declines", F.lit(0)).alias("mining_declines"),
        F.coalesce("growing_sectors", none).alias("growing_sectors"), F.coalesce("worsening_provinces", none).alias("worsening_provinces"),
    )


def output_unemployment_link(annual: DataFrame) -> DataFrame:
    """How far unemployment moves with regional output in each area, each province against itself.

    ``annual`` has one row per ``area_code``, ``province`` and ``year``.  A province's yearly rate changes and
    growth rates enter as deviations from their own means, so lasting differences between provinces don't
    count.  ``effect`` is the slope through these deviations, in percentage points of unemployment per point
    of growth.
    """
    province = Window.partitionBy("area_code", "province")
    before = F.first("unemployment_rate").over(province.orderBy("year").rangeBetween(-1, -1))
    points = annual.withColumn("_y", F.col("unemployment_rate") - before).withColumn("_x", F.col("constant_price_growth_pct")).filter(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    own = lambda c: F.col(c) - F.avg(c).over(province)
    centred = points.select("area_code", "province", own("_x").alias("x"), own("_y").alias("y"), F.count(F.lit(1)).over(province).alias("n"))
    x, y = F.col("x"), F.col("y")
    sums = centred.filter(F.col("n") >= 2).groupBy("area_code").agg(
        F.countDistinct("province").alias("provinces"), F.count(F.lit(1)).alias("points"),
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"), F.sum(y * y).alias("yy"),
    )
    effect = F.try_divide(F.col("xy"), F.col("xx"))
    error = F.greatest(F.lit(0.0), F.col("yy") - effect * F.col("xy"))  # the sum of (y - effect x)^2
    freedom = F.col("points") - F.col("provinces") - 1
    return sums.select(
        "area_code", "provinces", "points", effect.alias("effect"),
        F.sqrt(F.try_divide(F.try_divide(error, F.when(freedom > 0, freedom)), F.col("xx"))).alias("standard_error"),
        (1 - F.try_divide(F.when(effect.isNotNull(), error), F.col("yy"))).alias("r_squared"),
    )
