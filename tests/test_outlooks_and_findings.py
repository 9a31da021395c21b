"""Histories, indicators, seasonal effects, outlooks and findings, with rows worked out by hand.  All rows are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from panelspark.operators import facts as FA
from panelspark.operators import forecast as FC
from panelspark.operators import layouts as L
from panelspark.operators import measures as M
from panelspark.operators.indicators import survey_indicators
from panelspark.operators.quality import completeness, province_sources, sheet_check
from panelspark.operators.releases import panel_versions
from panelspark.operators.seasonal import seasonally_adjusted
from panelspark.plans import areas, reports
from panelspark.plans.facts import gdp_long
from panelspark.sources import tables as T
from panelspark.streaming import incremental as I

CELLS = "source string, sheet string, row int, col int, text string, number double"
QUARTERS = [f"{q} {y}" for y in range(2010, 2040) for q in ("Jan-Mar", "Apr-Jun", "Jul-Sep", "Oct-Dec")]


def date(i: int) -> dt.date:
    return dt.date(2010 + i // 4, 1 + i % 4 * 3, 1)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_file_changes_only_quarters_the_newer_release_lacks(spark):
    day = lambda d: dt.datetime(2020, 1, d)
    metrics = {m: None for m in FA.LABOUR_METRICS}
    row = lambda source, quarter, rate, ends, came: {
        "area_code": "A", "province": "Gauteng", "date": date(quarter), "source": source, "period_end": date(ends),
        "modified_at": day(1), "ingested_at": day(came), **metrics, "unemployment_rate": rate}
    rows = [
        row("first", 0, 20.0, 1, 2), row("first", 1, 21.0, 1, 2),
        row("newer", 0, 20.0, 3, 5), row("newer", 1, 22.0, 3, 5),  # repeats one value and revises the other
        row("late", 0, 99.0, 2, 9), row("late", 2, 23.0, 2, 9),
    ]
    table = spark.createDataFrame(rows, I.ARRIVED_SCHEMA)
    got = rows_of(panel_versions(table).select("date", "version", "valid_from", "valid_to", "source", "unemployment_rate"))
    assert got == [
        (date(0), 1, day(2), None, "first", 20.0),
        (date(1), 1, day(2), day(5), "first", 21.0), (date(1), 2, day(5), None, "newer", 22.0),
        (date(2), 1, day(9), None, "late", 23.0),
    ]


def test_stored_history_grows_and_ends_as_the_merged_panel(spark, data_root):
    tables = f"{data_root}/odd"
    one = I.labour_panel_history(spark, tables, f"{scratch()}/h", batches=1)
    store = f"{scratch()}/h"
    partial = I.labour_panel_history(spark, tables, store, batches=3, stop_after=1).count()
    two = I.labour_panel_history(spark, tables, store, batches=2)
    assert 0 < partial < two.count() and rows_of(two.fillna(-1.0)) == rows_of(one.fillna(-1.0))
    now = two.filter("valid_to is null").select("area_code", "province", "date", *FA.LABOUR_METRICS)
    assert now.exceptAll(areas.merged_panel(spark, tables).select(now.columns)).isEmpty()


def test_indicators_of_any_sheet_and_column(spark):
    label = lambda col, text, sheet="Extra 9": ("a", sheet, 2, col, text, None)
    cells = [
        label(2, "Jan-Mar 2010"), label(3, " Apr-Jun 2010*"), label(4, "Apr-Jun 2010"), label(90, "Jul-Sep 2010"), label(5, "Total"),
        ("a", "Extra 9", 7, 1, " Rents ", None), ("a", "Extra 9", 7, 2, "1 234.5", None), ("a", "Extra 9", 7, 4, None, 5.0),
        ("a", "Extra 9", 7, 90, None, 6.0), ("a", "Extra 9", 7, 90, None, 6.0), ("a", "Extra 9", 7, 5, None, 7.0),
        ("a", "Extra 9", 8, 3, None, 8.0), ("a", "Extra 9", 8, 2, "-", None), ("a", "Extra 9", 1, 2, None, 9.0),
        ("a", "Notes", 7, 2, None, 1.0),
    ]
    table = spark.createDataFrame(cells, CELLS)
    want = [("a", "Extra 9", 7, date(0), " Rents ", 1234.5), ("a", "Extra 9", 7, date(2), " Rents ", 6.0), ("a", "Extra 9", 8, date(1), None, 8.0)]
    assert rows_of(survey_indicators(table)) == want
    assert rows_of(survey_indicators(table, last_col=74)) == [want[0], want[2]]


def test_seasonal_effects_add_up_to_zero_and_gaps_leave_no_trend(spark):
    effect = [3.0, -1.0, -4.0, 2.0]
    points = [("s", date(i), 10.0 + i + effect[i % 4]) for i in range(24) if i != 12] + [("t", date(i), 1.0) for i in range(5)]
    got = {(r["k"], r["date"]): r for r in seasonally_adjusted(spark.createDataFrame(points, "k string, date date, value double"), ["k"]).collect()}
    for i in range(24):
        if i != 12:
            r = got["s", date(i)]
            assert r["trend"] == (pytest.approx(10.0 + i) if 2 <= i < 22 and abs(i - 12) > 2 else None)
            assert r["seasonal_effect"] == pytest.approx(effect[i % 4]) and r["adjusted_value"] == pytest.approx(10.0 + i)
            assert r["adjusted_change"] == (None if i in (0, 13) else pytest.approx(1.0))
    assert got["t", date(2)]["trend"] == 1.0 and got["t", date(2)]["seasonal_effect"] is None


def test_common_quarter_equals_the_projections_and_shares_positions(spark):
    series = [(s, date(20 + i), 20.0 + slope * i + i % 2) for s, slope, n in (("a", 0.5, 12), ("b", 0.5, 12), ("c", 0.1, 12), ("d", 0.2, 9)) for i in range(n)]
    fit = FC.fit_trends(spark.createDataFrame(series, "k string, date date, rate double"), ["k"], "rate")
    near = FC.project(fit, ["k"], with_step=True)
    for horizon in (1, 8):
        got = FC.common_quarter_outlook(fit, ["k"], date(31), horizon)
        ahead = got.filter("k <> 'd'").select("k", "scenario", F.col("target_date").alias("date"), "projected_rate", "projected_rate_upper", "projected_rate_lower", "step")
        assert rows_of(ahead) == rows_of(near.filter(f"k <> 'd' and step = {horizon}").select(ahead.columns))
        assert {r["step"] for r in got.filter("k = 'd'").collect()} == {horizon + 3}
        assert {r["k"]: r["position"] for r in got.filter("scenario = 'Baseline'").collect()} in ({"a": 1, "b": 1, "c": 4, "d": 3}, {"a": 1, "b": 1, "c": 3, "d": 4})


def test_shift_share_parts_add_up(spark):
    cells = {("Mining", "Gauteng"): (100.0, 80.0), ("Mining", "Limpopo"): (100.0, 140.0), ("Trade", "Gauteng"): (200.0, 300.0), ("Trade", "Limpopo"): (50.0, None)}
    rows = [("x", s, p, date(i * 5), v) for (s, p), pair in cells.items() for i, v in enumerate(pair)]
    got = {(r["sector"], r["province"]): r for r in M.employment_shift_share(spark.createDataFrame(rows, "source string, sector string, province string, date date, employed double")).collect()}
    assert set(got) == set(cells) - {("Trade", "Limpopo")}  # one date is missing
    mining = got["Mining", "Gauteng"]  # all grow by 30 %, mining by 10 %
    assert [round(mining[c], 9) for c in ("change", "overall_part", "sector_part", "province_part")] == [-20.0, 30.0, -20.0, -30.0]
    for r in got.values():
        assert r["overall_part"] + r["sector_part"] + r["province_part"] == pytest.approx(r["change"])


def test_trend_break_is_found_where_the_slope_turns(spark):
    rates = [10.0 + i for i in range(10)] + [40.0 - i for i in range(10)]
    panel = spark.createDataFrame([("a", date(i), r) for i, r in enumerate(rates)] + [("flat", date(i), 5.0) for i in range(20)] + [("short", date(i), float(i)) for i in range(15)],
                                  "k string, date date, unemployment_rate double")
    (r,) = FC.trend_breaks(panel, ["k"]).collect()
    assert (r["k"], r["n"], r["break_date"], r["trend_direction"]) == ("a", 20, date(10), "Improving")
    assert r["slope_before"] == pytest.approx(1, abs=0.02) and r["slope_after"] == pytest.approx(-1, abs=0.02) and r["f_value"] > 1000


def test_output_link_ignores_lasting_differences(spark):
    growth = {2015: 1.0, 2016: 3.0, 2017: -2.0, 2018: 0.5}
    rows, rates = [], {"p": 20.0, "q": 35.0}
    for province, own in (("p", 0.0), ("q", 5.0)):
        rows.append(("A", province, 2014, rates[province], None))
        for year, g in growth.items():
            rates[province] -= 0.5 * g  # half a point less for each point of growth
            rows.append(("A", province, year, rates[province], g + own))
    table = spark.createDataFrame(rows, "area_code string, province string, year int, unemployment_rate double, constant_price_growth_pct double")
    (r,) = M.output_unemployment_link(table).collect()
    assert (r["provinces"], r["points"]) == (2, 8) and r["effect"] == pytest.approx(-0.5) and r["r_squared"] == pytest.approx(1)
    assert r["standard_error"] == pytest.approx(0, abs=1e-6)


def test_slice_of_unknown_provinces_keeps_national_facts(spark, data_root):
    got = reports.dashboard_slice(spark, f"{data_root}/odd", provinces=["Atlantis"])
    assert {r[0] for r in got.select("table_name").distinct().collect()} == {"fact_youth_national", "fact_gender_unemployment", "fact_national_sector_totals"}


def test_findings_of_a_workbook_without_gender_sheet(spark, data_root):
    tables = scratch()
    cells = spark.read.parquet(f"{data_root}/odd/sheet_cells.parquet")
    source = cells.filter(F.col("sheet") == L.LABOUR_SHEET).agg(F.min("source")).first()[0]
    cells.filter((F.col("source") == source) & ~F.col("sheet").isin(L.GENDER_SHEET, L.SECTOR_TOTALS_SHEET)).write.parquet(f"{tables}/sheet_cells.parquet")
    (r,) = reports.key_findings(spark, tables).collect()
    assert (r["source"], r["women_gap"], r["women_gap_contraction"], r["growing_sectors"]) == (source, None, None, [])
    assert r["overall_mean"] > 0


def scans(df) -> int:
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("FileScan parquet")


def test_checks_and_dimensions_scan_the_cells_once(spark, data_root):
    cells = T.sheet_cells(spark, f"{data_root}/sf0.001")
    files = spark.createDataFrame(T.workbook_files(spark, f"{data_root}/sf0.001").select("source", "kind").collect())
    assert [scans(df) for df in (province_sources(cells), completeness(cells), sheet_check(files, cells), gdp_long(spark, f"{data_root}/sf0.001"))] == [1] * 4


def test_annual_fact_stays_whole_until_its_new_version_is(spark, data_root):
    root = f"{scratch()}/facts"
    I.fact_tables_refresh(spark, f"{data_root}/sf0.001", root)
    before = rows_of(I.refreshed_fact(spark, root, I.ANNUAL_FACT).fillna(0.0))
    spark.range(3).write.parquet(f"{root}/{I.ANNUAL_FACT}/data/batch=1")  # a version whose writer stopped
    assert before and rows_of(I.refreshed_fact(spark, root, I.ANNUAL_FACT).fillna(0.0)) == before
