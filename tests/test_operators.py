"""Operators on small tables built here, against hand-worked or brute-force answers."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from panelspark.operators import facts as FA
from panelspark.operators import forecast as FC
from panelspark.operators import measures as M
from panelspark.operators import releases as R
from panelspark.sources.boundaries import boundary_features, boundary_name_check
from panelspark.sources.tables import CELL_SCHEMA

def cells_df(spark, cells):
    rows = []
    for (source, sheet, row, col), v in cells:
        rows.append((source, sheet, row, col, v if isinstance(v, str) else None, None if isinstance(v, str) else float(v)))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def header(source, sheet, labels, first_col=2):
    return [((source, sheet, 2, first_col + i), lab) for i, lab in enumerate(labels)]


def test_labour_extraction_rules(spark):
    # Columns: 2 = Q1 2020, 3 = malformed label, 4 = Q2 2020, 5 = Q1 2020 repeated, 6 = not a quarter.
    s, sh = "a/w.xlsx", "Table 2.3"
    cells = header(s, sh, ["Jan-Mar 2020", "jan-mar 2020", " Apr-Jun 2020*", "Jan-Mar 2020", "Total"])
    wc = 21  # Western Cape block
    cells += [((s, sh, wc + 11, 2), 25.0), ((s, sh, wc + 11, 2), 25.0)]  # an exact copy of one cell
    cells += [((s, sh, wc + 2, 2), 100.0), ((s, sh, wc + 11, 4), "."), ((s, sh, wc + 11, 5), 99.0)]
    cells += [((s, sh, 5 + 11, 2), 30.0)]  # national block, never part of the fact
    df = FA.labour_status(cells_df(spark, cells))
    rows = {(r.province, r.date): r for r in df.collect()}
    assert len(rows) == 9 * 2
    wcq1 = rows[("Western Cape", dt.date(2020, 1, 1))]
    assert (wcq1.unemployment_rate, wcq1.labour_force, wcq1.employed) == (25.0, 100.0, None)
    assert rows[("Western Cape", dt.date(2020, 4, 1))].unemployment_rate is None
    assert rows[("Limpopo", dt.date(2020, 4, 1))].unemployment_rate is None


def test_usable_cell_rules(spark):
    s = "a/w.xlsx"
    cells = header(s, "Table 2", ["Jan-Mar 2020", "Apr-Jun 2020", "Jul-Sep 2020"])
    cells += [((s, "Table 2", 50, 2), "1 234.5"), ((s, "Table 2", 50, 3), " -"), ((s, "Table 2", 75, 4), 7.5)]
    got = {(r.gender, r.date): r.unemployment_rate for r in FA.gender_unemployment(cells_df(spark, cells)).collect()}
    assert got == {("Women", dt.date(2020, 1, 1)): 1234.5, ("Men", dt.date(2020, 7, 1)): 7.5}
    cells = header(s, "Table3.1", ["Jan-Mar 2020", "Apr-Jun 2020"])
    cells += [((s, "Table3.1", 6, 2), " 12.5 "), ((s, "Table3.1", 6, 3), "1 234.5"), ((s, "Table3.1", 7, 2), 3.0)]
    got = {(r.sector, r.date): r.employed_thousands for r in FA.national_sector_totals(cells_df(spark, cells)).collect()}
    assert got == {("Agriculture", dt.date(2020, 1, 1)): 12.5, ("Mining", dt.date(2020, 1, 1)): 3.0}


def test_youth_sums_nulls_as_zero(spark):
    s = "a/w.xlsx"
    cells = header(s, "Table2.2", ["Jan-Mar 2020", "Apr-Jun 2020"])
    cells += [((s, "Table2.2", 23, 2), 10.0), ((s, "Table2.2", 39, 2), 30.0), ((s, "Table2.2", 41, 2), 8.0)]
    cells += [((s, "Table2.2", 7, 2), 999.0)]  # the 15-64 total never contributes
    got = {r.date: r for r in FA.youth_national(cells_df(spark, cells)).collect()}
    q1, q2 = got[dt.date(2020, 1, 1)], got[dt.date(2020, 4, 1)]
    assert (q1.labour_force, q1.unemployed, q1.population, q1.unemployment_rate) == (40.0, 8.0, 0.0, 0.2)
    assert (q2.labour_force, q2.unemployment_rate, q2.age_group) == (0.0, None, "15-34")


def test_gdp_duplicate_year_columns_average(spark):
    s, sh = "a/gdp.xlsx", "Table 21"
    cells = [((s, sh, 29, 2), 2020.0), ((s, sh, 29, 3), " 2020"), ((s, sh, 29, 4), 2021.0)]
    cells += [((s, sh, 30, 2), 1.0), ((s, sh, 30, 3), 3.0), ((s, sh, 30, 4), "x")]
    got = FA.provincial_gdp(cells_df(spark, cells)).collect()
    assert [(r.province, r.year, r.constant_price_rand, r.current_price_rand) for r in got] == [
        ("Western Cape", 2020, 2.0, None)
    ]
    assert FA.gdp_long(cells_df(spark, cells)).count() == 3 * 9


def _panel(spark, quarters, values, source="s", province="p"):
    base = dt.date(2020, 1, 1)
    rows = []
    for q, v in zip(quarters, values):
        d = dt.date(base.year + (q // 4), 1 + 3 * (q % 4), 1)
        rows.append((source, province, d, v))
    return spark.createDataFrame(rows, "source string, province string, date date, unemployment_rate double")


def test_row_lags_and_calendar_lags(spark):
    panel = _panel(spark, [0, 1, 3, 4, 5], [10.0, 11.0, 13.0, 14.0, 15.0])
    rows = sorted(FA.with_rate_changes(panel).collect(), key=lambda r: r.date)
    assert [r.unemployment_rate_yoy for r in rows] == [None, None, None, None, 5.0]
    prev = sorted(M.previous_quarter_rate(panel).collect(), key=lambda r: r.date)
    assert [r.prev_quarter_rate for r in prev] == [None, 10.0, None, 13.0, 14.0]
    last = sorted(M.same_quarter_last_year_rate(panel).collect(), key=lambda r: r.date)
    assert [r.last_year_rate for r in last] == [None, None, None, 10.0, 11.0]


def test_truncated_average_rank(spark):
    vals = [9.0, 9.0, 9.0, 5.0, 5.0, 1.0]
    rows = [("s", f"sector{i}", dt.date(2020, 1, 1), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "source string, sector string, date date, employed_thousands double")
    got = sorted((r.sector, r.rank_by_employment, r.sector_share_pct) for r in FA.with_sector_metrics(df).collect())
    assert [g[1] for g in got] == [2, 2, 2, 4, 4, 6]
    assert sum(g[2] for g in got) == pytest.approx(100.0)


def test_worked_forecast(spark):
    xs = [0, 91, 182, 274, 366, 456, 547, 639]
    ys = [20.0, 21.0, 20.5, 22.0, 23.0, 22.5, 24.0, 25.0]
    rows = [("s", "p", dt.date(2020, 1, 1) + dt.timedelta(days=x), y) for x, y in zip(xs, ys)]
    panel = spark.createDataFrame(rows, "source string, province string, date date, unemployment_rate double")
    fit = FC.unemployment_fit(panel).first()
    assert fit.slope_per_day == pytest.approx(0.00743712755, rel=1e-9)
    assert fit.intercept == pytest.approx(19.8747674, rel=1e-8)
    assert fit.r_squared == pytest.approx(0.9215841, rel=1e-7)
    assert fit.sse == pytest.approx(1.6467348, rel=1e-7)
    s = FC.trend_summary(panel).first()
    assert (s.current_rate, s.projected_rate_2yrs, s.change_in_2yrs, s.trend_direction) == (25.0, 30.0, 5.0, "Worsening")
    assert s.slope_per_quarter_pp == 0.677
    proj = {(r.date, r.scenario): r for r in FC.projections(panel).collect()}
    b1 = proj[(dt.date(2022, 1, 1), "Baseline")]
    assert (b1.projected_rate, b1.projected_rate_lower, b1.projected_rate_upper) == (25.30, 23.68, 26.93)
    p8 = proj[(dt.date(2023, 10, 1), "Pessimistic")]
    assert (p8.projected_rate, p8.projected_rate_lower, p8.projected_rate_upper) == (31.67, 28.23, 35.11)
    o8 = proj[(dt.date(2023, 10, 1), "Optimistic")]
    assert (o8.projected_rate, o8.projected_rate_lower, o8.projected_rate_upper) == (28.96, 27.11, 30.81)


def test_fit_needs_eight_points_and_constant_series(spark):
    seven = _panel(spark, range(7), [5.0] * 7, province="seven")
    eight = _panel(spark, range(8), [5.0] * 8, province="eight")
    fits = {r.province: r for r in FC.unemployment_fit(seven.unionByName(eight)).collect()}
    assert set(fits) == {"eight"}
    assert (fits["eight"].slope_per_day, fits["eight"].r_squared) == (0.0, 1.0)


def test_projection_band_properties(spark, data_root):
    from panelspark.sources.tables import sheet_cells

    proj = FC.projections(FA.labour_status(sheet_cells(spark, f"{data_root}/sf0.01")))
    bad = proj.filter(
        ~((F.col("projected_rate_lower") <= F.col("projected_rate"))
          & (F.col("projected_rate") <= F.col("projected_rate_upper"))
          & (F.col("projected_rate_lower") >= 0) & (F.col("projected_rate_upper") <= 100))
    )
    assert bad.count() == 0
    wide = proj.groupBy("source", "province", "date").pivot("scenario", ["Optimistic", "Baseline", "Pessimistic"]).agg(
        F.first("projected_rate")
    )
    assert wide.filter(~((F.col("Optimistic") <= F.col("Baseline")) & (F.col("Baseline") <= F.col("Pessimistic")))).count() == 0


def test_late_arrivals_match_pair_count(spark):
    rnd = random.Random(7)
    rows = []
    t0 = dt.datetime(2020, 1, 1)
    for area in ["A", "B", "C"]:
        for i in range(rnd.randint(1, 12)):
            pe = dt.date(2015 + rnd.randint(0, 6), 1, 1)  # repeated period ends on purpose
            ia = t0 + dt.timedelta(days=rnd.randint(0, 40))  # repeated arrival times on purpose
            ma = ia - dt.timedelta(hours=rnd.randint(1, 2000))
            rows.append((f"{area}/f{i}.xlsx", area, "survey", pe, ma, ia, 1, ["Table 2.3"]))
    rows.append(("A/gdp.xlsx", "A", "regional_output", dt.date(2020, 1, 1), t0, t0, 1, ["Table 21"]))
    files = spark.createDataFrame(
        rows,
        "source string, area_code string, kind string, period_end date, modified_at timestamp_ntz, "
        "ingested_at timestamp_ntz, length bigint, sheet_names array<string>",
    )
    got = {r.source: (r.overtaken_by, r.lag_days) for r in R.late_arrivals(files).collect()}
    surveys = [r for r in rows if r[2] == "survey"]
    expected = {}
    for f, g in itertools.product(surveys, surveys):
        if f[1] == g[1] and g[3] > f[3] and g[5] < f[5]:
            expected[f[0]] = expected.get(f[0], 0) + 1
    assert set(got) == set(expected)
    for src, n in expected.items():
        f = next(r for r in surveys if r[0] == src)
        assert got[src] == (n, (f[5] - f[4]).days)


def test_boundary_name_check_multisets(spark):
    # Made-up boundary documents: a repeated name, an alias, a trailing space and a null name.
    official = ["Western Cape", "Eastern Cape", "Northern Cape", "Free State", "KwaZulu-Natal", "North West",
                "Gauteng", "Mpumalanga", "Limpopo"]
    good = [{"properties": {"name": n}, "geometry": "{}"} for n in official]
    odd = [{"properties": {"name": n}, "geometry": "{}"} for n in official[:7]]
    odd += [{"properties": {"name": "Gauteng"}, "geometry": "{}"}, {"properties": {"name": "KwaZulu Natal"}, "geometry": "{}"},
            {"properties": {"name": "Limpopo "}, "geometry": "{}"}, {"properties": None, "geometry": "{}"}]
    bounds = spark.createDataFrame(
        [("good.json", "A", good), ("odd.json", "B", odd), ("empty.json", "C", [])],
        "source string, area_code string, features array<struct<properties: struct<name: string>, geometry: string>>",
    )
    got = sorted(((r.source, r.side, r.name, r.occurrences) for r in boundary_name_check(bounds).collect()), key=str)
    assert ("good.json",) not in {g[:1] for g in got}
    odd_rows = [g[1:] for g in got if g[0] == "odd.json"]
    assert sorted(odd_rows, key=str) == sorted([
        ("extra", "Gauteng", 1), ("extra", "KwaZulu Natal", 1), ("extra", "Limpopo ", 1), ("extra", None, 1),
        ("missing", "Mpumalanga", 1), ("missing", "Limpopo", 1),
    ], key=str)
    assert len([g for g in got if g[0] == "empty.json"]) == 9
    feats = {r.name: r.province for r in boundary_features(bounds).filter(F.col("source") == "odd.json").collect()}
    assert feats["KwaZulu Natal"] == "KwaZulu-Natal" and feats["Limpopo "] == "Limpopo "


def test_merge_latest_revision_order_free(spark):
    meta = [("r1", "A", dt.date(2020, 1, 1), dt.datetime(2020, 5, 1)), ("r2", "A", dt.date(2021, 1, 1), dt.datetime(2021, 5, 1)),
            ("r3", "A", dt.date(2021, 1, 1), dt.datetime(2021, 6, 1))]
    files = spark.createDataFrame(
        [(s, a, "survey", pe, ma, ma) for s, a, pe, ma in meta],
        "source string, area_code string, kind string, period_end date, modified_at timestamp_ntz, ingested_at timestamp_ntz",
    )
    rows = [("r1", "P", dt.date(2019, 1, 1), 1.0), ("r1", "P", dt.date(2018, 1, 1), 2.0),
            ("r2", "P", dt.date(2019, 1, 1), 3.0), ("r3", "P", dt.date(2019, 1, 1), None)]
    labour = spark.createDataFrame(rows, "source string, province string, date date, unemployment_rate double")
    for m in FA.LABOUR_METRICS:
        if m != "unemployment_rate":
            labour = labour.withColumn(m, F.lit(None).cast("double"))
    got = {r.date: (r.source, r.unemployment_rate) for r in R.merge_latest_revision(labour, files).collect()}
    assert got == {dt.date(2019, 1, 1): ("r3", None), dt.date(2018, 1, 1): ("r1", 2.0)}


def test_read_geojson_documents(spark):
    import json
    import tempfile

    from panelspark.sources.boundaries import read_geojson

    # A made-up boundary document: two regions, one under its alias, geometry kept as text.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "KwaZulu Natal"},
         "geometry": {"type": "Polygon", "coordinates": [[[30.0, -29.0], [31.0, -29.0], [30.5, -28.0], [30.0, -29.0]]]}},
        {"type": "Feature", "properties": {"name": "Gauteng"},
         "geometry": {"type": "Polygon", "coordinates": [[[28.0, -26.0], [29.0, -26.0], [28.5, -25.0], [28.0, -26.0]]]}},
    ]}
    with open(f"{folder}/regions.geojson", "w") as f:
        json.dump(doc, f)
    bounds = read_geojson(spark, folder, area_code="A")
    rows = sorted((r.position, r.name, r.province, json.loads(r.geometry)["type"]) for r in boundary_features(bounds).collect())
    assert rows == [(1, "KwaZulu Natal", "KwaZulu-Natal", "Polygon"), (2, "Gauteng", "Gauteng", "Polygon")]


def test_province_map_uses_smallest_document_even_if_empty(spark):
    # Made-up documents: the area's first document by path has no features at all.
    feats = "features array<struct<properties: struct<name: string>, geometry: string>>"
    bounds = spark.createDataFrame(
        [("a/0.json", "A", []),
         ("a/1.json", "A", [{"properties": {"name": "Gauteng"}, "geometry": "g1"}]),
         ("b/1.json", "B", [{"properties": {"name": "KwaZulu Natal"}, "geometry": "k1"},
                            {"properties": {"name": "KwaZulu-Natal"}, "geometry": "k2"}])],
        f"source string, area_code string, {feats}",
    )
    files = spark.createDataFrame([("s1", "A"), ("s2", "B"), ("s3", "C")], "source string, area_code string")
    labour = spark.createDataFrame(
        [("s1", "Gauteng", 10.0), ("s1", "Gauteng", 20.0), ("s2", "KwaZulu-Natal", None), ("s3", "Limpopo", 5.0)],
        "source string, province string, unemployment_rate double",
    )
    got = {(r.source, r.province): (r.mean_rate, r.geometry)
           for r in M.province_map(labour, files, bounds, boundary_features(bounds)).collect()}
    assert got == {("s1", "Gauteng"): (15.0, None), ("s2", "KwaZulu-Natal"): (None, "k1"), ("s3", "Limpopo"): (5.0, None)}
