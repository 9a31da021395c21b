"""Odd inputs of sources, number rules and exports.  All rows are made up."""

import io
import json
import tempfile
import zipfile

from pyspark.sql import functions as F

from panelspark.functions.numbers import cleaned_text_number, strict_text_number
from panelspark.operators import facts as FA
from panelspark.operators import layouts as L
from panelspark.plans import facts
from panelspark.sources.boundaries import read_geojson
from panelspark.sources.workbooks import decode_workbook

CELLS = "source string, sheet string, row int, col int, text string, number double"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def labour_cells(spark):
    """One workbook with a quarter in the default range and one right of it."""
    rate = L.LABOUR_METRIC_OFFSETS["unemployment_rate"] + FA.labour_positions(["Gauteng"])[0].row
    rows = [("A/x.xlsx", L.LABOUR_SHEET, 2, col, label, None) for col, label in ((74, "Jan-Mar 2026"), (75, "Apr-Jun 2026"))]
    rows += [("A/x.xlsx", L.LABOUR_SHEET, rate, col, None, value) for col, value in ((74, 30.0), (75, 31.0))]
    return spark.createDataFrame(rows, CELLS)


def test_number_text_with_line_feed(spark):
    row = spark.createDataFrame([("12.5\n",)], "t string").select(cleaned_text_number(F.col("t")), strict_text_number(F.col("t"))).first()
    assert tuple(row) == (None, 12.5)


def test_later_quarter_columns_count_when_the_range_is_raised(spark):
    dates = lambda df: sorted(str(r["date"]) for r in df.where("province = 'Gauteng'").collect())
    assert dates(FA.labour_status(labour_cells(spark))) == ["2026-01-01"]
    assert dates(FA.labour_status(labour_cells(spark), last_col=75)) == ["2026-01-01", "2026-04-01"]


def test_sector_trends_use_the_given_quarter_columns(spark, data_root):
    points = lambda **header: facts.industry_trend_fit(spark, f"{data_root}/sf0.001", **header).agg(F.max("n")).first()[0]
    assert points() > points(last_col=60) > 0


def test_unknown_provinces_match_nothing(spark):
    assert FA.labour_status(labour_cells(spark), ["Atlantis"]).count() == 0


def test_earlier_results_stay_readable(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = facts.gender_unemployment_fact(spark, folder)
    assert facts.gender_unemployment_fact(spark, folder).count() == first.count() > 0


def test_polygons_and_multipolygons_keep_their_coordinates(spark):
    folder, shapes = scratch(), {"Polygon": [[[30.5, -29.0], [31.0, -29.0]]], "MultiPolygon": [[[[30.5, -29.0], [31.0, -29.0]]]]}
    for kind, coordinates in shapes.items():
        with open(f"{folder}/{kind}.geojson", "w") as f:
            json.dump({"features": [{"properties": {"name": kind}, "geometry": {"type": kind, "coordinates": coordinates}}]}, f)
    got = {r["features"][0]["properties"]["name"]: json.loads(r["features"][0]["geometry"]) for r in read_geojson(spark, folder).collect()}
    assert got == {kind: {"type": kind, "coordinates": c} for kind, c in shapes.items()}


def test_workbook_cells_without_positions():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="T" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="s.xml"/></Relationships>',
        "xl/s.xml": f'<worksheet {main}><sheetData><row><c><v>1.5</v></c><c t="inlineStr"><is><t>two</t></is></c></row>'
                    '<row r="4"><c r="C4" t="b"><v>1</v></c><c t="e"><v>#N/A</v></c></row></sheetData></worksheet>',
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    assert list(decode_workbook(file.getvalue(), "x")) == [
        ("x", "T", 1, 1, None, 1.5), ("x", "T", 1, 2, "two", None), ("x", "T", 4, 3, None, 1.0), ("x", "T", 4, 4, "#N/A", None)]
