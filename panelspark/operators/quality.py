"""Data-quality views of the cell table: header catalogue, number parsing, read positions,
quarantine, completeness, sheet checks, quarter coverage and the national total check.

Read positions are generated from the sheets' own header cells and the layouts, then matched
to cells by a union and one grouped aggregate per position (no join with the cell table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numbers import NUMBER_RULES, cleaned_text_number, strict_text_number, whole_number_year
from panelspark.functions.periods import quarter_index, quarter_label_to_date
from panelspark.operators import layouts as L
from panelspark.operators.extract import (
    extract_quarterly,
    gdp_positions,
    quarter_columns,
    quarter_header_cells,
)
from panelspark.operators.facts import NATIONAL, labour_positions
from panelspark.operators.forecast import long_metrics


def header_catalog(cells: DataFrame) -> DataFrame:
    """Every row-2 header cell (columns 2-74) of every sheet with its quarter date, if any."""
    return (
        quarter_header_cells(cells)
        .groupBy("source", "sheet", "col")
        .agg(F.max("label").alias("label"))
        .withColumn("date", quarter_label_to_date(F.col("label")))
    )


def number_parse(cells: DataFrame) -> DataFrame:
    """Every distinct text cell read under the cleaned and the strict text rule."""
    texts = (
        cells.filter(F.col("text").isNotNull())
        .groupBy("source", "sheet", "row", "col")
        .agg(F.max("text").alias("text"))
    )
    return texts.select(
        "source", "sheet", "row", "col", "text",
        cleaned_text_number(F.col("text")).alias("cleaned"),
        strict_text_number(F.col("text")).alias("strict"),
    )


def _survey_read_rows() -> dict[str, list[int]]:
    return {
        L.LABOUR_SHEET: sorted({p.row for p in labour_positions()}),
        L.AGE_SHEET: sorted(
            L.AGE_BLOCK_ROWS[b] + L.AGE_METRIC_OFFSETS[m] for b in L.YOUTH_BANDS for m in L.YOUTH_METRICS
        ),
        L.INDUSTRY_SHEET: sorted(s + 1 + i for s in L.INDUSTRY_BLOCK_ROWS.values() for i in range(len(L.PROVINCES))),
        L.GENDER_SHEET: sorted(L.GENDER_ROWS.values()),
        L.NEET_SHEET: [L.NEET_FIRST_ROW + i for i in range(len(L.PROVINCES))],
        L.SECTOR_TOTALS_SHEET: [L.SECTOR_TOTALS_FIRST_ROW + i for i in range(len(L.SECTORS))],
    }


# Text rule each read sheet accepts for a value position; other sheets accept numbers only.
TEXT_RULES = {L.GENDER_SHEET: "cleaned", L.NEET_SHEET: "cleaned", L.SECTOR_TOTALS_SHEET: "strict"}

READ_SHEETS = L.SURVEY_SHEETS + L.OUTPUT_SHEETS


def period_of_header(
    header_row: int = L.QUARTER_HEADER_ROW, first_col: int = L.FIRST_QUARTER_COL, last_col: int = L.LAST_QUARTER_COL,
    last_year_col: int = L.LAST_YEAR_COL,
) -> Column:
    """A number for the quarter or year that a cell of a read sheet names as a header, else null."""
    row, col, output = F.col("row"), F.col("col"), F.col("sheet") == L.GDP_SHEET
    quarter = ~output & (row == header_row) & col.between(first_col, last_col)
    year = output & row.isin(list(L.GDP_SECTION_ROWS.values())) & col.between(L.FIRST_YEAR_COL, last_year_col)
    return F.when(quarter, quarter_index(quarter_label_to_date(F.col("text")))).when(
        year, whole_number_year(F.col("number"), F.col("text")))


def read_cells(cells: DataFrame, **header: int) -> DataFrame:
    """Every cell position the facts read, with its cell if there is one, from one scan of all sheets.

    Columns: ``source``, ``sheet``, ``row``, ``col``, ``text``, ``number`` and ``is_cell``.  Survey sheets are
    read in their layout rows at their quarter columns, regional output in the rows of each section at its
    year columns.  A header cell fans out to one marker for each row read below it, which meets that row's
    cell in one grouping.  Sheets that have cells but no such position keep one row, with a null ``row``.
    """
    section = range(1, len(L.PROVINCES) + 1)
    below = lambda pairs: F.create_map(*[x for key, rows in pairs for x in (F.lit(key), F.array(*map(F.lit, rows)))])
    survey = F.try_element_at(below(_survey_read_rows().items()), F.col("sheet"))
    output = F.try_element_at(below((h, [h + i for i in section]) for h in L.GDP_SECTION_ROWS.values()), F.col("row"))
    period = period_of_header(**header)
    entry = lambda row, period, text, number, is_cell: F.struct(
        row.cast("int").alias("row"), period.cast("int").alias("period"), text.cast("string").alias("text"),
        number.cast("double").alias("number"), F.lit(is_cell).alias("is_cell"))
    none = F.lit(None)
    rows = F.when(F.col("sheet") == L.GDP_SHEET, output).otherwise(survey)
    markers = F.transform(rows, lambda r: entry(r, period, none, none, False))
    read = F.when(F.col("sheet") == L.GDP_SHEET, F.col("row").isin([h + i for h in L.GDP_SECTION_ROWS.values() for i in section])).otherwise(
        F.array_contains(survey, F.col("row")))
    own = F.when(read, F.array(entry(F.col("row"), none, F.col("text"), F.col("number"), True))).otherwise(
        F.array(entry(none, none, none, none, True)))  # shows that the sheet has cells
    grouped = (
        cells.filter(F.col("sheet").isin(READ_SHEETS))
        .select("source", "sheet", "col", F.explode(F.when(period.isNotNull(), markers).otherwise(own)).alias("t"))
        .groupBy("source", "sheet", "t.row", F.when(F.col("t.row").isNotNull(), F.col("col")).alias("col"))
        .agg(*[F.max(f"t.{c}").alias(c) for c in ("period", "text", "number", "is_cell")])
        .filter(F.col("row").isNull() | F.col("period").isNotNull())
        .repartition("source")
    )
    leftmost = F.min("col").over(Window.partitionBy("source", "sheet", "row", "period"))
    return grouped.withColumn("_leftmost", leftmost).filter(
        F.col("row").isNull() | (F.col("sheet") == L.GDP_SHEET) | (F.col("col") == F.col("_leftmost"))
    ).select("source", "sheet", "row", "col", "text", "number", "is_cell")


def province_sources(cells: DataFrame, **header: int) -> DataFrame:
    """Provinces that any province-level fact has rows for, with the number of labour sources.

    Labour and industry facts have a row for each province and quarter column; the others need a usable
    value.  Forecasts have no other provinces than the labour fact.
    """
    blocks = {L.LABOUR_SHEET: {p.row: p.keys[0] for p in labour_positions()}, L.GDP_SHEET: {p.row: p.keys[0] for p in gdp_positions()},
              L.NEET_SHEET: {row: p for p, row in L.province_rows(L.NEET_FIRST_ROW).items()},
              L.INDUSTRY_SHEET: {start + 1 + i: p for start in L.INDUSTRY_BLOCK_ROWS.values() for i, p in enumerate(L.PROVINCES)}}
    province, usable = F.lit(None).cast("string"), F.lit(True)
    for sheet, rows in blocks.items():
        named = F.try_element_at(F.create_map(*[F.lit(x) for pair in rows.items() for x in pair]), F.col("row"))
        province = F.when(F.col("sheet") == sheet, named).otherwise(province)
    for sheet, rule in ((L.NEET_SHEET, "cleaned"), (L.GDP_SHEET, "raw")):
        usable = F.when(F.col("sheet") == sheet, NUMBER_RULES[rule](F.col("number"), F.col("text")).isNotNull()).otherwise(usable)
    return (
        read_cells(cells.filter(F.col("sheet").isin(list(blocks))), **header)
        .filter(usable)
        .groupBy(province.alias("province"))
        .agg(F.countDistinct(F.when(F.col("sheet") == L.LABOUR_SHEET, F.col("source"))).alias("sources"))
        .filter(F.col("province").isNotNull())
        .select("province", F.col("province").isin(L.PROVINCES).alias("is_official"), "sources")
    )


def classify_positions(cells: DataFrame) -> DataFrame:
    """Each read position with its cell and a reason: null (usable), 'missing' or 'not_numeric'.

    Sheets without any position keep one row with a null ``row``.
    """
    text_ok = (
        F.when(F.col("sheet").isin([s for s, r in TEXT_RULES.items() if r == "cleaned"]), cleaned_text_number(F.col("text")).isNotNull())
        .when(F.col("sheet").isin([s for s, r in TEXT_RULES.items() if r == "strict"]), strict_text_number(F.col("text")).isNotNull())
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(~F.col("is_cell"), F.lit("missing"))
        .when(F.col("number").isNotNull(), F.lit(None).cast("string"))
        .when(F.coalesce(text_ok, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit("not_numeric"))
    )
    return read_cells(cells).select("source", "sheet", "row", "col", "text", reason.alias("reason"))


def quarantine(cells: DataFrame) -> DataFrame:
    return classify_positions(cells).filter(F.col("row").isNotNull() & F.col("reason").isNotNull())


def present_sheets(cells: DataFrame, sheets) -> DataFrame:
    """Distinct (source, sheet) having at least one cell, among the given sheets."""
    return cells.filter(F.col("sheet").isin(list(sheets))).select("source", "sheet").distinct()


def completeness(cells: DataFrame) -> DataFrame:
    """Per source and read sheet it has: expected positions and how many are usable, missing or
    not numeric."""
    of = lambda reason: F.count(F.when(F.col("row").isNotNull() & (F.col("reason") == reason), 1))
    g = classify_positions(cells).groupBy("source", "sheet").agg(
        F.count("row").alias("expected"), of("missing").alias("missing"), of("not_numeric").alias("not_numeric"))
    return g.select(
        "source", "sheet", "expected", (F.col("expected") - F.col("missing") - F.col("not_numeric")).alias("usable"),
        "missing", "not_numeric",
    )


def sheet_check(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Failing (source, kind, sheet, problem) of every listed workbook.

    Needed sheets and the sheets found, with whether a header names a period, are grouped once per
    (source, sheet); a file without problems has no rows.
    """
    sheets_of = lambda names: F.array(*[F.lit(s) for s in names]).cast("array<string>")
    need = files.select(
        "source", "kind",
        F.explode(
            F.when(F.col("kind") == L.SURVEY_KIND, sheets_of(L.SURVEY_SHEETS))
            .when(F.col("kind") == L.OUTPUT_KIND, sheets_of(L.OUTPUT_SHEETS))
            .otherwise(sheets_of([]))
        ).alias("sheet"),
    )
    found = cells.filter(F.col("sheet").isin(READ_SHEETS)).select(
        "source", "sheet", F.lit(1).alias("has"), period_of_header().isNotNull().cast("int").alias("periods"))
    g = need.unionByName(found, allowMissingColumns=True).groupBy("source", "sheet").agg(
        F.max("kind").alias("kind"), *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("has", "periods")]
    ).filter(F.col("kind").isNotNull())
    problem = (
        F.when(F.col("has") == 0, F.lit("missing_sheet"))
        .when((F.col("periods") == 0) & (F.col("sheet") == L.GDP_SHEET), F.lit("no_year_columns"))
        .when(F.col("periods") == 0, F.lit("no_quarter_columns"))
    )
    return g.select("source", "kind", "sheet", problem.alias("problem")).filter(F.col("problem").isNotNull())


def quarter_coverage(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per survey source and read sheet it has: quarters yielded, span, gaps, and whether the
    sheet ends before the file's declared last quarter."""
    present = present_sheets(cells, L.SURVEY_SHEETS).select("source", "sheet", F.lit(None).cast("date").alias("date"))
    cols = quarter_columns(cells, L.SURVEY_SHEETS).select("source", "sheet", "date")
    g = present.unionByName(cols).groupBy("source", "sheet").agg(
        F.count_distinct("date").alias("quarters"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    span = (F.months_between(F.col("last_date"), F.col("first_date")) / 3).cast("bigint") + 1
    surveys = files.filter(F.col("kind") == L.SURVEY_KIND).select("source", "period_end")
    return g.join(surveys, "source").select(
        "source", "sheet", "quarters", "first_date", "last_date",
        F.coalesce(span - F.col("quarters"), F.lit(0)).cast("bigint").alias("gaps"),
        "period_end",
        (F.col("last_date").isNull() | (F.col("last_date") < F.col("period_end"))).alias("short"),
    )


CHECKED_COUNTS = ["labour_force", "employed", "unemployed"]


def national_total_check(cells: DataFrame) -> DataFrame:
    """National block of 'Table 2.3' against the sum of the nine provinces, per count."""
    panel = extract_quarterly(
        cells, L.LABOUR_SHEET, ["province"], labour_positions(metrics=CHECKED_COUNTS, include_national=True),
        CHECKED_COUNTS, rule="raw",
    )
    long = long_metrics(panel, ["source", "province"], CHECKED_COUNTS)
    is_nat = F.col("province") == NATIONAL
    g = long.groupBy("source", "date", "metric").agg(
        F.max(F.when(is_nat, F.col("value"))).alias("national"),
        F.sum(F.when(~is_nat, F.col("value"))).alias("province_sum"),
        F.count(F.when(~is_nat & F.col("value").isNull(), 1)).cast("int").alias("provinces_missing"),
    )
    return g.select(
        "source", "date", "metric", "national", "province_sum",
        (F.col("national") - F.col("province_sum")).alias("difference"), "provinces_missing",
    )
