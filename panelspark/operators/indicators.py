"""Indicator values of every quarterly sheet, read by the sheet's own header instead of a layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numbers import cleaned_number
from panelspark.functions.periods import quarter_label_to_date
from panelspark.operators import layouts as L


def survey_indicators(
    cells: DataFrame, header_row: int = L.QUARTER_HEADER_ROW, first_col: int = L.FIRST_QUARTER_COL, last_col: int | None = None
) -> DataFrame:
    """(source, sheet, row, date, indicator, value) of every usable number below a quarter label.

    Any sheet with quarter labels in ``header_row`` counts, whatever its name.  A quarter repeated in
    a sheet counts at its leftmost column.  ``indicator`` is the text in column 1 of the same row.

    The cells of a row are gathered into one array, and the header of a sheet into one map, so values
    cross the network once, by sheet, and meet their quarter in a join of rows with sheets.  An array
    holds at most one row of a sheet and a map at most its columns.
    """
    in_range = F.col("col") >= first_col
    if last_col is not None:
        in_range &= F.col("col") <= last_col
    columns = F.array_sort(F.collect_set(F.struct("date", "col")))
    leftmost = F.filter("columns", lambda c, i: (i == 0) | (F.get("columns", i - 1)["date"] != c["date"]))
    header = (
        cells.filter((F.col("row") == header_row) & in_range)
        .select("source", "sheet", "col", quarter_label_to_date(F.col("text")).alias("date"))
        .filter(F.col("date").isNotNull())
        .groupBy("source", "sheet")
        .agg(columns.alias("columns"))
        .select("source", "sheet", F.map_from_entries(F.transform(leftmost, lambda c: F.struct(c["col"], c["date"]))).alias("dates"))
    )
    value = cleaned_number(F.col("number"), F.col("text"))
    rows = (
        cells.filter((F.col("row") > header_row) & (in_range | (F.col("col") == 1)))
        .select(
            "source", "sheet", "row", F.when(F.col("col") == 1, F.col("text")).alias("indicator"),
            F.when(in_range & value.isNotNull(), F.struct("col", value.alias("value"))).alias("cell"),
        )
        .filter(F.col("indicator").isNotNull() | F.col("cell").isNotNull())
        .repartition("source", "sheet")
        .groupBy("source", "sheet", "row")
        .agg(F.max("indicator").alias("indicator"), F.collect_set("cell").alias("cells"))
    )
    return (
        rows.join(header, ["source", "sheet"])
        .select("source", "sheet", "row", "indicator", "dates", F.explode("cells").alias("cell"))
        .select("source", "sheet", "row", F.try_element_at("dates", F.col("cell.col")).alias("date"), "indicator", "cell.value")
        .filter(F.col("date").isNotNull())
    )
