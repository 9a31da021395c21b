"""Report-to-table extraction: cross-tab sheets with periods across the top become rows.

A sheet layout names, for a set of rows, the entity keys and the measure each row holds.  Period
columns come from the sheet's own header: quarter labels in row 2 of survey sheets, year numbers
in the section headers of regional output sheets.

Instead of joining value cells to the header, header and value cells of a sheet are read by one
scan and grouped together: each header cell fans out to one marker per layout entity carrying
the column's period, and one ``groupBy`` over (source, entity, col) collects the values.  That
is a single shuffle with map-side partial aggregation, which also collapses repeated copies of a
cell before they cross the network, and no join.  Nothing grows with the number of workbooks on
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numbers import NUMBER_RULES, whole_number_year
from panelspark.functions.periods import quarter_label_to_date
from panelspark.operators import layouts as L


@dataclass(frozen=True)
class Position:
    """One layout row: the entity keys it belongs to and the measure it holds."""

    row: int
    keys: tuple
    metric: str


def _position_map(positions: Sequence[Position], key_names: Sequence[str]) -> Column:
    entries = []
    for p in positions:
        fields = [F.lit(v).alias(k) for k, v in zip(key_names, p.keys)]
        fields.append(F.lit(p.metric).alias("metric"))
        entries += [F.lit(p.row), F.struct(*fields)]
    if not entries:  # no entity was asked for, for example only unknown provinces
        return F.create_map().cast(f"map<int,struct<{', '.join(f'{k}: string' for k in [*key_names, 'metric'])}>>")
    return F.create_map(*entries)


def _key_array(positions: Sequence[Position], key_names: Sequence[str]) -> Column:
    seen = []
    for p in positions:
        if p.keys not in seen:
            seen.append(p.keys)
    if not seen:
        return F.array().cast(f"array<struct<{', '.join(f'{k}: string' for k in key_names)}>>")
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(key_names, keys)]) for keys in seen])


def quarter_header_cells(cells: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Header cells of survey sheets: (source, sheet, col, label, date), one per cell."""
    c = cells.filter(
        (F.col("row") == L.QUARTER_HEADER_ROW)
        & F.col("col").between(L.FIRST_QUARTER_COL, L.LAST_QUARTER_COL)
    )
    if sheets is not None:
        c = c.filter(F.col("sheet").isin(list(sheets)))
    return c.select(
        "source", "sheet", "col", F.col("text").alias("label"),
        quarter_label_to_date(F.col("text")).alias("date"),
    )


def quarter_columns(cells: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Quarter columns of survey sheets: (source, sheet, col, date).

    A column counts if its row-2 label names a quarter; a quarter repeated in a sheet counts at
    its leftmost column only.
    """
    return (
        quarter_header_cells(cells, sheets)
        .filter(F.col("date").isNotNull())
        .groupBy("source", "sheet", "date")
        .agg(F.min("col").alias("col"))
    )


def extract_quarterly(
    cells: DataFrame,
    sheet: str,
    key_names: Sequence[str],
    positions: Sequence[Position],
    metrics: Sequence[str],
    rule: str = "raw",
    keep_empty: bool = True,
    header_row: int = L.QUARTER_HEADER_ROW,
    first_col: int = L.FIRST_QUARTER_COL,
    last_col: int = L.LAST_QUARTER_COL,
) -> DataFrame:
    """Panel of one survey sheet: (source, *key_names, date, *metrics).

    One scan reads the header row and the layout rows of the sheet.  A header cell fans out to
    one marker per layout entity carrying the column's quarter date; a value cell becomes one
    row of its entity and measure.  One ``groupBy`` over (source, entity, col) then yields the
    panel rows, with narrow aggregates that stay in generated code and collapse repeated copies
    of a cell map-side.  The result is redistributed by source only: a source has at most one
    row per entity and header column, so partitions are bounded, and the leftmost-column rule
    for repeated quarters and every later window keyed by source reuse that partitioning.

    ``keep_empty`` gives one row per source, entity and quarter column even when its cells are
    missing (values null).  Otherwise a row needs a usable value of its single metric.

    Quarter labels are looked for in ``header_row`` from ``first_col`` to ``last_col``.  Raise
    ``last_col`` when newer workbooks have more quarters than the default covers.
    """
    rows = sorted({p.row for p in positions})
    value = NUMBER_RULES[rule](F.col("number"), F.col("text"))
    is_header = F.col("row") == header_row
    markers = F.transform(
        _key_array(positions, key_names) if key_names else F.array(F.struct(F.lit(None).alias("_none"))),
        lambda k: F.struct(
            *[k[n].alias(n) for n in key_names], F.lit(None).cast("string").alias("metric"),
            F.lit(None).cast("double").alias("value"), quarter_label_to_date(F.col("text")).alias("date"),
        ),
    )
    pos = F.try_element_at(_position_map(positions, key_names), F.col("row"))
    cell_row = F.array(F.struct(
        *[pos[n].alias(n) for n in key_names], pos["metric"].alias("metric"), value.alias("value"),
        F.lit(None).cast("date").alias("date"),
    ))
    tagged = (
        cells.filter(
            (F.col("sheet") == sheet)
            & F.col("row").isin([header_row, *rows])
            & F.col("col").between(first_col, last_col)
        )
        .select("source", "col", F.explode(F.when(is_header, markers).otherwise(cell_row)).alias("t"))
        .select("source", "col", "t.*")
    )
    grouped = (
        tagged.groupBy("source", *key_names, "col")
        .agg(
            F.max("date").alias("date"),
            *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics],
        )
        .filter(F.col("date").isNotNull())
        .repartition("source")
    )
    leftmost = F.min("col").over(Window.partitionBy("source", *key_names, "date"))
    out = grouped.withColumn("_leftmost", leftmost).filter(F.col("col") == F.col("_leftmost"))
    if not keep_empty:
        out = out.filter(F.col(metrics[0]).isNotNull())
    return out.select("source", *key_names, "date", *metrics)


def _section_of_row() -> Column:
    """The section of the regional output sheet whose year header is in the cell's row, or null."""
    headers = F.create_map(*[F.lit(x) for metric, row in L.GDP_SECTION_ROWS.items() for x in (row, metric)])
    return F.try_element_at(headers, F.col("row"))


def year_columns(cells: DataFrame, last_year_col: int = L.LAST_YEAR_COL) -> DataFrame:
    """Year columns of each section of regional output sheets: (source, metric, col, year)."""
    return (
        cells.filter(
            (F.col("sheet") == L.GDP_SHEET)
            & F.col("row").isin(list(L.GDP_SECTION_ROWS.values()))
            & F.col("col").between(L.FIRST_YEAR_COL, last_year_col)
        )
        .select("source", _section_of_row().alias("metric"), "col", whole_number_year(F.col("number"), F.col("text")).alias("year"))
        .filter(F.col("year").isNotNull())
        .groupBy("source", "metric", "col")
        .agg(F.max("year").alias("year"))
    )


def gdp_positions() -> list[Position]:
    out = []
    for metric, header in L.GDP_SECTION_ROWS.items():
        for i, province in enumerate(L.PROVINCES):
            out.append(Position(header + 1 + i, (province,), metric))
    return out


def extract_yearly_long(cells: DataFrame, last_year_col: int = L.LAST_YEAR_COL) -> DataFrame:
    """Every regional output value in long form: (source, metric, province, year, col, value).

    One row per source, section, province and year column, even when the cell is missing.  As in
    :func:`extract_quarterly`, one scan reads headers and values, and a header cell fans out to one marker
    for each province of its section.
    """
    positions = gdp_positions()
    section, pos = _section_of_row(), F.try_element_at(_position_map(positions, ["province"]), F.col("row"))
    year = whole_number_year(F.col("number"), F.col("text"))
    entry = lambda metric, province, year, value: F.struct(
        metric.alias("metric"), province.alias("province"), year.cast("int").alias("year"), value.cast("double").alias("value"))
    markers = F.transform(F.array(*[F.lit(p) for p in L.PROVINCES]), lambda p: entry(section, p, year, F.lit(None)))
    value = F.array(entry(pos["metric"], pos["province"], F.lit(None), F.col("number")))
    return (
        cells.filter(
            (F.col("sheet") == L.GDP_SHEET)
            & F.col("row").isin(sorted({*L.GDP_SECTION_ROWS.values(), *(p.row for p in positions)}))
            & F.col("col").between(L.FIRST_YEAR_COL, last_year_col)
        )
        .select("source", "col", F.explode(F.when(section.isNotNull(), markers).otherwise(value)).alias("t"))
        .groupBy("source", "t.metric", "t.province", "col")
        .agg(F.max("t.year").alias("year"), F.max("t.value").alias("value"))
        .filter(F.col("year").isNotNull())
        .select("source", "metric", "province", "year", "col", "value")
    )
