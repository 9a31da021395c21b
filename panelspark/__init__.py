"""panelspark: quarterly labour-market panels, regional output and trend forecasts on Spark.

Statistical agencies publish quarterly labour-force survey workbooks and yearly regional output
(GDP) workbooks as cross-tab sheets: periods run across the top, entities and measures down the
side.  panelspark turns a table of decoded workbook cells into tidy fact tables, derives period
changes, shares, ranks and annual roll-ups, fits a linear trend with prediction bands to every
series, and serves the reporting measures of a dashboard over those facts.

Every operator is a function from DataFrame to DataFrame, so jobs compose lazily and Catalyst
plans them as a whole.  Layout of the sheets (which row holds which entity and measure) is data,
kept in :mod:`panelspark.operators.layouts`.

Package map:

* ``functions``  column expressions: quarter labels, calendar columns, number parsing, rounding,
  the Student-t quantile.
* ``sources``    table readers, CSV sinks, workbook decoding and boundary documents.
* ``operators``  extraction, fact builders, panel windows, trend fits, releases, data quality
  and dashboard measures.
* ``plans``      runnable jobs of ``(spark, tables_dir)`` that read the input tables and return a
  result DataFrame; some also write fact tables.
* ``streaming``  incremental and streaming maintenance of the panels.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
