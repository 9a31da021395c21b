"""Quarter labels, calendar columns and quarter arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed as outer white space: ASCII white space and the no-break space.
WHITE_SPACE_CLASS = r"[ \t\n\x0B\f\r\x{00A0}]"

# A survey header label: after leading white space, a quarter name, exactly one space and a
# four-digit year.  The match is case-sensitive and anything may follow (such as a trailing '*').
QUARTER_LABEL_PATTERN = WHITE_SPACE_CLASS + r"*(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) ([0-9]{4})"

# First month of each quarter name used in survey headers.
QUARTER_START_MONTH = {"Jan-Mar": 1, "Apr-Jun": 4, "Jul-Sep": 7, "Oct-Dec": 10}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def quarter_label_to_date(label: Column) -> Column:
    """First day of the quarter named by a survey header label, or null.

    ``' Jul-Sep 2012 '`` and ``'Jan-Mar 2020*'`` give 2012-07-01 and 2020-01-01, while
    ``'jan-mar 2020'``, ``'x Jan-Mar 2020'``, two inner spaces or a no-break space give null.
    """
    pattern = "^" + QUARTER_LABEL_PATTERN
    period = F.regexp_extract(label, pattern, 1)
    year = F.regexp_extract(label, pattern, 2)
    month = F.try_element_at(_literal_map(QUARTER_START_MONTH), period)
    return F.when(period != "", F.make_date(year.cast("int"), month, F.lit(1)))


def quarter_label(date: Column) -> Column:
    """Label such as ``'Q3 2012'``."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"), F.lit(" "), F.year(date).cast("string"))


def quarter_index(date: Column) -> Column:
    """Consecutive integer per calendar quarter (year * 4 + quarter - 1), for calendar lags."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_key(date: Column) -> Column:
    """Sortable reporting key year * 4 + quarter."""
    return F.year(date) * 4 + F.quarter(date)


def with_calendar(df, date_col: str = "date"):
    """Add ``year``, ``quarter`` and ``quarter_label`` for a quarter-start date column."""
    d = F.col(date_col)
    return (
        df.withColumn("year", F.year(d))
        .withColumn("quarter", F.quarter(d))
        .withColumn("quarter_label", quarter_label(d))
    )


def shift_quarters(date: Column, quarters: Column | int) -> Column:
    """Move a date by whole calendar quarters."""
    q = quarters if isinstance(quarters, Column) else F.lit(quarters)
    return F.add_months(date, q * 3)
