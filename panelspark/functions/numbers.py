"""Reading numbers out of workbook cells, clipping and rounding, as column expressions.

A workbook cell holds either a number or a text.  The survey sheets use three policies:

* raw      the cell's number; a text cell (including '.') reads as null.
* cleaned  a text cell has every space (U+0020) removed and is read if the rest is a plain decimal
           number, so ``'1 234.5'`` is 1234.5 while ``'-'``, ``'.'``, ``'1,5'`` and ``'1d'`` are not.
* strict   a text cell is read, ignoring outer white space, only if it is a plain decimal number.

A plain decimal number is an optional sign, digits with an optional fraction (or a fraction
alone) and an optional exponent.  ``'nan'``, ``'inf'``, ``'1_000'`` and commas are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.periods import WHITE_SPACE_CLASS

# Optional sign, digits with optional fraction or a fraction alone, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Whole-number year header text: digits only.
DIGITS_PATTERN = r"^[0-9]+\z"


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing white space (ASCII white space and no-break space)."""
    return F.regexp_replace(text, "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + r"+\z", "")


def _plain_number(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def raw_number(number: Column, text: Column | None = None) -> Column:
    """The cell's number; text cells read as null."""
    return number


def cleaned_number(number: Column, text: Column) -> Column:
    """The cell's number, else its text with every space removed if that is a plain number."""
    return F.coalesce(number, _plain_number(F.regexp_replace(text, " ", "")))


def strict_number(number: Column, text: Column) -> Column:
    """The cell's number, else its text without outer white space if that is a plain number."""
    return F.coalesce(number, _plain_number(strip_outer_space(text)))


def cleaned_text_number(text: Column) -> Column:
    """Cleaned rule applied to a text alone."""
    return _plain_number(F.regexp_replace(text, " ", ""))


def strict_text_number(text: Column) -> Column:
    """Strict rule applied to a text alone."""
    return _plain_number(strip_outer_space(text))


def whole_number_year(number: Column, text: Column) -> Column:
    """A year header: a number without fraction, or digits-only text after outer white space."""
    from_number = F.when(number == F.floor(number), number.try_cast("int"))
    stripped = strip_outer_space(text)
    from_text = F.when(stripped.rlike(DIGITS_PATTERN), stripped.try_cast("int"))
    return F.coalesce(from_number, from_text)


NUMBER_RULES = {"raw": raw_number, "cleaned": cleaned_number, "strict": strict_number}


def clip(x: Column, low: float = 0.0, high: float | None = 100.0) -> Column:
    """Bound to [low, high] (no upper bound when high is None); null stays null."""
    bounded = F.when(x < low, F.lit(low))
    if high is not None:
        bounded = bounded.when(x > high, F.lit(high))
    return bounded.otherwise(x)


def round_half_even(x: Column, places: int) -> Column:
    """Round the scaled double to the nearest integer, ties to even, then scale back.

    This is ``rint(x * 10**d) / 10**d``; adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
