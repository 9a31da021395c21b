"""Column expressions on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelspark.functions.numbers import clip, cleaned_number, round_half_even, strict_number, whole_number_year
from panelspark.functions.periods import quarter_label_to_date
from panelspark.functions.stats import student_t_quantile, student_t_quantile_scalar
from panelspark.operators.forecast import trend_direction


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_quarter_labels(spark):
    labels = [
        " Jul-Sep 2012 ", "Jan-Mar 2020*", "Oct-Dec 2008", "jan-mar 2020", "x Jan-Mar 2020",
        "Jan-Mar  2020", "Jan-Mar 2020", " Apr-Jun 2015", None, "Apr-Jun 20", "",
    ]
    got = [r.d for r in _one_col(spark, labels, "t string").select(quarter_label_to_date(F.col("t")).alias("d")).collect()]
    assert got == [
        dt.date(2012, 7, 1), dt.date(2020, 1, 1), dt.date(2008, 10, 1), None, None,
        None, None, dt.date(2015, 4, 1), None, None, None,
    ]


def test_number_rules(spark):
    texts = ["1 234.5", "1e3", "-", " -", "", ".", "1,5", "1d", " 12.5 ", "x", "..", "+2", ".5", "nan", "inf", "1_000", None]
    df = _one_col(spark, texts, "t string").select(
        cleaned_number(F.lit(None).cast("double"), F.col("t")).alias("c"),
        strict_number(F.lit(None).cast("double"), F.col("t")).alias("s"),
    )
    rows = [(r.c, r.s) for r in df.collect()]
    assert rows == [
        (1234.5, None), (1000.0, 1000.0), (None, None), (None, None), (None, None), (None, None), (None, None),
        (None, None), (12.5, 12.5), (None, None), (None, None), (2.0, 2.0), (0.5, 0.5), (None, None),
        (None, None), (None, None), (None, None),
    ]


def test_numeric_cell_wins_over_rules(spark):
    df = spark.createDataFrame([(3.5, None)], "n double, t string")
    r = df.select(cleaned_number(F.col("n"), F.col("t")).alias("c"), strict_number(F.col("n"), F.col("t")).alias("s")).first()
    assert (r.c, r.s) == (3.5, 3.5)


def test_year_headers(spark):
    df = spark.createDataFrame(
        [(2019.0, None), (2019.5, None), (None, " 2019"), (None, "2019 "), (None, "20x9"), (None, None)],
        "n double, t string",
    )
    got = [r.y for r in df.select(whole_number_year(F.col("n"), F.col("t")).alias("y")).collect()]
    assert got == [2019, None, 2019, 2019, None, None]


def test_round_half_even_scaled(spark):
    values = [2.675, 2.665, 0.125, 1.005, 0.285, -0.004]
    got = [r.r for r in _one_col(spark, values, "x double").select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    assert got == [2.68, 2.66, 0.12, 1.0, 0.28, 0.0]
    assert math.copysign(1.0, got[-1]) == 1.0


def test_clip(spark):
    got = [r.c for r in _one_col(spark, [None, -1.0, 101.0, 50.0], "x double").select(clip(F.col("x")).alias("c")).collect()]
    assert got == [None, 0.0, 100.0, 50.0]


def test_direction_thresholds(spark):
    got = [
        r.d for r in _one_col(spark, [0.3, -0.3, 0.3001, -0.3001, 0.0], "x double")
        .select(trend_direction(F.col("x")).alias("d")).collect()
    ]
    assert got == ["Stable", "Stable", "Worsening", "Improving", "Stable"]


@pytest.mark.parametrize(
    "nu,expected", [(6, 2.44691185), (10, 2.22813885), (21, 2.07961384), (43, 2.01669220), (100, 1.98397152)]
)
def test_student_t_quantiles(spark, nu, expected):
    got = spark.range(1).select(student_t_quantile(0.975, F.lit(nu)).alias("t")).first().t
    assert got == pytest.approx(expected, abs=1e-8)
    assert student_t_quantile_scalar(0.975, nu) == pytest.approx(got, rel=1e-14)


def test_student_t_small_and_invalid(spark):
    df = _one_col(spark, [1, 2, 0, None], "nu int").select(student_t_quantile(0.975, F.col("nu")).alias("t"))
    got = [r.t for r in df.collect()]
    assert got[0] == pytest.approx(12.7062047, abs=1e-6)
    assert got[1] == pytest.approx(4.30265273, abs=1e-7)
    assert got[2] is None and got[3] is None
