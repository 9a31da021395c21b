"""Per-series linear trends, prediction bands, scenario projections and trend summaries.

Every series is fitted at once by one grouped aggregate: Spark's ``regr_*`` aggregates give the
least-squares slope, intercept, R-squared and the centred moments, with partial aggregation, so
nothing loops over series and no series is collected.  ``x`` is the number of days since the
series' first date and ``y`` the measured value.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numbers import clip, round_half_even
from panelspark.functions.periods import quarter_index, with_calendar
from panelspark.functions.stats import student_t_quantile

MIN_YEAR = 2015
MIN_POINTS = 8
STEPS = 8
DAYS_PER_STEP = 91
SUMMARY_HORIZON_DAYS = 728
DIRECTION_THRESHOLD = 0.3
CONFIDENCE = 0.975

# Projection scenarios: name, shift of the rate per step as a multiple of |slope per quarter|,
# and the multiple of the prediction half-width used for the band.
SCENARIOS = [("Baseline", 0.0, 1.0), ("Optimistic", -0.2, 0.7), ("Pessimistic", 0.3, 1.3)]

FIT_COLUMNS = [
    "n", "first_date", "last_date", "last_value", "slope_per_day", "intercept", "r_squared",
    "sse", "residual_se", "mean_x", "sxx",
]


def fit_trends(
    panel: DataFrame,
    keys: Sequence[str],
    value_col: str,
    date_col: str = "date",
    min_year: int = MIN_YEAR,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Least-squares line per series: keys, FIT_COLUMNS, ``last_x`` and ``mean_value``.

    Observations are rows from ``min_year`` on with a non-null value; series with fewer than
    ``min_points`` observations are left out.  The window that finds each series' first date and
    the aggregate share one partitioning by the series keys.
    """
    y = F.col(value_col).cast("double")
    obs = panel.filter((F.year(F.col(date_col)) >= min_year) & y.isNotNull()).select(
        *keys, F.col(date_col).alias("_date"), y.alias("_y")
    )
    obs = obs.withColumn(
        "_x", F.datediff("_date", F.min("_date").over(Window.partitionBy(*keys))).cast("double")
    )
    x, yv = F.col("_x"), F.col("_y")
    fit = (
        obs.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_date").alias("first_date"),
            F.max("_date").alias("last_date"),
            F.max_by("_y", "_date").alias("last_value"),
            F.regr_slope(yv, x).alias("slope_per_day"),
            F.regr_intercept(yv, x).alias("intercept"),
            F.regr_r2(yv, x).alias("r_squared"),
            F.regr_sxx(yv, x).alias("sxx"),
            F.regr_syy(yv, x).alias("_syy"),
            F.regr_sxy(yv, x).alias("_sxy"),
            F.regr_avgx(yv, x).alias("mean_x"),
            F.max("_x").alias("last_x"),
            F.avg("_y").alias("mean_value"),
        )
        .filter(F.col("n") >= min_points)
    )
    sse = F.greatest(
        F.lit(0.0), F.col("_syy") - F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("sxx"))
    )
    return (
        fit.withColumn("sse", sse)
        .withColumn("residual_se", F.sqrt(F.col("sse") / (F.col("n") - 2)))
        .select(*keys, *FIT_COLUMNS, "last_x", "mean_value")
    )


def with_t_quantile(fit: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Attach ``t``, the Student-t quantile at n - 2 degrees of freedom.

    The quantile is evaluated once per distinct series length.  That table has at most one row
    per distinct observation count, which is bounded by the number of distinct quarters in the
    panel, so broadcasting it is safe at any data size.
    """
    lengths = fit.select("n").distinct().withColumn("t", student_t_quantile(confidence, F.col("n") - 2))
    return fit.join(F.broadcast(lengths), "n")


def with_scenarios(
    steps: DataFrame,
    scenarios=SCENARIOS,
    confidence: float = CONFIDENCE,
    bounds: tuple[float, float | None] = (0.0, 100.0),
    name: str = "projected_rate",
) -> DataFrame:
    """Scenario projections with 95% prediction bands for fitted series with a ``step`` ahead.

    ``bounds`` is the clipping range (a rate in percent by default; no upper bound for counts)
    and ``name`` the name of the projected column (bands are ``<name>_upper`` / ``<name>_lower``).

    At step i the line is evaluated at x0 = last_x + 91 i and clipped to [0, 100].  A scenario
    (k, m) shifts it by k |slope per quarter| i, clipped again, and spans m times the prediction
    half-width t s sqrt(1 + 1/n + (x0 - mean_x)^2 / Sxx), each bound clipped.  Values are
    rounded to 2 places last.
    """
    scenario_rows = F.array(
        *[F.struct(F.lit(n).alias("scenario"), F.lit(k).alias("k"), F.lit(m).alias("m")) for n, k, m in scenarios]
    )
    g = with_t_quantile(steps, confidence).withColumn("sc", F.explode(scenario_rows))
    i = F.col("step")
    x0 = F.col("last_x") + F.lit(float(DAYS_PER_STEP)) * i
    dx = x0 - F.col("mean_x")
    margin = (
        F.col("t") * F.col("residual_se")
        * F.sqrt(F.lit(1.0) + F.lit(1.0) / F.col("n") + dx * dx / F.col("sxx"))
    )
    low, high = bounds
    point = clip(F.col("intercept") + F.col("slope_per_day") * x0, low, high)
    slope_q = F.col("slope_per_day") * F.lit(float(DAYS_PER_STEP))
    value = clip(point + F.col("sc.k") * F.abs(slope_q) * i, low, high)
    upper = clip(F.col("_v") + F.col("sc.m") * F.col("_margin"), low, high)
    lower = clip(F.col("_v") - F.col("sc.m") * F.col("_margin"), low, high)
    return (
        g.withColumn("_v", value)
        .withColumn("_margin", margin)
        .withColumn(f"{name}_upper", round_half_even(upper, 2))
        .withColumn(f"{name}_lower", round_half_even(lower, 2))
        .withColumn(name, round_half_even(F.col("_v"), 2))
        .withColumn("scenario", F.col("sc.scenario"))
    )


def project(
    fit: DataFrame,
    keys: Sequence[str],
    steps: int = STEPS,
    scenarios=SCENARIOS,
    confidence: float = CONFIDENCE,
    with_step: bool = False,
    bounds: tuple[float, float | None] = (0.0, 100.0),
    name: str = "projected_rate",
) -> DataFrame:
    """Projections one to ``steps`` quarters after each series' last date, by the rules of
    :func:`with_scenarios`: one row per series, step and scenario."""
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    out = with_scenarios(ahead, scenarios, confidence, bounds, name).withColumn(
        "date", F.add_months(F.col("last_date"), F.col("step") * 3)
    ).withColumn("is_projection", F.lit(True))
    return with_calendar(out).select(
        *keys, "date", "year", "quarter", "quarter_label", name, f"{name}_upper",
        f"{name}_lower", "is_projection", "scenario", *(["step"] if with_step else []),
    )


def common_quarter_outlook(fit: DataFrame, keys: Sequence[str], latest: dt.date, horizon: int = STEPS) -> DataFrame:
    """Every series projected to one quarter, ``horizon`` quarters after ``latest``, and ranked there.

    ``latest`` is the latest last date of all series, so a series whose data ends earlier is projected
    over more steps.  ``position`` counts the higher rates of all series in a scenario, plus 1.  Rates are
    percentages with two places, so a scenario has at most 10,001 different ones: their counts are a
    small table, and no task ever sorts all series.
    """
    target = F.add_months(F.lit(latest), 3 * horizon)
    ahead = fit.withColumn("target_date", target).withColumn("step", quarter_index(target) - quarter_index(F.col("last_date")))
    rates = with_scenarios(ahead)
    higher = Window.partitionBy("scenario").orderBy(F.col("projected_rate").desc()).rowsBetween(Window.unboundedPreceding, -1)
    positions = rates.groupBy("scenario", "projected_rate").count().select(
        "scenario", "projected_rate", (F.coalesce(F.sum("count").over(higher), F.lit(0)) + 1).cast("int").alias("position")
    )
    return rates.join(F.broadcast(positions), ["scenario", "projected_rate"]).select(
        *keys, "scenario", "last_date", "target_date", "step", "projected_rate", "projected_rate_upper",
        "projected_rate_lower", "position",
    )


def sector_trend_outlook(fit: DataFrame) -> DataFrame:
    """Worsening and improving sectors of each province, strongest trend first.

    The trend is the sector's change in employment per quarter relative to its mean employment in the
    fitted rows, in percent.  Sectors without a trend or with a mean of 0 are left out.
    """
    slope = F.col("slope_per_day") * F.lit(float(DAYS_PER_STEP))
    strongest = Window.partitionBy("source", "province", "outlook").orderBy(F.abs("relative_slope_pct").desc(), "sector")
    return (
        fit.withColumn("slope_per_quarter", slope)
        .withColumn("relative_slope_pct", F.lit(100.0) * F.try_divide(F.col("slope_per_quarter"), F.col("mean_value")))
        .filter(F.col("relative_slope_pct") != 0)
        .withColumn("outlook", F.when(F.col("relative_slope_pct") < 0, F.lit("Worsening")).otherwise(F.lit("Improving")))
        .select(
            "source", "province", "sector", "outlook", F.row_number().over(strongest).alias("position"),
            F.col("mean_value").alias("mean_employed"), "slope_per_quarter", "relative_slope_pct", "r_squared",
        )
    )


def trend_breaks(panel: DataFrame, keys: Sequence[str], value_col: str = "unemployment_rate", min_points: int = MIN_POINTS) -> DataFrame:
    """The date where two lines, one before it and one from it on, fit each series best.

    Each side needs ``min_points`` values.  ``f_value`` compares both lines with a single one.  The later
    line gives the direction and the rate two years after the last value.  Series without a possible
    break, or with equal values only, have no row.
    """
    y, x, whole = F.col("_y"), F.col("_x"), Window.partitionBy(*keys)
    first_n = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    last_n = whole.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def line(w) -> Column:
        sxx, sxy = F.regr_sxx(y, x).over(w), F.regr_sxy(y, x).over(w)
        return F.struct(
            F.count(y).over(w).alias("n"), F.regr_slope(y, x).over(w).alias("slope"), F.regr_intercept(y, x).over(w).alias("intercept"),
            F.greatest(F.lit(0.0), F.regr_syy(y, x).over(w) - F.try_divide(sxy * sxy, sxx)).alias("sse"),
        )

    series = panel.filter(F.col(value_col).isNotNull()).select(*keys, "date", F.col(value_col).alias("_y")).withColumn(
        "_x", F.datediff("date", F.min("date").over(whole)).cast("double")
    )
    lines = series.select(
        *keys, "date", line(first_n).alias("before"), line(last_n).alias("after"), line(whole).alias("one"),
        F.max("_x").over(whole).alias("last_x"), (F.max("_y").over(whole) > F.min("_y").over(whole)).alias("varies"),
    ).filter((F.col("before.n") >= min_points) & (F.col("after.n") >= min_points) & F.col("varies"))
    best = lines.groupBy(*keys).agg(F.min(F.struct(
        (F.col("before.sse") + F.col("after.sse")).alias("sse"), "date", "before", "after", "one", "last_x")).alias("b"))
    n, both = F.col("b.one.n"), F.col("b.sse")
    after = F.col("b.after.slope") * F.lit(float(DAYS_PER_STEP))
    return best.select(
        *keys, n.alias("n"), F.col("b.date").alias("break_date"),
        (F.col("b.before.slope") * F.lit(float(DAYS_PER_STEP))).alias("slope_before"), after.alias("slope_after"),
        F.try_divide((F.col("b.one.sse") - both) / 2, both / (n - 4)).alias("f_value"),
        trend_direction(after).alias("trend_direction"),
        clip(F.col("b.after.intercept") + F.col("b.after.slope") * (F.col("b.last_x") + F.lit(float(SUMMARY_HORIZON_DAYS)))).alias("projected_rate_2yrs"),
    )


def trend_direction(slope_q):
    """'Improving' below -0.3 pp per quarter, 'Worsening' above 0.3, else 'Stable'."""
    return (
        F.when(slope_q < -DIRECTION_THRESHOLD, F.lit("Improving"))
        .when(slope_q > DIRECTION_THRESHOLD, F.lit("Worsening"))
        .otherwise(F.lit("Stable"))
    )


def summarise(fit: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trend summary per series: current rate, two-year projection and change, direction, fit.

    The projection evaluates the line 728 days after the last observation and clips it; the
    change compares it with the last observed value before either is rounded.
    """
    slope_q = F.col("slope_per_day") * F.lit(float(DAYS_PER_STEP))
    projected = clip(F.col("intercept") + F.col("slope_per_day") * (F.col("last_x") + F.lit(float(SUMMARY_HORIZON_DAYS))))
    return fit.select(
        *keys,
        round_half_even(F.col("last_value"), 1).alias("current_rate"),
        round_half_even(projected, 1).alias("projected_rate_2yrs"),
        round_half_even(projected - F.col("last_value"), 1).alias("change_in_2yrs"),
        trend_direction(slope_q).alias("trend_direction"),
        round_half_even(slope_q, 3).alias("slope_per_quarter_pp"),
        round_half_even(F.col("r_squared"), 3).alias("r_squared"),
        F.col("n").cast("int").alias("data_points_used"),
    )


def unemployment_fit(labour: DataFrame, keys=("source", "province")) -> DataFrame:
    """Trend of the unemployment rate per series of a labour panel."""
    return fit_trends(labour, list(keys), "unemployment_rate")


def projections(labour: DataFrame, keys=("source", "province"), steps: int = STEPS, with_step: bool = False) -> DataFrame:
    return project(unemployment_fit(labour, keys), list(keys), steps=steps, with_step=with_step)


def trend_summary(labour: DataFrame, keys=("source", "province")) -> DataFrame:
    return summarise(unemployment_fit(labour, keys), list(keys))


def long_metrics(panel: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot measure columns into (keys, date, metric, value)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return panel.select(*keys, "date", F.explode(pairs).alias("mv")).select(
        *keys, "date", F.col("mv.metric").alias("metric"), F.col("mv.value").alias("value")
    )


def employment_projections(labour: DataFrame, keys=("source", "province"), steps: int = STEPS) -> DataFrame:
    """Province employment (thousands) projected like the rate: same fit window, steps, bands and
    scenarios, bounded below by zero only."""
    fit = fit_trends(labour, list(keys), "employed")
    return project(fit, list(keys), steps, bounds=(0.0, None), name="projected_employed")
