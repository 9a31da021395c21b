"""Seasonal adjustment of quarterly series with centred moving averages over calendar quarters."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.measures import calendar_lag


def seasonally_adjusted(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trend, seasonal effect and adjusted value of each series in ``keys``, ``date``, ``value``.

    The trend at a quarter is the mean over one year around it, the two outermost quarters at half
    weight; it is null unless all five quarters have a value.  A quarter of the year deviates from
    the trend by the mean of value - trend over all years.  Its seasonal effect is that deviation less
    the mean of the four, so the effects of a series add up to 0.  Without all four there is none.

    Every window is keyed by the series, so one exchange serves them all.
    """
    series = series.filter(F.col("value").isNotNull())
    y, quarter, whole = F.col("value"), F.quarter("date"), Window.partitionBy(*keys)
    far = [calendar_lag("value", keys, q) for q in (2, -2)]
    near = [calendar_lag("value", keys, q) for q in (1, -1)]
    out = series.withColumn("trend", (far[0] / 2 + near[0] + y + near[1] + far[1] / 2) / 4)
    deviation = [F.avg(F.when(quarter == q, y - F.col("trend"))).over(whole) for q in (1, 2, 3, 4)]
    out = out.withColumn("_by_quarter", F.array(*deviation))
    total = sum(F.col("_by_quarter")[q] for q in range(4))
    return (
        out.withColumn("seasonal_effect", F.col("_by_quarter")[quarter - 1] - total / 4)
        .withColumn("adjusted_value", y - F.col("seasonal_effect"))
        .withColumn("adjusted_change", F.col("adjusted_value") - calendar_lag("adjusted_value", keys, 1))
        .select(*keys, "date", "value", "trend", "seasonal_effect", "adjusted_value", "adjusted_change")
    )
