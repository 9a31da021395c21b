"""Student-t quantiles for prediction bands, as a Spark column expression.

Spark SQL has no t-distribution function.  For an integer number of degrees of freedom nu the
central probability A(t) = P(-t < T < t) has a finite closed form in theta = atan(t / sqrt(nu))
(Abramowitz and Stegun 26.7.3 and 26.7.4):

* nu even:  A = sin(theta) * sum_{k=0}^{(nu-2)/2} u_k,  u_0 = 1,
            u_k = u_{k-1} * (2k - 1) / (2k) * cos(theta)^2
* nu odd:   A = 2/pi * (theta + sin(theta) * sum_{k=0}^{(nu-3)/2} v_k),  v_0 = cos(theta),
            v_k = v_{k-1} * (2k) / (2k + 1) * cos(theta)^2      (the sum is empty for nu = 1)

A is increasing in theta on [0, pi/2), so the quantile follows from bisection on theta.  Both
loops run as higher-order SQL functions inside the JVM; the cost grows with nu, so callers
evaluate it once per distinct nu rather than once per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BISECTION_STEPS = 64


def _central_probability(theta: Column, nu: Column) -> Column:
    cos2 = F.pow(F.cos(theta), 2)
    even = (nu % 2) == 0
    last_k = F.when(even, (nu - 2) / 2).otherwise((nu - 3) / 2).cast("int")
    first_term = F.when(even, F.lit(1.0)).otherwise(F.cos(theta))
    ks = F.filter(F.sequence(F.lit(1), F.greatest(last_k, F.lit(1))), lambda k: k <= last_k)
    init = F.struct(
        F.when(last_k >= 0, first_term).otherwise(F.lit(0.0)).alias("term"),
        F.when(last_k >= 0, first_term).otherwise(F.lit(0.0)).alias("total"),
    )

    def step(acc, k):
        ratio = F.when(even, (2 * k - 1) / (2 * k)).otherwise((2 * k) / (2 * k + 1))
        term = acc["term"] * ratio * cos2
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    series = F.aggregate(ks, init, step, lambda acc: acc["total"])
    return F.when(even, F.sin(theta) * series).otherwise(
        F.lit(2.0 / math.pi) * (theta + F.sin(theta) * series)
    )


def student_t_quantile(probability: float, nu: Column) -> Column:
    """Upper quantile t with P(T <= t) = probability, for probability in (0.5, 1) and integer nu >= 1.

    Null for nu < 1 or null nu.
    """
    central = 2.0 * probability - 1.0
    nu_d = nu.cast("int")
    init = F.struct(F.lit(0.0).alias("lo"), F.lit(math.pi / 2).alias("hi"))

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        below = _central_probability(mid, nu_d) < F.lit(central)
        return F.when(below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    theta = F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_STEPS)),
        init,
        step,
        lambda acc: (acc["lo"] + acc["hi"]) / 2,
    )
    return F.when(nu_d >= 1, F.sqrt(nu_d.cast("double")) * F.tan(theta))


def student_t_quantile_scalar(probability: float, nu: int) -> float:
    """The same quantile computed in plain Python, used to tabulate values for SQL checks."""
    central = 2.0 * probability - 1.0

    def a(theta: float) -> float:
        c2 = math.cos(theta) ** 2
        if nu % 2 == 0:
            term = total = 1.0
            for k in range(1, (nu - 2) // 2 + 1):
                term = term * ((2 * k - 1) / (2 * k)) * c2
                total += term
            return math.sin(theta) * total
        last = (nu - 3) // 2
        total = 0.0
        if last >= 0:
            term = total = math.cos(theta)
            for k in range(1, last + 1):
                term = term * ((2 * k) / (2 * k + 1)) * c2
                total += term
        return 2.0 / math.pi * (theta + math.sin(theta) * total)

    lo, hi = 0.0, math.pi / 2
    for _ in range(BISECTION_STEPS):
        mid = (lo + hi) / 2
        if a(mid) < central:
            lo = mid
        else:
            hi = mid
    return math.sqrt(nu) * math.tan((lo + hi) / 2)
