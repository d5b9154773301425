"""Normal-distribution tail and the two-proportion z-test, as column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 26.2.17: upper tail Q(z) = phi(z) * t * (b1 + t(b2 + t(b3 + t(b4 + t b5)))),
# t = 1 / (1 + p z), absolute error below 7.5e-8 for z >= 0.
AS_P = 0.2316419
AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
INV_SQRT_2PI = 0.3989422804014327


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_upper_tail(z: Column | str) -> Column:
    """P(Z > z) for the standard normal distribution."""
    z = _col(z).cast("double")
    a = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * a)
    b1, b2, b3, b4, b5 = (F.lit(b) for b in AS_B)
    poly = t * (b1 + t * (b2 + t * (b3 + t * (b4 + t * b5))))
    q = F.lit(INV_SQRT_2PI) * F.exp(-a * a / F.lit(2.0)) * poly
    return F.when(z >= 0, q).otherwise(F.lit(1.0) - q)


def two_sided_p(z: Column | str) -> Column:
    """2 (1 - Phi(|z|))."""
    return F.lit(2.0) * normal_upper_tail(F.abs(_col(z)))


def two_proportion_columns(x1: str, n1: str, x2: str, n2: str, alpha: float = 0.05) -> dict[str, Column]:
    """Pooled two-proportion z-test: rates, pooled rate, standard error, z, two-sided p-value and decision.

    Rates are null when their count of trials is 0; se, z, p_value and reject are null when se is 0 or undefined.
    """
    cx1, cn1, cx2, cn2 = (F.col(c).cast("double") for c in (x1, n1, x2, n2))
    p1 = F.try_divide(cx1, cn1)
    p2 = F.try_divide(cx2, cn2)
    pooled = F.try_divide(cx1 + cx2, cn1 + cn2)
    var = pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), cn1) + F.try_divide(F.lit(1.0), cn2))
    se = F.when(var > 0, F.sqrt(var))
    z = F.try_divide(p1 - p2, se)
    p_value = two_sided_p(z)
    return {
        "p1": p1,
        "p2": p2,
        "p_pooled": pooled,
        "se": se,
        "z": z,
        "p_value": p_value,
        "reject": F.when(p_value.isNotNull(), p_value < F.lit(alpha)),
    }
