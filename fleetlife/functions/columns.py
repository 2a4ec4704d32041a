"""Scalar column expressions: clipping, status grading, rounding and text cleaning.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation and keep NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlife import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so min, max and averages never turn into NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clip(c, lower=None, upper=None) -> Column:
    """Clip to [lower, upper]; either bound may be None. NULL stays NULL.

    `least`/`greatest` would skip NULL and turn a missing value into a bound,
    so the clip is written with `when`.
    """
    c = _col(c)
    out = c
    if lower is not None and upper is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).when(c > F.lit(upper), F.lit(upper)).otherwise(c)
    elif lower is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).otherwise(c)
    elif upper is not None:
        out = F.when(c > F.lit(upper), F.lit(upper)).otherwise(c)
    return out


def health_status(c, critical=config.CRITICAL_RUL, warning=config.WARNING_RUL) -> Column:
    """CRITICAL up to `critical`, WARNING up to `warning`, else NORMAL; NULL for NULL.

    Both thresholds are inclusive and apply to the unrounded prediction.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c <= F.lit(float(critical)), F.lit("CRITICAL"))
        .when(c <= F.lit(float(warning)), F.lit("WARNING"))
        .otherwise(F.lit("NORMAL"))
    )


def round_half_even(c, decimals: int = 2) -> Column:
    """Round like NumPy: half to even on the scaled binary value (0.125 -> 0.12).

    Spark's `round` rounds half up and `bround` works on the decimal text,
    so 1.015 would become 1.02; `rint(x * 10^d) / 10^d` matches NumPy.
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def residual(actual="actual_rul", predicted="predicted_rul") -> Column:
    """Actual minus predicted: positive means the model underestimated life."""
    return _col(actual).cast("double") - _col(predicted).cast("double")


def strip_line(c) -> Column:
    """Drop a trailing carriage return and surrounding white space of a text line."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def integer_or_null(c, dtype: str = "int") -> Column:
    """An optionally signed integer literal cast to `dtype`; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast(dtype))


def finite_double(c) -> Column:
    """A finite decimal number as double; NaN, infinities and non-numbers are NULL.

    The pattern keeps out type suffixes such as `1.5d`, which a cast accepts.
    """
    c = _col(c)
    d = F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)
