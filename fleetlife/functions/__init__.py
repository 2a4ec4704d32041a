"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from fleetlife.functions.columns import (
    clip,
    finite_double,
    health_status,
    integer_or_null,
    nan_to_null,
    residual,
    round_half_even,
    strip_line,
)

__all__ = [
    "clip",
    "finite_double",
    "health_status",
    "integer_or_null",
    "nan_to_null",
    "residual",
    "round_half_even",
    "strip_line",
]
