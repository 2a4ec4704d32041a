"""fleetlife: remaining-useful-life analytics for run-to-failure fleets on Spark.

The package turns delivered engine telemetry into curated per-cycle tables,
remaining-life labels, rolling sensor features, fixed-length windows, fitted
models and evaluation reports. Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans the work and the
cluster scales it.
"""

__all__ = ["config"]
