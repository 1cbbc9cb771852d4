"""DataFrame-to-DataFrame operators of the telemetry pipeline.

Every operator takes and returns a DataFrame, is generic in its measure
columns, and keys trips by ``bookingID`` ordered by ``second``. All per-trip
windows share one partitioning (the trip) and one ordering (the second), so a
chain of operators costs one shuffle and one sort.
"""
