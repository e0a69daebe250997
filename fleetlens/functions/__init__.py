"""Column expressions shared by the batch and streaming jobs.

Each function returns a Spark ``Column`` built from built-in functions, so the
work stays in the JVM and inside whole-stage code generation.
"""

from fleetlens.functions.columns import (
    epoch_floor,
    event_time,
    finite_number,
    geofence,
    half_even_hundredths,
    iso_text,
    live_key,
    planar_distance_m,
    point_geometry,
    point_geometry_coordinates,
    seconds_between,
    utc_timestamp_text,
)

__all__ = [
    "epoch_floor",
    "event_time",
    "finite_number",
    "geofence",
    "half_even_hundredths",
    "iso_text",
    "live_key",
    "planar_distance_m",
    "point_geometry",
    "point_geometry_coordinates",
    "seconds_between",
    "utc_timestamp_text",
]
