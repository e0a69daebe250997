"""Readers for the landed feeds, the ping topic and the stored tables."""

from fleetlens.sources.tables import read_table, read_stream_table
from fleetlens.sources.topic import decode_pings
from fleetlens.sources.feeds import (
    distinct_polls,
    flatten_vehicles,
    parse_vehicle_elements,
    weather_observations,
)

__all__ = [
    "read_table",
    "read_stream_table",
    "decode_pings",
    "distinct_polls",
    "flatten_vehicles",
    "parse_vehicle_elements",
    "weather_observations",
]
