"""Defaults of the bus-position pipeline.

Every value here is a parameter default of some function; callers may pass
their own. The numbers define results (the fence, the distance factors, the
expiry and refresh periods), so they are kept together and spelled out.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Fence:
    """An axis-aligned latitude/longitude rectangle, all edges inclusive."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Downtown rectangle whose pings are flagged as high delay risk.
DOWNTOWN = Fence(lat_min=41.875, lat_max=41.890, lon_min=-87.635, lon_max=-87.615)

# Flat-earth metres per degree of latitude and of longitude at the city's latitude.
METRES_PER_DEGREE_LAT = 111000.0
METRES_PER_DEGREE_LON = 85000.0

# Routes the vehicle poller asks the feed for, as the feed writes them.
POLLED_ROUTES = ("3", "4", "9", "20", "66", "146", "147", "151")

# Seconds a live-view row stays visible after its write.
LIVE_TTL_SECONDS = 300

# Longest pause between two pings of a vehicle within one period of service, in seconds.
SERVICE_GAP_SECONDS = 300

# Seconds a cached weather observation is reused before a new one is taken.
WEATHER_REFRESH_SECONDS = 600

# Dashboard bucket width and live-map look-back, in seconds.
BUCKET_SECONDS = 300
LIVE_MAP_LOOKBACK_SECONDS = 300

# Character limits of the history table's text columns.
MAX_ID_CHARS = 50
MAX_CONDITION_CHARS = 100

# Defaults written into history rows when the ping lacks a value.
DEFAULT_CONDITION = "Unknown"
DEFAULT_TEMPERATURE = 0.0

# Prefix of a vehicle's key in the live view.
LIVE_KEY_PREFIX = "bus:"

# Spatial reference of stored point geometries.
POINT_SRID = 4326

# Rows of topic order handled together when deriving each vehicle's previous
# fix. A vehicle that sends a large share of the topic is split into runs of
# at most this many messages, so no single task holds all of its pings.
SEQUENCE_CHUNK_ROWS = 1 << 22

# Length of the time slices (seconds) the weather series is split into for
# the refresh thinning and for the as-of join buckets.
WEATHER_CHUNK_SECONDS = 86400
ASOF_BUCKET_SECONDS = 3600
