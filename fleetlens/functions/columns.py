"""Scalar column expressions: parsing, distance, rounding, geometry, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import config

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent, optional surrounding blanks. Names such as NaN or inf and
# suffixes such as 1.5d are not numbers here, although a cast would take them.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The feed's event time: yyyyMMdd, a space, an hour of one or two digits, a
# colon and two minute digits. Range and calendar checks come from the parser.
_EVENT_TIME_TEXT = r"^[0-9]{8} [0-9]{1,2}:[0-9]{2}$"
_EVENT_TIME_PATTERN = "yyyyMMdd H:mm"


def finite_number(text: Column) -> Column:
    """Text to a finite double, or null when the text is not a decimal number."""
    value = text.try_cast("double")
    ok = text.rlike(_DECIMAL_TEXT) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def event_time(text: Column, source_tz: str = "UTC") -> Column:
    """Feed minute text (``yyyyMMdd H:mm``) to a timestamp, else null.

    The text is a wall-clock time in ``source_tz`` (the feed's zone, UTC by
    default); the session must run in UTC (see ``fleetlens.session``).
    """
    parsed = F.when(text.rlike(_EVENT_TIME_TEXT),
                    F.try_to_timestamp(text, F.lit(_EVENT_TIME_PATTERN)))
    if source_tz.upper() in ("UTC", "Z", "+00:00"):
        return parsed
    return F.to_utc_timestamp(parsed, source_tz)


def utc_timestamp_text(text: Column) -> Column:
    """ISO date-time text without zone (fraction optional) read as UTC, else null."""
    whole = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$")
    return F.when(whole, text.try_cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both minute-aligned feed times)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def planar_distance_m(lat: Column, lon: Column, prev_lat: Column, prev_lon: Column,
                      m_per_deg_lat: float = config.METRES_PER_DEGREE_LAT,
                      m_per_deg_lon: float = config.METRES_PER_DEGREE_LON) -> Column:
    """Flat-earth distance in metres with fixed metres-per-degree factors."""
    dy = (lat - prev_lat) * F.lit(m_per_deg_lat)
    dx = (lon - prev_lon) * F.lit(m_per_deg_lon)
    return F.sqrt(dy * dy + dx * dx)


def half_even_hundredths(value: Column) -> Column:
    """Round a double to two decimals, ties to even on its exact binary value.

    ``value * 100`` is rounded once by the multiplication, which can turn a
    product just below or above a half into exactly ``k + 0.5``. The exact
    error of the product (Dekker's split of the double into two halves) says
    which side of the half the true product lies on; only an exact half goes
    to the even neighbour. The result is the double nearest to ``k / 100``.
    """
    p = value * F.lit(100.0)
    split = value * F.lit(134217729.0)
    hi = split - (split - value)
    err = (hi * F.lit(100.0) - p) + (value - hi) * F.lit(100.0)
    fl = F.floor(p).cast("double")
    is_half = (p - fl) == F.lit(0.5)
    rounded = (F.when(is_half & (err > 0), fl + F.lit(1.0))
               .when(is_half & (err < 0), fl)
               .otherwise(F.rint(p)))
    return rounded / F.lit(100.0)


def geofence(lat: Column, lon: Column, fence: config.Fence = config.DOWNTOWN) -> Column:
    """True inside the rectangle (edges included), false outside or when unknown."""
    inside = (lat.between(F.lit(fence.lat_min), F.lit(fence.lat_max))
              & lon.between(F.lit(fence.lon_min), F.lit(fence.lon_max)))
    return F.coalesce(inside, F.lit(False))


def point_geometry(lon_text: Column, lat_text: Column, srid: int = config.POINT_SRID) -> Column:
    """Extended well-known text of a point, longitude first, from the raw coordinate text."""
    return F.concat(F.lit(f"SRID={srid};POINT("), lon_text, F.lit(" "), lat_text, F.lit(")"))


_POINT_TEXT = r"^SRID=[0-9]+;POINT\(([^ ()]+) ([^ ()]+)\)$"


def point_geometry_coordinates(geom: Column) -> tuple[Column, Column]:
    """(longitude, latitude) read back from point text; nulls when it has another form."""
    ok = geom.rlike(_POINT_TEXT)
    lon = F.when(ok, F.regexp_extract(geom, _POINT_TEXT, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(geom, _POINT_TEXT, 2).try_cast("double"))
    return lon, lat


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to an epoch-aligned multiple of ``seconds`` (zone-free)."""
    micros = F.unix_micros(ts)
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def iso_text(ts: Column) -> Column:
    """A UTC timestamp as ISO text without zone; the fraction only when non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def live_key(vid: Column) -> Column:
    """Key of a vehicle's row in the live view."""
    return F.concat(F.lit(config.LIVE_KEY_PREFIX), vid)
