"""Landed poll responses: vehicle responses flattened, weather responses extracted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.sources.topic import JSON_OPTIONS, computed_once, quoted_numbers

# Private-use character that tells a number from text while a response is taken apart.
NUMBER_MARK = "\ue000"


def distinct_polls(responses: DataFrame) -> DataFrame:
    """One row per poll: a poll landed several times is a set of identical copies.

    Copies collapse in the map-side partial aggregate, so a poll landed many
    times never concentrates its copies in one task.
    """
    return responses.dropDuplicates(["poll_id"])


def poll_elements(polls: DataFrame) -> DataFrame:
    """Per poll: ``ok`` when the response is good, and its vehicle elements as JSON text.

    A response is good when its status is 200, the body parses as JSON and
    ``bustime-response.vehicle`` is an array. ``elements`` is null otherwise.
    Their numbers are strings that start with ``NUMBER_MARK``.
    """
    body = quoted_numbers(F.col("body"), NUMBER_MARK)
    parsed = computed_once(polls, ["poll_id", "polled_at", "status"],
                           F.from_json(body, schemas.VEHICLE_BODY, JSON_OPTIONS).alias("_b"))
    vehicles = F.col("_b")["bustime-response"]["vehicle"]
    ok = ((F.col("status") == 200) & F.col("_b").isNotNull()
          & F.col("_b")[schemas.CORRUPT].isNull() & vehicles.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return parsed.select("poll_id", "polled_at", "status", ok.alias("ok"),
                         F.when(ok, vehicles).alias("elements"))


def parse_vehicle_elements(elements: DataFrame, text_col: str = "element") -> DataFrame:
    """Typed members of each vehicle element; numbers keep their digits as text."""
    element = F.from_json(quoted_numbers(F.col(text_col)), schemas.VEHICLE_ELEMENT, JSON_OPTIONS)
    parsed = computed_once(elements, elements.columns, element.alias("_v"))
    return parsed.select(*elements.columns,
                         *[F.col("_v")[n].alias(n) for n in schemas.PING_FIELDS])


def flatten_vehicles(responses: DataFrame, keep_element: bool = False,
                     dedupe: bool = True) -> DataFrame:
    """One row per vehicle element of each good poll, ``pos`` its 0-based index.

    Failed, malformed and empty responses give no rows. Elements are not
    validated here; text is kept exactly as the feed sent it.
    """
    polls = distinct_polls(responses) if dedupe else responses
    exploded = (poll_elements(polls)
                .select("poll_id", "polled_at", F.posexplode("elements").alias("pos", "element"))
                .withColumn("element", F.regexp_replace("element", f'"{NUMBER_MARK}([^"]*)"', "$1")))
    out = parse_vehicle_elements(exploded)
    cols = ["poll_id", "polled_at", "pos", *schemas.PING_FIELDS]
    if keep_element:
        cols.append("element")
    return out.select(*cols)


def poll_counts(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Vehicle records per poll: the array length for good polls, 0 otherwise."""
    polls = distinct_polls(responses) if dedupe else responses
    return poll_elements(polls).select(
        "poll_id", "polled_at", "status", "ok",
        F.when(F.col("ok"), F.size("elements")).otherwise(0).cast("long").alias("vehicles"))


def weather_observations(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Clean observations: one per good distinct fetch.

    A fetch is good when its status is 200, the body parses, and the first
    ``weather`` entry's ``main``, ``main.temp`` and ``wind.speed`` are all
    present and non-null; anything missing discards the whole fetch.
    """
    fetches = responses.dropDuplicates(["fetched_at"]) if dedupe else responses
    parsed = computed_once(fetches, ["fetched_at", "status"],
                           F.from_json("body", schemas.WEATHER_BODY, JSON_OPTIONS).alias("_w"))
    w = F.col("_w")
    condition = F.try_element_at(w["weather"], F.lit(1))["main"]
    temperature = w["main"]["temp"]
    wind = w["wind"]["speed"]
    good = ((F.col("status") == 200) & w.isNotNull() & w[schemas.CORRUPT].isNull()
            & condition.isNotNull() & temperature.isNotNull() & wind.isNotNull())
    return (parsed.where(good)
            .select("fetched_at", condition.alias("condition"),
                    temperature.alias("temperature"), wind.alias("wind_speed")))
