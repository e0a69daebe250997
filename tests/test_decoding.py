"""What counts as a message, and how its members are read."""

from __future__ import annotations

from datetime import datetime

import pytest

from fleetlens import schemas
from fleetlens.operators.validate import classify_pings, valid_pings
from fleetlens.plans.topic import route_delayed_share
from fleetlens.sources.feeds import flatten_vehicles
from fleetlens.sources.topic import decode_pings

# Made-up message texts, most of them deliberately broken.
CASES = [
    ("", False, None), ("   ", False, None), ('{"vid":"1"} x', False, None), ("{'vid':'1'}", False, None),
    ("[1]", False, None), ('{"vid":"1"', False, None), ('{"vid":"1"} {"vid":"2"}', False, None),
    ('{"vid":"1"},{"vid":"2"}', False, None), ('{"vid":"1","n":01}', False, None), ('{"vid":"1",2:3}', False, None),
    ('{"vid":"1","weather":"rain"}', True, None), ('{"vid":"1","weather":[1]}', True, None),
    ('{"vid":"1","weather":{"condition":"Rain"}}', True, "Rain"), (' {"vid":"1"} ', True, None),
]


def decoded(spark, texts):
    rows = spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)], "seq long, key string, value string")
    return [r for r in decode_pings(rows).orderBy("seq").collect()]


def test_objects_and_weather_of_any_type(spark):
    for (text, is_object, condition), row in zip(CASES, decoded(spark, [c[0] for c in CASES])):
        assert (row.is_object, row.weather_condition) == (is_object, condition), text
        assert row.vid == ("1" if is_object else None), text


@pytest.mark.parametrize("digits", ["41.880", "1e2", "-87.6", "41"])
def test_numbers_keep_their_digits(spark, digits):
    row = decoded(spark, [f'{{"vid": 7, "lat": {digits}, "lon": "{digits}"}}'])[0]
    assert (row.vid, row.lat, row.lon) == ("7", digits, digits)


def test_text_is_kept_exactly(spark):
    texts = ['{"vid":"1","lat":"5","lon":-87.60,"x":{"lat":5.0}}', '{"vid":"a\\"b","des":"to: 5.0, 6 ","lat":1.50}',
             '{"vid":"-1","des":"{\\"lat\\":7.0}","lat": -0.0 , "lon" : 2E+03}', '{"vid":"1","rt":9,"hdg":[1.0,{"lat":3}]}']
    assert [(r.vid, r.lat, r.lon, r.rt, r.des) for r in decoded(spark, texts)] == [
        ("1", "5", "-87.60", None, None), ('a"b', "1.50", None, None, "to: 5.0, 6 "),
        ("-1", "-0.0", "2E+03", None, '{"lat":7.0}'), ("1", None, None, "9", None)]


def test_very_long_members(spark):
    row = decoded(spark, ['{"vid":"1","des":"' + 'x\\"' * 200_000 + '","lat":41.880}'])[0]
    assert (len(row.des), row.lat) == (400_000, "41.880")


def test_the_text_is_searched_once(spark):
    rows = spark.createDataFrame([(1, "1", "{}")], "seq long, key string, value string")
    pings = valid_pings(classify_pings(decode_pings(rows)))
    plan = pings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(value") == 1 and plan.count("from_json") == 2


def test_poll_elements_keep_their_digits(spark):
    body = '{"bustime-response": {"vehicle": [{"vid": 1, "lat": 41.880, "des": "a 1.0", "hdg": 90.0}]}}'
    polls = spark.createDataFrame([(1, datetime(2024, 3, 4), 200, body)], schemas.VEHICLE_RESPONSES)
    row = flatten_vehicles(polls, keep_element=True).first()
    assert (row.vid, row.lat, row.des) == ("1", "41.880", "a 1.0")
    assert row.element == '{"vid":1,"lat":41.880,"des":"a 1.0","hdg":90.0}'


def test_only_whole_date_times_are_production_times(spark):
    rows = decoded(spark, ['{"timestamp_produced":"12:30"}', '{"timestamp_produced":"2024-03-04"}',
                           '{"timestamp_produced":"2024-03-04T12:30:00"}'])
    assert [r.timestamp_produced for r in rows] == [None, None, datetime(2024, 3, 4, 12, 30)]


def test_only_json_booleans_flag_a_delay(spark, scratch):
    flags = ["true", "true", "false", '"true"', "null", "1"]
    texts = [ping_text.replace("FLAG", f) for f in flags for ping_text in [
        '{"vid":"1","tmstmp":"20240304 10:05","lat":"41.9","lon":"-87.6","rt":"9","dly":FLAG}']]
    rows = [(i, datetime(2024, 3, 4, 10, 6), "1", t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "seq long, broker_ts timestamp, key string, value string").write.parquet(
        f"{scratch}/ping_messages.parquet")
    got = route_delayed_share(spark, scratch).collect()
    assert [(r.rt, r.pings, r.delayed, r.delayed_share) for r in got] == [("9", 3, 2, 2 / 3)]
