"""Kafka records convert to topic rows and back; narrowing matches 32-bit storage."""

from __future__ import annotations

import struct
from datetime import datetime

from fleetlens.operators.history import narrowed
from fleetlens.sources.kafka import OFFSET_BITS, kafka_records, topic_rows


def test_records_to_topic_rows_and_back(spark):
    ts = datetime(2024, 3, 4, 0, 0, 1)
    # Records made up for the test, broken message texts included.
    records = spark.createDataFrame(
        [(b"7001", b'{"vid": "7001"}', 0, 5, ts), (b"12", b"{bad", 2, 5, ts), (None, b"[1]", 1, 0, ts)],
        "key binary, value binary, partition int, offset long, timestamp timestamp")
    rows = {r.seq: r for r in topic_rows(records).collect()}
    assert set(rows) == {5, (2 << OFFSET_BITS) + 5, 1 << OFFSET_BITS}
    assert rows[5].key == "7001" and rows[5].value == '{"vid": "7001"}' and rows[5].broker_ts == ts
    back = kafka_records(topic_rows(records)).collect()
    assert sorted(bytes(r.value) for r in back) == sorted([b'{"vid": "7001"}', b"{bad", b"[1]"])


def test_narrowing_matches_single_precision(spark):
    df = spark.createDataFrame([(41.89, -87.63, 6.66, 1.95, "x")],
                               "latitude double, longitude double, speed double, temperature double, geom string")
    row = narrowed(df).first()
    for name, v in (("latitude", 41.89), ("longitude", -87.63), ("speed", 6.66), ("temperature", 1.95)):
        assert row[name] == struct.unpack("f", struct.pack("f", v))[0]
    assert row.latitude == 41.88999938964844 and row.geom == "x"
