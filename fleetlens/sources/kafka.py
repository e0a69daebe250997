"""The ping topic on a Kafka broker: reading it as topic rows, publishing messages to it.

Reading and writing need Spark's Kafka connector (the ``spark-sql-kafka``
package) on the cluster. The conversion between Kafka records and the
topic's columns is separate, so it works on any DataFrame shaped like
Kafka records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of a topic position taken by the record's offset within its partition.
OFFSET_BITS = 40


def topic_rows(records: DataFrame) -> DataFrame:
    """Kafka records (key, value, partition, offset, timestamp) as topic rows.

    ``seq`` is the partition number above the offset, so it is unique over
    the topic and increases within a partition; the producer keys messages
    by vehicle, so it increases within a vehicle too. ``broker_ts`` is the
    record's timestamp; key and value become text.
    """
    seq = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset").cast("long")
    return records.select(
        seq.alias("seq"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               options: dict | None = None) -> DataFrame:
    """The topic as a (streaming) DataFrame of topic rows."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return topic_rows(reader.load())


def kafka_records(messages: DataFrame) -> DataFrame:
    """Keyed messages (key, value text) as Kafka records to publish."""
    return messages.select(F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed messages to the topic (batch)."""
    (kafka_records(messages).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
