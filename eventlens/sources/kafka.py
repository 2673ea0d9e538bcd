"""Message-topic relay: read raw sensor lines from one topic, publish canonical readings to another.

`relay_messages` is the whole transformation, a pure DataFrame function checked against SQL. The transports
around it use Spark's Kafka source and sink (`format("kafka")`), which need the Kafka connector on the cluster's
class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.expressions import double_text, parse_sensor_line


def relay_messages(messages: DataFrame, position: str = "seq", value: str = "value") -> DataFrame:
    """Valid sensor lines as `(seq, key, value)`: key = trimmed id, value = `id,seconds,temperature`.

    Seconds are written without leading zeros and the temperature as the shortest decimal that reads back to the
    same double, always with a decimal point. Invalid lines are not published.
    """
    p = messages.select(F.col(position).alias("seq"), parse_sensor_line(F.col(value).cast("string")).alias("p"))
    ok = p.where(F.col("p.reason").isNull())
    text = F.concat_ws(",", F.col("p.sensor_id"), F.col("p.epoch_seconds").cast("string"),
                       double_text("p.temperature"))
    return ok.select("seq", F.col("p.sensor_id").alias("key"), text.alias("value"))


def read_topic(spark: SparkSession, topic: str, options: dict[str, str], streaming: bool = False) -> DataFrame:
    """Messages of a Kafka topic as `(seq, key, value)` strings; `seq` is the offset within its partition."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").option("subscribe", topic).options(**options).load()
    return raw.select(F.col("offset").alias("seq"), F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def publish(df: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Publish `key` and `value` columns to a Kafka topic (batch)."""
    df.select("key", "value").write.format("kafka").option("topic", topic).options(**options).save()
