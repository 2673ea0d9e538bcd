"""Record schemas of the event tables and an explicit-schema reader.

Every table is read with the schema below rather than one inferred from the files, so a change in the landed
files fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Click stream; seq repeats only for replayed deliveries, which are exact copies.
    "user_behavior": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "sensor_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "smoke_levels": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "login_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
    ]),
    "order_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "user_profiles": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]),
    "user_works": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("work", T.StringType()),
    ]),
    "change_envelopes": T.StructType([
        T.StructField("log_offset", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "message_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "keyword_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "dictionary_terms": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one event table from `folder/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
