"""Sinks and sources: key-value hash, search index, JDBC upsert on embedded Derby, topic relay, CSV tables and
day-partitioned loads. Each write is replayed to show it changes nothing."""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest
import standins
from pyspark import cloudpickle
from pyspark.sql import functions as F
from standins import FolderHashClient, FolderIndexClient, FolderTopic

from eventlens.operators.transforms import redistribute
from eventlens.plans import sensors, traffic, users
from eventlens.sinks import jdbc as jdbc_sink
from eventlens.sinks.keyvalue import sensor_temperature_hash
from eventlens.sinks.search import reading_documents, write_documents
from eventlens.sinks.tables import write_by_day, write_routes
from eventlens.sources.files import csv_table, write_csv
from eventlens.sources.kafka import relay_messages
from eventlens.tables import read_table

cloudpickle.register_pickle_by_value(standins)  # the workers don't see the folder of the tests
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_key_value_hash_holds_latest_and_replays_cleanly(spark, small_dir, scratch_dir):
    readings = read_table(spark, small_dir, "sensor_readings")
    root = os.path.join(scratch_dir, "kv")
    sensor_temperature_hash(readings, lambda: FolderHashClient(root))
    first = FolderHashClient.read_hash(root, "sensor_temp")
    sensor_temperature_hash(readings, lambda: FolderHashClient(root))
    assert FolderHashClient.read_hash(root, "sensor_temp") == first
    expected = {r["sensor_id"]: str(r["temperature"]) for r in sensors.sensor_latest_kv(spark, small_dir).collect()}
    assert first == expected


def test_search_index_documents_replace_on_retry(spark, small_dir, scratch_dir):
    docs = reading_documents(read_table(spark, small_dir, "sensor_readings"))
    root = os.path.join(scratch_dir, "es")
    write_documents(docs, "sensor", lambda: FolderIndexClient(root))
    write_documents(docs, "sensor", lambda: FolderIndexClient(root))
    index = FolderIndexClient.read_index(root, "sensor")
    assert len(index) == docs.count()
    any_doc = next(iter(index.values()))
    assert set(any_doc) == {"id", "temp", "ts"}


def test_jdbc_upsert_is_idempotent_and_keeps_newest(spark, small_dir):
    url = f"jdbc:derby:memory:up_{uuid.uuid4().hex[:8]};create=true"
    jdbc_sink.create_target(spark, url, "SENSOR_TEMP",
                            '"sensor_id" VARCHAR(200) PRIMARY KEY, "temperature" DOUBLE, "seq" BIGINT', DERBY)
    readings = read_table(spark, small_dir, "sensor_readings").where(F.col("temperature").isNotNull())
    old, new = readings.where("seq % 2 = 0"), readings
    for batch in (new, old, new):  # an older batch replayed after a newer one changes nothing
        jdbc_sink.jdbc_upsert(batch.select("sensor_id", "temperature", "seq"), url, "SENSOR_TEMP", "sensor_id",
                              ["temperature"], properties=DERBY, column_types="sensor_id VARCHAR(200)")
    got = {r["sensor_id"]: r["temperature"] for r in jdbc_sink.read_target(spark, url, "SENSOR_TEMP", DERBY).collect()}
    exp = {r["id"]: r["temp"] for r in sensors.sensor_jdbc_upsert(spark, small_dir).collect()}
    assert got == exp


def test_topic_relay_between_folder_topics(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "sensor_lines").select("seq", F.lit(None).cast("string").alias("key"),
                                                               F.col("line").alias("value"))
    src, dst = FolderTopic(os.path.join(scratch_dir, "raw")), FolderTopic(os.path.join(scratch_dir, "clean"))
    src.publish(lines)
    dst.publish(relay_messages(src.read(spark)))
    got = sorted(tuple(r) for r in dst.read(spark).collect())
    exp = sorted(tuple(r) for r in sensors.sensor_kafka_relay(spark, small_dir).collect())
    assert got == exp


def test_user_tables_round_trip_through_headerless_csv(spark, odd_dir, scratch_dir):
    from eventlens.tables import SCHEMAS

    for name in ("user_profiles", "user_works"):
        write_csv(read_table(spark, odd_dir, name), os.path.join(scratch_dir, name))
    p = csv_table(spark, "profiles", SCHEMAS["user_profiles"], os.path.join(scratch_dir, "user_profiles"))
    w = csv_table(spark, "works", SCHEMAS["user_works"], os.path.join(scratch_dir, "user_works"))
    assert sorted(map(tuple, p.collect()), key=repr) == sorted(
        map(tuple, read_table(spark, odd_dir, "user_profiles").collect()), key=repr)
    assert w.count() == read_table(spark, odd_dir, "user_works").count()
    assert spark.sql("SELECT * FROM profiles").count() == p.count()
    assert users.user_work_join(spark, odd_dir).count() >= p.count()


def test_day_partitioned_load_replaces_rerun_days(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    clean = traffic.behavior_clean_load(spark, small_dir)
    write_by_day(clean, out)
    first_day = clean.agg(F.min("event_date")).first()[0]
    write_by_day(clean.where(F.col("event_date") == first_day), out)
    assert spark.read.parquet(out).count() == clean.count()


def test_routes_land_in_their_own_folders(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "routes")
    write_routes(sensors.temperature_routing(spark, small_dir), out)
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["_SUCCESS", "route=high", "route=low"]
    n = duckdb.sql(f"SELECT count(*) FROM '{small_dir}/sensor_readings.parquet'").fetchall()[0][0]
    assert spark.read.parquet(out).count() == n


def test_upsert_statement_for_mysql():
    assert jdbc_sink.upsert_statement("jdbc:mysql://host/db", "temps", "stage", "id", ["temp"], "seq") == (
        "INSERT INTO temps (`id`, `temp`, `seq`) SELECT s.`id`, s.`temp`, s.`seq` FROM stage s ON DUPLICATE KEY UPDATE "
        "`temp` = IF(s.`seq` > temps.`seq`, s.`temp`, temps.`temp`), `seq` = IF(s.`seq` > temps.`seq`, s.`seq`, temps.`seq`)")


@pytest.mark.parametrize("mode", ["key", "random", "even", "fewer"])
def test_redistribution_changes_no_row(spark, small_dir, mode):
    readings = read_table(spark, small_dir, "sensor_readings").repartition(6)
    laid = redistribute(readings, mode, 3, "sensor_id")
    assert laid.rdd.getNumPartitions() == 3
    assert sorted(map(str, laid.collect())) == sorted(map(str, readings.collect()))
    if mode == "key":
        places = laid.select("sensor_id", F.spark_partition_id().alias("p")).distinct()
        assert places.count() == places.select("sensor_id").distinct().count()
