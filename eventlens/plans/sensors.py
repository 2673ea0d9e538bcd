"""Sensor jobs over typed readings, landed text lines and the shared smoke level stream.

Each job takes a session and the folder holding the event tables. `*_SQL` constants state the same result in SQL
over tables of the same names; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import alerts, lateness, rolling, transforms, windows
from eventlens.session import scratch_path
from eventlens.sinks.tables import stored
from eventlens.streaming import ingest
from eventlens.streaming.common import finish, landing_table
from eventlens.tables import read_table


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sensor_readings")


# Window start of `ts` for a window length in microseconds.
def _start_sql(col: str, micros: int) -> str:
    return f"to_timestamp((epoch_us({col}) // {micros}) * {micros} / 1000000.0)"


# SQL parse of a landed line: parts trimmed of white space, then the three validity checks.
_LINES_PARSED_SQL = r"""
lp AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
  FROM sensor_lines),
lv AS (
  SELECT seq, file_name, line_no, line, p[1] AS sensor_id, CAST(p[2] AS BIGINT) AS secs,
         CAST(p[3] AS DOUBLE) AS temperature
  FROM lp
  WHERE len(p) = 3 AND p[1] <> '' AND regexp_full_match(p[2], '[0-9]{1,10}')
    AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))"""

# -- alerts -------------------------------------------------------------------------------------------------------


def temperature_jump_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Readings that differ from the sensor's previous non-null reading by at least 10 degrees."""
    return alerts.jump_alerts(_readings(spark, tables)).drop("ts")


TEMPERATURE_JUMP_ALERTS_SQL = """
WITH r AS (SELECT seq, sensor_id, temperature,
                  lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temp
           FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT seq, sensor_id, prev_temp, temperature AS temp FROM r WHERE abs(temperature - prev_temp) >= 10
"""


def sensor_silence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of more than 10 s of arrival time in which a sensor sent no reading, for spotting dead sensors."""
    return alerts.silences(_readings(spark, tables), silence_ms=10_000)


SENSOR_SILENCE_REPORT_SQL = """
WITH r AS (SELECT sensor_id, arrival_ts,
                  lag(arrival_ts) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq) AS prev
           FROM sensor_readings WHERE arrival_ts IS NOT NULL)
SELECT sensor_id, prev AS silent_from, arrival_ts AS silent_until,
       (epoch_us(arrival_ts) - epoch_us(prev)) // 1000 AS silence_ms
FROM (SELECT * FROM r
      UNION ALL SELECT sensor_id, (SELECT max(arrival_ts) FROM r), max(arrival_ts) FROM r GROUP BY sensor_id)
WHERE epoch_us(arrival_ts) - epoch_us(prev) > 10000000
"""


def rising_temperature_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert when a sensor keeps rising for 10 s of arrival time without a fall."""
    return alerts.rising_alerts(_readings(spark, tables), duration_ms=10_000)


def rising_from_baseline_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert when a sensor keeps rising for 1 s of arrival time; the first reading sets the baseline."""
    return alerts.rising_alerts_from_baseline(_readings(spark, tables), duration_ms=1_000)


def periodic_sensor_total(spark: SparkSession, tables: str) -> DataFrame:
    """Every 10 s of arrival time after activity, a sensor's cumulative reading count."""
    return alerts.periodic_total(_readings(spark, tables), period_ms=10_000)


def event_time_followups(spark: SparkSession, tables: str) -> DataFrame:
    """Follow-ups 5 s of event time after each reading; equal follow-ups of one sensor fire once."""
    return alerts.followups(_readings(spark, tables), clock="ts", delay_ms=5000)


EVENT_TIME_FOLLOWUPS_SQL = """
SELECT sensor_id, ts + INTERVAL 5 SECOND AS fire_ts, count(*) AS scheduled_by FROM sensor_readings GROUP BY 1, 2
"""


def arrival_followups(spark: SparkSession, tables: str) -> DataFrame:
    """Follow-ups 5 s of arrival time after each reading; equal follow-ups of one sensor fire once."""
    return alerts.followups(_readings(spark, tables), clock="arrival_ts", delay_ms=5000)


ARRIVAL_FOLLOWUPS_SQL = """
SELECT sensor_id, arrival_ts + INTERVAL 5 SECOND AS fire_ts, count(*) AS scheduled_by
FROM sensor_readings GROUP BY 1, 2
"""


def fire_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """'<id> is firing!' for readings above 50 degrees while the latest smoke level is HIGH."""
    return alerts.fire_alerts(_readings(spark, tables), read_table(spark, tables, "smoke_levels"))


_LEVEL_SQL = """
lv AS (SELECT seq, ts, upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) AS level
       FROM smoke_levels WHERE level IS NOT NULL),
fa AS (
  SELECT r.seq, r.sensor_id, r.ts, r.temperature,
         coalesce((SELECT l.level FROM lv l WHERE l.ts <= r.ts ORDER BY l.ts DESC, l.seq DESC LIMIT 1), 'LOW') AS level
  FROM sensor_readings r WHERE r.temperature > 50)"""

FIRE_ALERTS_SQL = f"""
WITH {_LEVEL_SQL}
SELECT seq, sensor_id, sensor_id || ' is firing!' AS message, ts FROM fa WHERE level = 'HIGH'
"""


def sensor_alert_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Jump and fire alerts counted per sensor, UTC day and kind."""
    return alerts.alert_counts(sensor_alert_events(spark, tables))


def sensor_alert_events(spark: SparkSession, tables: str) -> DataFrame:
    """The table of individual alerts behind the feed, one row per alert."""
    return stored(alerts.alert_events(_readings(spark, tables), read_table(spark, tables, "smoke_levels")), "sensor-alerts")


SENSOR_ALERT_FEED_SQL = f"""
WITH {_LEVEL_SQL},
j AS (SELECT seq, sensor_id, ts, temperature,
             lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temp
      FROM sensor_readings WHERE temperature IS NOT NULL),
a AS (SELECT sensor_id, ts, 'jump' AS kind FROM j WHERE abs(temperature - prev_temp) >= 10
      UNION ALL SELECT sensor_id, ts, 'fire' FROM fa WHERE level = 'HIGH')
SELECT sensor_id, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, kind,
       count(*) AS alerts
FROM a GROUP BY 1, 2, 3
"""

# -- watermarks and late data ---------------------------------------------------------------------------------------


def watermark_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading with the global watermark (5 s delay) in force when it arrived."""
    return lateness.watermark_audit(_readings(spark, tables), delay_ms=5000)


def _wm_sql(delay_ms: int) -> str:
    return (f"max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            f" - INTERVAL {delay_ms + 1} MILLISECOND")


WATERMARK_AUDIT_SQL = f"""
WITH m AS (SELECT seq, sensor_id, ts, {_wm_sql(5000)} AS watermark FROM sensor_readings)
SELECT seq, sensor_id, ts, watermark, coalesce(ts < watermark, false) AS is_late FROM m
"""


def late_row_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading routed 'late' or 'on_time' by its zero-delay watermark, into an output of its own; nothing is dropped."""
    return stored(lateness.route_late_rows(_readings(spark, tables), delay_ms=0), "readings-by-lateness", "route")


LATE_ROW_ROUTING_SQL = f"""
WITH m AS (SELECT seq, sensor_id, ts, {_wm_sql(0)} AS watermark FROM sensor_readings)
SELECT seq, sensor_id, ts, watermark,
       CASE WHEN watermark IS NOT NULL AND ts < watermark THEN 'late' ELSE 'on_time' END AS route FROM m
"""


def merged_watermark_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Watermark of the merged feed of all sensors: the minimum of every sensor's own watermark."""
    return lateness.merged_watermark(_readings(spark, tables), "sensor_id", delay_ms=0)


MERGED_WATERMARK_AUDIT_SQL = """
WITH rm AS (SELECT seq, sensor_id AS src, max(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS m
            FROM sensor_readings),
src AS (SELECT DISTINCT sensor_id AS src FROM sensor_readings),
grid AS (SELECT r.seq, r.sensor_id, s.src FROM sensor_readings r CROSS JOIN src s),
j AS (SELECT g.seq, g.sensor_id, rm.m FROM grid g ASOF LEFT JOIN rm ON g.src = rm.src AND g.seq > rm.seq)
SELECT seq, sensor_id,
       CASE WHEN count(m) = count(*) THEN min(m) - INTERVAL 1 MILLISECOND END AS merged_watermark
FROM j GROUP BY 1, 2
"""


def on_time_window_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per-sensor 5 s window counts leaving out readings that arrived after their window fired."""
    return lateness.on_time_window_count(_readings(spark, tables), size="5 seconds", delay_ms=5000)


ON_TIME_WINDOW_COUNT_SQL = f"""
WITH m AS (SELECT sensor_id, {_start_sql('ts', 5_000_000)} AS window_start, {_wm_sql(5000)} AS wm
           FROM sensor_readings)
SELECT sensor_id, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS readings
FROM m WHERE wm IS NULL OR wm < window_start + INTERVAL 4999 MILLISECOND GROUP BY 1, 2
"""


def allowed_lateness_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Per-sensor 5 s window counts: a first result, then an update per late reading within 5 s of lateness."""
    return lateness.allowed_lateness_updates(_readings(spark, tables), size="5 seconds", delay_ms=5000,
                                             lateness_ms=5000)


ALLOWED_LATENESS_UPDATES_SQL = f"""
WITH m AS (SELECT seq, sensor_id, {_start_sql('ts', 5_000_000)} AS ws, {_wm_sql(5000)} AS wm FROM sensor_readings),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + INTERVAL 4999 MILLISECOND THEN 'on_time'
                     WHEN wm < ws + INTERVAL 9999 MILLISECOND THEN 'late' END AS cls FROM m),
o AS (SELECT sensor_id, ws, count(*) AS n FROM c WHERE cls = 'on_time' GROUP BY 1, 2)
SELECT sensor_id, ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, 'first' AS kind, n AS readings FROM o
UNION ALL
SELECT c.sensor_id, c.ws, c.ws + INTERVAL 5 SECOND, 'update',
       o.n + row_number() OVER (PARTITION BY c.sensor_id, c.ws ORDER BY c.seq)
FROM c JOIN o ON c.sensor_id = o.sensor_id AND c.ws = o.ws WHERE c.cls = 'late'
"""

# -- running aggregates ---------------------------------------------------------------------------------------------


def sensor_rolling_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Running temperature total per sensor, one row per reading."""
    r = rolling.rolling_sum(_readings(spark, tables).select("seq", "sensor_id", "temperature"), "sensor_id",
                            "temperature")
    return r.select("seq", "sensor_id", "running_sum")


SENSOR_ROLLING_SUM_SQL = """
SELECT seq, sensor_id, sum(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS running_sum
FROM sensor_readings
"""


def sensor_rolling_max(spark: SparkSession, tables: str) -> DataFrame:
    """Running maximum temperature per sensor; the first reading's time stays as `first_ts`."""
    r = rolling.rolling_extreme(_readings(spark, tables).select("seq", "sensor_id", "temperature", "ts"),
                                "sensor_id", "temperature", "max", keep_first=("ts",))
    return r.select("seq", "sensor_id", F.col("max_temperature").alias("max_temp"), "first_ts")


SENSOR_ROLLING_MAX_SQL = """
SELECT seq, sensor_id, max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS max_temp,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_ts
FROM sensor_readings
"""


def sensor_rolling_max_by(spark: SparkSession, tables: str) -> DataFrame:
    """For each reading, the earlier-or-current reading of its sensor with the highest temperature so far."""
    r = rolling.rolling_extreme_by(_readings(spark, tables).select("seq", "sensor_id", "temperature", "ts"),
                                   "sensor_id", "temperature", "max", carry=("ts",))
    return r.select("seq", "sensor_id", F.col("holder.seq").alias("max_seq"),
                    F.col("holder.temperature").alias("max_temp"), F.col("holder.ts").alias("max_ts"))


SENSOR_ROLLING_MAX_BY_SQL = """
WITH h AS (
  SELECT seq, sensor_id,
         max(CASE WHEN temperature IS NOT NULL THEN {'t': temperature, 'ns': -seq, 'seq': seq, 'ts': ts} END)
           OVER (PARTITION BY sensor_id ORDER BY seq) AS holder
  FROM sensor_readings)
SELECT seq, sensor_id, holder.seq AS max_seq, holder.t AS max_temp, holder.ts AS max_ts FROM h
"""


def sensor_rolling_range(spark: SparkSession, tables: str) -> DataFrame:
    """Running highest and lowest temperature per sensor."""
    r = rolling.rolling_range(_readings(spark, tables).select("seq", "sensor_id", "temperature"), "sensor_id",
                              "temperature")
    return r.select("seq", "sensor_id", "max_temp", "min_temp")


SENSOR_ROLLING_RANGE_SQL = """
SELECT seq, sensor_id, max(temperature) OVER w AS max_temp, min(temperature) OVER w AS min_temp
FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""


def sensor_rolling_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Running mean temperature per sensor as running sum over running count."""
    r = rolling.rolling_avg(_readings(spark, tables).select("seq", "sensor_id", "temperature"), "sensor_id",
                            "temperature")
    return r.select("seq", "sensor_id", "running_avg")


SENSOR_ROLLING_AVG_SQL = """
SELECT seq, sensor_id, avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS running_avg
FROM sensor_readings
"""


def sensor_running_count(spark: SparkSession, tables: str) -> DataFrame:
    """Readings numbered 1, 2, 3, ... within their sensor in arrival order."""
    r = rolling.running_count(_readings(spark, tables).select("seq", "sensor_id"), ["sensor_id"], ["seq"])
    return r.select("seq", "sensor_id", "n")


SENSOR_RUNNING_COUNT_SQL = """
SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM sensor_readings
"""


def global_running_index(spark: SparkSession, tables: str) -> DataFrame:
    """Readings passed through with a global arrival index starting at 0."""
    return rolling.global_index(_readings(spark, tables).select("seq"))


GLOBAL_RUNNING_INDEX_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS idx FROM sensor_readings
"""


def source_partition_running_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of landed lines per source file."""
    lines = read_table(spark, tables, "sensor_lines").select("seq", "file_name")
    return rolling.running_count(lines, ["file_name"], ["seq"]).select("seq", "file_name", "n")


SOURCE_PARTITION_RUNNING_COUNT_SQL = """
SELECT seq, file_name, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS n FROM sensor_lines
"""


def sensor_count_window_avg(spark: SparkSession, tables: str) -> DataFrame:
    """On every second reading of a sensor, the mean temperature of its last ten readings."""
    r = rolling.count_window_avg(_readings(spark, tables).select("seq", "sensor_id", "temperature"), "sensor_id",
                                 "temperature", size=10, slide=2)
    return r.select("sensor_id", "seq", "avg_temp")


SENSOR_COUNT_WINDOW_AVG_SQL = """
WITH w AS (SELECT sensor_id, seq, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n,
                  avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                                         ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
           FROM sensor_readings)
SELECT sensor_id, seq, avg_temp FROM w WHERE n % 2 = 0
"""

# -- routing, unions, layout ----------------------------------------------------------------------------------------


def temperature_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Readings routed 'high' above 30 degrees, 'low' otherwise, each route into an output of its own."""
    r = _readings(spark, tables).select("seq", "sensor_id", "temperature")
    return stored(transforms.route_by_threshold(r, "temperature", 30.0), "readings-by-temperature", "route")


TEMPERATURE_ROUTING_SQL = """
SELECT seq, sensor_id, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM sensor_readings
"""


def sensor_redistribute(spark: SparkSession, tables: str) -> DataFrame:
    """Readings laid out by sensor over the session's shuffle partitions; rows are unchanged."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return transforms.redistribute(_readings(spark, tables), "key", n, "sensor_id")


SENSOR_REDISTRIBUTE_SQL = "SELECT seq, sensor_id, temperature, ts, arrival_ts FROM sensor_readings"


def _parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    return transforms.parse_sensor_lines(read_table(spark, tables, "sensor_lines"))


def sensor_reading_union(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings and parsed landed lines in one bag of readings, nothing de-duplicated."""
    r = _readings(spark, tables).select(F.lit("readings").alias("origin"), "seq", "sensor_id", "temperature", "ts")
    lines = transforms.valid_lines(_parsed_lines(spark, tables)).select(
        F.lit("lines").alias("origin"), "seq", "sensor_id", "temperature", "ts")
    return transforms.union_all(r, lines)


SENSOR_READING_UNION_SQL = f"""
WITH {_LINES_PARSED_SQL}
SELECT 'readings' AS origin, seq, sensor_id, temperature, ts FROM sensor_readings
UNION ALL
SELECT 'lines', seq, sensor_id, temperature, to_timestamp(secs) FROM lv
"""


def sensor_smoke_connect(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and smoke levels carried in one tagged stream."""
    r = _readings(spark, tables).select("seq", "ts", "sensor_id", "temperature")
    s = read_table(spark, tables, "smoke_levels").select("seq", "ts", "level")
    out = transforms.connect_tagged(r, s, "reading", "smoke")
    return out.select("side", "seq", "ts", "sensor_id", "temperature", "level")


SENSOR_SMOKE_CONNECT_SQL = """
SELECT 'reading' AS side, seq, ts, sensor_id, temperature, NULL::VARCHAR AS level FROM sensor_readings
UNION ALL SELECT 'smoke', seq, ts, NULL, NULL, level FROM smoke_levels
"""


def sensor_line_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Landed sensor lines parsed into typed readings; invalid lines go to `sensor_line_quarantine`."""
    valid = transforms.valid_lines(_parsed_lines(spark, tables)).select("seq", "sensor_id", "ts", "temperature")
    return stored(valid, "line-readings")


def sensor_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines that do not parse, with the first failed check."""
    invalid = transforms.invalid_lines(_parsed_lines(spark, tables)).select("seq", "file_name", "line_no", "line", "reason")
    return stored(invalid, "line-quarantine")


SENSOR_LINE_INGEST_SQL = f"""
WITH {_LINES_PARSED_SQL}
SELECT seq, sensor_id, to_timestamp(secs) AS ts, temperature FROM lv
"""

SENSOR_LINE_QUARANTINE_SQL = r"""
WITH lp AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
  FROM sensor_lines),
r AS (
  SELECT seq, file_name, line_no, line,
         CASE WHEN len(p) <> 3 THEN 'field_count'
              WHEN p[1] = '' THEN 'empty_id'
              WHEN NOT regexp_full_match(p[2], '[0-9]{1,10}') THEN 'bad_seconds'
              WHEN NOT regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_temperature'
         END AS reason
  FROM lp)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def resumable_sensor_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The landed table of the resumable ingest: one row per valid line with its source file."""
    root = scratch_path(spark, "resumable-ingest")
    target, quarantine, progress = (os.path.join(root, n) for n in ("landed", "quarantine", "progress"))
    finish(*ingest.start(spark, landing_table(tables, "sensor_lines"), target, quarantine, progress))
    return ingest.read_landed(spark, target)


RESUMABLE_SENSOR_INGEST_SQL = f"""
WITH {_LINES_PARSED_SQL}
SELECT seq, sensor_id, to_timestamp(secs) AS ts, temperature, file_name FROM lv
"""


def sensor_kafka_relay(spark: SparkSession, tables: str) -> DataFrame:
    """Messages a relay publishes for the landed lines: key = sensor id, value = canonical reading text."""
    from eventlens.sources.kafka import relay_messages

    lines = read_table(spark, tables, "sensor_lines").select("seq", F.col("line").alias("value"))
    return relay_messages(lines)


SENSOR_KAFKA_RELAY_SQL = f"""
WITH {_LINES_PARSED_SQL}
SELECT seq, sensor_id AS key, sensor_id || ',' || CAST(secs AS VARCHAR) || ',' || CAST(temperature AS VARCHAR) AS value
FROM lv
"""


def sensor_latest_kv(spark: SparkSession, tables: str) -> DataFrame:
    """The hash contents a key-value sink keeps: the latest non-null temperature of each sensor."""
    from eventlens.sinks.keyvalue import latest_per_key

    r = _readings(spark, tables)
    return latest_per_key(r, "sensor_id", "temperature").select("sensor_id", "temperature")


SENSOR_LATEST_KV_SQL = """
SELECT sensor_id, arg_max(temperature, seq) AS temperature FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY 1
"""


def sensor_search_index(spark: SparkSession, tables: str) -> DataFrame:
    """Search documents for every reading: string fields id, temp and ts, with `seq` as document id."""
    from eventlens.sinks.search import reading_documents

    return reading_documents(_readings(spark, tables))


SENSOR_SEARCH_INDEX_SQL = """
SELECT seq AS doc_id, sensor_id AS id, CAST(temperature AS VARCHAR) AS temp, CAST(epoch_ms(ts) AS VARCHAR) AS ts
FROM sensor_readings
"""


def sensor_jdbc_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Rows an upsert by id leaves in the target table: each sensor's latest non-null temperature."""
    from eventlens.sinks.keyvalue import latest_per_key

    latest = latest_per_key(_readings(spark, tables), "sensor_id", "temperature")
    return latest.select(F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"))


SENSOR_JDBC_UPSERT_SQL = """
SELECT sensor_id AS id, arg_max(temperature, seq) AS temp FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY 1
"""

# -- windows --------------------------------------------------------------------------------------------------------


def sensor_tumbling_count(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per sensor in 5 s tumbling event-time windows."""
    return windows.tumbling_count(_readings(spark, tables), "sensor_id", "5 seconds")


SENSOR_TUMBLING_COUNT_SQL = f"""
SELECT sensor_id, {_start_sql('ts', 5_000_000)} AS window_start,
       {_start_sql('ts', 5_000_000)} + INTERVAL 5 SECOND AS window_end, count(*) AS readings
FROM sensor_readings GROUP BY 1, 2
"""


def sensor_sliding_count(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per sensor in 2 s event-time windows sliding every 500 ms."""
    return windows.sliding_count(_readings(spark, tables), "sensor_id", "2 seconds", "500 milliseconds")


def _sliding_sql(col: str, size_us: int, slide_us: int, aggs: str, keys: str = "sensor_id, ") -> str:
    k = size_us // slide_us
    return f"""
WITH s AS (SELECT *, (epoch_us({col}) // {slide_us}) * {slide_us} - i * {slide_us} AS ws_us
           FROM sensor_readings, range(0, {k}) t(i))
SELECT {keys}to_timestamp(ws_us / 1000000.0) AS window_start,
       to_timestamp((ws_us + {size_us}) / 1000000.0) AS window_end, {aggs}
FROM s GROUP BY ALL
"""


SENSOR_SLIDING_COUNT_SQL = _sliding_sql("ts", 2_000_000, 500_000, "count(*) AS readings")


def sensor_session_count(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per sensor session; a pause longer than 500 ms of event time starts a new session."""
    return windows.session_count(_readings(spark, tables), "sensor_id", "500 milliseconds")


SENSOR_SESSION_COUNT_SQL = """
WITH g AS (SELECT sensor_id, ts,
                  CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) <= INTERVAL 500 MILLISECOND
                       THEN 0 ELSE 1 END AS new_session
           FROM sensor_readings),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sensor_id, min(ts) AS window_start, max(ts) + INTERVAL 500 MILLISECOND AS window_end, count(*) AS readings
FROM s GROUP BY sensor_id, sid
"""


def sensor_tumbling_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature total per sensor in 5 s tumbling event-time windows."""
    return windows.tumbling_sum(_readings(spark, tables), "sensor_id", "temperature", "5 seconds")


SENSOR_TUMBLING_SUM_SQL = f"""
SELECT sensor_id, {_start_sql('ts', 5_000_000)} AS window_start,
       {_start_sql('ts', 5_000_000)} + INTERVAL 5 SECOND AS window_end, sum(temperature) AS temp_sum
FROM sensor_readings GROUP BY 1, 2
"""


def sensor_hourly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and event-time hour: reading count and lowest, highest and mean temperature."""
    return windows.window_summary(_readings(spark, tables), "sensor_id", "temperature", "1 hour")


SENSOR_HOURLY_SUMMARY_SQL = f"""
SELECT sensor_id, {_start_sql('ts', 3_600_000_000)} AS window_start,
       {_start_sql('ts', 3_600_000_000)} + INTERVAL 1 HOUR AS window_end, count(temperature) AS readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2
"""


def sensor_arrival_tumbling_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature per sensor in 5 s tumbling arrival-time windows."""
    return windows.arrival_tumbling_avg(_readings(spark, tables), "sensor_id", "temperature", "5 seconds")


SENSOR_ARRIVAL_TUMBLING_AVG_SQL = f"""
SELECT sensor_id, {_start_sql('arrival_ts', 5_000_000)} AS window_start,
       {_start_sql('arrival_ts', 5_000_000)} + INTERVAL 5 SECOND AS window_end, avg(temperature) AS avg_temp
FROM sensor_readings GROUP BY 1, 2
"""


def sensor_arrival_tumbling_range(spark: SparkSession, tables: str) -> DataFrame:
    """Highest and lowest temperature per sensor in 5 s tumbling arrival-time windows."""
    return windows.arrival_tumbling_range(_readings(spark, tables), "sensor_id", "temperature", "5 seconds")


SENSOR_ARRIVAL_TUMBLING_RANGE_SQL = f"""
SELECT sensor_id, {_start_sql('arrival_ts', 5_000_000)} AS window_start,
       {_start_sql('arrival_ts', 5_000_000)} + INTERVAL 5 SECOND AS window_end,
       max(temperature) AS max_temp, min(temperature) AS min_temp
FROM sensor_readings GROUP BY 1, 2
"""


def sensor_arrival_global_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature total over all sensors in 5 s tumbling arrival-time windows."""
    return windows.arrival_global_sum(_readings(spark, tables), "temperature", "5 seconds")


SENSOR_ARRIVAL_GLOBAL_SUM_SQL = f"""
SELECT {_start_sql('arrival_ts', 5_000_000)} AS window_start,
       {_start_sql('arrival_ts', 5_000_000)} + INTERVAL 5 SECOND AS window_end,
       sum(temperature) AS temp_sum, count(*) AS readings
FROM sensor_readings GROUP BY 1
"""


def sensor_arrival_sliding_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Moving mean temperature per sensor over 10 s arrival windows sliding every 5 s."""
    return windows.arrival_sliding_avg(_readings(spark, tables), "sensor_id", "temperature", "10 seconds",
                                       "5 seconds")


SENSOR_ARRIVAL_SLIDING_AVG_SQL = _sliding_sql("arrival_ts", 10_000_000, 5_000_000, "avg(temperature) AS avg_temp")


def sensor_arrival_sliding_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct sensors reporting in each 10 s arrival window sliding every 5 s."""
    return windows.arrival_sliding_distinct(_readings(spark, tables), "sensor_id", "10 seconds", "5 seconds")


SENSOR_ARRIVAL_SLIDING_DISTINCT_SQL = f"""
SELECT DISTINCT window_start, window_end, sensor_id FROM (
{_sliding_sql("arrival_ts", 10_000_000, 5_000_000, "count(*) AS n")})
"""


def sensor_arrival_session_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature total per global burst of arrivals; a pause over 5 s ends a burst."""
    return windows.global_sessions(_readings(spark, tables), "arrival_ts", "temperature", "5 seconds")


SENSOR_ARRIVAL_SESSION_SUM_SQL = """
WITH g AS (SELECT arrival_ts, temperature,
                  CASE WHEN arrival_ts - lag(arrival_ts) OVER (ORDER BY arrival_ts) <= INTERVAL 5 SECOND
                       THEN 0 ELSE 1 END AS new_burst
           FROM sensor_readings),
s AS (SELECT *, sum(new_burst) OVER (ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS bid FROM g)
SELECT min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
       sum(temperature) AS temp_sum, count(*) AS readings
FROM s GROUP BY bid
"""
