"""Stream jobs run to the end of a folder's tables: each starts its query, waits for it, and reads the result table.

In service, start the same queries from `eventlens.streaming` with `available_now=False` and let them run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.messages import DYNAMIC_KEYWORD_FILTER_SQL
from eventlens.session import scratch_path
from eventlens.streaming import activity, keywords, orders, successions, user_works, windows
from eventlens.streaming.common import finish, landing_table


def _places(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh folders for the result and the progress of a query."""
    root = scratch_path(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "progress")


def live_temperature_jumps(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts on successive lines of a sensor that differ by 10 degrees or more."""
    target, progress = _places(spark, "temperature-jumps")
    finish(successions.start_temperature_jumps(spark, landing_table(tables, "sensor_lines"), target, progress))
    return spark.read.schema("seq long, sensor_id string, prev_temp double, temp double").parquet(target)


_VALID_LINES_SQL = r"""
p AS (SELECT seq, list_transform(string_split(line, ','), lambda x: trim(x, E' \t\n\x0b\f\r')) AS f FROM sensor_lines),
v AS (SELECT seq, f[1] AS sensor_id, CAST(f[3] AS DOUBLE) AS temp FROM p
      WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]{1,10}')
        AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))"""

LIVE_TEMPERATURE_JUMPS_SQL = f"""
WITH {_VALID_LINES_SQL},
l AS (SELECT seq, sensor_id, lag(temp) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temp, temp FROM v)
SELECT * FROM l WHERE abs(temp - prev_temp) >= 10
"""


def live_login_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts on every third directly successive failed login of a user."""
    target, progress = _places(spark, "login-failures")
    finish(successions.start_third_failures(spark, landing_table(tables, "login_events"), target, progress))
    return spark.read.schema("seq long, user_id long, first_ts timestamp, second_ts timestamp, third_ts timestamp").parquet(target)


LIVE_LOGIN_FAILURES_SQL = r"""
WITH l AS (SELECT seq, user_id, ts, coalesce(lower(trim(event_type, E' \t\n\x0b\f\r')) = 'fail', false) AS failed
           FROM login_events WHERE user_id IS NOT NULL),
n AS (SELECT seq, user_id, lag(ts, 2) OVER w AS first_ts, lag(ts) OVER w AS second_ts, ts AS third_ts,
             failed AND lag(failed) OVER w AND lag(failed, 2) OVER w AS hit
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT seq, user_id, first_ts, second_ts, third_ts FROM n WHERE hit
"""


def live_order_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Order creations paid within five seconds or timed out, corrected by late events."""
    target, progress = _places(spark, "order-outcomes")
    finish(orders.start(spark, landing_table(tables, "order_events"), target, progress))
    return orders.read_outcomes(spark, target, ended=True)


LIVE_ORDER_OUTCOMES_SQL = r"""
WITH e AS (SELECT seq, order_id, ts, lower(trim(event_type, E' \t\n\x0b\f\r')) AS kind FROM order_events),
n AS (SELECT *, lead(kind) OVER w AS next_kind, lead(ts) OVER w AS next_ts
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
c AS (SELECT seq AS create_seq, order_id, ts AS create_ts, next_ts,
             CASE WHEN next_ts IS NULL OR next_ts >= ts + INTERVAL 5 SECOND THEN 'timeout'
                  WHEN next_kind = 'pay' THEN 'paid' END AS status
      FROM n WHERE kind = 'create')
SELECT create_seq, order_id, create_ts, status, CASE WHEN status = 'paid' THEN next_ts END AS pay_ts
FROM c WHERE status IS NOT NULL
"""


def live_sensor_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per sensor and five seconds, up to five seconds late, and how many came later."""
    target, progress = _places(spark, "sensor-windows")
    finish(windows.start(spark, landing_table(tables, "sensor_readings"), target, progress))
    return windows.read_counts(spark, target)


LIVE_SENSOR_WINDOWS_SQL = """
WITH m AS (SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS largest
           FROM sensor_readings),
j AS (SELECT *, coalesce(largest - INTERVAL 5001 MILLISECOND >= window_start + INTERVAL 9999 MILLISECOND, false) AS late FROM m)
SELECT sensor_id, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       count(*) FILTER (NOT late) AS readings, count(*) FILTER (late) AS too_late
FROM j GROUP BY 1, 2
"""


def live_user_works(spark: SparkSession, tables: str) -> DataFrame:
    """Users with their occupations, from two streams; a user without one has a null occupation until it arrives."""
    target, progress = _places(spark, "user-works")
    finish(user_works.start(spark, landing_table(tables, "user_profiles"), landing_table(tables, "user_works"), target, progress))
    return user_works.read_user_works(spark, target)


LIVE_USER_WORKS_SQL = "SELECT p.user_id, p.user_name, w.work FROM user_profiles p LEFT JOIN user_works w ON w.user_id = p.user_id"


def live_activity_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks, logins and order events per hour, and whether all three streams have passed it."""
    target, progress = _places(spark, "activity")
    finish(activity.start(spark, {s: landing_table(tables, table) for s, table in activity.STREAMS.items()}, target, progress))
    return activity.read_overview(spark, target)


LIVE_ACTIVITY_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT 'clicks' AS stream, seq, ts FROM user_behavior WHERE ts IS NOT NULL
           UNION ALL SELECT 'logins', seq, ts FROM login_events
           UNION ALL SELECT 'order_events', seq, ts FROM order_events),
m AS (SELECT CASE WHEN count(*) = 3 THEN min(largest) END AS slowest FROM (SELECT max(ts) AS largest FROM r GROUP BY stream))
SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start, count(*) FILTER (stream = 'clicks') AS clicks,
       count(*) FILTER (stream = 'logins') AS logins, count(*) FILTER (stream = 'order_events') AS order_events,
       coalesce(hour_start + INTERVAL 1 HOUR <= any_value(slowest), false) AS complete
FROM r, m GROUP BY 1
"""


def live_keyword_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Messages with the keyword in force at their time, while both stream in."""
    target, progress = _places(spark, "keyword-matches")
    finish(keywords.start(spark, landing_table(tables, "message_log"), landing_table(tables, "keyword_updates"), target, progress))
    return keywords.read_matches(spark, target)


LIVE_KEYWORD_FILTER_SQL = DYNAMIC_KEYWORD_FILTER_SQL
