"""Click-stream jobs over the behaviour log: hourly page views, visitors, item views and top items.

Each job takes a session and the folder holding the event tables and returns a DataFrame. The `*_SQL` constants
state the same results in plain SQL over tables of the same names; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import traffic
from eventlens.session import scratch_path
from eventlens.sinks.tables import stored
from eventlens.streaming import hot_items
from eventlens.streaming.common import finish, landing_table
from eventlens.tables import read_table

# Shared SQL fragments: normalized behaviour and the epoch-aligned UTC hour of `ts`.
_NORM = r"lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g'))"
_HOUR = "to_timestamp((epoch_us(ts) // 3600000000) * 3600)"
_PV = f"""pv AS (
  SELECT DISTINCT seq, user_id, item_id, ts, {_HOUR} AS window_start
  FROM user_behavior WHERE {_NORM} = 'pv' AND ts IS NOT NULL)"""


def hot_items_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """The three most viewed items of each event-time hour, with views and rank, stored as a table."""
    return stored(traffic.hot_items(read_table(spark, tables, "user_behavior")), "hot-items")


HOT_ITEMS_HOURLY_SQL = f"""
WITH {_PV},
counts AS (SELECT window_start, item_id, count(*) AS views FROM pv WHERE item_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank FROM counts)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 3
"""


def hot_items_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Final rankings of the streaming hourly top items: views that come after their hour was ranked are dropped."""
    root = scratch_path(spark, "hot-items-stream")
    target, progress = os.path.join(root, "tables"), os.path.join(root, "progress")
    finish(hot_items.start(spark, landing_table(tables, "user_behavior"), target, progress))
    return hot_items.read_rankings(spark, target, ended=True)


HOT_ITEMS_STREAM_SQL = f"""
WITH r AS (SELECT DISTINCT seq, item_id, behavior, ts FROM user_behavior WHERE ts IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
             {_HOUR} AS window_start FROM r),
counts AS (SELECT window_start, item_id, count(*) AS views FROM m
           WHERE {_NORM} = 'pv' AND item_id IS NOT NULL
             AND (seen IS NULL OR seen < window_start + INTERVAL 1 HOUR) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank FROM counts)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 3
"""


def hot_items_sliding(spark: SparkSession, tables: str) -> DataFrame:
    """The three most viewed items of every one-hour event-time window, a new window every five minutes."""
    return traffic.hot_items(read_table(spark, tables, "user_behavior"), slide="5 minutes")


HOT_ITEMS_SLIDING_SQL = f"""
WITH pv AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior
            WHERE {_NORM} = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL),
w AS (SELECT item_id, to_timestamp(((epoch_us(ts) // 300000000) - j) * 300) AS window_start
      FROM pv, range(0, 12) AS r(j)),
counts AS (SELECT window_start, item_id, count(*) AS views FROM w GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank FROM counts)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 3
"""


def buy_conversion_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day, the users with a page view, those of them who also bought, and the share."""
    return traffic.buy_conversion(read_table(spark, tables, "user_behavior"))


BUY_CONVERSION_DAILY_SQL = f"""
WITH u AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, user_id,
         max(CASE WHEN {_NORM} = 'pv' THEN 1 ELSE 0 END) AS pv, max(CASE WHEN {_NORM} = 'buy' THEN 1 ELSE 0 END) AS buy
  FROM user_behavior WHERE ts IS NOT NULL AND user_id IS NOT NULL AND {_NORM} IN ('pv', 'buy') GROUP BY 1, 2)
SELECT day, count(*) AS viewers, CAST(sum(buy) AS BIGINT) AS buyers, sum(buy) / count(*) AS conversion
FROM u WHERE pv = 1 GROUP BY 1
"""


def page_views_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per event-time hour."""
    return traffic.page_views_per_window(read_table(spark, tables, "user_behavior"))


PAGE_VIEWS_HOURLY_SQL = f"""
WITH {_PV}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS views FROM pv GROUP BY 1
"""


def unique_visitors_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct page-view users per event-time hour."""
    return traffic.unique_visitors(read_table(spark, tables, "user_behavior"))


UNIQUE_VISITORS_HOURLY_SQL = f"""
WITH {_PV}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT user_id) AS visitors
FROM pv GROUP BY 1
"""


def unique_visitors_hourly_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct page-view users per hour from fixed-size HyperLogLog sketches."""
    return traffic.unique_visitors_approx(read_table(spark, tables, "user_behavior"))


def hourly_visitor_sketches(spark: SparkSession, tables: str) -> DataFrame:
    """One HyperLogLog sketch of page-view users per UTC hour, stored as a table."""
    return stored(traffic.visitor_sketches(read_table(spark, tables, "user_behavior")), "visitor-sketches")


def unique_visitors_daily_from_sketches(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct page-view users per UTC day, merged from the hourly sketches only."""
    return traffic.daily_visitors_from_sketches(hourly_visitor_sketches(spark, tables))


def item_views_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per item and event-time hour."""
    return traffic.item_views(read_table(spark, tables, "user_behavior"))


ITEM_VIEWS_HOURLY_SQL = f"""
WITH {_PV}
SELECT item_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS views
FROM pv WHERE item_id IS NOT NULL GROUP BY 1, 2
"""


def category_views_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Page views and distinct visitors per item category and event-time hour."""
    return traffic.category_views(read_table(spark, tables, "user_behavior"))


CATEGORY_VIEWS_HOURLY_SQL = f"""
WITH pv AS (
  SELECT DISTINCT seq, user_id, category_id, ts, {_HOUR} AS window_start
  FROM user_behavior WHERE {_NORM} = 'pv' AND ts IS NOT NULL)
SELECT category_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS views,
       count(DISTINCT user_id) AS visitors
FROM pv WHERE category_id IS NOT NULL GROUP BY 1, 2
"""


def hourly_traffic_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour: page views, distinct visitors, and the most viewed item with its views."""
    return stored(traffic.traffic_report(read_table(spark, tables, "user_behavior")), "traffic-report")


HOURLY_TRAFFIC_REPORT_SQL = f"""
WITH {_PV},
totals AS (SELECT window_start, count(*) AS views, count(DISTINCT user_id) AS visitors FROM pv GROUP BY 1),
items AS (SELECT window_start, item_id, count(*) AS n FROM pv WHERE item_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT window_start, item_id, n,
                row_number() OVER (PARTITION BY window_start ORDER BY n DESC, item_id) AS r FROM items)
SELECT t.window_start, t.window_start + INTERVAL 1 HOUR AS window_end, t.views, t.visitors,
       b.item_id AS top_item_id, b.n AS top_item_views
FROM totals t LEFT JOIN best b ON b.window_start = t.window_start AND b.r = 1
"""


def late_behavior_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly share of click-stream rows behind the zero-delay watermark of arrival order."""
    return traffic.late_share(read_table(spark, tables, "user_behavior"))


LATE_BEHAVIOR_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts FROM user_behavior WHERE ts IS NOT NULL),
m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - INTERVAL 1 MILLISECOND AS wm FROM r)
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, count(*) AS rows_total,
       count(*) FILTER (WHERE wm IS NOT NULL AND ts < wm) AS rows_late,
       count(*) FILTER (WHERE wm IS NOT NULL AND ts < wm) / count(*) AS late_share
FROM m GROUP BY 1, 2
"""


def behavior_clean_load(spark: SparkSession, tables: str) -> DataFrame:
    """Validated, typed, de-duplicated behaviour rows, loaded by UTC event date; `behavior_quarantine` has the others."""
    clean, _ = traffic.clean_behavior(read_table(spark, tables, "user_behavior"))
    return stored(clean, "clean-behavior", "event_date")


def behavior_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Behaviour rows failing validation, once per seq, with the first failed check."""
    _, bad = traffic.clean_behavior(read_table(spark, tables, "user_behavior"))
    return stored(bad, "behavior-quarantine")


BEHAVIOR_QUARANTINE_SQL = f"""
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts,
       CASE WHEN ts IS NULL THEN 'missing_ts' WHEN item_id IS NULL THEN 'missing_item_id'
            ELSE 'bad_behavior' END AS reason
FROM user_behavior
WHERE ts IS NULL OR item_id IS NULL OR behavior IS NULL OR {_NORM} NOT IN ('pv', 'cart', 'fav', 'buy')
"""

BEHAVIOR_CLEAN_LOAD_SQL = f"""
SELECT DISTINCT seq, user_id, item_id, category_id, {_NORM} AS behavior, ts,
       DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS event_date
FROM user_behavior
WHERE ts IS NOT NULL AND item_id IS NOT NULL AND {_NORM} IN ('pv', 'cart', 'fav', 'buy')
"""


def repeat_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Weight behaviour rows by kind: purchases twice, page views once, carts, favourites and unknowns never."""
    from eventlens.functions.expressions import normalized
    from eventlens.operators.transforms import repeat_rows as repeat
    from pyspark.sql import functions as F

    b = read_table(spark, tables, "user_behavior")
    kind = normalized("behavior")
    times = F.when(kind == "buy", 2).when(kind == "pv", 1).otherwise(0)
    return repeat(b, times)


def item_views_by_category_top(spark: SparkSession, tables: str) -> DataFrame:
    """The three most viewed items of each category and UTC day, for category pages."""
    return traffic.category_top_items(read_table(spark, tables, "user_behavior"))


ITEM_VIEWS_BY_CATEGORY_TOP_SQL = f"""
WITH pv AS (SELECT DISTINCT seq, item_id, category_id, epoch_us(ts) // 86400000000 AS d FROM user_behavior
            WHERE {_NORM} = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL),
counts AS (SELECT d, category_id, item_id, count(*) AS views FROM pv GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d, category_id ORDER BY views DESC, item_id) AS rank FROM counts)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, category_id, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 3
"""
