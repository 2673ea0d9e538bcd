"""Login and order sequence jobs.

Each job takes a session and the folder holding the event tables; `*_SQL` constants state the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.expressions import normalized
from eventlens.operators import sequences
from eventlens.tables import read_table

_TYPE = r"lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g'))"


def _logins(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "login_events")


def _is_fail() -> F.Column:
    return normalized("event_type") == "fail"


def login_three_adjacent_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Three directly successive failed logins of a user, with their times; overlapping matches all count."""
    return sequences.strict_sequence(_logins(spark, tables), "user_id", _is_fail(), 3)


LOGIN_THREE_ADJACENT_FAILURES_SQL = f"""
WITH r AS (SELECT seq, user_id, ts, coalesce({_TYPE} = 'fail', false) AS f FROM login_events
           WHERE user_id IS NOT NULL),
l AS (SELECT *, lead(f, 1) OVER w AS f1, lead(f, 2) OVER w AS f2, lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, ts AS first_ts, t1 AS second_ts, t2 AS third_ts FROM l WHERE f AND f1 AND f2
"""


def login_three_failures_any_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Three successive failed logins of a user, other events in between skipped."""
    return sequences.repeated_event(_logins(spark, tables), "user_id", _is_fail(), 3)


LOGIN_THREE_FAILURES_ANY_GAP_SQL = f"""
WITH r AS (SELECT seq, user_id, ts FROM login_events WHERE user_id IS NOT NULL AND {_TYPE} = 'fail'),
l AS (SELECT *, lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2, lead(seq, 2) OVER w AS s2
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, ts AS first_ts, t1 AS second_ts, t2 AS third_ts FROM l WHERE s2 IS NOT NULL
"""


def login_lockouts(spark: SparkSession, tables: str) -> DataFrame:
    """Per user in arrival order: every success, and every third failure in a row as a lockout."""
    return sequences.failure_lockouts(_logins(spark, tables), "user_id", _is_fail(), 3)


LOGIN_LOCKOUTS_SQL = f"""
WITH r AS (SELECT seq, user_id, ts, coalesce({_TYPE} = 'fail', false) AS f,
                  row_number() OVER (PARTITION BY user_id ORDER BY seq) AS idx
           FROM login_events WHERE user_id IS NOT NULL),
s AS (SELECT *, max(CASE WHEN NOT f THEN idx END) OVER (PARTITION BY user_id ORDER BY seq) AS last_ok FROM r)
SELECT seq, user_id, ts, CASE WHEN NOT f THEN 'success' ELSE 'lockout' END AS outcome
FROM s WHERE NOT f OR (idx - coalesce(last_ok, 0)) % 3 = 0
"""


def _orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_events")


def login_breakins(spark: SparkSession, tables: str) -> DataFrame:
    """Suspected break-ins: a successful login directly after three or more failures, with the addresses involved."""
    success = normalized("event_type") == "success"
    return sequences.success_after_failures(_logins(spark, tables), "user_id", _is_fail(), success, "client_ip")


LOGIN_BREAKINS_SQL = f"""
WITH r AS (SELECT seq, user_id, ts, client_ip, coalesce({_TYPE}, '') AS kind FROM login_events WHERE user_id IS NOT NULL),
g AS (SELECT *, count(*) FILTER (kind <> 'fail') OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)
             - CAST(kind <> 'fail' AS INTEGER) AS run FROM r),
f AS (SELECT user_id, run, count(*) AS failures, min(ts) AS first_failure_ts, count(DISTINCT client_ip) AS sources
      FROM g WHERE kind = 'fail' GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT g.seq, g.user_id, g.ts, g.client_ip, f.failures, f.first_failure_ts, f.sources
FROM g JOIN f ON g.user_id = f.user_id AND g.run = f.run WHERE g.kind = 'success'
"""


def order_pay_within(spark: SparkSession, tables: str) -> DataFrame:
    """Each order creation classified paid (next event is a payment within 5 s) or timed out."""
    return sequences.next_within(_orders(spark, tables), "order_id", "create", "pay", 5000)


_NEXT_SQL = f"""
r AS (SELECT seq, order_id, ts, {_TYPE} AS t FROM order_events),
l AS (SELECT *, lead(t) OVER w AS nt, lead(ts) OVER w AS nts FROM r
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
c AS (SELECT order_id, seq AS create_seq, ts AS create_ts,
             CASE WHEN nts IS NULL OR nts - ts >= INTERVAL 5 SECOND THEN 'timeout'
                  WHEN nt = 'pay' THEN 'paid' END AS status,
             nts FROM l WHERE t = 'create')"""

ORDER_PAY_WITHIN_SQL = f"""
WITH {_NEXT_SQL}
SELECT order_id, create_seq, create_ts, status, CASE WHEN status = 'paid' THEN nts END AS pay_ts
FROM c WHERE status IS NOT NULL
"""


def order_outcome_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Paid and timed-out creations per UTC day, from the next-event rule."""
    return sequences.outcome_daily(order_pay_within(spark, tables))


ORDER_OUTCOME_DAILY_SQL = f"""
WITH {_NEXT_SQL}
SELECT DATE '1970-01-01' + CAST(epoch_us(create_ts) // 86400000000 AS INTEGER) AS day,
       count(*) FILTER (WHERE status = 'paid') AS paid, count(*) FILTER (WHERE status = 'timeout') AS timed_out,
       count(*) FILTER (WHERE status = 'paid') / count(*) AS paid_share
FROM c WHERE status IS NOT NULL GROUP BY 1
"""


def order_payment_deadline(spark: SparkSession, tables: str) -> DataFrame:
    """Per order: every payment a success; every creation still unpaid 5 s later a timeout."""
    return sequences.payment_deadline(_orders(spark, tables), "order_id", 5000)


ORDER_PAYMENT_DEADLINE_SQL = f"""
WITH r AS (SELECT seq, order_id, ts, {_TYPE} AS t FROM order_events WHERE {_TYPE} IN ('create', 'pay')),
l AS (SELECT *, lead(ts) OVER w AS nts,
             coalesce(sum(CASE WHEN t = 'pay' THEN 1 ELSE 0 END)
                        OVER (PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                      0) AS pays_before
      FROM r WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT seq, order_id,
       CASE WHEN t = 'pay' OR pays_before > 0 THEN 'success' ELSE 'timeout' END AS status,
       CASE WHEN t = 'pay' OR pays_before > 0 THEN ts ELSE ts + INTERVAL 5 SECOND END AS report_ts
FROM l WHERE t = 'pay' OR pays_before > 0 OR nts IS NULL OR nts > ts + INTERVAL 5 SECOND
"""
