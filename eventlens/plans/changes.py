"""Change-data-capture jobs over landed change envelopes of the `accounts` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import scratch_path
from eventlens.sinks.tables import stored
from eventlens.sources import cdc
from eventlens.streaming import cdc_upsert
from eventlens.streaming.common import finish, landing_table
from eventlens.tables import read_table


def _envelopes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "change_envelopes")


def cdc_envelope_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Typed change rows; tombstones and redeliveries dropped, malformed payloads quarantined."""
    return cdc.parse_changes(_envelopes(spark, tables))


def cdc_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Envelopes whose payload is not JSON or has no known operation."""
    return cdc.quarantined_changes(_envelopes(spark, tables))


_VALID = r"""
e AS (SELECT DISTINCT log_offset, topic_part, payload FROM change_envelopes WHERE payload IS NOT NULL),
v AS (SELECT * FROM e WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
                        AND payload->>'$.op' IN ('r', 'c', 'u', 'd')),
c AS (SELECT log_offset, topic_part, payload->>'$.op' AS op,
             CASE WHEN json_type(payload, '$.before') IS NULL OR json_type(payload, '$.before') = 'NULL' THEN NULL
                  ELSE {'id': CAST(payload->>'$.before.id' AS BIGINT), 'name': payload->>'$.before.name'} END AS before,
             CASE WHEN json_type(payload, '$.after') IS NULL OR json_type(payload, '$.after') = 'NULL' THEN NULL
                  ELSE {'id': CAST(payload->>'$.after.id' AS BIGINT), 'name': payload->>'$.after.name'} END AS after,
             to_timestamp(CAST(payload->>'$.ts_ms' AS BIGINT) / 1000.0) AS source_ts,
             CAST(payload->>'$.source.lsn' AS BIGINT) AS lsn
      FROM v)"""

CDC_ENVELOPE_PARSE_SQL = f"WITH {_VALID} SELECT * FROM c"

CDC_QUARANTINE_SQL = """
WITH e AS (SELECT DISTINCT log_offset, payload FROM change_envelopes WHERE payload IS NOT NULL),
j AS (SELECT log_offset, json_type(payload) = 'OBJECT' AS is_object FROM e WHERE json_valid(payload)),
v AS (SELECT log_offset FROM e WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
                                  AND payload->>'$.op' IN ('r', 'c', 'u', 'd'))
SELECT e.log_offset, CASE WHEN j.is_object THEN 'unknown_op' ELSE 'invalid_json' END AS reason, e.payload
FROM e LEFT JOIN j ON j.log_offset = e.log_offset
WHERE e.log_offset NOT IN (SELECT log_offset FROM v)
"""


def cdc_materialize(spark: SparkSession, tables: str) -> DataFrame:
    """Current contents of `accounts`: last change per id wins, deletes remove rows."""
    return stored(cdc.materialize(cdc_envelope_parse(spark, tables)), "accounts")


CDC_MATERIALIZE_SQL = f"""
WITH {_VALID},
k AS (SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, op, after.name AS name, log_offset FROM c),
l AS (SELECT id, arg_max({{'op': op, 'name': name}}, log_offset) AS last FROM k GROUP BY id)
SELECT id, last.name AS name FROM l WHERE last.op <> 'd'
"""


def account_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each account with the time it was valid, written as a table split by `is_current`.

    Readers of the present contents open only the current part; point-in-time lookups read both.
    """
    return stored(cdc.history(cdc_envelope_parse(spark, tables)), "account-history", "is_current")


ACCOUNT_HISTORY_SQL = f"""
WITH {_VALID},
k AS (SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, op, after.name AS name, log_offset, source_ts FROM c),
n AS (SELECT *, lead(source_ts) OVER w AS valid_to, lead(log_offset) OVER w IS NULL AS is_current
      FROM k WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY log_offset))
SELECT id, log_offset, name, source_ts AS valid_from, valid_to, is_current FROM n WHERE op <> 'd'
"""


def cdc_keyless_bag(spark: SparkSession, tables: str) -> DataFrame:
    """Contents read without a key: a bag of rows, updates retracting the old row and adding the new."""
    return cdc.keyless_bag(cdc_envelope_parse(spark, tables))


CDC_KEYLESS_BAG_SQL = f"""
WITH {_VALID},
s AS (SELECT after.id AS id, after.name AS name, 1 AS w FROM c WHERE op IN ('r', 'c', 'u')
      UNION ALL SELECT before.id, before.name, -1 FROM c WHERE op IN ('u', 'd'))
SELECT id, name, CAST(sum(w) AS BIGINT) AS copies FROM s GROUP BY id, name HAVING sum(w) > 0
"""


def cdc_upsert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Contents of the target table after the change stream has been merged into it, batch by batch."""
    root = scratch_path(spark, "accounts-upsert")
    target, progress = os.path.join(root, "table"), os.path.join(root, "progress")
    finish(cdc_upsert.start(spark, landing_table(tables, "change_envelopes"), target, progress))
    return cdc_upsert.read_target(spark, target)


CDC_UPSERT_STREAM_SQL = CDC_MATERIALIZE_SQL
