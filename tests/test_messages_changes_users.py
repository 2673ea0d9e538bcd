"""Message, change-capture, user-join and caller-function jobs against their SQL statements."""

from __future__ import annotations

import datetime

import pytest
from eventlens.sources import cdc
from eventlens.tables import SCHEMAS
from sqlcheck import assert_same


def test_every_envelope_is_parsed_or_quarantined(spark):
    # Made-up envelopes for the test: a good change, its redelivery, a tombstone, truncated text, an array,
    # a scalar, an object without an operation and one with an unknown operation.
    t = datetime.datetime(2024, 1, 1)
    good = '{"before": null, "after": {"id": 1, "name": "a"}, "source": {"lsn": 5}, "op": "c", "ts_ms": 1}'
    rows = [(1, 0, "1", good, t), (1, 0, "1", good, t), (2, 0, "1", None, t),
            (3, 0, "2", '{"before": null, "after": {"id": 2, "name": "b"}, "source": {"lsn": 6', t),
            (4, 0, "3", "[1, 2]", t), (5, 0, "4", '"x"', t), (6, 0, "5", '{"after": {"id": 3}}', t),
            (7, 0, "6", '{"op": "t", "ts_ms": 2}', t)]
    env = spark.createDataFrame(rows, SCHEMAS["change_envelopes"])
    parsed = {r["log_offset"]: r["op"] for r in cdc.parse_changes(env).collect()}
    held = {r["log_offset"]: r["reason"] for r in cdc.quarantined_changes(env).collect()}
    assert parsed == {1: "c"}
    assert held == {3: "invalid_json", 4: "invalid_json", 5: "invalid_json", 6: "unknown_op", 7: "unknown_op"}
