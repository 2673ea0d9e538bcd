"""Joins: a SQL left outer join over registered tables, and the change stream that join emits when its inputs
arrive over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_WORK_SQL = """
SELECT p.user_id, p.user_name, p.age, w.work
FROM {left} p
LEFT JOIN (SELECT user_id, work FROM {right}) w ON p.user_id = w.user_id
"""


def left_join_sql(spark: SparkSession, left: str, right: str, template: str = PROFILE_WORK_SQL) -> DataFrame:
    """Run the left outer join as SQL over two registered tables."""
    return spark.sql(template.format(left=left, right=right))


def left_join_changelog(left: DataFrame, right: DataFrame, on: str, left_seq: str, right_seq: str) -> DataFrame:
    """Changes a continuously running `left LEFT JOIN right ON on` emits as rows arrive in `seq` order.

    A left row with no match yet is inserted padded with nulls; when its first match arrives that row is deleted
    and the joined row inserted; every later match inserts another joined row. A match that arrived before its
    left row is inserted together with it. Output: `op` ('+I' or '-D'), `change_seq`, `step` (order of changes
    at the same position: deletes first), the left columns and the right columns.
    """
    rcols = [c for c in right.columns if c not in (on, right_seq)]
    lcols = [c for c in left.columns if c != left_seq]
    first_match = right.groupBy(on).agg(F.min(right_seq).alias("_first_r"))
    l2 = left.join(first_match, on, "left")
    pad = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in rcols]
    padded_insert = l2.where(F.col("_first_r").isNull() | (F.col("_first_r") > F.col(left_seq))).select(
        F.lit("+I").alias("op"), F.col(left_seq).alias("change_seq"), F.lit(1).alias("step"), *lcols, *pad)
    padded_delete = l2.where(F.col("_first_r").isNotNull() & (F.col("_first_r") > F.col(left_seq))).select(
        F.lit("-D").alias("op"), F.col("_first_r").alias("change_seq"), F.lit(0).alias("step"), *lcols, *pad)
    joined = left.join(right, on, "inner").select(
        F.lit("+I").alias("op"), F.greatest(F.col(left_seq), F.col(right_seq)).alias("change_seq"),
        F.lit(1).alias("step"), *lcols, *[F.col(c) for c in rcols])
    return padded_insert.unionByName(padded_delete).unionByName(joined)
