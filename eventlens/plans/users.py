"""User profile jobs: the profile-to-occupation left join as SQL, and the changes it emits when run continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import joins
from eventlens.sources.files import register
from eventlens.tables import SCHEMAS, read_table


def _typed(spark: SparkSession, tables: str, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    df = read_table(spark, tables, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def user_work_join(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles left-joined to their occupations, in SQL over two registered typed tables."""
    register(_typed(spark, tables, "user_profiles"), "profiles")
    register(_typed(spark, tables, "user_works"), "works")
    return joins.left_join_sql(spark, "profiles", "works")


USER_WORK_JOIN_SQL = """
SELECT p.user_id, p.user_name, p.age, w.work
FROM user_profiles p LEFT JOIN (SELECT user_id, work FROM user_works) w ON p.user_id = w.user_id
"""


def user_work_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Changes of the continuous join when the profile snapshot (position 0) lands before the works file
    (position 1): unmatched profiles inserted with nulls, retracted when their occupations arrive."""
    left = _typed(spark, tables, "user_profiles").withColumn("_seq", F.lit(0).cast("long"))
    right = _typed(spark, tables, "user_works").withColumn("_rseq", F.lit(1).cast("long"))
    ch = joins.left_join_changelog(left, right, "user_id", "_seq", "_rseq")
    return ch.select("op", "change_seq", "step", "user_id", "user_name", "age", "work")


USER_WORK_CHANGELOG_SQL = """
SELECT '+I' AS op, CAST(0 AS BIGINT) AS change_seq, 1 AS step, user_id, user_name, age, NULL::VARCHAR AS work
FROM user_profiles
UNION ALL
SELECT '-D', 1, 0, p.user_id, p.user_name, p.age, NULL FROM user_profiles p
WHERE EXISTS (SELECT 1 FROM user_works w WHERE w.user_id = p.user_id)
UNION ALL
SELECT '+I', 1, 1, p.user_id, p.user_name, p.age, w.work FROM user_profiles p JOIN user_works w ON p.user_id = w.user_id
"""
