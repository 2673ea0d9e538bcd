"""Relational upsert sink: update a row by key when present, insert it otherwise.

Each call reduces its input to the newest row per key, writes that to a staging table in parallel, and applies
it with one statement, `MERGE` or MySQL's `INSERT ... ON DUPLICATE KEY UPDATE`. The target keeps the `seq` of the change it holds and only takes newer ones, so
replaying input, or applying batches out of order, leaves the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _execute(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str]) -> None:
    """Run DDL or DML statements over one JDBC connection from the driver's JVM."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver",):
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        stmt.close()
    finally:
        conn.close()


def create_target(spark: SparkSession, url: str, table: str, ddl_columns: str,
                  properties: dict[str, str] | None = None) -> None:
    """Create the target table, for example `id VARCHAR(200) PRIMARY KEY, temp DOUBLE, seq BIGINT`."""
    _execute(spark, url, [f"CREATE TABLE {table} ({ddl_columns})"], properties or {})


def jdbc_upsert(df: DataFrame, url: str, table: str, key: str, values: list[str], order: str = "seq",
                properties: dict[str, str] | None = None, column_types: str | None = None) -> None:
    """Upsert the newest row per `key` of `df` into `table(key, values..., order)`."""
    props = properties or {}
    latest = df.groupBy(key).agg(
        *[F.max_by(F.col(v), F.col(order)).alias(v) for v in values], F.max(order).alias(order))
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    writer = latest.write.mode("overwrite").options(**props)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging)
    merge = upsert_statement(url, table, staging, key, values, order)
    try:
        _execute(spark_of(df), url, [merge], props)
    finally:
        _execute(spark_of(df), url, [f"DROP TABLE {staging}"], props)


def upsert_statement(url: str, table: str, staging: str, key: str, values: list[str], order: str) -> str:
    """One statement that updates or inserts the rows of `staging` where they are newer, in the dialect of the URL.

    MySQL has no MERGE, and it assigns columns from left to right, so `order` comes last. There `key` must be unique.
    """
    mysql = url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
    q = (lambda name: f"`{name}`") if mysql else (lambda name: f'"{name}"')  # as Spark names the columns it creates
    columns = [key, *values, order]
    if mysql:
        newer = f"s.{q(order)} > {table}.{q(order)}"
        sets = ", ".join(f"{q(v)} = IF({newer}, s.{q(v)}, {table}.{q(v)})" for v in [*values, order])
        return (f"INSERT INTO {table} ({', '.join(map(q, columns))}) SELECT {', '.join(f's.{q(c)}' for c in columns)} FROM {staging} s "
                f"ON DUPLICATE KEY UPDATE {sets}")
    sets = ", ".join(f"{q(v)} = s.{q(v)}" for v in [*values, order])
    return (f"MERGE INTO {table} t USING {staging} s ON t.{q(key)} = s.{q(key)} "
            f"WHEN MATCHED AND s.{q(order)} > t.{q(order)} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(map(q, columns))}) VALUES ({', '.join(f's.{q(c)}' for c in columns)})")


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def read_target(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
