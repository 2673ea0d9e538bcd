"""Result tables in folders: stored results, day-partitioned loads and routed outputs.

Writes replace what they own: a day-partitioned load overwrites only the days present in its input (dynamic
partition overwrite), so rerunning a day replaces that day and never duplicates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import scratch_path


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write `df` as a table in a fresh folder below the shared checkpoint folder, and read the table.

    Readers that filter by the columns in `partition_by` open only the matching parts.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_by_day(df: DataFrame, path: str, day_col: str = "event_date") -> None:
    """Write partitioned by `day_col`, replacing only the days present in `df`."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))


def write_routes(df: DataFrame, path: str, route_col: str = "route") -> None:
    """Write each route to its own folder `path/<route_col>=<value>`."""
    df.write.mode("overwrite").partitionBy(route_col).parquet(path)
