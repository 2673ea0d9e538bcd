"""Key-value hash sink: keep the latest value of each key in one hash of a key-value store.

The DataFrame side reduces the input to one field per key (the value of the row with the largest `seq`), so the
writes are idempotent: replaying the same input leaves the same hash. Writes go out per partition, pipelined, to a
client made on the executor. `RedisHashClient` talks to Redis when the `redis` package is installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """One row per key: the non-null `value` of its row with the largest `order`, and that order."""
    rows = df.where(F.col(value).isNotNull())
    # max_by is a partial aggregate, so a hot key costs one value per task before the shuffle.
    return rows.groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias(value), F.max(order).alias(order))


class RedisHashClient:
    """Writes fields with `HSET`; needs the `redis` package on the executors."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0, password: str | None = None):
        import redis  # optional dependency, imported on the executor

        self._r = redis.Redis(host=host, port=port, db=db, password=password)

    def hset_many(self, name: str, mapping: dict[str, str]) -> None:
        if mapping:
            self._r.hset(name, mapping=mapping)

    def close(self) -> None:
        self._r.close()


def write_hash(df: DataFrame, name: str, field: str, value: str, client_factory: Callable[[], object],
               batch_size: int = 1000) -> None:
    """Write `field -> value` of every row into the hash `name`, in pipelined batches per partition."""
    rows = df.select(F.col(field).cast("string").alias("f"), F.col(value).cast("string").alias("v"))

    def write_partition(it: Iterable) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for r in it:
                batch[r["f"]] = r["v"]
                if len(batch) >= batch_size:
                    client.hset_many(name, batch)
                    batch = {}
            client.hset_many(name, batch)
        finally:
            client.close()

    rows.foreachPartition(write_partition)


def sensor_temperature_hash(readings: DataFrame, client_factory: Callable[[], object],
                            name: str = "sensor_temp") -> None:
    """Keep each sensor's latest temperature in the hash `sensor_temp`."""
    latest = latest_per_key(readings, "sensor_id", "temperature")
    write_hash(latest, name, "sensor_id", "temperature", client_factory)
