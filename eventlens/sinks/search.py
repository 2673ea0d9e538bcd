"""Search-index sink: one document per row, with the row's `seq` as document id so retried writes replace.

`reading_documents` builds the documents with Spark expressions. `write_documents` sends them per partition in
bulk requests. `HttpBulkIndexClient` speaks the Elasticsearch bulk API over HTTP with the standard library.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.expressions import double_text


def reading_documents(readings: DataFrame) -> DataFrame:
    """`doc_id` = seq; string fields `id`, `temp` (shortest round-trip decimal) and `ts` (epoch milliseconds)."""
    return readings.select(F.col("seq").alias("doc_id"), F.col("sensor_id").alias("id"),
                           double_text("temperature").alias("temp"),
                           F.unix_millis("ts").cast("string").alias("ts"))


class HttpBulkIndexClient:
    """Index documents through `POST <url>/_bulk`; each action names the index and the document id."""

    def __init__(self, url: str, timeout: float = 30.0, headers: dict | None = None):
        self.url = url.rstrip("/")
        self.timeout = timeout
        self.headers = {"Content-Type": "application/x-ndjson", **(headers or {})}

    def index_many(self, index: str, docs: list[tuple[str, dict]]) -> None:
        if not docs:
            return
        lines = []
        for doc_id, body in docs:
            lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
            lines.append(json.dumps(body, ensure_ascii=False))
        data = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(f"{self.url}/_bulk", data=data, headers=self.headers, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            result = json.loads(resp.read())
        if result.get("errors"):
            raise RuntimeError("bulk indexing reported errors")

    def close(self) -> None:
        return None


def write_documents(docs: DataFrame, index: str, client_factory: Callable[[], object], id_col: str = "doc_id",
                    batch_size: int = 500) -> None:
    """Write every row of `docs` as a document of `index`, keyed by `id_col`."""
    fields = [c for c in docs.columns if c != id_col]

    def write_partition(it: Iterable) -> None:
        client = client_factory()
        try:
            batch = []
            for r in it:
                batch.append((str(r[id_col]), {f: r[f] for f in fields}))
                if len(batch) >= batch_size:
                    client.index_many(index, batch)
                    batch = []
            client.index_many(index, batch)
        finally:
            client.close()

    docs.foreachPartition(write_partition)
