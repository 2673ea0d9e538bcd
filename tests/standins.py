"""Folders that stand in for a message topic, a key-value store and a search index, which tests can't reach."""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


class FolderTopic:
    """A topic kept as Parquet files in a folder shared by all executors."""

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_SCHEMA).parquet(self.path)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int = 1) -> DataFrame:
        return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(self.path))

    def publish(self, df: DataFrame) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields]).write.mode("append").parquet(
            self.path)


class FolderHashClient:
    """A hash kept as one small file per field under `root/name/`; rewriting a field replaces it."""

    def __init__(self, root: str):
        self.root = root

    def hset_many(self, name: str, mapping: dict[str, str]) -> None:
        folder = os.path.join(self.root, name)
        os.makedirs(folder, exist_ok=True)
        for field, value in mapping.items():
            fname = hashlib.sha1(field.encode("utf-8")).hexdigest()
            tmp = os.path.join(folder, f".{fname}.tmp-{os.getpid()}")
            with open(tmp, "w", encoding="utf-8") as fh:
                json.dump({"field": field, "value": value}, fh)
            os.replace(tmp, os.path.join(folder, fname))

    def close(self) -> None:
        return None

    @staticmethod
    def read_hash(root: str, name: str) -> dict[str, str]:
        folder = os.path.join(root, name)
        out = {}
        for f in os.listdir(folder) if os.path.isdir(folder) else []:
            if f.startswith("."):
                continue
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                rec = json.load(fh)
            out[rec["field"]] = rec["value"]
        return out


class FolderIndexClient:
    """An index kept as one JSON file per document id under `root/index/`."""

    def __init__(self, root: str):
        self.root = root

    def index_many(self, index: str, docs: list[tuple[str, dict]]) -> None:
        folder = os.path.join(self.root, index)
        os.makedirs(folder, exist_ok=True)
        for doc_id, body in docs:
            tmp = os.path.join(folder, f".{doc_id}.tmp-{os.getpid()}")
            with open(tmp, "w", encoding="utf-8") as fh:
                json.dump(body, fh, ensure_ascii=False)
            os.replace(tmp, os.path.join(folder, f"{doc_id}.json"))

    def close(self) -> None:
        return None

    @staticmethod
    def read_index(root: str, index: str) -> dict[str, dict]:
        folder = os.path.join(root, index)
        out = {}
        for f in os.listdir(folder):
            if f.endswith(".json") and not f.startswith("."):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    out[f[:-5]] = json.load(fh)
        return out
