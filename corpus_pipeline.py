"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact, pack.

    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sequences = run(spark, folder)

Every stage takes a session, the documents left by the stage before it and the folder of the input tables. Its result
is written as a table in the shared checkpoint folder and read again by the next stage, so a lost executor costs part
of one stage. All stages but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontamination, near_duplicates, packing, private_data, quality
from eventlens.llm.shared import read_documents, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fall outside the usual range of their language and source."""
    return quality.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    clean = private_data.redact(docs, private_data.fit(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_removal", benchmark_removal),
    ("redaction", redaction),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
