"""Jobs over the tables documents, pages and benchmark of a folder, with production parameters.

Each takes a session and the folder, applies one operator to the whole table, and returns checksums or ids in place of
texts and files, so results can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontamination, divergence, exact_duplicates, language, lines, near_duplicates, packing, private_data, quality, substrings, token_planes, warc
from eventlens.llm.shared import read_documents


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind it."""
    judged = quality.judge(read_documents(spark, sf_dir).select("doc_id", "text", "lang", "source"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"counts.{c}") for c in counts], "base_failed", "kept")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data and secrets in every document."""
    docs = read_documents(spark, sf_dir)
    found = private_data.find_private(docs.select("doc_id", "text"), private_data.fit(docs))
    kinds = private_data.KINDS
    return found.select("doc_id", *[F.size(f"private.{k}").cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(private_data.span_list(kinds), 256).alias("base_sha256"),
                        private_data.span_list([*kinds, *private_data.ADDED]).alias("spans"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages as web archives, read back: size, digest and kind of each record."""
    records = warc.archive_table(read_documents(spark, sf_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier."""
    return substrings.without_repeats(read_documents(spark, sf_dir), keep_text=False).drop("kept")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token files, read back: place, length and checksum of each document's ids."""
    return token_planes.token_table(read_documents(spark, sf_dir))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_documents(spark, sf_dir)
    model = language.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of whole lines that occur earlier, with both places."""
    return lines.repeated_lines(read_documents(spark, sf_dir))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicates(read_documents(spark, sf_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.contained_items(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences cut from all documents, with a checksum of each one's ids."""
    pieces = packing.pack(read_documents(spark, sf_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_duplicates.copies(read_documents(spark, sf_dir))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each one apart."""
    return divergence.source_divergence(read_documents(spark, sf_dir))
