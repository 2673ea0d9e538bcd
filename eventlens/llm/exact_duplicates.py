"""Exact duplicates, found by naming blocks: every distinct text gets one integer name without a risk of collisions.

Texts are cut into blocks of fixed size. Equal blocks get equal integers by sorting; then two neighbouring names of a
text become one name in the same way, until one is left. A text of n blocks takes log2(n) rounds, and each round sees
half the names of the one before and only texts that are not done. Hashes spread the work but never decide equality.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import by_shuffle, slices, text_bytes, written

BLOCK_BYTES = 4096
# Equal blocks within so many bytes of text are sent once, so copies of a popular text cost little.
LOCAL_BYTES = 16 << 20
# Blocks are sorted within buckets; the number of buckets keeps each one small on any corpus.
BUCKETS = 1 << 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]

_CUT = "row long, idx int, last int, first long, block binary, key long, doc_id long, sha binary"


def _cut(block_bytes: int):
    """(key, doc_id, text) to a row for each block.

    `row` numbers the text and `row + idx` the block, `last` is the text's last idx, and `first` the first place nearby
    of an equal block, which alone carries the bytes. The first block of a text carries its ids and digest.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in slices(batch.column(2), LOCAL_BYTES):
                data, offsets = text_bytes(batch.column(2).slice(a, b - a))
                data = _LOWER[data]
                counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
                heads = np.cumsum(counts) - counts
                idx = np.arange(counts.sum()) - np.repeat(heads, counts)
                bounds = np.append(np.repeat(offsets[:-1], counts) + idx * block_bytes, len(data))
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(idx), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                code = np.asarray(texts.dictionary_encode().indices)
                first = np.unique(code, return_index=True)[1][code]
                again = pa.array(first != np.arange(len(first)))
                shas = [hashlib.sha256(data[s:e]).digest() for s, e in zip(offsets.tolist(), offsets[1:].tolist())]
                of = pa.array(np.repeat(np.arange(b - a), counts), mask=idx > 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(place + np.repeat(heads, counts)), pa.array(idx.astype(np.int32)), pa.array((np.repeat(counts, counts) - 1).astype(np.int32)),
                    pa.array(place + first), pc.if_else(again, None, texts).cast(pa.binary()),
                    batch.column(0).slice(a, b - a).take(of), batch.column(1).slice(a, b - a).take(of), pa.array(shas, pa.binary()).take(of)],
                    names=["row", "idx", "last", "first", "block", "key", "doc_id", "sha"])
                place += len(idx)
    return blocks


def _name(*columns: str) -> Column:
    """Equal values of `columns` get equal integers: a hash names the bucket, and sorting the place within it."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))
    return bucket * (1 << 32) + F.dense_rank().over(Window.partitionBy(bucket).orderBy(*columns))


def _paired(names: DataFrame) -> DataFrame:
    """Replace every two neighbouring names of a text by one; a name without a neighbour is paired with -1."""
    side = lambda k: F.max(F.when(F.col("idx") % 2 == k, F.col("name")))
    pairs = names.groupBy("row", F.shiftright("idx", 1).alias("idx"), F.shiftright("last", 1).alias("last")).agg(
        side(0).alias("a"), F.coalesce(side(1), F.lit(-1)).alias("b"), *[F.max(c).alias(c) for c in ("key", "doc_id", "sha")])
    distinct = pairs.select("a", "b").distinct()  # combined in each task first, as very many texts may share a pair
    return pairs.join(distinct.select("a", "b", _name("a", "b").alias("name")), ["a", "b"]).select(*names.columns)


def _identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """(row, key, doc_id, sha, level, name) for each row (key, doc_id, text); texts are equal if level and name are."""
    cut = written(texts.mapInArrow(_cut(block_bytes), _CUT), "text-blocks")
    blocks = cut.where("block is not null").select("first", _name("block").alias("name"))
    rest = ["row", "idx", "last", "key", "doc_id", "sha"]
    names = written(cut.join(by_shuffle(blocks), "first").select("name", *rest), "block-names")
    rounds = (cut.agg(F.max("last")).first()[0] or 0).bit_length()
    done = names.where("last = 0").withColumn("level", F.lit(0))
    for level in range(1, rounds + 1):
        names = written(_paired(names.where("last > 0")), "block-names")
        done = done.union(names.where("last = 0").withColumn("level", F.lit(level)))
    return done.drop("idx", "last")


def _marked(texts: DataFrame, block_bytes: int) -> DataFrame:
    ids = _identities(texts, block_bytes)
    groups = ids.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return ids.join(groups, ["level", "name"]).withColumn("kept", F.col("row") == F.col("keep.row"))


def copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs`.

    Texts are equal if they are the same after lower-casing A-Z. Of equal ones the row with the largest `doc_id` is kept;
    null ids come before all others, and of rows that share the largest id one is kept. A null text equals an empty one.
    """
    doc_id = F.col("doc_id").cast("long")
    return _marked(docs.select(doc_id.alias("key"), doc_id.alias("doc_id"), "text"), block_bytes).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))


def without_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of `docs` that `copies` keeps, with all their columns. Rows with repeated or null ids count separately."""
    key = "_row_key"
    numbered = written(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    texts = numbered.select(F.col(key).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    kept = _marked(texts, block_bytes).where("kept").select(F.col("key").alias(key))
    return numbered.join(by_shuffle(kept), key, "left_semi").select(*docs.columns)
