"""Packing by power-of-two decomposition: every training sequence comes from one document.

The ids of a document are cut into pieces whose lengths are powers of two: as many of the longest allowed length as
fit, then one for each bit of the rest. A piece is a sequence by itself, so nothing is padded and no sequence crosses
documents. Batches are drawn from sequences of equal length; sequence ids sort by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.encoding import WordEncoder, encoded, read_tokenizer

LONGEST = 2048
BATCH_BYTES = 16 << 20


def binary_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Lengths of the pieces of `n` ids, longest first. `longest` is a power of two."""
    return [longest] * (n // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if n % longest >> k & 1]


def pack(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", tokenizer_folder: str | None = None, end_id: int = 1,
         longest: int = LONGEST) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset), one row for each piece.

    `ids` holds little-endian unsigned 32-bit token ids; `start` is the place in the document and `offset` in the
    sequence, always 0. A null or empty text has just the end id. Repeated rows are packed each. Extra columns of
    `docs` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, tokenizer_folder))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(shared.value, True)
        for batch in batches:
            names = batch.column(0).to_pylist()
            rows, size = [], 0
            for i, ids in encoded(encoder, batch.column(1), end_id):
                start, raw = 0, ids.tobytes()
                for length in binary_lengths(len(ids), longest):
                    rows.append((names[i], start, length, raw[4 * start: 4 * (start + length)], len(ids)))
                    start += length
                    size += 4 * length
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
            yield _batch(rows)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    # The length leads the sequence id, so equal lengths lie together.
    bucket = F.log2("length").cast("long") * F.lit(1 << 58)
    return pieces.withColumns({"sequence_id": bucket + F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces in one folder for each sequence length, for batches without padding."""
    pieces.write.partitionBy("length").parquet(path)
