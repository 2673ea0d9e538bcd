"""Helpers of the text operators: intermediate tables, slices of Arrow text columns, word and shingle hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlens.session import scratch_path

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\v\f\r"
SHINGLE_WORDS = 5
# Text handled at once inside a task; a longer document is a slice of its own.
SLICE_BYTES = 2 << 20

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[list(SEPARATORS)] = False


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    This cuts lineage, gives later joins a table of known size, and survives the loss of an executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_shuffle(ids: DataFrame) -> DataFrame:
    """Join `ids` with documents by a shuffle at every size: such a list grows with the corpus, so it is never broadcast."""
    return ids.hint("merge")


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets of the texts in them. A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    if not n or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `most` bytes of text each, or of one row."""
    if not len(texts):
        return
    lengths = np.diff(text_bytes(texts)[1])
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, stop
        start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value for each byte at each of 64 places in a word; separators count as zero, A-Z as a-z.
_PLACES = 64
_BYTE_VALUES = mixed(np.arange(1, _PLACES * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(_PLACES, 256)
_BYTE_VALUES[:, 65:91] = _BYTE_VALUES[:, 97:123]
_BYTE_VALUES[:, list(SEPARATORS)] = 0
_BYTE_VALUES = _BYTE_VALUES.ravel()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and the offsets of the texts in the list of words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = _WORD_BYTE[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    opens[heads] = word[heads]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.arange(len(data), dtype=np.int64)
    place = at - np.maximum.accumulate(np.where(opens, at, 0))
    place[: starts[0]] = 0
    values = _BYTE_VALUES[((place & (_PLACES - 1)) << 8) | data]
    if int(place.max()) >= _PLACES:  # long words: each further run of 64 bytes counts with another odd factor
        values = values * ((place // _PLACES).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return np.add.reduceat(values, starts), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `words` words in text order, and the offsets of the texts in them.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    h, of = word_hashes(data, offsets)
    counts = np.diff(of)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    out_of = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(int(out_of[-1]), np.uint64)
    if not len(out):
        return out, out_of
    factor = np.uint64(0xD6E8FEB86659FD93)
    if len(h) >= words:
        run = h[: len(h) - words + 1].copy()
        for k in range(1, words):
            run *= factor
            run += h[k: len(h) - words + 1 + k]
        long = np.flatnonzero(counts >= words)
        first = np.repeat(of[long] - out_of[long], sizes[long])
        rows = np.repeat(counts >= words, sizes)
        out[rows] = run[np.flatnonzero(rows) + first]
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        total = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for x in h[of[i]: of[i + 1]]:
                total = total * factor + x
        out[out_of[i]] = total
    return mixed(out), out_of


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each row its number and its sorted set of distinct shingle hashes."""
    for a, b in slices(texts):
        hashes, of = shingle_hashes(*text_bytes(texts.slice(a, b - a)))
        for i in range(b - a):
            yield a + i, np.unique(hashes[of[i]: of[i + 1]])
