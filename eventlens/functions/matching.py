"""Finding many terms in many texts at once: hashes of all pieces as long as some term sort out nearly all that are none."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the table of known terms of one length, whatever the size of the dictionary.
SLOTS = 1 << 16
# Code points of a text that are searched at once, and of a term at most.
BLOCK_CHARS = 1 << 16

# A string's hash is the sum of its code points times the powers of BASE, modulo PRIME.
PRIME = (1 << 31) - 1
BASE = 1_103_515_245


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.int64)
    known = 1
    while known < n:
        out[known:2 * known] = out[:min(known, n - known)] * pow(base, known, PRIME) % PRIME
        known *= 2
    return out


_POWERS, _INVERSES = (_powers(b, 4 * BLOCK_CHARS) for b in (BASE, pow(BASE, -1, PRIME)))


def slot(term: str | Column) -> Column:
    """The slot of a term in the table of its length."""
    point = lambda c: F.when(c == "", 0).otherwise(F.ascii(c)).cast("long")
    start = F.struct(F.lit(0).cast("long").alias("hash"), F.lit(1).cast("long").alias("power"))
    add = lambda x, c: F.struct(((x["hash"] + point(c) * x["power"]) % PRIME).alias("hash"), (x["power"] * BASE % PRIME).alias("power"))
    return (F.aggregate(F.split(term, ""), start, add)["hash"] % SLOTS).cast("int")


def sums(text: str) -> np.ndarray:
    """The hashes of all beginnings of `text`, not yet reduced."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(points * _POWERS[:len(points)] % PRIME)])


def slots(text_sums: np.ndarray, length: int) -> np.ndarray:
    """The slot of every piece of `length` code points."""
    n = max(0, len(text_sums) - length)
    return (text_sums[len(text_sums) - n:] - text_sums[:n]) % PRIME * _INVERSES[:n] % PRIME % SLOTS


def _blocks(texts: pa.Array, more: int) -> Iterator[list[tuple[int, int, str]]]:
    """Texts, or parts of long ones, as lists of (row, place in the text, part) of about BLOCK_CHARS code points.

    A part has `more` code points of the next one at its end.
    """
    block, size = [], 0
    for row, text in enumerate(texts.to_pylist()):
        for start in range(0, len(text or ""), BLOCK_CHARS):
            block.append((row, start, text[start:start + BLOCK_CHARS + more]))
            size += len(block[-1][2])
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    yield block


def candidates(known: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow batches (others..., text) to (others..., pos, term) for hardly any pieces of the texts but terms.

    `known` has the table of taken slots for each length of a term.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.columns[-1], max(known, default=1) - 1):
                joined = "".join(part for _, _, part in block)
                row, place = (np.array([part[k] for part in block], np.int64) for k in range(2))
                ends = np.cumsum([len(part) for _, _, part in block])
                rows, places, terms, joined_sums = [], [], [], sums(joined)
                for length, taken in known.items():
                    at = np.flatnonzero(taken[slots(joined_sums, length)])
                    of = np.searchsorted(ends, at, "right")
                    local = at - np.append(0, ends)[of]
                    inside = (at + length <= ends[of]) & (local < BLOCK_CHARS)
                    rows.append(row[of[inside]])
                    places.append(place[of[inside]] + local[inside])
                    terms += [joined[i:i + length] for i in at[inside].tolist()]
                if terms:
                    others = [c.take(pa.array(np.concatenate(rows))) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*others, pa.array(np.concatenate(places), pa.int32()), pa.array(terms, pa.string())],
                                                     names=[*batch.schema.names[:-1], "pos", "term"])
    return find
