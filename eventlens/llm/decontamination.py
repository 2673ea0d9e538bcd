"""Search for benchmark items inside documents: size-partitioned MinHash containment, verified on exact shingles.

A short item inside a long document has a tiny Jaccard similarity, so signatures of both sides can't find it. Only the
item is sampled here: under each hash function its least shingle is in a document with a probability equal to the
containment. Items are partitioned by size; small ones are looked up by all their shingles, larger ones by their
minhashes. An item at containment 0.8 goes unseen once in 10^11 times. Every hit is then counted on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import by_shuffle, mixed, shingle_hashes, shingle_sets, slices, text_bytes, written

MINHASHES = 16
# Items are held in memory by blocks of about this much text; each block is one pass over the documents.
BLOCK_TEXT_BYTES = 32 << 20
_FILTER_BITS = 20


class ItemIndex:
    """Minhashes of a block of items and, for verification, their full shingle sets."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = pa.array([text for _, text in items], pa.string())
        found = [(items[i][0], s) for i, s in shingle_sets(texts) if len(s)]
        self.ids, self.sets = [i for i, _ in found], [s for _, s in found]
        values, owners = [], []
        for k, s in enumerate(self.sets):
            sample = s if len(s) <= MINHASHES else self._minima(s)
            values.append(sample)
            owners.append(np.full(len(sample), k))
        values = np.concatenate(values) if values else np.zeros(0, np.uint64)
        owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.values >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    @staticmethod
    def _minima(s: np.ndarray) -> np.ndarray:
        factors = mixed(np.arange(1, MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)
        return np.unique(s[np.argmin(s[:, None] * factors, axis=0)])

    def search(self, hashes: np.ndarray, of: np.ndarray, percent: int) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item id, shared shingles, item shingles) of all texts that hold `percent` of an item."""
        if not len(self.values):
            return
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(self.values, hashes[at], side) for side in ("left", "right"))
        hit = high > low
        texts = np.searchsorted(of, at[hit], "right") - 1
        counts = (high - low)[hit]
        owners = self.owners[np.repeat(low[hit] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        pairs = np.unique(np.stack([np.repeat(texts, counts), owners], axis=1), axis=0)
        last, own = -1, None
        for text, k in pairs.tolist():
            if text != last:
                last, own = text, np.unique(hashes[of[text]: of[text + 1]])
            item = self.sets[k]
            place = np.minimum(np.searchsorted(own, item), len(own) - 1)
            shared = int((own[place] == item).sum())
            if 100 * shared >= percent * len(item):
                yield text, self.ids[k], shared, len(item)


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item): documents that hold at least `percent` hundredths of an item's shingles.

    Shingles are runs of five words, A-Z lower-cased; an item of fewer words is one shingle and only matches a
    document with the same words. Null and empty texts match nothing; repeated rows on either side are each reported.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_TEXT_BYTES + 1
    spark, found = docs.sparkSession, None
    for block in range(blocks):
        rows = items.where("text is not null").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        held = spark.sparkContext.broadcast([(r[0], r[1]) for r in rows.select(F.col("item_id").cast("long"), "text").toLocalIterator()])

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(held.value)
            for batch in batches:
                out = [[], [], [], []]
                for a, b in slices(batch.column(1)):
                    for text, *rest in index.search(*shingle_hashes(*text_bytes(batch.column(1).slice(a, b - a))), percent):
                        for column, value in zip(out, (batch.column(0)[a + text].as_py(), *rest)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["doc_id", "item_id", "n_shared", "n_item"])

        hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, n_shared long, n_item long")
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs` that hold no benchmark item."""
    hits = written(contained_items(docs, items, percent).select(F.col("doc_id").alias("_hit")).distinct(), "contaminated")
    return docs.join(by_shuffle(hits), docs["doc_id"] == hits["_hit"], "left_anti")
