"""Near-duplicate documents by MinHash with tensored bands, verified on full shingle sets.

A plain index of 64 tables with four minhashes each takes 256 minhashes per document. Here two collections of eight
small bands (two minhashes each) are made, and every pair of a left and a right band is the key of a table: 64 tables
from 32 minhashes. A pair of documents at similarity 0.85 misses all of them about once in 15,000 times. Lower
similarities get more bands, so that a pair at the similarity asked for is missed no more often.

Equal shingle sets are merged first. Documents that meet in a table form families; only within a family are full sets
compared. A family is cut into blocks of bounded size and each task compares two blocks, so a large group of copies is
spread over many tasks. A task returns no more links than documents: those that join parts not yet joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.shared import by_shuffle, mixed, shingle_hashes, shingle_sets, slices, text_bytes, written

BAND_HASHES = 2  # minhashes in a small band
MISSED = 1 / 14_000  # the most pairs at the least similarity that may miss all tables
# Shingles that a block of a family holds; a task compares two blocks.
BLOCK_SHINGLES = 500_000


def bands_for(percent: int) -> int:
    """Small bands in each of the two collections; the number of tables is its square.

    A pair misses all tables if it shares no band of the left collection or none of the right.
    """
    apart = 1 - (percent / 100) ** BAND_HASHES  # chance that a band differs
    return math.ceil(math.log(1 - math.sqrt(1 - MISSED)) / math.log(apart)) if apart > 0 else 1


def _minhashes(hashes: np.ndarray, of: np.ndarray, bands: int) -> np.ndarray:
    """Minhashes of the non-empty texts, one row for each."""
    factors = mixed(np.arange(1, 2 * bands * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(of), len(factors)), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(hashes * factor, of)
    return out


def _table_keys(minhashes: np.ndarray, bands: int) -> np.ndarray:
    """Keys of all tables: each pairs a band of the left collection with one of the right."""
    hashes = minhashes.reshape(len(minhashes), 2 * bands, BAND_HASHES)
    small = np.zeros(hashes.shape[:2], np.uint64)
    for k in range(BAND_HASHES):
        small = mixed(small * np.uint64(31) + hashes[:, :, k])
    left, right = small[:, :bands, None], small[:, None, bands:]
    tables = np.arange(bands * bands, dtype=np.uint64).reshape(bands, bands)
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right + tables).reshape(len(minhashes), -1)


def _signed(bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, text) to (id, n_shingles, two hashes of the whole set, table keys)."""
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for a, b in slices(texts):
                hashes, of = shingle_hashes(*text_bytes(texts.slice(a, b - a)))
                sizes, sums = np.zeros(b - a, np.int64), np.zeros((b - a, 2), np.uint64)
                for i in range(b - a):
                    own = np.unique(hashes[of[i]: of[i + 1]])
                    sizes[i] = len(own)
                    sums[i] = own.sum(), mixed(own).sum()
                full = np.flatnonzero(sizes)
                keys = np.zeros((0, bands * bands), np.uint64)
                if len(full):
                    keys = _table_keys(_minhashes(hashes, of[:-1][full], bands), bands)
                at = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands * bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(a, b - a), pa.array(sizes), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel().view(np.int64)))],
                    names=["id", "n_shingles", "h1", "h2", "keys"])
    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, family, text) to (id, family, shingles), the sorted set as little-endian 64-bit values."""
    for batch in batches:
        rows, sizes = [], 0
        for i, own in shingle_sets(batch.column(2)):
            rows.append((i, own.tobytes()))
            sizes += own.nbytes
            if sizes > 16 << 20 or i == batch.num_rows - 1:
                a, b = rows[0][0], i + 1
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                                                  pa.array([x for _, x in rows], pa.binary())], names=["id", "family", "shingles"])
                rows, sizes = [], 0


def joining_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs with 100 * intersection >= percent * union that join parts not joined by earlier ones.

    With `side` (0 or 1 for each set) only pairs across the two sides are compared. Common shingles are counted
    through an inverted list, one document against all before it, so no pairs are listed.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes[order])])
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    by_shingle = np.argsort(flat, kind="stable")  # within a shingle by document
    first = np.concatenate([[0], np.cumsum(np.bincount(flat))])
    posted = owner[by_shingle]
    rank = np.empty(len(flat), np.int64)  # how many earlier documents have this shingle
    rank[by_shingle] = np.arange(len(flat)) - first[flat[by_shingle]]
    part = np.arange(len(sets))
    links = []
    for k in range(1, len(sets)):
        own = slice(ends[k], ends[k + 1])
        counts = rank[own]
        total = int(counts.sum())
        if not total:
            continue
        heads = np.repeat(first[flat[own]] - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(posted[heads + np.arange(total)], minlength=k)
        near = np.flatnonzero((100 + percent) * shared >= percent * (sizes[order[:k]] + sizes[order[k]]))
        near = near[shared[near] > 0]
        if side is not None:
            near = near[side[order[near]] != side[order[k]]]
        for p in np.unique(part[near]):
            if part[k] != p:
                links.append((int(order[k]), int(order[near[np.flatnonzero(part[near] == p)[0]]])))
                part[part == part[k]] = p
    return links


def _compared(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (family, i, j, block, id, shingles), sorted by the first three, to links between documents."""
        def links(ids: list, blocks: list, sets: list, one_block: bool) -> pa.RecordBatch:
            side = None if one_block else np.array(blocks)
            found = joining_links([np.frombuffer(s, np.uint64) for s in sets], percent, side) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[x] for x, _ in found], pa.int64()), pa.array([ids[y] for _, y in found], pa.int64())], names=["a", "b"])

        key, ids, blocks, sets = None, [], [], []
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            for i, now in enumerate(keys):
                if now != key:
                    if len(ids) > 1:
                        yield links(ids, blocks, sets, key[1] == key[2])
                    key, ids, blocks, sets = now, [], [], []
                blocks.append(int(batch.column(3)[i].as_py() == now[2]))
                ids.append(batch.column(4)[i].as_py())
                sets.append(batch.column(5)[i].as_py())
        if len(ids) > 1:
            yield links(ids, blocks, sets, key[1] == key[2])
    return compare


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs`.

    Two documents are linked when their sets of five-word shingles (A-Z lower-cased) have a Jaccard similarity of at
    least `percent` hundredths; component_id is the least id reachable over links. Shorter texts have one shingle, the
    whole sequence. Texts that are null or have no word are linked with nothing. Repeated ids count as one document if
    their texts agree, and are reported once per row. Ids must not be null.
    """
    signed = written(docs.select(F.col(id_column).cast("long").alias("id"), text).mapInArrow(
        _signed(bands_for(percent)), "id long, n_shingles long, h1 long, h2 long, keys array<long>"), "minhash-keys")
    full = signed.where("n_shingles > 0")
    same = full.groupBy("n_shingles", "h1", "h2").agg(F.min("id").alias("least"))
    # One document stands for all with the same set.
    stands = written(full.select("id", "n_shingles", "h1", "h2").join(same, ["n_shingles", "h1", "h2"]).select("id", "least"), "equal-sets")
    chosen = full.join(stands.where("id = least").select("id").distinct(), "id", "left_semi")
    keyed = written(chosen.select("id", "n_shingles", F.explode("keys").alias("key")), "table-keys")
    # All documents of a table's bucket are tied to its least one. Sizes that exclude a link aren't told apart here.
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "hub")
    met = keyed.join(hubs, "key").where("id > hub").select("id", "hub").distinct()
    family = written(components(met).withColumnRenamed("node", "id").withColumnRenamed("component", "family"), "families")

    sizes = signed.join(family, "id").groupBy("family").agg(F.sum("n_shingles").alias("n"))
    blocks = sizes.select("family", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text).join(by_shuffle(family), "id").select("id", "family", text)
    sets = texts.mapInArrow(_sets, "id long, family long, shingles binary").join(blocks, "family")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (sets.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", other)
             .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "shingles"))
    compared = pairs.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(_compared(percent), "a long, b long")
    links = written(compared, "similar-links")
    joined = components(links.union(stands.where("id > least").select("id", "least")).distinct())
    parts = joined.select(F.col("node").alias("id"), F.col("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles").join(parts, "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the document with the least doc_id stays."""
    gone = written(near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct(), "near-duplicates")
    return docs.join(by_shuffle(gone), docs["doc_id"] == gone["_gone"], "left_anti")
