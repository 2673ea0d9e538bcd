"""Removal of repeated byte strings of 100 bytes or more, by merging Burrows-Wheeler transforms of text shards.

A suffix array over a whole corpus doesn't fit one machine, and splitting the suffixes by their first bytes moves the
text once for each byte. Here the text is first cut by content. Of the 32-byte strings in every 100 bytes the one with
the least hash is the anchor, so equal 100-byte strings have equal anchors at equal places. Each anchor gets a passage:
the bytes of all 100-byte strings that it anchors, about 135. Then

1. passages with an anchor that occurs once repeat nothing, and of equal passages all but the first are removed;
2. the different passages of an anchor are gathered, in blocks of bounded size. A task sorts the suffixes of each shard
   of passages, and merges the shards' transforms by refining their interleave: each round reads the transforms in the
   present order and so sorts the suffixes by two bytes more. Blocks of rows that stay together for all 100 bytes are
   the repeated strings; no suffix is sorted again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import by_shuffle, slices, text_bytes, written

LENGTH = 100
ANCHOR = 32
SPAN = LENGTH - ANCHOR + 1  # places an anchor can take in a string of LENGTH bytes
SHARD_BYTES = 1 << 20       # bytes of passages whose suffixes are sorted at once
MERGE_BYTES = 8 << 20       # bytes of passages merged at once
BLOCK_PASSAGES = 20_000     # different passages of one anchor in a block; a task compares two blocks


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from every place on; `data` has at least ANCHOR bytes."""
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    grams = len(data) - ANCHOR + 1
    hashes = np.zeros(grams, np.uint64)
    for k in range(0, ANCHOR, 8):
        hashes = (hashes ^ eight[k: k + grams]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, number of starts, anchor hash) of the runs of LENGTH-byte strings that share an anchor."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes = gram_hashes(data)
    # The least hash in a window, the first place on ties: the place fills the low bits.
    low = np.uint64(max(1, int(n).bit_length()))
    least = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < SPAN:
        least = np.minimum(least[: len(least) - (SPAN - width)], least[SPAN - width:])
    anchor = (least & np.uint64((1 << int(low)) - 1)).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    starts = np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    own = anchor[starts]
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(own) != 0) | (np.diff(starts) != 1)]))
    return starts[cut], np.diff(np.append(cut, len(starts))), hashes[own[cut]]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (anchor, passage hash, doc_id, start, n_starts)."""
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for a, b in slices(batch.column(1)):
            data, offsets = text_bytes(batch.column(1).slice(a, b - a))
            starts, counts, anchors = anchored_runs(data, offsets)
            raw, digest = data.tobytes(), xxhash.xxh3_64_intdigest
            whole = np.fromiter((digest(raw[s:e]) for s, e in zip(starts.tolist(), (starts + counts + LENGTH - 1).tolist())), np.uint64, len(starts))
            text = np.searchsorted(offsets, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                anchors.view(np.int64), whole.view(np.int64), ids[a:b][text], (starts - offsets[text]).astype(np.int32), counts.astype(np.int32))],
                names=["anchor", "passage", "doc_id", "start", "n_starts"])


def sorted_shard(data: np.ndarray) -> np.ndarray:
    """Places of `data` in the order of at least LENGTH bytes from there on, the end followed by the start again."""
    ring = np.concatenate([data, data[np.arange(7) % len(data)]])
    rank = np.ndarray((len(data),), ">u8", ring, strides=(1,)).astype(np.uint64)
    order, width = np.argsort(rank), 8
    while width < LENGTH:
        fresh = np.empty(len(data), np.uint64)
        fresh[order] = np.concatenate([[0], np.cumsum(rank[order][1:] != rank[order][:-1])])
        rank = fresh << np.uint64(32) | np.roll(fresh, -width)
        order, width = np.argsort(rank), 2 * width
    return order


def merged_order(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted suffixes of up to 256 shards: places in all shards end to end, and their block, in merged order.

    Places of one block agree in LENGTH bytes. Of the merged order only the shard of each row is kept: the rows of a
    shard stay in its own order. A round reads the two bytes before every row and sorts the rows by them, stably; the
    result is the order by two bytes more, for the places two further left.
    """
    orders = [sorted_shard(s) for s in shards]
    before = np.concatenate([(np.roll(s, 2).astype(np.uint16) << 8 | np.roll(s, 1))[order] for s, order in zip(shards, orders)])
    shard = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    block = np.zeros(len(shard), np.int32)
    pair = np.empty(len(shard), np.uint16)
    for _ in range(LENGTH // 2):
        pair[np.argsort(shard, kind="stable")] = before
        moved = np.argsort(pair, kind="stable")
        shard, pairs, blocks = shard[moved], pair[moved], block[moved]
        block[0] = 0
        np.cumsum((pairs[1:] != pairs[:-1]) | (blocks[1:] != blocks[:-1]), out=block[1:])
    places = np.empty(len(shard), np.int64)
    begins = np.cumsum([0, *(len(s) for s in shards[:-1])])
    places[np.argsort(shard, kind="stable")] = np.concatenate([order + begin for order, begin in zip(orders, begins)])
    return places, block


def repeated_starts(passages: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, number of starts) of the strings in `passages` that also start at an earlier place in them.

    A passage is (doc_id, start, number of starts, bytes); no start lies in two different passages.
    """
    passages = sorted(set(passages))
    sizes = np.array([len(p[3]) for p in passages])
    counts = np.array([p[2] for p in passages])
    data = np.frombuffer(b"".join(p[3] for p in passages), np.uint8)
    begins = np.cumsum(sizes) - sizes
    # Passages are in order of place, so the byte's number tells which of two starts is earlier.
    may_start = np.zeros(len(data), bool)
    may_start[np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())] = True
    shard_of = np.minimum(begins // max(SHARD_BYTES, len(data) // 255 + 1), 255)
    cuts = [*begins[np.flatnonzero(np.diff(shard_of, prepend=-1))], len(data)]
    places, block = merged_order([data[a:b] for a, b in zip(cuts, cuts[1:])])
    kept = may_start[places]
    places, block = places[kept], block[kept]
    heads = np.flatnonzero(np.diff(block, prepend=-1))
    first = np.repeat(np.minimum.reduceat(places, heads), np.diff(np.append(heads, len(places))))
    again = np.sort(places[places > first])
    of = np.searchsorted(begins, again, "right") - 1
    runs = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(of, prepend=-1) != 0))
    for a, b in zip(runs, np.append(runs[1:], len(again))):
        doc_id, start, _, _ = passages[of[a]]
        yield doc_id, start + int(again[a] - begins[of[a]]), int(b - a)


def with_mates(anchors: np.ndarray, passages: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int, bytes]]:
    """The passages that may share a string of LENGTH bytes with another one of the same anchor.

    Around its anchor such a string has at least ANCHOR bytes before or ANCHOR bytes after it, as 3 * ANCHOR < LENGTH. So
    a passage whose bytes on both sides are its own repeats nothing, and needn't be merged.
    """
    ends = np.cumsum([len(p[3]) for p in passages])
    begins = np.append(0, ends[:-1])
    grams = gram_hashes(np.frombuffer(b"".join(p[3] for p in passages), np.uint8))
    at = np.flatnonzero(grams == np.repeat(anchors, ends - begins)[:len(grams)])
    of, first = np.unique(np.searchsorted(ends, at, "right"), return_index=True)
    place = at[first]  # a passage's anchor is the first place in it with this hash
    mates = np.zeros(len(passages), bool)
    for side, inside in ((place - ANCHOR, place - ANCHOR >= begins[of]), (place + ANCHOR, place + 2 * ANCHOR <= ends[of])):
        rows = of[inside]
        _, group, n = np.unique(anchors[rows] * np.uint64(0x9E3779B97F4A7C15) + grams[side[inside]], return_inverse=True, return_counts=True)
        mates[rows] |= n[group] > 1
    return [passages[k] for k in np.flatnonzero(mates)]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, i, j, doc_id, start, n_starts, bytes), sorted by the first three, to repeated starts."""
    def result(rows: list) -> pa.RecordBatch:
        passages = with_mates(np.array([r[0] for r in rows], np.int64).view(np.uint64), [r[1] for r in rows])
        columns = list(zip(*repeated_starts(passages))) if passages else []
        columns = columns or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "start", "n_starts"])

    waiting, size, key = [], 0, None
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in range(7)]
        for anchor, i, j, *passage in zip(*columns):
            if (anchor, i, j) != key and size > MERGE_BYTES:
                yield result(waiting)
                waiting, size = [], 0
            key = anchor, i, j
            waiting.append((anchor, tuple(passage)))
            size += len(passage[3])
    if waiting:
        yield result(waiting)


def repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_starts): runs of starts, in bytes, of 100-byte strings that also start earlier.

    Earlier means a smaller doc_id, or a smaller start in the same document. Strings don't cross documents.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = texts.mapInArrow(_passages, "anchor long, passage long, doc_id long, start int, n_starts int")
    group = Window.partitionBy("anchor")
    ordered = group.orderBy("passage", "doc_id", "start")
    is_first = ~F.lag("passage").over(ordered).eqNullSafe(F.col("passage"))
    compared = (found.withColumn("first", is_first).withColumn("different", F.sum(F.col("first").cast("int")).over(group))
                .where("not first or different > 1"))
    compared = written(compared.drop("passage"), "repeated-anchors")

    lists = compared.where("first").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "different", "start", "n_starts")).alias("places"))
    raw = F.col("text").cast("binary")
    cut = F.substring(raw, F.col("x.start") + 1, F.col("x.n_starts") + LENGTH - 1)
    passages = texts.join(by_shuffle(lists), "doc_id").select("doc_id", "text", F.explode("places").alias("x")).select(
        "doc_id", F.col("x.*"), cut.alias("bytes"), F.ceil(F.col("x.different") / BLOCK_PASSAGES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", "start"), F.col("blocks")).cast("int")
    pairs = passages.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("anchor", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc_id", "start", "n_starts", "bytes")
    merged = pairs.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j").mapInArrow(_merged, "doc_id long, start int, n_starts int")
    return compared.where("not first").select("doc_id", "start", "n_starts").union(merged)


def without_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every document, without its repeated strings.

    `kept` holds the bytes that are left, or null without `keep_text`. A removed byte is covered by a 100-byte string
    that also starts earlier in the input. A null text is empty. Ids must be unique and not null.
    """
    spans = repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_starts")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(k) for k in range(3))):
                raw = (text.as_py() or "").encode()
                kept, at, removed, runs = [], 0, 0, 0
                for start, n in sorted((s["start"], s["n_starts"]) for s in spans.as_py() or []):
                    end = start + n + LENGTH - 1
                    if start > at or not runs:
                        runs += 1
                        kept.append(raw[at:start])
                        at = start
                    removed += max(0, end - at)
                    at = max(at, end)
                kept = b"".join([*kept, raw[at:]])
                rows.append((doc_id.as_py(), len(raw), removed, runs, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(by_shuffle(spans), "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
