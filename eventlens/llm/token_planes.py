"""Token ids in byte planes: small files that can be read from any position.

Ids are written in blocks of fixed size. The four bytes of all ids of a block are transposed into four planes and each
plane is compressed alone: high bytes are nearly constant and shrink to nothing. A file holds

    the planes, block after block | an index, zstandard-compressed | the index's size, 8 bytes | the mark PLANES01

with, in the index, the number of documents and of blocks, each document's id and number of tokens, and each block's
number of ids and four compressed sizes, all little-endian 64-bit integers.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.encoding import WordEncoder, encoded, read_tokenizer
from eventlens.llm.files import open_read, open_write
from eventlens.llm.shared import written
from eventlens.session import scratch_path

BLOCK_IDS = 1 << 16
MARK = b"PLANES01"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of one block, lowest byte first."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(plane.tobytes()) for plane in np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    import zstandard

    unpack = zstandard.ZstdDecompressor()
    out = np.empty((n, 4), np.uint8)
    for k, plane in enumerate(planes):
        out[:, k] = np.frombuffer(unpack.decompress(plane), np.uint8)
    return out.reshape(-1).view("<u4")


def write_file(path: str, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (doc_id, ids) in the given order; return the numbers of documents and of ids."""
    import zstandard

    index, blocks, waiting, held = [], [], [], 0
    with open_write(path) as f:
        def flush(last: bool) -> None:
            nonlocal waiting, held
            ids = np.concatenate(waiting) if waiting else np.zeros(0, "<u4")
            cut = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
            for a in range(0, cut, BLOCK_IDS):
                part = ids[a: min(a + BLOCK_IDS, cut)]
                planes = to_planes(part)
                blocks.append([len(part), *map(len, planes)])
                for plane in planes:
                    f.write(plane)
            waiting, held = [ids[cut:]], len(ids) - cut

        for doc_id, ids in documents:
            index.append((doc_id, len(ids)))
            waiting.append(ids)
            held += len(ids)
            if held >= 4 * BLOCK_IDS:
                flush(False)
        flush(True)
        table = np.array([len(index), len(blocks), *(x for row in index for x in row), *(x for row in blocks for x in row)], "<i8")
        packed = zstandard.ZstdCompressor(level=3).compress(table.tobytes())
        f.write(packed + len(packed).to_bytes(8, "little") + MARK)
    return len(index), sum(n for _, n in index)


def read_index(f) -> tuple[np.ndarray, np.ndarray]:
    """(doc_id, tokens) of the documents and (ids, four plane sizes) of the blocks of an open file."""
    import zstandard

    size = f.size()
    f.seek(size - 16)
    tail = f.read(16)
    if tail[8:] != MARK:
        raise ValueError("not a file of token planes")
    length = int.from_bytes(tail[:8], "little")
    f.seek(size - 16 - length)
    table = np.frombuffer(zstandard.ZstdDecompressor().decompress(f.read(length)), "<i8")
    n = int(table[0])
    return table[2: 2 + 2 * n].reshape(-1, 2), table[2 + 2 * n:].reshape(-1, 5)


def read_ids(f, blocks: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids `start` to `stop` of an open file; only the blocks that hold them are read."""
    ends = np.cumsum(blocks[:, 0])
    places = np.concatenate([[0], np.cumsum(blocks[:, 1:].sum(axis=1))])
    out = []
    for k in range(int(np.searchsorted(ends, start, "right")), len(blocks)):
        first = int(ends[k] - blocks[k, 0])
        if first >= stop:
            break
        f.seek(int(places[k]))
        ids = from_planes([f.read(int(n)) for n in blocks[k, 1:]], int(blocks[k, 0]))
        out.append(ids[max(0, start - first): stop - first])
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def read_file(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of all documents in file order, some blocks at a time."""
    with open_read(path) as f:
        documents, blocks = read_index(f)
        begun, ends = 0, np.cumsum(blocks[:, 0])
        held, first = np.zeros(0, "<u4"), 0
        for doc_id, n in documents.tolist():
            if begun + n > first + len(held):
                stop = int(ends[min(int(np.searchsorted(ends, begun + n)) + 8, len(ends) - 1)])
                held, first = read_ids(f, blocks, begun, stop), begun
            yield doc_id, held[begun - first: begun - first + n]
            begun += n


def write_token_files(docs: DataFrame, folder: str, tokenizer: str = "word_bpe_49k.json", tokenizer_folder: str | None = None,
                      end_id: int = 2) -> DataFrame:
    """Encode all documents and write their ids in ascending doc_id order; return the list of files.

    One row for each file: part, path, n_docs, n_tokens and start, the number of ids in all earlier parts. A file
    belongs to the result only if it is listed, so what a lost or repeated task leaves behind does no harm. A null
    text is empty and has just the end id; rows of equal doc_id are ordered by text; null ids are not allowed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, tokenizer_folder))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(shared.value, False)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.planes"

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for i, tokens in encoded(encoder, batch.column(1), end_id):
                    yield ids[i], tokens

        n_docs, n_tokens = write_file(path, documents())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in files listed by `write_token_files`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, ids in read_file(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_table(docs: DataFrame, **options) -> DataFrame:
    """Write `docs` as token files in the shared folder and read them back."""
    return read_token_files(write_token_files(docs, scratch_path(docs.sparkSession, "token-planes"), **options))
