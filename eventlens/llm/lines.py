"""Removal of repeated passages: equal runs of lines or sentences and equal paragraphs are found by digest, the earliest stays."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import written

# Shorter passages, such as headings and stock phrases, may repeat.
MIN_WORDS = 20


# A sentence ends with a mark before white space, or with its paragraph.
_SENTENCE_END = re.compile(r"[.!?](?=\s|\Z)|\n(?=[^\S\n]*\n)")


def _runs(words_to: list[int], min_words: int) -> Iterator[tuple[int, int]]:
    """The shortest runs of `min_words` words from every piece on and up to every piece, given the words before each."""
    first = 0
    for end in range(1, len(words_to)):
        # Runs from `first` on are long enough for the first time with this piece.
        while words_to[end] - words_to[first] >= min_words and first < end:
            yield first, end
            first += 1
        if first and words_to[end] - words_to[first - 1] >= min_words:
            yield first - 1, end


def units(text: str | None, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, digest) of each passage of at least `min_words` words that is compared, in code points.

    These are the shortest run of whole lines from every line on, the shortest one up to every line, the same for
    sentences, and every paragraph. So lines or sentences that two texts have in common are covered whatever surrounds
    them, in the middle of a line too, and sentences and paragraphs also when they are wrapped differently. Words are
    compared in lower case and with single spaces; lines without words separate paragraphs.
    """
    text, seen = text or "", set()
    ends = [m.end() for m in _SENTENCE_END.finditer(text)]
    line_ends = [m.end() for m in re.finditer("\n", text)]
    for cuts, whole_lines in ((line_ends, True), (ends, False)):
        spans, parts, paragraphs, apart = [], [], [], True
        words_to, bytes_to = [0], [0]  # words and bytes of the joined pieces before each piece
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            piece = text[start:end]
            words = piece.split()
            if words:
                if apart:
                    paragraphs.append(len(spans))
                spans.append((start, end - piece.endswith("\n")) if whole_lines else (end - len(piece.lstrip()), start + len(piece.rstrip())))
                parts.append(" ".join(words).lower().encode() + b" ")
                words_to.append(words_to[-1] + len(words))
                bytes_to.append(bytes_to[-1] + len(parts[-1]))
            apart = not words
        joined, runs = b"".join(parts), set(_runs(words_to, min_words))
        if whole_lines:
            runs |= {(a, b) for a, b in zip(paragraphs, [*paragraphs[1:], len(spans)]) if words_to[b] - words_to[a] >= min_words}
        for a, b in sorted(runs):
            place = spans[a][0], spans[b - 1][1]
            if place not in seen:
                seen.add(place)
                yield *place, hashlib.blake2b(joined[bytes_to[a]:bytes_to[b] - 1], digest_size=16).digest()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, kept_doc_id, kept_start) for every passage of whole lines or sentences that repeats an earlier one.

    Earlier means a smaller doc_id, or a smaller start in the same document. Passages are those of `units`; those of one
    document may overlap. A null text has no lines; repeated rows of one document hold the same places, so none of them
    repeats another. Null ids come first.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *unit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) for unit in units(text.as_py(), min_words)]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             names=["doc_id", "start", "end", "digest"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start long, end long, digest binary")
    place = F.struct("doc_id", "start")
    # The least place is taken before the shuffle too, so a line that most documents share costs a row a task.
    # As a table of its own it lets Spark split the rows of such a line in the join.
    first = written(found.groupBy("digest").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-digests")
    again = found.join(first, "digest").where(~place.eqNullSafe(F.col("kept")))
    return again.select("doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and `text_places`: (start, end) of what is left in the original."""
    spans = repeated_lines(docs, min_words).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cut"))

    @F.arrow_udf("struct<text string, places array<struct<start long, end long>>>")
    def left(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts.to_pylist(), cuts.to_pylist()):
            places, at = [], 0
            for span in cut or []:
                places.append({"start": at, "end": span["start"]})
                at = max(at, span["end"] + 1)  # with its line break
            places.append({"start": at, "end": max(at, len(text or ""))})
            places = [p for p in places if p["end"] > p["start"]]
            out.append({"text": None if text is None else "".join(text[p["start"]:p["end"]] for p in places), "places": places})
        return pa.array(out, pa.struct([("text", pa.string()), ("places", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    joined = docs.join(spans.withColumnRenamed("doc_id", "_id"), docs["doc_id"] == F.col("_id"), "left").withColumn("_left", left("text", "_cut"))
    return joined.select(*[F.col("_left.text") if c == "text" else docs[c] for c in docs.columns], F.col("_left.places").alias("text_places"))
