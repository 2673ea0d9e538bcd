"""How far the sources of a language differ in their words: divergences between sources, and the words that set one apart.

Words are counted in Arrow, batch by batch: lower-case, split, encode, group. Spark merges the partial counts. Then the
counts of a language are dealt by word into columnar shards, each with a row of shares per source, and the shards' sums
make up the divergences of all pairs of sources.

A share is a word's part of all words of a group in billionths, with 2 added to each count, rounded down, plus 1. The
distance of two shares is (p - q)^2 / (p + q), rounded down. Whole numbers make results equal on every cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import slices, written

# Words are runs of letters A-Z and of characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
COUNTED_BYTES = 16 << 20  # text counted at once
SHARD_COUNTS = 1 << 16    # counts in a shard, about; more if there are more pairs of sources, of which each shard sums all
CELLS = 1 << 21           # shares of all sources and some words compared at once

_BILLION = 1_000_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) to partial counts (lang, source, term, n, docs), and an empty term for every group."""
    for batch in batches:
        for a, b in slices(batch.column(2), COUNTED_BYTES):
            lang, source, text = (batch.column(k).slice(a, b - a).cast(pa.large_string()) for k in range(3))
            words = pc.split_pattern_regex(pc.ascii_lower(text), BETWEEN_WORDS)
            term = pc.list_flatten(words).dictionary_encode()
            found = pa.table({"doc": pc.list_parent_indices(words), "term": term.indices})
            found = found.group_by(["doc", "term"]).aggregate([([], "count_all")])
            group = pa.table({"doc": np.arange(b - a), "lang": lang, "source": source})
            groups = group.group_by(["lang", "source"]).aggregate([("doc", "min")])
            # A group is known by its first document.
            first = group.join(groups, ["lang", "source"]).sort_by("doc")["doc_min"].combine_chunks()
            found = found.set_column(0, "doc", first.take(found["doc"]))
            counts = found.group_by(["doc", "term"]).aggregate([("count_all", "sum"), ("count_all", "count")])
            known = [c.take(counts["doc"]) for c in (lang, source)] + [term.dictionary.take(counts["term"])]
            full = pa.table([*known, counts["count_all_sum"], counts["count_all_count"]], names=["lang", "source", "term", "n", "docs"])
            full = full.filter(pc.not_equal(full["term"], ""))
            none = pa.array(np.zeros(len(groups), np.int64))
            marks = pa.table([groups["lang"], groups["source"], pa.array([""] * len(groups), pa.large_string()), none, none], names=full.column_names)
            for part in (full, marks):
                yield from part.cast(pa.schema([("lang", "string"), ("source", "string"), ("term", "string"), ("n", "int64"), ("docs", "int64")])).to_batches()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n, in_lang): occurrences of every kept term in every group and its language.

    A language keeps the terms of at least `min_documents` of its rows. Each group also has a row with an empty term.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    over = Window.partitionBy("lang", "term")
    kept = counts.withColumn("in_lang", F.sum("n").over(over)).withColumn("docs", F.sum("docs").over(over))
    return kept.where((F.col("docs") >= min_documents) | (F.col("term") == "")).drop("docs")


def _share(n: Column | str, total: Column | str, terms: Column | str = "terms") -> Column:
    """The share of a count, in whole numbers of any size."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    return F.call_function("div", (whole(n) + 2) * F.lit(_BILLION), whole(total) + 2 * whole(terms)) + 1


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (lang, shard, term, source, share) to (lang, source, item, value), the sums of each shard.

    A shard begins with its sources, whose term is empty and whose share is that of an absent term.
    """
    def sums(lang: str, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        term = rows["term"].combine_chunks().dictionary_encode()
        of = np.asarray(term.indices)
        share, n = np.asarray(rows["share"]), int((of == 0).sum())
        sources, absent = rows["source"].slice(0, n).combine_chunks(), share[:n]
        at = np.asarray(pc.index_in(rows["source"], sources))
        value = np.zeros((n, n), np.int64)
        width = max(1, CELLS // n)
        for begin in range(1, len(term.dictionary), width):
            a, b = np.searchsorted(of, [begin, begin + width])
            cells = np.repeat(absent[:, None], min(width, len(term.dictionary) - begin), 1)
            cells[at[a:b], of[a:b] - begin] = share[a:b]
            for i in range(n):
                value[i, i:] += _distance(cells[i], cells[i:]).sum(1)
        value += np.triu(value, 1).T
        for i in range(n):
            others = np.delete(np.arange(n), i)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(others), pa.string()), pa.array([sources[i].as_py()] * len(others), pa.string()),
                                              sources.take(pa.array(others)), pa.array(value[i, others])], names=["lang", "source", "item", "value"])

    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        key = np.asarray(pc.rank(table["shard"], tiebreaker="dense")) if len(table) else np.zeros(0)
        langs = table["lang"].combine_chunks().dictionary_encode().indices if len(table) else []
        cuts = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(langs, prepend=-1) != 0)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(table)]):
            part = table.slice(a, b - a)
            if waiting and (waiting[0]["lang"][0], waiting[0]["shard"][0]) != (part["lang"][0], part["shard"][0]):
                yield from sums(waiting[0]["lang"][0].as_py(), pa.concat_tables(waiting))
                waiting = []
            waiting.append(part)
    if waiting:
        yield from sums(waiting[0]["lang"][0].as_py(), pa.concat_tables(waiting))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of rows with one `lang` and `source`.

    Part `pair` has each other source of the language, by divergence. Part `term` has the terms that are commoner in the
    group than in its language, by distance, up to rank `top_terms`. Ties go by the item's bytes. Null values of the
    three columns are empty; every row counts as a document of its own.
    """
    counts = written(term_counts(docs, min_documents), "term-counts")
    found = F.col("term") != ""
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if(found).alias("counts"), F.count_if(~found).alias("sources"))
    sizes = counts.where(found).groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    langs = langs.join(sizes, "lang", "left").fillna(0, ["terms"])
    shares = counts.join(groups.join(langs, "lang"), ["lang", "source"]).withColumn(
        "share", F.when(F.col("total") + F.col("terms") > 0, _share("n", "total")).otherwise(0))

    n_shards = F.ceil(F.col("counts") / F.greatest(F.lit(SHARD_COUNTS), F.col("sources") * F.col("sources"))).cast("int")
    shard = F.when(found, F.array(F.pmod(F.xxhash64("term"), n_shards).cast("int"))).otherwise(F.sequence(F.lit(0), F.greatest(n_shards - 1, F.lit(0))))
    dealt = shares.select("lang", F.explode(shard).alias("shard"), "term", "source", "share")
    sums = dealt.repartition("lang", "shard").sortWithinPartitions("lang", "shard", "term", "source").mapInArrow(
        _compared, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = _share("in_lang", "lang_total")
    typical = shares.where(found & (F.col("n") > 0)).withColumn("q", q).where("share > q")
    distance = F.expr("(share - q) * (share - q) div (share + q)")
    terms = typical.select("lang", "source", F.col("term").alias("item"), distance.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= top_terms))
