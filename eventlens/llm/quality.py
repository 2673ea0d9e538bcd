"""Quality rules whose cutoffs follow the corpus: quantile sketches per language and source set them.

Fixed cutoffs suit one corpus and fail on the next. Here each document gets a few ratios (symbols, capitals, repeated
lines, repeated phrases, word length). Mergeable quantile sketches summarise every ratio per language and source. The
quantiles of a source are blended with those of its language, the more so the smaller the source, and a document is
rejected when a ratio lies far outside the usual range.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import SEPARATORS, written

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratio -> the least distance above the usual values that counts as unusual, so that a group of near-equal values does not
# reject its harmless spread.
RATIOS = {"symbol_ratio": 0.02, "capital_ratio": 0.10, "dup_line_ratio": 0.35, "repeat_ratio": 0.35, "word_length": 4.0}
# A source with this many documents in a language counts as much as the whole language.
LANGUAGE_WEIGHT = 200
# Two estimates of the highest usual value, each a quantile plus a multiple of its distance to another one; the lower
# estimate is the cutoff. The first is sharper, but junk sets it once it is a quarter of a source. The second uses only
# the lowest quarter, which junk reaches when it is three quarters. For an exponential distribution they are equal.
ESTIMATES = [(0.5, 0.75, 6.0), (0.25, 0.1, 25.0)]
SKETCH_K = 400

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str | None) -> tuple[int, ...]:
    """Counts of one text, in the order of the columns added by `measure`."""
    raw = (text or "").encode()
    words = raw.split()  # bytes.split() cuts at exactly the separators
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen, covered = Counter(triples), 0
        for i, triple in enumerate(triples):
            if seen[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [x for x in raw.split(b"\n") if x.strip(SEPARATORS)]
    chars = len(text or "") - (len(raw) - len(raw.translate(None, SEPARATORS)))
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(raw) - len(raw.translate(None, CAPITALS)),
            len(lines), len(lines) - len(set(lines)), repeated)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with one struct column `counts` holding the counts of each whole text."""
    fields = ", ".join(f"{c} bigint" for c in _COUNTS)
    kind = pa.struct([(c, pa.int64()) for c in _COUNTS])

    @F.arrow_udf(f"struct<{fields}>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = zip(*(text_counts(x.as_py()) for x in texts)) if len(texts) else [[]] * len(_COUNTS)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    return docs.withColumn("counts", counted(F.col(text)))


def _ratio(name: str):
    n = lambda c: F.col(f"counts.{c}").cast("double")
    chars, words = F.greatest(n("word_chars"), F.lit(1.0)), F.greatest(n("n_words"), F.lit(1.0))
    return {"symbol_ratio": n("n_symbols") / chars, "capital_ratio": n("n_capitals") / chars,
            "dup_line_ratio": n("n_dup_lines") / F.greatest(n("n_lines"), F.lit(1.0)),
            "repeat_ratio": n("n_repeat_words") / words, "word_length": chars / words}[name]


def thresholds(measured: DataFrame) -> DataFrame:
    """Per language and source the highest usual value of every ratio, from quantile sketches.

    Sketches are built before the shuffle and merged after it, so a source with most of the rows costs each task one
    sketch. Null languages and sources form groups of their own. What over three quarters of a large source have in
    common is usual there.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(_ratio(r), F.lit(SKETCH_K)).alias(r) for r in RATIOS])
    sketches = written(sketches, "quality-sketches")
    by_lang = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(r, F.lit(SKETCH_K)).alias(f"all_{r}") for r in RATIOS])
    both = sketches.join(by_lang.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")))

    def cutoff(r: str):
        def blended(q: float):
            own, whole = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (r, f"all_{r}"))
            return (F.col("n") * own + LANGUAGE_WEIGHT * whole) / (F.col("n") + LANGUAGE_WEIGHT)

        return F.least(*[blended(a) + F.greatest(F.lit(RATIOS[r]), times * F.abs(blended(b) - blended(a))) for a, b, times in ESTIMATES])

    return both.select("lang", "source", *[cutoff(r).alias(f"max_{r}") for r in RATIOS])


def judge(docs: DataFrame) -> DataFrame:
    """`docs` with `counts`, `base_failed` and `kept`; needs columns text, lang and source.

    `base_failed`: under 50 words, or over half the words in repeated three-word runs. `kept`: neither that nor any
    ratio above the cutoff of the document's language and source. A null or empty text has zero counts and is not kept;
    repeated rows are judged one by one; an empty table gives an empty result.
    """
    measured = written(measure(docs), "quality-counts")
    limits = written(thresholds(measured), "quality-thresholds").select(
        F.struct("*").alias("_limits"))  # one struct, so that no column of docs can clash with a cutoff
    failed = (F.col("counts.n_words") < MIN_WORDS) | (
        100 * F.col("counts.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("counts.n_words"))
    usual = reduce(and_, [_ratio(r) <= F.col(f"_limits.max_{r}") for r in RATIOS])
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_limits.lang")) & F.col("source").eqNullSafe(F.col("_limits.source")), "left")
    return joined.select(*[F.col(f"`{c}`") for c in measured.columns], failed.alias("base_failed"),
                         (~failed & F.coalesce(usual, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the quality rules, columns unchanged."""
    names = docs.columns
    packed = docs.select("text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("_row"))
    good = judge(packed).where("kept")
    return good.select(*[F.col("text") if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in names])
