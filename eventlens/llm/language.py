"""Language of a text, decided in two steps: first the family, then the language within it.

Close languages share most of their letter sequences, so one model for all languages spends its weights on easy
differences. Here a linear model tells the families apart, and within a family each pair of languages has a linear
support vector machine of its own; the language that wins most pairs is predicted.

Features are the shares of letter sequences of three bytes, A-Z lower-cased, in hashed bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import slices, text_bytes, written

# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "pl": "slavic", "cs": "slavic", "uk": "slavic", "bg": "slavic", "sk": "slavic",
}
UNKNOWN = "und"
BINS = 1 << 12
# The most documents of each language that the models are fitted on, taken in the order of a hash of the id.
SAMPLE_PER_LANGUAGE = 500
SALTS = 32  # parts of a language that are cut to the sample's size before they meet

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def bins(data: np.ndarray) -> np.ndarray:
    """The bin of the three bytes that begin at each place; the last two places have none."""
    low = _LOWER[data]
    code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(20)


@dataclass
class LanguageModel:
    """Weights and intercepts by family, and by pair of languages (positive for the first)."""

    languages: dict[str, list[str]] = field(default_factory=dict)
    families: dict[str, tuple[np.ndarray, float]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """(language, score) of every text; `und` and 0 if it is null or has no letter or nothing was learned."""
        models = [*self.families.values(), *self.pairs.values()]
        for a, b in slices(texts):
            part = texts.slice(a, b - a)
            data, of = text_bytes(part)
            lettered = np.diff(np.concatenate([[0], np.cumsum(_LETTER[data])])[of]) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, part[int(i)].as_py() or ""))
            sums = np.zeros((b - a, len(models)))
            if len(data) > 2:
                at = bins(data)
                starts, stops = np.minimum(of[:-1], len(at)), np.clip(of[1:] - 2, 0, len(at))
                long = stops > starts
                edges = np.stack([starts[long], stops[long]], axis=1).ravel()
                for k, (weights, _) in enumerate(models):
                    if len(edges):
                        values = np.append(weights[at], np.float32(0))
                        sums[long, k] = np.add.reduceat(values, edges)[::2] / (stops - starts)[long]
            margins = sums + np.array([intercept for _, intercept in models])
            for known, row in zip(lettered, margins):
                yield self._decide(row) if known and self.languages else (UNKNOWN, 0.0)

    def _decide(self, margins: np.ndarray) -> tuple[str, float]:
        names = list(self.languages)
        if self.families:
            power = np.exp(margins[: len(names)] - margins[: len(names)].max())
            best = int(power.argmax())
            family, score = names[best], float(power[best] / power.sum())
        else:
            family, score = names[0], 1.0
        wins = {lang: (0, 0.0) for lang in self.languages[family]}
        for (x, y), margin in zip(self.pairs, margins[len(self.families):]):
            if x in wins and y in wins:
                for lang, m in ((x, margin), (y, -margin)):
                    wins[lang] = wins[lang][0] + (m > 0), wins[lang][1] + m
        lang = max(wins, key=lambda w: (wins[w], w))
        if len(wins) > 1:
            score *= float(1 / (1 + np.exp(-2 * np.clip(wins[lang][1] / (len(wins) - 1), -50, 50))))
        return lang, min(1.0, max(0.0, score))


def _share_vector(text):
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(bins(data), minlength=BINS) if len(data) > 2 else np.zeros(BINS)
    used = np.flatnonzero(counts)
    return SparseVector(BINS, used, counts[used] / max(1, counts.sum()) * 100)


_shares = F.udf(_share_vector, VectorUDT())


def fit(labelled: DataFrame, families: dict[str, str] | None = None, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on rows of (doc_id, text, lang). Rows with a null text, no letter or a null lang are left out."""
    families = FAMILIES if families is None else families
    # The sample is chosen on ids alone. Cutting parts of a language first keeps what one task reads of it below
    # SALTS samples, however many tasks read the corpus.
    place, part = F.xxhash64("doc_id"), F.pmod(F.hash("doc_id"), F.lit(SALTS))
    part_order = Window.partitionBy("lang", part).orderBy(place, "doc_id")
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    usable = labelled.where("text is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    ids = usable.select("doc_id", "lang")
    for w in (part_order, order):
        ids = ids.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_language)
    sample = usable.join(F.broadcast(written(ids.select("doc_id").distinct(), "language-sample")), "doc_id", "left_semi")
    # Every task of the scan writes its part; only the small table is then read by few tasks, many times.
    sample = written(sample.select("lang", _shares("text").alias("features")), "language-features").coalesce(4)
    model = LanguageModel()
    for (lang,) in sorted(sample.select("lang").distinct().collect()):
        model.languages.setdefault(families.get(lang, lang), []).append(lang)
    names = list(model.languages)
    number = {lang: float(k) for k, name in enumerate(names) for lang in model.languages[name]}
    scale = np.float32(100)  # the shares are fitted as hundredths
    if len(names) > 1:
        label = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])[F.col("lang")]
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=False).fit(
            sample.select("features", label.alias("label")))
        weights = fitted.coefficientMatrix.toArray()
        model.families = {name: (weights[k].astype(np.float32) * scale, float(fitted.interceptVector[k])) for k, name in enumerate(names)}
    for languages in model.languages.values():
        for x, y in combinations(languages, 2):
            fitted = LinearSVC(regParam=1e-4, maxIter=40, standardization=False).fit(
                sample.where(F.col("lang").isin(x, y)).select("features", (F.col("lang") == x).cast("double").alias("label")))
            model.pairs[x, y] = fitted.coefficients.toArray().astype(np.float32) * scale, float(fitted.intercept)
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.predict(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
