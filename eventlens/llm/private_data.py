"""Personal data and secrets in whole texts, found and removed with DataFrame functions only.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers; what passes their checks always
counts. Further generators propose spans freely: long runs of mixed characters and values assigned to words such as
"password". Their proposals overlap and include harmless numbers, so gradient-boosted trees score them by format and
context, and those above a calibrated threshold are added.

The trees are fitted on a bounded sample of documents. Its proposals are labelled by known key formats and, as
counterexamples, by plain numbers and by numbers that failed a check. The fitted trees become a column expression, so all
documents are scored inside the scan, without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import written

# Patterns start only where a run of their characters starts or the last match ended; a long run without a match is
# then read once. Possessive quantifiers keep the matcher from going back over it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Runs of at least 16 characters with a digit, and values assigned to a telling name.
KEY = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"
CUES = r"(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key)"
LOGIN = CUES + r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{4,}+"

KINDS = ["email", "ip", "card", "phone"]
ADDED = ["key", "login"]
CONTEXT = 24  # code points kept from before a span

# Formats of well-known keys, for labels only: cloud access keys, hexadecimal tokens, prefixed service tokens.
KNOWN_KEYS = r"^(AKIA[0-9A-Z]{16}|[0-9a-f]{32,}|(ghp|gho|sk|pk|xox[abp])[_-][A-Za-z0-9_-]{16,})$"

SAMPLE_DOCUMENTS = 20_000  # the most documents that the trees are fitted on, in the order of a hash of the id
TREES, DEPTH = 10, 3
PRECISION = 0.95  # the threshold is the lowest score from which this share of the sample's proposals is right

# A value, or the number of a feature, its bound, and the trees up to the bound and above it.
Tree = float | tuple[int, float, "Tree", "Tree"]


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """array<struct<start, end, text, before>> of all matches, in code points. `possible` is a cheap first test."""
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    kind = "struct<at:int,found:array<struct<start:int,end:int,text:string,before:string>>>"

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["hit"])
        one = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("text"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"))
        return F.when(x["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found")).cast(kind))

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(kind)
    return F.when(possible, F.aggregate(zipped, empty, step, lambda s: s["found"])).otherwise(empty["found"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def step(total: Column, place: Column) -> Column:
        digit = F.substr(backwards, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _passes(kind: str, text: Column) -> Column:
    n = F.length(_digits(text))
    byte = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {"email": F.lit(True), "ip": text.rlike(rf"^{byte}(\.{byte}){{3}}$"), "phone": n.between(8, 15),
            "card": F.when(n.between(16, 19), _luhn(_digits(text))).otherwise(F.lit(False))}[kind]


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with one struct column `_found`: an array of matches for each kind, checks not yet applied."""
    t = F.coalesce(F.col(text), F.lit(""))
    digit = t.rlike("[0-9]")
    found = {"email": _matches(t, EMAIL, t.contains("@")), "ip": _matches(t, IP, digit), "card": _matches(t, CARD, digit),
             "phone": _matches(t, PHONE, t.contains("+") & digit), "key": _matches(t, KEY, digit),
             "login": _matches(t, LOGIN, t.contains("=") | t.contains(":"))}
    return docs.withColumn("_found", F.struct(*[c.alias(k) for k, c in found.items()]))


def features(x: Column) -> Column:
    """Format and context of a proposed span, as array<double>."""
    text, before = x["text"], x["before"]
    n = F.length(text)
    without = lambda chars: n - F.length(F.regexp_replace(text, f"[{chars}]", ""))
    values = [n, without("0-9") / n, without("A-Z") / n, without("a-z") / n, without("g-z") / n,
              F.size(F.array_distinct(F.split(text, ""))), before.rlike(r"[=:\"']\s*$").cast("int"),
              before.rlike(CUES).cast("int"), text.rlike(CUES).cast("int"), text.contains("@").cast("int")]
    return F.array(*[v.cast("double") for v in values])


def read_tree(lines: list[str]) -> Tree:
    """A regression tree from the lines of its printed form; takes them off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line[8:])
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = read_tree(lines)
    lines.pop(0)  # the Else with the opposite condition
    return int(feature), float(bound), low, read_tree(lines)


def _value(tree: Tree, f: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, bound, low, high = tree
    return F.when(f[feature] <= bound, _value(low, f)).otherwise(_value(high, f))


@dataclass
class SpanModel:
    """Boosted trees with their weights, and the least score of a span that counts."""

    trees: list[tuple[float, Tree]]
    threshold: float = 0.5

    def score(self, f: Column) -> Column:
        return 1 / (1 + F.exp(-2 * reduce(add, [weight * _value(tree, f) for weight, tree in self.trees])))


def fit(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> SpanModel | None:
    """Boosted trees and their threshold, or None if the sample has no key or no counterexample."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    # Every task of the scan writes its part of the sample; only the small table is then searched in few tasks.
    texts = docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id", "left_semi")
    sample = propose(written(texts, "private-texts"))
    spans = []
    for kind in [*KINDS, *ADDED]:
        one = sample.select("doc_id", F.explode(f"_found.{kind}").alias("x"))
        if kind in ADDED:
            label = F.lit(True) if kind == "login" else F.col("x.text").rlike(KNOWN_KEYS) | F.col("x.before").rlike(CUES + r"[\"']?\s*[=:]\s*[\"']?$")
            one = one.withColumn("label", label)
        else:  # what the strict patterns take or refuse is no secret
            one = one.withColumn("label", F.lit(False))
        spans.append(one.select("doc_id", features(F.col("x")).alias("f"), F.col("label").cast("double").alias("label")))
    all_spans = spans[0]
    for one in spans[1:]:
        all_spans = all_spans.union(one)
    labelled = written(all_spans.coalesce(4), "private-sample")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    vectors = labelled.select("label", array_to_vector("f").alias("features"), half.alias("half"))
    labels = vectors.groupBy("label").agg(F.bool_or("half").alias("trained")).collect()
    if len(labels) < 2:
        return None
    # A label that only the other half holds is rare; then the trees need all there is of it.
    training = vectors.where("half") if all(r["trained"] for r in labels) else vectors
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(training)
    printed = [[x for x in tree.toDebugString.split("\n")[1:] if x.strip()] for tree in model.trees]
    found = SpanModel([(float(weight), read_tree(lines)) for weight, lines in zip(model.treeWeights, printed)])
    bins = labelled.where(~half).groupBy(F.floor(found.score(F.col("f")) * 100).alias("bin")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n"))
    right, n = 0.0, 0
    for row in sorted(bins.collect(), key=lambda r: -r["bin"]):  # at most 101 rows
        right, n = right + row["right"], n + row["n"]
        if right < PRECISION * n:
            break
        found.threshold = row["bin"] / 100
    return found


def find_private(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """`docs` with `private`: a struct of an array<struct<start, end>> for each kind, places in code points.

    The kinds email, ip, card and phone hold what passes the strict patterns. key and login hold proposals that the
    model selects, or without a model those of a known format. A null text has no spans; repeated rows are searched
    each; the order and number of rows and other columns stay.
    """
    def chosen(kind: str) -> Column:
        found = F.col(f"_found.{kind}")
        if kind in KINDS:
            return F.filter(found, lambda x: _passes(kind, x["text"]))
        if model:
            scored = F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), features(x).alias("f")))
            return F.filter(scored, lambda x: model.score(x["f"]) >= model.threshold)
        return F.filter(found, lambda x: F.lit(kind == "login") | x["text"].rlike(KNOWN_KEYS))

    places = [F.transform(chosen(k), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias(k) for k in [*KINDS, *ADDED]]
    return propose(docs).withColumn("private", F.struct(*places)).drop("_found")


def span_list(kinds: list[str]) -> Column:
    """kind:start:end of all spans of `kinds`, comma-joined in the order of kinds and places."""
    def named(kind: str) -> Column:
        return F.transform(f"private.{kind}", lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))

    return F.concat_ws(",", F.concat(*map(named, kinds)))


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """`docs` with every span in `text` replaced by its kind in brackets; of overlapping spans the first one names it."""
    names = docs.columns
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("_row"))

    def named(kind: str) -> Column:
        return F.transform(f"private.{kind}", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    text = F.col("text")
    state_kind = "struct<at:int,text:string>"

    def step(state: Column, x: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, x["start"] - state["at"])
        new = F.struct(x["end"].alias("at"), F.concat(state["text"], gap, F.lit("["), F.upper(x["kind"]), F.lit("]")).alias("text")).cast(state_kind)
        inside = F.struct(F.greatest(state["at"], x["end"]).alias("at"), state["text"].alias("text")).cast(state_kind)
        return F.when(x["start"] >= state["at"], new).otherwise(inside)

    spans = F.array_sort(F.concat(*map(named, [*KINDS, *ADDED])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text")).cast(state_kind)
    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substr(text, s["at"] + 1, F.char_length(text))))
    clean = find_private(packed, model).withColumn("_clean", F.when(F.size(spans) > 0, whole).otherwise(text))
    return clean.select(*[F.col("_clean").alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in names])
