"""Source divergence on small made-up rows against a plain computation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, share int"


def plain(rows: list[tuple], min_documents: int, top: int) -> list[tuple]:
    words, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        words[lang, source].update(found)
        docs[lang].update(set(found))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        sources = [s for g, s in groups if g == lang]
        whole = sum((words[lang, s] for s in sources), Counter())

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        distance = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(words[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(sum(distance(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(distance(p[s][t], q[t]), t) for t in kept if words[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    words = ["the", "The", "été", "漢字", "x", "Über", "a-b", "n0t", "ÀB", *[f"w{chr(97 + i)}" for i in range(20)]]
    text = lambda k: " ".join(rng.choices(words[k:], k=rng.randrange(1, 40)))
    rows = [(i, text(i % 5), ["en", "de", None][i % 3], [None, "", "b", "a", "ü"][i % 5], "t", 1, 2) for i in range(150)]
    odd = [None, "", " 12 \n", "the " * 20_000, "\x00the\x7f"]
    return rows + [(500 + i, t, "en", f"odd{i}", None, None, None) for i, t in enumerate(odd)] + rows[:3] + [(900, "alone", "xx", "s", "t", 1, 2), (901, None, "xx", "t", "t", 1, 2)]


@pytest.mark.parametrize("min_documents", [1, 10, 1000])
def test_equal_to_a_plain_computation(spark, rows, min_documents):
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents, 4)
    assert sorted(map(tuple, got.collect())) == plain(rows, min_documents, 4)


def test_shares_of_very_large_counts_are_exact(spark):
    n, total = 3_000_000_000_007, 9_000_000_000_000_001
    row = spark.createDataFrame([(n, total, 12_345)], "n long, total long, terms long").select(divergence._share("n", "total")).first()
    assert row[0] == 1 + 10**9 * (n + 2) // (total + 2 * 12_345)


def test_a_shard_is_compared_in_parts(monkeypatch):
    import pyarrow as pa

    # Shares of made-up terms; a source without a row has the share of an absent term, 1, 2 or 3.
    rng = random.Random(3)
    shares = {(f"t{t:02}", s): rng.randrange(5, 10**9) for t in range(30) for s in "abc" if rng.random() < 0.7}
    rows = sorted([("en", 0, "", s, i + 1) for i, s in enumerate("abc")] + [("en", 0, t, s, v) for (t, s), v in shares.items()])
    table = pa.table(dict(zip(["lang", "shard", "term", "source", "share"], zip(*rows))))
    terms = {t for t, _ in shares}
    at = lambda t, s: shares.get((t, s), "abc".index(s) + 1)
    expected = {("en", s, o, sum((at(t, s) - at(t, o)) ** 2 // (at(t, s) + at(t, o)) for t in terms)) for s in "abc" for o in "abc" if o != s}
    for cells in (1, 20, 1 << 20):
        monkeypatch.setattr(divergence, "CELLS", cells)
        got = [tuple(r.values()) for b in divergence._compared(iter(table.to_batches(max_chunksize=7))) for r in b.to_pylist()]
        assert len(got) == 6 and set(got) == expected


def test_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
