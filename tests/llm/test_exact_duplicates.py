"""Exact duplicates on small made-up rows against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from eventlens.llm import exact_duplicates

SCHEMA = "doc_id long, text string, name string, row long"


def normal(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long = "".join(chr(97 + i * i % 26) for i in range(5000))
    texts = [None, "", "A", "a", "É", "é", " a", "a ", "ab" * 64, "AB" * 64, "ab" * 64 + "a", long, long[:-1], long.upper(), "x" + long, long[:64] * 3, long[:64] * 4]
    rows = [(i, t, "n", 7) for i, t in enumerate(texts)]
    return rows + [(3, "a", "n", 7), (None, "a", "other", 7), (None, "only once", "n", 7), (16, "another text", "n", None)]


@pytest.mark.parametrize("block_bytes", [16, 64, 4096])
def test_copies_equal_a_plain_grouping(spark, rows, block_bytes):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normal(text)].append(doc_id)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, largest[normal(t)], len(groups[normal(t)]), hashlib.sha256(normal(t).encode()).hexdigest()) for i, t, *_ in rows]
    got = exact_duplicates.copies(spark.createDataFrame(rows, SCHEMA), block_bytes).collect()
    assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in got)
    kept = [(r["doc_id"], r["text_sha256"]) for r in got if r["kept"]]
    assert sorted(map(str, kept)) == sorted(str((largest[t], hashlib.sha256(t.encode()).hexdigest())) for t in groups)


def test_one_row_of_each_text_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    left = exact_duplicates.without_copies(docs, 64)
    assert left.columns == docs.columns
    left = left.collect()
    assert sorted(normal(r["text"]) for r in left) == sorted({normal(t) for _, t, *_ in rows})
    assert {r["name"] for r in left if normal(r["text"]) == "a"} == {"n"}  # the row without an id goes


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates.copies(nothing).count() == exact_duplicates.without_copies(nothing).count() == 0
