"""Every text operator on small made-up rows against a plain computation, with null, empty, repeated and very long texts."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import decontamination, language, lines, near_duplicates, packing, private_data, quality, substrings, token_planes, warc
from eventlens.llm.components import components
from eventlens.llm.encoding import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, counts int, private string, family int"


def words(seed: int, n: int, few: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(few)}" for _ in range(n)]


def made_up() -> dict[int, str | None]:
    base = words(1, 120)
    near = [*base[:60], "other", *base[61:]]
    passage = " ".join(words(2, 60))
    mail = "Write to jo.doe@mail.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255, not 300.1.1.1."
    return {0: " ".join(base), 1: " ".join(near), 2: " ".join(base).upper().replace("W", "w"), 3: None, 4: "", 5: " \n\t", 6: "one two",
            7: "One TWO", 8: f"{' '.join(words(3, 80))}\n{passage}", 9: f"{passage}\n{' '.join(words(4, 70))}", 10: mail, 11: "x" * 30_000,
            12: " ".join(words(5, 20_000)), 13: "a b c " * 40, 14: "漢字 é " * 60, 15: "api_key = 'Zx81kkQpL0w9ertY77' and a@b.c%d@e.f"}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use for their own work."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", 1, "p", 2) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def shingles(text: str | None) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_quality_counts_and_rules(docs, nothing, texts):
    got = by_id(quality.judge(docs.drop("counts")), "counts.n_words", "counts.n_repeat_words", "base_failed", "kept")
    for i, text in texts.items():
        w = (text or "").split(" ") if i not in (5, 8, 9) else (text or "").split()
        n = len([x for x in w if x])
        assert got[i][0] == n
        assert got[i][2] == (n < 50 or i == 13 or i == 14), i
    assert got[13][1] == 120
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {0, 1, 8, 9, 12} <= {r["doc_id"] for r in kept.collect()}
    assert quality.keep_good(nothing).count() == 0


@pytest.mark.parametrize(("n", "junk_percent"), [(199, 50), (200, 50), (1000, 26)])
def test_junk_does_not_set_its_own_cutoff(spark, n, junk_percent):
    # Made-up texts: plain words, and the same with runs of symbols.
    junk = n * junk_percent // 100
    rows = [(i, " ".join(w + "#$%" * (i < junk) for w in words(i, 60)), "en", "mixed") for i in range(n)]
    rows += [(n + i, " ".join(words(n + i, 60)), "en", "plain") for i in range(300)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(junk, n + 300))


def test_near_duplicates(docs, nothing, texts):
    got = by_id(near_duplicates.near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert {i: r[0] for i, r in got.items()} == {i: len(shingles(t)) for i, t in texts.items()}
    assert {i: r[1] for i, r in got.items()} == {i: {1: 0, 2: 0, 7: 6}.get(i, i) for i in texts}
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect()) == [i for i in texts if i not in (1, 2, 7)]
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("percent", [70, 80, 85, 95, 100])
def test_tables_miss_no_more_pairs_at_lower_similarities(spark, percent):
    df = spark.createDataFrame([(1, " ".join(words(1, 50)))], "id long, text string")
    signed = df.mapInArrow(near_duplicates._signed(near_duplicates.bands_for(percent)), "id long, n_shingles long, h1 long, h2 long, keys array<long>")
    bands = len(signed.first()["keys"]) ** 0.5
    assert 1 - (1 - (1 - (percent / 100) ** 2) ** bands) ** 2 <= 1 / 14_000


def test_joining_links_compares_all_documents_of_two_blocks():
    import numpy as np

    rng = random.Random(3)
    sets = [np.array(sorted(rng.sample(range(60), 40)), np.uint64) for _ in range(40)]
    for side in (None, np.arange(40) % 2):
        expected = {(i, j) for i in range(40) for j in range(i) if (side is None or side[i] != side[j]) and
                    100 * len({*sets[i]} & {*sets[j]}) >= 60 * len({*sets[i]} | {*sets[j]})}
        part = lambda pairs: {frozenset(x for x in range(40) if reach(x, pairs) == reach(y, pairs)) for y in range(40)}

        def reach(x, pairs):
            seen, new = {x}, [x]
            while new:
                y = new.pop()
                new += [z for p in pairs if y in p for z in p if z not in seen and not seen.add(z)]
            return min(seen)

        links = near_duplicates.joining_links(sets, 60, side)
        assert {tuple(sorted(p, reverse=True)) for p in links} <= expected
        assert part(links) == part(expected)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (51, 50), (50, 51)], "x long, y long")
    assert {r[0]: r[1] for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_contained_items(spark, docs, nothing, texts):
    passage = texts[9].split("\n")[0]
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "one two"), (5, " ".join(words(77, 30))), (1, passage)], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, items).collect())
    assert got == [(6, 4), (7, 4), (8, 1), (8, 1), (9, 1), (9, 1)]
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()} == texts.keys() - {6, 7, 8, 9}
    assert decontamination.contained_items(nothing, items).count() == decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_private_data(docs, nothing, texts):
    found = private_data.find_private(docs.drop("private"))
    got = by_id(found.select("doc_id", private_data.span_list(private_data.KINDS).alias("spans")), "spans")
    at = lambda i, kind, part: f"{kind}:{texts[i].index(part)}:{texts[i].index(part) + len(part)}"
    assert got[10][0] == ",".join([at(10, "email", "jo.doe@mail.example.org"), at(10, "ip", "10.0.0.255"), at(10, "card", "4111 1111 1111 1111"), at(10, "phone", "+1 (555) 010-9999")])
    assert got[15][0] == ",".join([at(15, "email", "a@b.c"), at(15, "email", "%d@e.f")])
    assert {i for i, (s,) in got.items() if s} == {10, 15}
    clean = by_id(private_data.redact(docs), "text")
    assert clean[10][0] == "Write to [EMAIL] or [PHONE], card [CARD], host [IP], not 300.1.1.1."
    assert "Zx81" not in clean[15][0]
    assert {i: t for i, (t,) in clean.items() if i not in (10, 15)} == {i: t for i, t in texts.items() if i not in (10, 15)}
    assert private_data.fit(nothing) is None
    assert private_data.redact(nothing).columns == nothing.columns


def test_archives_round_trip(spark, tmp_path):
    pages = {1: "<p>é</p>", 2: "x" * 2500, 3: "<p>é</p>", 4: None, 5: "", 6: "a\r\n\r\nWARC/1.1\r\n"}
    df = spark.createDataFrame([(i, "http://h/a b\r\nX: y", h) for i, h in pages.items()], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(df, f"file://{tmp_path}/w", chunk_bytes=1000), chunk_bytes=1000).collect()
    payloads: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r["page_id"], r["chunk_no"])):
        payloads[r["page_id"]] = payloads.get(r["page_id"], b"") + r["chunk"]
        if r["record_type"] == "response":
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payloads[r["page_id"]]).digest()).decode()
    assert payloads == {1: "<p>é</p>".encode(), 2: b"x" * 2500, 3: b"", 4: b"", 5: b"", 6: pages[6].encode()}
    assert {r["page_id"]: r["refers_to"] for r in rows if r["record_type"] == "revisit"} == {3: 1, 5: 4}
    assert warc.archive_table(df.limit(0)).count() == 0


def test_repeated_substrings(docs, nothing, texts):
    got = by_id(substrings.without_repeats(docs), "n_removed", "n_spans", "kept")
    seen = set()
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\x01" * 100
            seen.add(raw[p:p + 100])
        runs = len(re.findall(b"\x01+", bytes(gone)))
        assert got[i] == (sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)), i
    assert substrings.without_repeats(nothing).count() == 0


@pytest.mark.parametrize("shard", [500, 1 << 20])
def test_merged_shards_equal_a_plain_search(monkeypatch, shard):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard)
    rng = random.Random(5)
    blocks = [bytes(rng.choices(b"ab\x00", k=150)) for _ in range(6)]
    passages = [(d, s * 60, 60, rng.choice(blocks)[:100 + 59]) if s else (d, 0, 60, rng.choice(blocks) + b"tail56789") for d in range(12) for s in range(3)]
    seen, expected = set(), set()
    for d, start, n, raw in sorted(passages):
        for k in range(n):
            if raw[k:k + 100] in seen and len(raw[k:k + 100]) == 100:
                expected.add((d, start + k))
            seen.add(raw[k:k + 100])
    full = {(d, s + k) for d, s, n, raw in passages for k in range(n) if k + 100 <= len(raw)}
    got = {(d, s + k) for d, s, n in substrings.repeated_starts(passages) for k in range(n)}
    assert got & full == expected


def test_passages_without_a_mate_share_nothing():
    import numpy as np

    rng = random.Random(1)
    shared = [bytes(rng.choices(b"abcdefgh \n", k=400)) for _ in range(8)]
    cut = lambda text, start: text[start:start + rng.randrange(40, 220)]
    texts = [b"".join(x for _ in range(4) for x in (cut(rng.choice(shared), rng.randrange(300)), bytes(rng.choices(b"xyzw", k=rng.randrange(30)))))
             + b"ab" * 120 * (d % 9 == 0) for d in range(60)]
    anchors, passages, seen, expected = [], [], set(), set()
    for d, text in enumerate(texts):
        starts, counts, found = substrings.anchored_runs(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        anchors += found.tolist()
        passages += [(d, s, n, text[s:s + n + 99]) for s, n in zip(starts.tolist(), counts.tolist())]
        for p in range(len(text) - 99):
            if text[p:p + 100] in seen:
                expected.add((d, p))
            seen.add(text[p:p + 100])
    kept = substrings.with_mates(np.array(anchors, np.uint64), passages)
    assert len(kept) < len(passages)
    assert {(d, s + k) for d, s, n in substrings.repeated_starts(kept) for k in range(n)} == expected


def test_token_files_and_sequences(docs, nothing, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    got, start = by_id(token_planes.token_table(docs), "start", "n_tokens", "ids_crc32"), 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    assert token_planes.token_table(nothing).count() == 0
    tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack(docs).orderBy("doc_id", "start").collect()
    joined: dict[int, bytes] = {}
    for p in pieces:
        assert p["start"] * 4 == len(joined.get(p["doc_id"], b"")) and p["length"] * 4 == len(p["ids"]) and p["length"] in {1 << k for k in range(12)}
        joined[p["doc_id"]] = joined.get(p["doc_id"], b"") + p["ids"]
    assert joined == {i: b"".join(x.to_bytes(4, "little") for x in tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in texts.items()}
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)


def test_token_file_reads_any_range(tmp_path):
    import numpy as np

    from eventlens.llm.files import open_read

    docs = [(i, np.arange(i * 1000, i * 1000 + 70_000 * (i % 2) + i, dtype="<u4")) for i in range(5)]
    token_planes.write_file(f"{tmp_path}/t", iter(docs))
    every = np.concatenate([ids for _, ids in docs])
    with open_read(f"{tmp_path}/t") as f:
        _, blocks = token_planes.read_index(f)
        for a, b in ((0, 1), (65_535, 65_537), (69_000, len(every)), (5, 5)):
            assert token_planes.read_ids(f, blocks, a, b).tolist() == every[a:b].tolist()
    assert [(i, ids.tolist()) for i, ids in token_planes.read_file(f"{tmp_path}/t")] == [(i, ids.tolist()) for i, ids in docs]


def test_repeated_lines(docs, nothing, texts):
    passage = texts[9].split("\n")[0]
    got = [tuple(r) for r in lines.repeated_lines(docs).collect() if r["doc_id"] == 9]
    assert got == [(9, 0, len(passage), 8, texts[8].index(passage))]
    left = by_id(lines.without_repeats(docs), "text", "text_places")
    assert left[9][0] == texts[9].split("\n")[1] and [tuple(p) for p in left[9][1]] == [(len(passage) + 1, len(texts[9]))]
    assert left[3][0] is None and left[8][0] == texts[8]
    assert lines.repeated_lines(nothing).count() == 0


def test_passages_in_short_lines(spark):
    passage = words(6, 60)
    wrap = lambda n: "\n".join(" ".join(passage[i:i + n]) for i in range(0, 60, n))
    around = lambda i, text: f"{' '.join(words(10 + i, 7))}\n{text}\n{' '.join(words(20 + i, 9))}"
    texts = {1: around(1, wrap(11)), 2: around(2, wrap(11)), 3: f"intro\n\n{wrap(7)}\n\nend", 4: f"start\n\n{wrap(60)}"}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    left = by_id(lines.without_repeats(df), "text")
    # The second text loses the same lines, whatever is around them.
    assert left[1][0] == texts[1] and left[2][0] == around(2, "").replace("\n\n", "\n")
    # A paragraph is also found on one line if it was wrapped before.
    assert left[3][0] == texts[3] and left[4][0] == "start\n\n"


def test_passages_inside_lines(spark):
    sentence = lambda seed, n: " ".join(words(seed, n)).capitalize() + "."
    passage = [sentence(30 + i, 11) for i in range(6)]
    # Made-up texts: the passage begins within a sentence and has other sentences around it, on one line or wrapped.
    texts = {i: f"{sentence(40 + i, 9)} So {' '.join(words(50 + i, 3))} {' '.join(passage)} {sentence(60 + i, 30)}" for i in (1, 2)}
    texts[3] = "Start.\n" + "\n".join(" ".join(passage).split()[:60]).replace("\n", " ", 20) + f"\n{sentence(70, 9)}"
    texts[4] = f"{sentence(80, 40)} {sentence(81, 19)}"
    texts[5] = f"{sentence(82, 40)} {sentence(81, 19)}"  # a shorter repeat
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    left = by_id(lines.without_repeats(df), "text", "text_places")
    assert {i: left[i][0] for i in (1, 4, 5)} == {i: texts[i] for i in (1, 4, 5)}
    assert left[2][0] == texts[2].replace(" ".join(passage[1:]) + " ", "")
    assert passage[2].split()[3] not in left[3][0] and left[3][0].endswith(sentence(70, 9))
    assert all("".join(texts[i][a:b] for a, b in places) == text for i, (text, places) in left.items())


def test_languages(spark, nothing):
    rng = random.Random(1)
    # Made-up languages from different syllables.
    parts = {"en": ["the", "ing", "sh"], "de": ["sch", "ung", "ein"], "fr": ["eau", "oi", "que"], "es": ["cion", "lla", "ado"], "xx": ["ka", "mu", "zi"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(40))
    known = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate([*parts] * 20)] + [(900, None, "en"), (901, "12", "en"), (902, "x", None)], "doc_id long, text string, lang string")
    model = language.fit(known)
    new = [(i, text(lang), lang) for i, lang in enumerate([*parts] * 6)]
    odd = [(100, None, None), (101, "12 !", None), (102, "", None), (103, "é", None), (104, text("fr") * 500, None)]
    got = by_id(language.predict(spark.createDataFrame(new + odd, "doc_id long, text string, lang string"), model), "lang_pred", "score")
    assert sum(got[i][0] == lang for i, _, lang in new) >= 0.95 * len(new)
    assert [got[i][0] for i in (100, 101, 102, 104)] == ["und", "und", "und", "fr"] and got[103][0] in parts
    assert all(0 <= s <= 1 for _, s in got.values())
    assert language.predict(known, language.fit(nothing)).where(F.col("lang_pred") != "und").count() == 0
