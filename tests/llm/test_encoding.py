"""Token ids by the word encoder equal those of the tokenizers library on whole texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm.encoding import WordEncoder, encoded, read_tokenizer

LIBRARY = {name: Tokenizer.from_str(read_tokenizer(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
SOURCES = {name: read_tokenizer(name) for name in LIBRARY}
FILES = [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
# Made-up fragments with odd spacing, marks, contractions and special tokens.
PARTS = st.sampled_from(["a", "The", "don't", "é", "é", "́", "漢字", "12,5", "<|endoftext|>", " ", "  ", "\n", "\n\n", "\t", "\r",
                         "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "​", "\x00", "!?", "'s", "'", "x" * 70, "İ", "Σ"])


@pytest.mark.parametrize("name, spaces", FILES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=4))
def test_same_ids_as_library(name, spaces, texts):
    got = [ids.tolist() for _, ids in encoded(WordEncoder.of(SOURCES[name], spaces), pa.array(texts, pa.string()), 1)]
    assert got == [LIBRARY[name].encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_null_text_has_the_end_id_only():
    encoder = WordEncoder.of(read_tokenizer("byte_bpe_50k.json"), True)
    assert [ids.tolist() for _, ids in encoded(encoder, pa.array([None, ""]), 7)] == [[7], [7]]
