"""Token ids of whole texts by a tokenizer file, at the speed of a dictionary look-up per word.

Both supported kinds of tokenizer cut a text at spaces before they merge bytes, so the ids of a word don't depend on
its neighbours. Each distinct word is encoded once by the tokenizers library and remembered.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.shared import slices

# The word list is dropped when it has outgrown either.
REMEMBERED_WORDS = 800_000
REMEMBERED_CHARS = 16_000_000
ENCODED_BYTES = 4 << 20  # text encoded at once

# Every character but the space that a tokenizer may take for white space; a superset does no harm.
_BREAK = r"[\x09-\x0d\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"

_encoders: dict[tuple[int, bool], "WordEncoder"] = {}  # kept while a Python worker lives


class WordEncoder:
    """`spaces_count`: a space belongs to the word after it (byte-level BPE); else white space gives no ids."""

    def __init__(self, tokenizer_json: str, spaces_count: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.spaces_count = spaces_count
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the number of each known word
        self.ids = array("I")            # ids of all known words end to end
        self.ends = array("q", [0])      # word k has the ids from ends[k] to ends[k + 1]
        self.held = 0                    # characters of the known words

    @classmethod
    def of(cls, tokenizer_json: str, spaces_count: bool) -> "WordEncoder":
        key = (hash(tokenizer_json), spaces_count)
        if key not in _encoders:
            _encoders[key] = cls(tokenizer_json, spaces_count)
        return _encoders[key]

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The numbers of distinct words; those not yet known are encoded and remembered."""
        if len(self.known) > REMEMBERED_WORDS or self.held > REMEMBERED_CHARS:
            self._forget()
        numbers = [*map(self.known.get, words)]
        missing = [i for i, number in enumerate(numbers) if number is None]
        if missing:
            new = [words[i] for i in missing]
            for i, word, e in zip(missing, new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                numbers[i] = self.known[word] = len(self.known)
                self.ids.extend(e.ids)
                self.ends.append(len(self.ids))
            self.held += sum(map(len, new))
        return np.array(numbers, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by `end_id`, and the texts' offsets in them. A null text is empty."""
        texts = texts.fill_null("")
        pieces = pc.split_pattern(texts, " ")
        words = pieces.flatten()
        first = np.asarray(pieces.offsets)[:-1] - pieces.offsets[0].as_py()
        if self.spaces_count:
            leads = np.zeros(len(words), bool)
            leads[first] = True
            words = pc.if_else(pa.array(leads), words, pc.binary_join_element_wise("", words, " "))
        coded = words.dictionary_encode()
        codes = np.asarray(coded.indices)
        numbers = self._numbers(coded.dictionary.to_pylist())[codes]
        ends = np.frombuffer(self.ends, np.int64)
        sizes = (ends[1:] - ends[:-1])[numbers]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(ends[numbers] - bounds[:-1], sizes) + np.arange(bounds[-1])
        every = np.frombuffer(self.ids, "<u4")[places] if len(places) else np.zeros(0, "<u4")
        of = bounds[np.append(first, len(words))]
        parts = [every[of[i]: of[i + 1]] for i in range(len(texts))]
        if self.spaces_count:  # runs of white space are cut as a whole, so such texts are encoded in one go
            odd = np.asarray(pc.match_substring_regex(coded.dictionary, f"^ ?($|{_BREAK})|{_BREAK}$"))
            for i in np.unique(np.searchsorted(first, np.flatnonzero(odd[codes]), "right") - 1):
                parts[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, "<u4")
        end = np.array([end_id], "<u4")
        lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        return np.concatenate([x for p in parts for x in (p, end)]), np.concatenate([[0], np.cumsum(lengths)])


def encoded(encoder: WordEncoder, texts: pa.Array, end_id: int):
    """(row number, ids with the end id) of every text, a slice of the column at a time."""
    for a, b in slices(texts, ENCODED_BYTES):
        ids, of = encoder.encode(texts.slice(a, b - a), end_id)
        for i in range(b - a):
            yield a + i, ids[of[i]: of[i + 1]]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file `name`, from `folder` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
