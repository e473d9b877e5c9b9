"""Encode whole texts with a tokenizers file, remembering the ids of single words.

A byte-level tokenizer never merges across a space that stands before a visible
character, so a text can be cut there and each word encoded on its own. Words
repeat, so most of them are looked up. Texts that contain one of the tokenizer's
special strings, and tokenizers that split in another way, take the library's
own path for the whole text; the ids are the library's in every case.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
from tokenizers import Tokenizer

from marketlake.llm.texts import kept_in_stage

WORD_START = re.compile(r" (?=\S)")
# Words kept in memory by each Python worker, about 100 MB. Common words come early.
REMEMBERED_WORDS = 450_000
LONGEST_REMEMBERED = 64
# Letters of the Latin script, which form one unit for the tokenizer, and what follows them.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_WORD = re.compile(rf"([{LATIN}]+)([.,;:!?)\]]*)")


class NotAWord(Exception):
    """A part of a text that does not start with a visible character."""


def _byte_letters() -> dict[int, str]:
    """The printable character by which a byte-level tokenizer writes each byte."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(256 + i) for i, b in enumerate(others)}


class _WordIds(dict):
    """Ids of ``prefix + word`` as little-endian 32-bit integers, filled on demand."""

    def __init__(self, tokenizer: Tokenizer, prefix: str):
        self.tokenizer, self.model, self.prefix = tokenizer, tokenizer.model, prefix
        self.letters = _byte_letters()
        self.first_letter = prefix.translate(self.letters)
        self.marks: dict[str, bytes] = {"": b""}

    def __missing__(self, word: str) -> bytes:
        if self.prefix and (not word or word[0].isspace()):
            raise NotAWord
        if word.isascii() and word.isalpha():
            ids = self._unit_ids(self.first_letter + word)
        elif not (latin := LATIN_WORD.fullmatch(word)):
            ids = _ids(self.tokenizer, self.prefix + word)
        elif latin[2]:
            if latin[2] not in self.marks:
                self.marks[latin[2]] = _ids(self.tokenizer, latin[2])
            ids = self[latin[1]] + self.marks[latin[2]]
        else:
            ids = self._unit_ids(self.first_letter + word.encode().decode("latin-1").translate(self.letters))
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _unit_ids(self, unit: str) -> bytes:
        """Ids of one unit, which needs none of the library's splitting, only its merges."""
        ids = [token.id for token in self.model.tokenize(unit)]
        return struct.pack(f"<{len(ids)}I", *ids)


def _ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


class TextEncoder:
    """Whole texts to ids, without begin, end or other added special tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        layout = json.loads(self.tokenizer.to_str())
        splitter = layout["pre_tokenizer"] or {}
        self.splits_at_spaces = (
            layout["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self._first = _WordIds(self.tokenizer, "")
        self._later = _WordIds(self.tokenizer, " ")

    def can_split(self, text: str) -> bool:
        """Whether the text's words can be encoded one by one."""
        return self.splits_at_spaces and not any(s in text for s in self.special)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if not self.can_split(text):
            return _ids(self.tokenizer, text)
        first, *later = text.split(" ")
        try:
            return self._first[first] + b"".join(map(self._later.__getitem__, later))
        except NotAWord:  # more than one space in a row, or a space before a line end
            first, *later = WORD_START.split(text)
            return self._first[first] + b"".join(map(self._later.__getitem__, later))


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for each Python process and stage, so that tasks share its words."""
    return kept_in_stage(("encoder", tokenizer_file), lambda: TextEncoder(tokenizer_file))
