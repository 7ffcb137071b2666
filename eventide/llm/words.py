"""Encoding texts word by word, each distinct word once per worker.

Neither byte-level BPE nor SentencePiece ever merges across a single space that
starts a word, so a text's ids are those of its words in a row.
"""

from __future__ import annotations

import os
import re
import sys
from functools import cache

import regex
from tokenizers import Tokenizer

#: Characters of the longest word that is remembered.
LONGEST = 100
_WIDE_SPACES = [" " + c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
_WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")
#: The pattern by which byte-level BPE cuts texts before it merges.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Past the Latin letters, the pattern may depend on a library's Unicode version.
_LATIN_END = "ɐ"


def split_words(text: str) -> list[str]:
    """Cut at single spaces that start a word; other spaces stay in the word next to them."""
    if text[:1] == " " or text[-1:] == " " or any(wide in text for wide in _WIDE_SPACES):
        return _WORD_START.split(text)
    return text.split(" ")


class Remembered(dict):
    """Values of words, found out when first asked for; when full it starts afresh."""

    def __init__(self, find, most: int, fixed: dict | None = None):
        super().__init__(fixed or {})
        self.find, self.most, self.fixed = find, most, fixed or {}

    def __missing__(self, word: str):
        value = self.find(word)
        if len(word) <= LONGEST:
            if len(self) >= self.most:
                self.clear()
                self.update(self.fixed)
            self[word] = value
        return value


@cache
def load_tokenizer(data: str, plain: bool = False) -> Tokenizer:
    """A tokenizer from the content of its JSON file; with `plain`, special tokens' strings in texts are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(data)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def byte_letters() -> list[str]:
    """The character by which byte-level BPE writes each byte: printable ones as they are, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteLevelCoder:
    """Ids of short strings by a byte-level BPE tokenizer.

    The library's model does all merging. Strings of Latin letters are cut here
    and given to the model part by part, which saves most of the library's own
    time; all others go through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        self.space = self.letters[32]
        self.short: dict[str, list[int]] = {}

    def _part(self, part: str) -> list[int]:
        if len(part) < 3:  # mostly punctuation, which ends many words
            if part not in self.short:
                self.short[part] = self._merged(part)
            return self.short[part]
        return self._merged(part)

    def _merged(self, part: str) -> list[int]:
        plain = part.isascii() and part.isprintable()
        return [t.id for t in self.merge(part.replace(" ", self.space) if plain else part.encode().decode("latin-1").translate(self.letters))]

    def __call__(self, text: str) -> list[int]:
        if not text or max(text) >= _LATIN_END:
            return self.whole(text)
        if text[1:-1].isalpha() and text[0] == " ":  # a word, maybe with one mark after it
            return self._merged(text) if text[-1].isalpha() else self._merged(text[:-1]) + self._part(text[-1])
        return [i for part in _PARTS.findall(text) for i in self._part(part)]

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
