"""Token ids of whole texts, with the work for repeated words done once.

A tokenizer never joins characters across a single space between two words, so
a text's ids are those of its space-separated parts one after the other.  Each
Python worker encodes a part with the tokenizers library when it first meets it
and remembers its ids.  A text where a space touches other white space, or that
spells a special token, is encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from lakebatch.llm.memory import give_back, remember_in

#: Parts remembered by one Python worker: about 250 bytes each.
KNOWN_PARTS = 600_000
#: A space at either end or beside white space; as it begins with the space, only spaces are looked at.
_TOUCHING_SPACE = re.compile(r" (?:\s|\Z|(?<=\s )|(?<=\A ))")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Runs that every pattern of these tokenizers cuts apart, when a part holds nothing else.
#: Newlines that touch are not among them: a tokenizer may join them.
_RUNS = re.compile(rf" ?[{_LETTERS}]+| ?[!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{{|}}~]+|(?<!\n)\n(?!\n)")
_WORD = re.compile(rf" ?[{_LETTERS}]+")
_LOADED: dict[str, TextEncoder] = {}


class _Parts(dict):
    """Ids of each part, worked out when it is first met."""

    def __init__(self, encoder: TextEncoder):
        self.encoder, self.tokenize = encoder, encoder.tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        if _WORD.fullmatch(part):
            ids = array("I", [t.id for t in self.tokenize(part.translate(self.encoder.spelling))]).tobytes()
        else:
            runs = _RUNS.findall(part)
            if len(runs) > 1 and len("".join(runs)) == len(part):
                ids = b"".join(map(self.__getitem__, runs))
            else:
                ids = self.encoder.whole(part)
        self[part] = ids
        return ids


class TextEncoder:
    """Ids of texts as unsigned 32-bit arrays, equal to the tokenizer's own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(t.content) for t in special) or r"(?!)")
        #: How the model spells each letter, and the space before a word.
        self.spelling = str.maketrans({c: self._spelled(c) for c in _LETTERS} | {" ": self._spelled(" a")[:-1]})
        self.known = _Parts(self)

    def _spelled(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    @staticmethod
    def load(path: str) -> TextEncoder:
        """The worker's encoder for this file."""
        if path not in _LOADED:
            _LOADED[path] = TextEncoder(path)
        return _LOADED[path]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids_of_part(self, part: str) -> bytes:
        """Ids of a text that has no single space between two words but at its start."""
        if part.find(" ", 1) > 0:  # a space that touches other white space
            return self.whole(part)
        return self.known[part]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null has none."""
        remember_in(self.known)
        give_back()  # what the batch before has left
        out: list[bytes] = []
        for i in range(0, len(texts), 500):
            if len(self.known) > KNOWN_PARTS:
                self.known.clear()
            out += map(self._encode, texts[i:i + 500])
        return out

    def _encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _TOUCHING_SPACE.search(text) or self.special.search(text):
            return self.whole(text)
        parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        return b"".join(map(self.known.__getitem__, parts))
