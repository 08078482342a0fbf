"""Token ids of whole texts, encoded word by word with a bounded cache.

Natural text repeats its words, and the tokenizers meant here never let a token
span white space.  So the ids of a text are the joined ids of its words, and
each worker encodes a frequent word once.  A tokenizer without that property,
and a text holding one of the tokenizer's own special strings, is encoded whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable
from functools import cache

#: Entries each of a worker's two caches may hold (about 100 MB each).
CACHE_ENTRIES = 400_000
#: Accented Latin letters, all but the dotted capital I, whose lower case is two characters.
ACCENTED = "À-ÖØ-öø-įı-ſ"
#: Words that the next expression can split: of ASCII marks, digits and Latin letters.
LATIN_WORD = re.compile(f"[!-~{ACCENTED}]*")
#: How many tokenizers split such words in lower case: endings, letters, single digits, marks.
LATIN_PIECES = re.compile(f"'(?:[stmd]|re|ve|ll)|[a-z{ACCENTED}]+|[0-9]|[^a-z0-9{ACCENTED}]+")


class WordIds(dict):
    """Ids by word; a missing word is encoded and, while there is room, kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < CACHE_ENTRIES:
            self[word] = ids
        return ids


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(self._word)
        self.pieces = WordIds(self._piece)
        accented = re.findall(f"[{ACCENTED}]", "".join(map(chr, range(0x180))))
        # How the vocabulary spells these letters, which may be byte by byte.
        self.spelling = {ord(c): "".join(self._split(c)) for c in accented}
        # If so, an expression splits such words, which is faster than the tokenizer.
        probe = "".join(f"{mark}Ab{mark}{mark}78c" for mark in string.punctuation) + "I'm'd'S'T'll've're'x"
        probe += "".join(f"{c}a.{c}{c}7" for c in accented)
        self.latin = self._split(probe) == self._split_latin(probe)
        self.separable = all(
            self._split(a + gap + b) == self._split(a) + self._split(b)
            for gap in (" ", "\n") for a, b in (("it", "was"), ("end.", "7"), ("'", "s"))
        )

    def _split(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        if not self.tokenizer.pre_tokenizer:
            return [text]
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _split_latin(self, word: str) -> list[str]:
        pieces = LATIN_PIECES.findall(word.lower())
        return pieces if word.isascii() else [piece.translate(self.spelling) for piece in pieces]

    def _piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _word(self, word: str) -> bytes:
        split = self._split_latin if self.latin and LATIN_WORD.fullmatch(word) else self._split
        return b"".join([self.pieces[piece] for piece in split(word)])

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null text has none."""
        if not text:
            return b""
        if not self.separable or any(t in text for t in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder, with its caches, per worker process and vocabulary."""
    return TextEncoder(path)
