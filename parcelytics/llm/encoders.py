"""Encode texts with tokenizers of the tokenizers library, remembering words and their pieces.

A tokenizer cuts a text into pieces and encodes each on its own. Here a text is first cut at
spaces, which is fast, and most words are then found in memory. A new word is cut into the
tokenizer's pieces, and pieces not met before go straight to its BPE model, without the slow
cleaning and cutting steps that they no longer need.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import regex

#: Words and pieces kept in memory, each at about 150 bytes; up to twice as many are held.
MEMORY = 650_000
#: A word that ends in one of these mostly is a piece followed by another.
STOPS = {",", ".", ":", ";", "!", "?"}
#: Byte-level models write bytes that are no visible Latin-1 characters as the characters from 256 on.
BYTE_LEVEL = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class Memory(dict[str, bytes]):
    """Ids of words, which are learnt when they are first looked up."""

    def __init__(self, learn: Callable[[str], bytes]):
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.learn(word)
        return ids


class Encoder:
    """Token ids of texts as packed integers, the same as the tokenizer's own."""

    def __init__(self, path: str, id_bytes: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.code = "H" if id_bytes == 2 else "I"
        self.memory = MEMORY
        self.forget()

    def forget(self) -> None:
        self.recent, self.older = Memory(self._learn), {}

    def words(self, text: str) -> list[str]:
        """Cut a text where no piece reaches across."""
        raise NotImplementedError

    def is_piece(self, word: str) -> bool:
        """Whether a word surely is a piece of its own that needs no cleaning; a quick test for most words."""
        raise NotImplementedError

    def cut(self, word: str) -> list[str] | None:
        """The tokenizer's pieces of a word, cleaned; None leaves the word to the tokenizer."""
        raise NotImplementedError

    def _whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        plain = piece.replace(" ", "Ġ") if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(BYTE_LEVEL)
        return array(self.code, [token.id for token in self.model.tokenize(plain)]).tobytes()

    def _learn(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is not None:
            return ids
        if self.is_piece(word):
            return self._piece(word)
        if (pieces := [word[:-1], word[-1]] if word[-1:] in STOPS and self.is_piece(word[:-1]) else self.cut(word)) is None:
            return self._whole(word)
        found = []
        for piece in pieces:
            if (ids := self.recent.get(piece)) is None:
                if (ids := self.older.get(piece)) is None:
                    ids = self._piece(piece)
                self.recent[piece] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        if len(self.recent) > self.memory:
            self.recent, self.older = Memory(self._learn), self.recent
        return b"".join(map(self.recent.__getitem__, self.words(text)))


class WordEncoder(Encoder):
    """For BPE files that lower-case words and drop white space."""

    split = staticmethod(regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall)
    #: Characters that only Python takes for white space, a letter that Python lower-cases by context, and special tokens.
    special = staticmethod(re.compile("[\x1c-\x1fΣ]|<\\|").search)

    def words(self, text: str) -> list[str]:
        return re.split("[^\\S\x1c-\x1f]+", text) if re.search("[\x1c-\x1f]", text) else text.split()

    def is_piece(self, word: str) -> bool:
        return word.isalpha() and word.isascii() and word.islower()

    def cut(self, word: str) -> list[str] | None:
        if self.special(word) or not (word.isascii() or unicodedata.is_normalized("NFC", word)):
            return None
        return self.split(word.lower())


class ByteLevelEncoder(Encoder):
    """For byte-level BPE files, where a piece may start with one space."""

    split = staticmethod(regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall)
    #: Special tokens, and characters that only Python takes for white space.
    special = staticmethod(re.compile("<\\||[\x1c-\x1f]").search)
    #: White space of which several characters may form one piece.
    wide = staticmethod(re.compile(r"\s\s(?:\s|\Z)").search)

    def words(self, text: str) -> list[str]:
        if "\0" not in text and not self.wide(text):
            # Line ends are pieces of their own here, so lines leave no words that are joined by one.
            return [*filter(None, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0"))]
        words = re.split(r" (?=\S)", text) if re.search(r" (?:\s|$)", text) else text.split(" ")
        words[1:] = [" " + w for w in words[1:]]
        return words

    def is_piece(self, word: str) -> bool:
        return word[1:].isalpha() and (word[0] == " " or word[0].isalpha())

    def cut(self, word: str) -> list[str] | None:
        if self.special(word):
            return None
        return self.split(word)
