"""Token ids of whole texts, with a cache of the words already encoded."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words in the younger half of a worker's cache; the older half is as large.
CACHED_WORDS = 300_000
# Characters of text cut into words at once.
STEP_CHARS = 1 << 22

# New words encoded in one call.
STEP_WORDS = 2048

# White space as the tokenizers' own patterns see it.
_SPACE = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Letters before a space or a mark that never joins them in one token.
_LETTERS = f"[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^{_SPACE}.,;:!?|*&$%#()\"])"
_WITH_SPACES = re.compile(f" ?{_LETTERS}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WITHOUT_SPACES = re.compile(f"{_LETTERS}|[^{_SPACE}]+")
# Texts that aren't simply cut at spaces: a space may belong to a longer run of white space, or a
# character is white space to Python alone.
_RUN_OF_SPACES = re.compile(f" (?![^{_SPACE}])")
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Lines of nothing but a word of Latin letters (without U+0130, whose small form is a letter and a mark).
_LATIN_WORDS = re.compile("^ ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$", re.MULTILINE)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others follow from U+0100.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(other)}


_OF_BYTE = {byte: character for character, byte in byte_characters().items()}


class WordEncoder:
    """Encodes texts word by word; a word is cut where no token ever crosses.

    The result equals encoding the whole text, but each distinct word is
    encoded once while it stays in the cache. A string that names a special
    token gives that token, as is the tokenizer's default.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        keeps_spaces = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.words = self._spaced_words if keeps_spaces else self._bare_words
        self.parts = (_WITH_SPACES if keeps_spaces else _WITHOUT_SPACES).findall
        # A sign between words that is always a token of its own.
        self.mark, self.between = ("\n", "\n") if keeps_spaces else ("|", " | ")
        (self.mark_id,) = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        found = json.loads(definition)
        special = "|".join(re.escape(token["content"]) for token in found["added_tokens"])
        self.special = re.compile(f"({special})" if special else "(?!)")
        # Words of Latin letters need no rules for cutting, only the merges.
        self.merges = self.tokenizer.model
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _spaced_words(self, text: str) -> list[str]:
        """Words with the space before them."""
        return self.parts(text) if "\0" in text or _RUN_OF_SPACES.search(text) else text.replace(" ", "\0 ").split("\0")

    def _bare_words(self, text: str) -> list[str]:
        return self.parts(text) if _SEPARATORS.search(text) else text.split()

    def _cut(self, text: str) -> list[str]:
        """Words of the text between special tokens, and the special tokens themselves."""
        if not self.special.search(text):
            return self.words(text)
        between = self.special.split(text)
        return [word for i, part in enumerate(between) if part for word in ([part] if i % 2 else self.words(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; NULL is an empty text."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= STEP_CHARS:
                out.extend(self._encode(group))
                group, size = [], 0
        return out + self._encode(group)

    def forget(self) -> None:
        """Free the words, which would take memory from whatever the worker does next."""
        self.young, self.old = {}, {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self._cut(text) for text in texts]
        if len(self.young) > CACHED_WORDS:
            self.young, self.old = {}, self.young
        # A new word that ends in marks is put together from parts that may be known.
        parts = {word: self.parts(word) for word in self._learn_letters(self._unknown(set().union(*pieces)))}
        rest = self._learn_letters(self._unknown(set().union(*parts.values())))
        plain = [word for word in rest if self.mark not in word and not word.isspace()]
        for at in range(0, len(plain), STEP_WORDS):
            self._learn(plain[at : at + STEP_WORDS])
        for word in rest.difference(plain):
            self.young[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        for word, own in parts.items():
            self.young[word] = b"".join(map(self.young.__getitem__, own))
        return [b"".join(map(self.young.__getitem__, words)) for words in pieces]

    def _unknown(self, words: set[str]) -> set[str]:
        """Words that neither half of the cache has; those of the older half move to the younger one."""
        missing = words.difference(self.young)
        back = [word for word in missing if word in self.old] if self.old else []
        self.young.update(zip(back, map(self.old.__getitem__, back)))
        return missing.difference(back)

    def _learn_letters(self, words: set[str]) -> set[str]:
        """Encode the words of Latin letters alone; returns the others."""
        letters = _LATIN_WORDS.findall("\n".join(words))
        # Each byte spelt as in the vocabulary; line breaks stay between the words.
        text = "\n".join(letters) if self.mark == "\n" else "\n".join(letters).lower()
        spelt = text.encode().decode("latin-1").translate(_OF_BYTE | {10: "\n"}).split("\n")
        merged, young = self.merges.tokenize, self.young
        for word, own in zip(letters, spelt):
            young[word] = array("I", [token.id for token in merged(own)]).tobytes()
        return words.difference(letters)

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one call and cut the ids at the marks between them."""
        ids = np.array(self.tokenizer.encode_batch_fast([self.between.join(words)], add_special_tokens=False)[0].ids, "<u4")
        marks = np.flatnonzero(ids == self.mark_id) * 4
        found = ids.tobytes()
        self.young.update(zip(words, [found[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(found)])]))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept from task to task; its words are not."""
    return WordEncoder(definition)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB) to the executors, which need no copy of their own."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
