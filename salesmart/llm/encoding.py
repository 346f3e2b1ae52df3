"""Fast, exact encoding of whole texts with a byte-pair tokenizer, word by word."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

#: Text between cuts: white space belongs to the word after it.
SPACED_WORDS = re.compile(r"\s*\S+|\s+")
#: Characters that Python takes for white space and tokenizers don't.
UNCLEAR_SPACE = re.compile("[\x1c-\x1f]")
#: Marks that may join the letter before them; some do so in only one case, so case can't be dropped first.
JOINING_MARKS = re.compile("[\u0300-\u036f]")
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Punctuation without the apostrophe, which may belong to a suffix, and the bar, which marks special tokens.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
#: Most words of western languages: letters, then perhaps punctuation.
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(PUNCTUATION)}]*)")

_ENCODERS: dict[tuple, WordEncoder] = {}


class Memory(dict):
    """Remembers results by word; beyond two times ``most`` words it forgets those not used lately."""

    def __init__(self, make: Callable, most: int):
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


class WordEncoder:
    """Encodes texts as the tokenizers library does, but encodes a repeated word only once.

    Holds for byte-pair tokenizers whose pieces never run from a visible character into the white
    space after it, which is how byte-level and word-end vocabularies split text. A text with rare
    control characters that the libraries class differently is encoded whole.
    """

    def __init__(self, vocabulary: str, make: Callable, most: int = 300_000):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.make = make
        self.memory = Memory(lambda word: make(self.word_ids(word)), most)
        self.letters = self.letter_table()
        self.punctuation_ids = lru_cache(10_000)(self.ids)
        self.drops_space = self.ids("a b") == self.ids(" \n a\t\tb\n")
        self.drops_case = self.ids("Ab") == self.ids("ab")

    def ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def letter_table(self) -> dict | None:
        """How the model is given each letter; None if the vocabulary doesn't split plain words after their letters."""
        library = self.library
        if library.pre_tokenizer is None or any("|" not in t.content for t in library.get_added_tokens_decoder().values()):
            return None
        if library.normalizer is not None and library.normalizer.normalize_str(LETTERS) != LETTERS:
            return None

        def split(text: str) -> list[str]:
            return [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]

        table = {letter: "".join(split(letter)) for letter in LETTERS}
        letters = "".join(table.values())
        if any(split(LETTERS + mark) != [letters, *split(mark)] for mark in PUNCTUATION):
            return None
        return str.maketrans(table)

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word. Plain ones go straight to the model, which is much faster than all of the library's steps."""
        plain = PLAIN_WORD.fullmatch(word) if self.letters else None
        if not plain:
            return self.ids(word)
        letters, marks = plain.groups()
        ids = [token.id for token in self.library.model.tokenize(letters.translate(self.letters))]
        return ids + self.punctuation_ids(marks) if marks else ids

    def parts(self, text: str) -> list:
        """What ``make`` gives for the ids of each word, in order."""
        if UNCLEAR_SPACE.search(text):
            return [self.make(self.ids(text))]
        if self.drops_case and "<|" not in text:  # special tokens keep their case
            if text.isascii():
                text = text.lower()
            elif not JOINING_MARKS.search(text):
                text = text.encode().lower().decode()  # A to Z only
        words = text.split() if self.drops_space else SPACED_WORDS.findall(text)
        return list(map(self.memory.__getitem__, words))


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as unsigned, little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def word_encoder(vocabulary: str, make: Callable) -> WordEncoder:
    """The encoder of this Python process for a vocabulary; it keeps its words between tasks."""
    key = (hashlib.sha256(vocabulary.encode()).digest(), make)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(vocabulary, make)
    return _ENCODERS[key]


def read_vocabulary(path: str) -> str:
    """A vocabulary file's text, to be sent to the executors with the tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
