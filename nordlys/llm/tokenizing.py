"""Whole-text token ids at the speed of a dictionary lookup.

A byte-pair tokenizer cuts a text at word borders first and encodes every word on its
own, so the ids of a text are the ids of its words put together. :class:`CachedTokenizer`
remembers the ids of words it has met and asks the ``tokenizers`` library only for new
ones. The result is exactly what the library returns for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

# A word with the one space before it, or a run of white space up to its last character.
_UNIT = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Control characters that Python's \s holds for white space and the tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# White space and pairs of it that make a text too unusual for cutting at single separators.
_UNUSUAL = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"] + ["  ", " \n", "\n ", "\n\n"]
_LAST_LATIN = "\u024f"
# Marks that may end a word; the tokenizers cut them off as a word of their own.
_END_MARKS = ".,;:!?%&$*#|"


class _WordIds(dict):
    """Ids of " word" by word; a word that starts with a newline has that instead of a space."""

    def __init__(self, encode: Callable[[str], bytes], letters: Callable[[str], bytes], limit: int):
        super().__init__()
        self._encode, self._letters, self._limit, self._tails = encode, letters, limit, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
            self._tails.clear()
        head = word.rstrip(_END_MARKS)
        if head != word and head and head[-1].isalnum():
            tail = word[len(head) :]
            if tail not in self._tails:
                self._tails[tail] = self._encode(tail)
            ids = self[head] + self._tails[tail]
        elif word.isalpha() and max(word) <= _LAST_LATIN and word.lower().isalpha():
            ids = self._letters(word)
        else:
            ids = self._encode(word if word[:1] == "\n" else f" {word}")
        self[word] = ids
        return ids


class CachedTokenizer:
    """Encodes texts with a tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    Works for tokenizers that never join characters across white space or across the
    border between letters and marks. ``limit`` bounds the remembered words; a full memory
    is emptied, which changes only the speed.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = _WordIds(self._encode, self._latin_word, limit)
        self._model = self._tokenizer.model
        # What the model sees of the space before a word, and of each letter.
        self._space = self._seen(" a").removesuffix(self._seen("a"))
        self._letters: dict[str, str] = {}

    def _seen(self, text: str) -> str:
        """A text as normaliser and pre-tokenizer hand it to the model."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _latin_word(self, word: str) -> bytes:
        """Ids of " word" for Latin letters, which make one piece and do not affect each other."""
        try:
            seen = "".join(map(self._letters.__getitem__, word))
        except KeyError:
            self._letters |= {c: self._seen(c) for c in word}
            seen = "".join(map(self._letters.__getitem__, word))
        return array("I", [t.id for t in self._model.tokenize(self._space + seen)]).tobytes()

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str | None) -> bytes:
        """Ids of one whole text; null and empty texts have none."""
        if not text:
            return b""
        if any(c in text for c in _SEPARATORS) or any(s in text for s in self._special):
            return self._encode(text)
        if text[0].isspace() or text[-1].isspace() or any(u in text for u in _UNUSUAL):
            return b"".join(map(self._encode, _UNIT.findall(text)))
        # Every gap is one space or one newline, so words need no look at their neighbours.
        words = text.replace("\n", " \n").split(" ")
        first = self._encode(words.pop(0))
        return first + b"".join(map(self._words.__getitem__, words))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for each file and Python worker, so that its tasks share the memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedTokenizer(path)
