"""Encoding texts word by word with a memory of the words already seen.

Public tokenizers never merge tokens across a space that a visible character
follows, so a text's ids are the ids of its space-separated words one after
another. Words repeat, and looking one up is far cheaper than encoding it.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# A space followed by white space or by nothing belongs to a longer run of white space.
_RUN = re.compile(r" (?=\s|\Z)")
_CUT = re.compile(r" (?=\S)")
# A sign that has an id of its own in every vocabulary and is rare in texts.
SEPARATOR = "~"


def split_words(text: str) -> list[str]:
    """Words of ``text``; each but the first is preceded by one space, which is left out."""
    return _CUT.split(text) if _RUN.search(text) else text.split(" ")


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, by a ``tokenizers`` file.

    ``encode`` takes a list of strings and returns the bytes of each one's ids;
    special-token strings in a text are ordinary text. The memory is emptied when
    it holds more than ``limit`` words, which changes the speed and not the result.
    """

    def __init__(self, path: str, limit: int = 800_000):
        self._tokenizer, self._limit = Tokenizer.from_file(path), limit
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self._ends = dict(zip(".,", self._single([".", ","]), strict=True))
        self._separator = int.from_bytes(self._single([" " + SEPARATOR])[0], "little")
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self._lower = len(set(self._single([letters, letters.lower()]))) == 1

    def _single(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words that a space precedes, encoded as one text with ``SEPARATOR`` as a word between them."""
        ids = self._tokenizer.encode_batch_fast([" " + f" {SEPARATOR} ".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(ids, "<u4")
        found = 4 * np.flatnonzero(ids == self._separator)
        if len(found) != len(words) - 1:  # some words hold the separator themselves
            return self._single([" " + w for w in words])
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(found + 4).tolist()], [*found.tolist(), len(data)], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > self._limit:
            self._known.clear()
        known = self._known
        # Where the vocabulary ignores case, words of either case share an entry.
        split = [split_words(t.lower() if self._lower and t.isascii() else t) for t in texts]
        firsts = self._single([words[0] for words in split])
        rest = [words[1:] for words in split]
        new = set().union(*rest).difference(known)
        # A full stop or comma after a letter is always a token of its own, so most words need no encoding of their own.
        ended = {w: w[:-1] for w in new if w[-1:] in self._ends and w[-2:-1].isalpha()}
        plain = new.difference(ended).union(set(ended.values()).difference(known))
        odd = [w for w in plain if SEPARATOR in w]
        known.update(zip(odd, self._single([" " + w for w in odd]), strict=True))
        plain = list(plain.difference(odd))
        known.update(zip(plain, self._words(plain), strict=True))
        known.update((w, known[stem] + self._ends[w[-1]]) for w, stem in ended.items())
        return [first + b"".join(map(known.__getitem__, words)) for first, words in zip(firsts, rest, strict=True)]


@cache
def library_encoder(path: str) -> WordEncoder:
    """One encoder of a file per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def slices(batch, rows: int = 256):
    """Parts of an Arrow batch, so that working copies stay small beside the batch itself."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
