"""Token ids of texts, for tokenizers that ignore white space and case and so encode each word on its own."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_CACHE_BYTES = 160 << 20     # what the remembered words of a Python worker may take
_ENTRY_BYTES = 150           # what Python needs for a remembered word besides its letters and ids
_BATCH_WORDS = 2_000

_LAST_MARKS = re.compile(rb"(?<=[a-z0-9])([!-&(-/:-@\[-`{-~]+)(?=[ \n]|$)")   # all ASCII marks but the apostrophe


def _words(text: bytes) -> list[bytes]:
    """Words as the tokenizer sees them: in lower case, and with the marks at its end on their own.

    This leaves far fewer different words. Texts that may hold special tokens are only split at white space.
    """
    return text.split() if b"<|" in text else _LAST_MARKS.sub(rb" \1", text.lower()).split()


class WordEncoder:
    """Encodes UTF-8 texts word by word and remembers the ids of words, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}    # words remembered before; those still in use move to the newer ones
        self._size = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words, many in one call: where a token starts in the text shows whose it is."""
        plain = [w.decode() for w in words if b"<|" not in w]
        found = {w: self._ids(w.decode()).tobytes() for w in words if b"<|" in w}
        for i in range(0, len(plain), _BATCH_WORDS):
            some = plain[i:i + _BATCH_WORDS]
            encoding = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            raw = np.array(encoding.ids, "<u4").tobytes()
            token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
            ends = np.searchsorted(token_starts, np.cumsum([len(w) + 1 for w in some]) - 1)
            found.update((w.encode(), raw[4 * a:4 * b]) for w, a, b in zip(some, [0, *ends[:-1].tolist()], ends.tolist()))
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text. Memory grows with the texts passed at once, so callers pass a few hundred at a time."""
        split = [_words(t) for t in texts]
        missing = {w for words in split for w in words if w not in self._known}
        found = {w: self._older[w] for w in missing if w in self._older}
        found.update(self._encode_words([w for w in missing if w not in found]))
        self._known.update(found)
        encoded = [b"".join([self._known[w] for w in words]) for words in split]
        self._size += sum(len(w) + len(ids) + _ENTRY_BYTES for w, ids in found.items())
        if self._size > _CACHE_BYTES // 2:
            self._known, self._older, self._size = {}, self._known, 0
        return encoded


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker, so that tasks share its memory of words."""
    return WordEncoder(path)
