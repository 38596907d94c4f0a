"""Words of a text as 64-bit hashes, and shingles over runs of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Text hashed at once, in characters: the words and n-grams of a piece take many times its size.
PIECE_CHARS = 1_000_000


def pieces(texts: list[str], most: int = PIECE_CHARS) -> Iterator[slice]:
    """Runs of neighbouring texts that hold at most ``most`` characters together, or a single longer text."""
    begin = held = 0
    for i, text in enumerate(texts):
        if i > begin and held + len(text) > most:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


class Remembered(dict):
    """Results of ``work`` for the words met lately: two generations, so usual words are never lost."""

    def __init__(self, work, most: int = 250_000):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self.work(word)
        self[word] = found
        return found


def hash_words(texts: list[str], known: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts end to end, and where each text begins."""
    split = [t.lower().split() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
    return np.fromiter((known[w] for s in split for w in s), np.uint64, starts[-1]), starts


def remembered_hashes() -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest, most=50_000)


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within each text, and where each text's run begins.

    ``words`` holds the word hashes of many texts end to end, text ``i``
    being ``words[starts[i]:starts[i + 1]]``.  A text of fewer than ``n``
    words has one shingle made of all of them; an empty text has none.
    """
    words = words.astype(np.uint64, copy=False)
    lengths = np.diff(starts)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    out_starts = np.concatenate([[0], np.cumsum(counts)])
    rolled = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        rolled = rolled * _MIX + words[k:k + len(rolled)]
    full = lengths >= n
    out = np.zeros(out_starts[-1], np.uint64)
    owner = np.repeat(np.arange(len(lengths)), counts)
    inside = full[owner]
    place = np.arange(len(out)) - out_starts[:-1][owner] + starts[:-1][owner]
    out[inside] = rolled[place[inside]]
    for i in np.flatnonzero(~full & (lengths > 0)):
        value = lengths[i:i + 1].astype(np.uint64)
        for w in range(starts[i], starts[i + 1]):
            value = value * _MIX + words[w]
        out[out_starts[i]] = value[0]
    return scramble(out), out_starts
