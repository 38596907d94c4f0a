"""Byte-level BPE encoding and decoding with a given rank file.

A text is cut into pre-tokens by a pattern.  A minimal perfect hash over the
vocabulary resolves a pre-token that is itself a token with one probe.  Any
other is merged from its bytes: all new short ones of some texts together, as
rows of an array; long ones alone, with neighbours in a linked list and the
lowest rank taken from a heap.  Ids are carried packed as little-endian
unsigned 32-bit integers, the layout of token files.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import Remembered

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}  # letters, numbers, white space
PATTERN = SPLIT.format(**CLASSES)
REMEMBERED = 250_000
SHORT = 32  # bytes of a pre-token that is merged together with others
TOGETHER = 500_000  # characters of the texts whose new pre-tokens are merged together


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file of ``base64 id`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash: ``n`` keys in ``n`` slots, one probe each.

    Keys are dealt to buckets; the fullest buckets first look for a seed
    that sends all their keys to free slots, and buckets of one key take
    the slots left over.  Slots keep the keys, so strangers are recognised.
    """

    def __init__(self, values: dict[bytes, int]):
        self.size = max(len(values), 1)
        self.seeds = array("q", [0]) * self.size
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        buckets: dict[int, list[bytes]] = {}
        for key in values:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.size, []).append(key)
        free = iter(range(self.size))
        for bucket, keys in sorted(buckets.items(), key=lambda b: (-len(b[1]), b[0])):
            if len(keys) == 1:
                slot = next(s for s in free if self.slots[s] is None)
                self.seeds[bucket], places = -slot - 1, [slot]
            else:
                seed = 0
                while True:
                    seed += 1
                    places = [xxhash.xxh3_64_intdigest(k, seed) % self.size for k in keys]
                    if len(set(places)) == len(places) and all(self.slots[p] is None for p in places):
                        break
                self.seeds[bucket] = seed
            for place, key in zip(places, keys):
                self.slots[place] = (key, values[key])

    def get(self, key: bytes) -> int | None:
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        found = self.slots[-seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size]
        return found[1] if found is not None and found[0] == key else None


class Splitter:
    """Cuts texts into pre-tokens.

    The standard library's matcher is the faster one but knows no character
    classes by property, so their members are spelled out for it.  It looks
    them up in a table only up to U+FFFF; texts with characters beyond go
    to ``regex``.
    """

    def __init__(self):
        usual = ["".join(map(chr, part)) for part in (range(0xD800), range(0xE000, 0x10000))]
        members = {name: "".join(f"{re.escape(run[0][0])}-{re.escape(run[0][-1])}"
                                 for part in usual for run in regex.finditer(f"{kind}+", part))
                   for name, kind in CLASSES.items()}
        self.usual = re.compile(SPLIT.format(**members)).findall
        self.beyond = re.compile("[\U00010000-\U0010ffff]").search
        self.any = regex.compile(PATTERN).findall

    def __call__(self, text: str) -> list[str]:
        return self.any(text) if self.beyond(text) else self.usual(text)


class PairMerger:
    """Merges many short byte strings at once, each a row of an array.

    Every step joins in each row the two neighbours of lowest rank, the
    leftmost among equals.  A table of all pairs of tokens that make a third
    gives the ranks.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {ranks[token[:i]] * self.none + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = pd.Index(np.fromiter(pairs, np.int64, len(pairs)))
        self.made = np.array([*pairs.values(), self.none])  # the last stands for pairs not found

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token made by each pair, or ``none``."""
        pairs = np.where((left < self.none) & (right < self.none), left * self.none + right, -1)
        return self.made[self.pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece."""
        n, width = len(pieces), max(map(len, pieces), default=0)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        ids = np.full((n, width + 2), self.none)  # an empty place at either end
        ids[:, 1:-1] = np.where(np.arange(width) < sizes[:, None], self.bytes[raw], self.none)
        joint = np.full_like(ids, self.none)  # token made by a part and the next
        joint[:, :-1] = self.joined(ids[:, :-1], ids[:, 1:])
        after, before = (np.tile(np.arange(width + 2) + step, (n, 1)) for step in (1, -1))
        rows = np.arange(n)
        while len(rows):
            at = joint[rows].argmin(axis=1)
            token = joint[rows, at]
            more = token < self.none
            rows, at, token = rows[more], at[more], token[more]
            gone, left = after[rows, at], before[rows, at]
            right = after[rows, gone]
            ids[rows, at], ids[rows, gone], joint[rows, gone] = token, self.none, self.none
            after[rows, at], before[rows, right] = right, at
            joint[rows, at] = self.joined(token, ids[rows, right])
            joint[rows, left] = self.joined(ids[rows, left], token)
        kept = ids < self.none
        packed, ends = ids[kept].astype("<u4").tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]


def together(texts: Iterable[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts in lists that end once they hold ``most`` characters."""
    some, held = [], 0
    for text in texts:
        some.append(text)
        held += len(text)
        if held >= most:
            yield some
            some, held = [], 0
    if some:
        yield some


class ByteEncoder:
    """Encodes texts to packed ids, and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.find = Splitter()
        self.whole = PerfectHash(ranks)
        self.tokens = {i: token for token, i in ranks.items()}
        self.merge_all = PairMerger(ranks)
        self.merged: dict[str, bytes] = {}
        self.known = Remembered(self.pack, REMEMBERED)

    def __reduce__(self):
        return ByteEncoder, (self.ranks,)

    def pack(self, piece: str) -> bytes:
        """Packed ids of one pre-token."""
        if piece in self.merged:
            return self.merged[piece]
        raw = piece.encode()
        token = self.whole.get(raw)
        return array("I", self.merge(raw) if token is None else (token,)).tobytes()

    def merge(self, raw: bytes) -> list[int]:
        """Ids after merging the lowest-ranked neighbours first, the leftmost among equals."""
        ranks, n, push, pop = self.ranks.get, len(raw), heapq.heappush, heapq.heappop
        end = list(range(1, n + 1))  # where the part that begins at an index ends
        before = list(range(-1, n - 1))  # where the part before it begins
        joint = [ranks(raw[i:i + 2]) for i in range(n - 1)]  # rank of a part joined with the next
        joint.append(None)
        heap = [rank * n + i for i, rank in enumerate(joint) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(pop(heap), n)
            if joint[i] != rank:
                continue
            middle = end[i]
            stop = end[i] = end[middle]
            joint[i] = joint[middle] = None
            if stop < n:
                before[stop] = i
                rank = joint[i] = ranks(raw[i:end[stop]])
                if rank is not None:
                    push(heap, rank * n + i)
            left = before[i]
            if left >= 0:
                rank = joint[left] = ranks(raw[left:stop])
                if rank is not None:
                    push(heap, rank * n + left)
        out, i = [], 0
        while i < n:
            out.append(ranks(raw[i:end[i]]))
            i = end[i]
        return out

    def merge_new(self, pieces: set[str]) -> None:
        """Merge together those short pre-tokens that are neither tokens nor remembered."""
        new = {p: p.encode() for p in pieces.difference(self.known) if p not in self.known.older}
        short = {p: raw for p, raw in new.items() if len(raw) <= SHORT and self.whole.get(raw) is None}
        self.merged = dict(zip(short, self.merge_all(list(short.values())))) if short else {}

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        for some in together(texts, TOGETHER):
            found = [self.find(text) for text in some]
            self.merge_new(set().union(*found))
            for pieces in found:
                yield b"".join(map(self.known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I").tolist()))


def default_ranks() -> str:
    """Rank file of the multilingual vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (packed), ``n_tokens`` and ``decoded`` (the bytes the ids stand for).

    The whole text is encoded, without special tokens.  NULL counts as the
    empty text, which has no tokens.  Existing columns of these names are
    replaced.  The vocabulary, of fixed size, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteEncoder(read_ranks(ranks_path or default_ranks())))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.encode_all(texts)), dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(shared.value.decode)

    return (docs.withColumn("ids", encode(F.coalesce(F.col(text_col), F.lit(""))))
                .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
                .withColumn("decoded", decode("ids")))


def with_digests(encoded: DataFrame) -> DataFrame:
    """Ids and decoded bytes replaced by their SHA-256 digests."""
    return (encoded.withColumn("ids_sha256", F.sha2("ids", 256))
                   .withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("ids", "decoded"))
