"""Documents cut and packed, in their order, into training sequences of bounded length.

The token stream of each partition is cut at the ends of documents or
sentences so that padding and the price of the cuts are least together.  A
sequence is padded to the full length unless its own length is a power of
two, which batches by size need no padding for.  The cheapest way to end a
sequence at a place follows from the cheapest ways to end the one before:
over all starts within reach a monotone queue keeps the best, and the few
starts a power of two away are looked at one by one.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.word_bpe import WordEncoder, default_vocabulary

LENGTH = 4096
END_ID = 2
#: Prices in tokens of padding: a cut between sentences of a document, one within a sentence, and any sequence.
SENTENCE_CUT, WORD_CUT, SEQUENCE = 2, 16, 1
#: Runs without a sentence end offer a cut every so many tokens.
STEP = 64
#: Tokens looked at together; the sequences at their end are decided with the next tokens.
AT_ONCE = 1 << 20
CHARS_AT_ONCE = 4_000_000


def choose_cuts(places: np.ndarray, price: np.ndarray, length: int) -> np.ndarray:
    """Where the cheapest sequences from ``places[0]`` to the last place end, as indexes into ``places``.

    ``places`` ascend by at most ``length``; ``price`` is that of a cut at each.
    """
    n, offset = len(places), places[0]
    index = np.full(places[-1] - offset + 1, -1)
    index[places - offset] = np.arange(n)
    later, earlier = [], []
    for size in (1 << k for k in range(length.bit_length()) if 1 << k < length):
        at = np.flatnonzero(places - offset >= size)
        found = index[places[at] - offset - size]
        later.append(at[found >= 0])
        earlier.append(found[found >= 0])
    order = np.argsort(np.concatenate(later), kind="stable")
    bounds = np.searchsorted(np.concatenate(later)[order], np.arange(n + 1)).tolist()
    exact = np.concatenate(earlier)[order].tolist()

    place, price = places.tolist(), price.tolist()
    total, before, queue = [0] * n, [0] * n, deque()
    for j in range(1, n):
        # The queue holds starts from the first in reach on, each dearer than all that follow would be later.
        worth = total[j - 1] + place[j - 1]
        while queue and queue[-1][0] >= worth:
            queue.pop()
        queue.append((worth, j - 1))
        while place[queue[0][1]] < place[j] - length:
            queue.popleft()
        worth, start = queue[0]
        least = worth + length - place[j]
        for i in exact[bounds[j]:bounds[j + 1]]:
            if total[i] < least:
                least, start = total[i], i
        total[j], before[j] = least + price[j] + SEQUENCE, start
    cuts = [n - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return np.array(cuts[-2::-1])


class Packer:
    """Turns documents of one stream into pieces; every token lies in exactly one."""

    def __init__(self, length: int, sentence_end: np.ndarray, first_sequence: int):
        self.length, self.sentence_end, self.sequence = length, sentence_end, first_sequence
        self.held = np.zeros(0, np.uint32)
        self.docs: list = []  # ids of the documents in ``held``
        self.begins: list[int] = []  # where each begins there, below 0 if cut already
        self.sizes: list[int] = []

    def add(self, documents: list[tuple[object, np.ndarray]]) -> None:
        at = len(self.held)
        for ident, ids in documents:
            self.docs.append(ident)
            self.begins.append(at)
            self.sizes.append(len(ids))
            at += len(ids)
        self.held = np.concatenate([self.held, *[ids for _, ids in documents]])

    def _places(self, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """All places for a cut, the start of ``held`` included, and their prices."""
        n = len(self.held)
        price = np.full(n + 1, WORD_CUT)
        price[1:][self.sentence_end[self.held]] = SENTENCE_CUT
        price[[0, *(b + s for b, s in zip(self.begins, self.sizes))]] = 0
        offered = price < WORD_CUT
        ends = np.flatnonzero(offered)
        since = np.arange(n + 1) - np.repeat(ends, np.diff(np.append(ends, n + 1)))
        offered |= since % STEP == 0
        if last:  # the end of a stream can be split into powers of two anywhere
            offered[-self.length:] = True
        return np.flatnonzero(offered), price[offered]

    def pieces(self, last: bool = False) -> dict[str, list] | None:
        """What can be decided so far; everything with ``last``."""
        if not len(self.held):
            return None
        places, price = self._places(last)
        cuts = places[choose_cuts(places, price, self.length)]
        if not last:
            cuts = cuts[cuts <= len(self.held) - 4 * self.length]
        if not len(cuts):
            return None
        begins, sizes, done = np.array(self.begins), np.array(self.sizes), cuts[-1]
        starts = np.unique(np.concatenate([[0], cuts[:-1], begins[(begins > 0) & (begins < done)]]))
        stops = np.append(starts[1:], done)
        doc = np.searchsorted(begins, starts, "right") - 1
        sequence = np.searchsorted(cuts, starts, "right")
        packed = self.held.astype("<u4").tobytes()
        out = {"doc": [self.docs[d] for d in doc], "start": starts - begins[doc], "length": stops - starts,
               "ids": [packed[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())],
               "doc_tokens": sizes[doc], "sequence_id": self.sequence + sequence,
               "offset": starts - np.concatenate([[0], cuts])[sequence]}
        self.sequence += len(cuts)
        first = int(np.searchsorted(begins + sizes, done, "right"))
        self.docs, self.sizes = self.docs[first:], self.sizes[first:]
        self.begins, self.held = (begins[first:] - done).tolist(), self.held[done:]
        return out


def sentence_ends(encoder: WordEncoder) -> np.ndarray:
    """Which ids end a sentence: words of closing marks with a full stop, question or exclamation mark."""
    vocabulary = encoder.library.get_vocab()
    out = np.zeros(max(vocabulary.values()) + 1, bool)
    out[[i for token, i in vocabulary.items() if re.fullmatch(r"""[.!?]+[.!?"')\]]*</w>""", token)]] = True
    return out


def pack_documents(docs: DataFrame, length: int = LENGTH, vocabulary_path: str | None = None, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents: id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` are packed as little-endian unsigned 32-bit integers, ``start``
    is a piece's place in its document, ``offset`` that in its sequence,
    which pieces fill from 0 without gaps.  Every document ends with
    ``end_id``, counted in ``doc_tokens``; NULL and empty texts consist of it
    alone.  Rows are packed one by one, also if they repeat or have no id.

    Each partition is packed as a stream of its own in the order of its
    rows, so nothing is shuffled and memory does not grow with the input;
    sequence ids rise within a partition and are unique across them, but
    depend on how the input is split.
    """
    with open(vocabulary_path or default_vocabulary(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    shared = docs.sparkSession.sparkContext.broadcast((encoder, sentence_ends(encoder)))
    given = docs.select(F.col(f"`{id_col}`").alias("_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    fields = {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}
    schema = given.select("_id").withColumnRenamed("_id", id_col).schema
    for name, kind in fields.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = shared.value
        packer = Packer(length, ends, TaskContext.get().partitionId() << 33)
        id_type = pa.null()

        def rows(found: dict[str, list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found["doc"], id_type), *[pa.array(found[f], pa.binary() if f == "ids" else pa.int64()) for f in fields]],
                names=[id_col, *fields])

        for batch in batches:
            id_type = batch.schema.field(0).type
            idents, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            group = np.cumsum([len(t) for t in texts]) // CHARS_AT_ONCE
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                encoded = encoder.encode([texts[i] for i in part])
                packer.add([(idents[i], np.append(ids, np.uint32(end_id))) for i, ids in zip(part, encoded)])
                if len(packer.held) >= AT_ONCE and (found := packer.pieces()):
                    yield rows(found)
        if found := packer.pieces(last=True):
            yield rows(found)

    return given.mapInArrow(run, schema)
