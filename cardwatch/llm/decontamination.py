"""Benchmark items found in training documents, also when their details were changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Windows of template words are joined on their hash.  Where item
and document are aligned, each detail of the item usually stands for one and
the same detail in the document; windows that replace it otherwise do not
count, windows repeated word for word always do.

A title-cased word that begins a sentence may be a name or not, so texts have
two templates: one takes such words as they are, the other as names.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import Remembered, shingles
from cardwatch.session import checkpoint_dir

WINDOW_WORDS = 8
LEAST_SHARE = 0.5
#: Benchmark windows looked up in one pass over the documents: 8 bytes each, broadcast.
WINDOWS_PER_PASS = 4_000_000
#: Items of fewer words than this are found only where they stand as sentences of their own.
PHRASE_WORDS = 4
CHARS_AT_ONCE = 2_000_000

UNITS = frozenset("""
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
kilometer kilometers kilometre kilometres centimeter centimeters centimetre centimetres
mg g kg t oz lb lbs gram grams kilogram kilograms ton tons tonne tonnes ounce ounces pound pounds
ml cl l liter liters litre litres gallon gallons cup cups
s sec min h hr hour hours minute minutes second seconds day days week weeks month months year years
usd eur gbp dollar dollars euro euros cent cents percent mph kmh celsius fahrenheit degree degrees
""".split())
#: Words that are no names, also when title-cased.
FUNCTION_WORDS = frozenset("""
the an this that these those he she it we they you his her its our their your my who whom whose what which when where why how
if on at by for from to of with without into after before during until while since because although though as and or but so
not no nor yet is are was were be been do does did has have had can could would should must shall might there here then than
now also each every all both some any many much more most few other another such however
""".split())
_PLAIN, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDERS = np.array([0, 0x51ED27, 0x9E0A11, 0xC3B7F5], np.uint64)
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…¿¡–—"


def _facts(word: str) -> int:
    """Facts of a word, packed: a hash above, then function word, sentence end, title case and kind.

    Marks without letters or digits are 0 and no words.
    """
    if word.isalpha() and word.islower():
        return xxhash.xxh3_64_intdigest(word) >> 6 << 6 | 32 | (_UNIT if word in UNITS else _PLAIN)
    core = word.strip(_EDGES)
    if not core:
        return 0
    low = core.lower()
    kind = _NUMBER if any(map(str.isdigit, core)) else _UNIT if low in UNITS else _PLAIN
    title = kind == _PLAIN and len(core) > 1 and core[0].isupper() and core[1:].islower()
    stop = word.rstrip("\"')»”")[-1:] in ".!?:|"
    return xxhash.xxh3_64_intdigest(low) >> 6 << 6 | 32 | (low in FUNCTION_WORDS) << 4 | stop << 3 | title << 2 | kind


def _templates(facts: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Both template hashes of every word: names only within sentences, and wherever a title-cased word can be one.

    In runs that leave a window of ``n`` words less than two plain ones, such
    as series of numbers, details stay as they are: placeholders alone say
    nothing about where a text comes from.
    """
    low = (facts & np.uint64(31)).astype(np.uint8)
    title, opens = low & 4 > 0, np.ones(len(low) + 1, bool)
    opens[1:] = low & 8 > 0
    opens[starts] = True
    begins = np.zeros(len(low) + 1, bool)
    begins[starts] = True

    def template(kind: np.ndarray) -> np.ndarray:
        detail = kind != _PLAIN
        run = np.cumsum(~detail | begins[:-1])
        replaced = detail & (np.bincount(run, detail)[run] < n - 1) if len(run) else detail
        return np.where(replaced, _PLACEHOLDERS[kind], facts >> np.uint64(6))

    return tuple(template(np.where(title & names, _NAME, low & 3)) for names in (~opens[:-1], low & 16 == 0))


def _pieces(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows in pieces of a bounded number of characters."""
    yield from (part for _, part in frame.groupby(frame["text"].str.len().cumsum() // CHARS_AT_ONCE, sort=False))


def _windows(n: int, wanted=None, short: tuple[int, ...] = ()):
    """Windows of each text with their place and words; all of them, or those ``wanted`` lists.

    Texts of fewer than ``n`` words have one more window, of their words
    unchanged; with ``wanted``, such windows of the lengths in ``short`` are
    looked up everywhere.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Remembered(_facts)
        looked_for = wanted.value if wanted is not None else None

        def is_wanted(windows: np.ndarray) -> np.ndarray:
            if looked_for is None:
                return np.ones(len(windows), bool)
            return looked_for[np.minimum(np.searchsorted(looked_for, windows), len(looked_for) - 1)] == windows

        for frame in (piece for whole in frames for piece in _pieces(whole)):
            split = [text.split() for text in frame["text"]]
            words = [w for s in split for w in s]
            facts = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
            place = np.flatnonzero(facts)
            facts = facts[place]
            starts = np.searchsorted(place, np.cumsum([0, *map(len, split)]))
            lengths = np.diff(starts)
            ends = facts & np.uint64(8) > 0
            written, named = _templates(facts, starts, n)
            windows, begin = shingles(written, starts, n)
            others, _ = shingles(named, starts, n)
            found = [(windows, begin, np.flatnonzero(is_wanted(windows)), n)]
            differ = np.flatnonzero(others != windows)
            found.append((others, begin, differ[is_wanted(others[differ])], n))
            for size in short if looked_for is not None else range(1, n):
                # Windows of unchanged words; of the items, only those that are one such window.
                fits = lengths >= size if looked_for is not None else lengths == size
                if fits.any():
                    windows, begin = shingles(facts >> np.uint64(6), starts, size)
                    at = np.flatnonzero(np.repeat(fits, np.diff(begin)) & is_wanted(windows))
                    if looked_for is not None and size < PHRASE_WORDS:
                        owner = np.searchsorted(begin, at, "right") - 1
                        first = at - begin[owner] + starts[owner]
                        last = first + size
                        at = at[((first == starts[owner]) | ends[first - 1]) & ((last == starts[owner + 1]) | ends[last - 1])]
                    found.append((windows, begin, at, size))
            out = []
            idents, digests = frame["id"].to_list(), frame["text_hash"].to_list()
            for windows, begin, chosen, size in found:
                for w, text in zip(chosen.tolist(), (np.searchsorted(begin, chosen, "right") - 1).tolist()):
                    at = w - int(begin[text])
                    first = int(starts[text]) + at
                    held = [words[i].strip(_EDGES).lower() for i in place[first:min(first + size, int(starts[text + 1]))]]
                    ident = idents[text]
                    out.append((None if pd.isna(ident) else int(ident), digests[text], int(windows[w].astype(np.int64)), at, held))
            yield pd.DataFrame(out, columns=["id", "text_hash", "window", "at", "words"]).astype({"id": "Int64"})
    return run


def agreeing(places, given, found) -> list[int]:
    """Places of the windows of one alignment that count.

    ``given`` holds the item's words of each window, ``found`` the
    document's.  A window counts if its words are unchanged, or if each of
    them is replaced as it mostly is in this alignment.
    """
    seen = {(at + i, a, b) for at, one, two in zip(places, given, found) for i, (a, b) in enumerate(zip(one, two))}
    votes = defaultdict(Counter)
    for _, a, b in sorted(seen):
        votes[a][b] += 1
    usual = {a: max(c, key=c.__getitem__) for a, c in votes.items()}
    return sorted({int(at) for at, one, two in zip(places, given, found)
                   if list(one) == list(two) or all(usual[a] == b for a, b in zip(one, two))})


def _texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts with their id and a hash, which tells rows without an id, or with the same one, apart."""
    return rows.where(F.col(text_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))


_FOUND = "id long, text_hash long, window long, at int, words array<string>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               text_col: str = "text", n: int = WINDOW_WORDS, least_share: float = LEAST_SHARE,
               windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """One row per document and benchmark item it gives away: ``id_col``, ``text_hash``, ``item_col``, ``share``.

    ``share`` is the part of the item's windows of ``n`` template words found
    in the document, unchanged or with consistent details, at least
    ``least_share``.  An item of fewer than ``n`` words is one window: found
    with its words unchanged anywhere in a document (one of fewer than
    ``PHRASE_WORDS`` words only as a sentence of its own), with other details
    only in a document that consists of it.  NULL and wordless texts match nothing; rows that
    repeat an id and text give one result row.  Benchmarks of any size work:
    their windows are looked up a bounded number at a time.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    items = _texts(benchmark, item_col, text_col).distinct().mapInPandas(_windows(n), _FOUND) \
        .select(F.struct("id", "text_hash").alias("item"), "window", F.col("at").alias("item_at"),
                F.col("words").alias("given")) \
        .checkpoint()
    sizes = items.groupBy("item").agg(F.count_distinct("item_at").alias("n_windows"))
    short = tuple(sorted(r[0] for r in items.select(F.size("given")).where(F.size("given") < n).distinct().collect()))
    total = items.select("window").distinct().count()
    passes = max(1, -(-total // windows_per_pass))
    texts, hits = _texts(docs, id_col, text_col), None
    for part in range(passes):
        chosen = items.where(F.pmod("window", F.lit(passes)) == part).select("window").distinct().toPandas()["window"]
        wanted = np.sort(chosen.to_numpy(np.int64).view(np.uint64)) if len(chosen) else np.zeros(1, np.uint64)
        found = texts.mapInPandas(_windows(n, spark.sparkContext.broadcast(wanted), short), _FOUND)
        hits = found if hits is None else hits.unionByName(found)

    @F.pandas_udf("array<int>")
    def counted(places: pd.Series, given: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([agreeing(*one) for one in zip(places, given, found)], dtype=object)

    aligned = (hits.join(items, "window")
                   .groupBy("id", "text_hash", "item", (F.col("at") - F.col("item_at")).alias("offset"))
                   .agg(F.collect_set(F.struct("item_at", "given", "words")).alias("met")))
    return (aligned.select("id", "text_hash", "item", counted("met.item_at", "met.given", "met.words").alias("places"))
                   .groupBy("id", "text_hash", "item").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
                   .join(sizes, "item")
                   .select(F.col("id").alias(id_col), "text_hash",
                           F.col("item.id").alias(item_col), (F.size("places") / F.col("n_windows")).alias("share"))
                   .where(F.col("share") >= least_share))
