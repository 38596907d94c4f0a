"""Likelihood of texts under a hidden Markov language model.

Latent states emit symbols: each frequent word is its own symbol, all other
words share symbols by their ending and are told apart by their counts.
Training is Baum-Welch: every task runs the forward-backward recursion over
its documents and returns expected counts, which Spark adds up.  Scoring is
the scaled forward recursion, exact for the whole sequence.  Word counts
cover all training documents; only those of the most frequent words, a
fixed number, are broadcast, the others are joined.  Apart from counting,
texts are split once: training and scoring read their symbols.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cardwatch.llm.learning import fold_of
from cardwatch.llm.storing import stored
from cardwatch.session import checkpoint_dir

STATES = 8
TABLE_WORDS = 200_000
OWN_SYMBOLS = 16_384
ENDINGS = 1024
#: Rounds of Baum-Welch, each over all training documents.
ROUNDS = 7
#: Tokens that a recursion goes through together.  Larger pieces take more memory and no less time.
TOKENS_AT_ONCE = 400_000
#: Text that is split and looked up at once.  Each piece costs a pass over the table of frequent words.
BYTES_AT_ONCE = 10_000_000
#: Distinct words that a task keeps before it passes their counts on.
WORDS_KEPT = 400_000


def tokens(texts: pa.Array) -> pa.ListArray:
    """Per text its words between ASCII white space with A-Z in lower case, then the end mark, which is empty."""
    words = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # What follows the last space is the end mark; an empty text is one already.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(words, ""), words, pc.binary_join_element_wise(words, "", " ")))


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``c``: how often each token occurs in the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in _batches(batches):
            words, c = pc.value_counts(tokens(batch["text"]).flatten()).flatten()
            parts.append(pa.table({"word": words, "c": c}))
            if sum(map(len, parts)) > 3 * WORDS_KEPT:
                parts = [_added_up(parts)]
                if len(parts[0]) > WORDS_KEPT:
                    yield from parts.pop().to_batches()
        if parts:
            yield from _added_up(parts).to_batches()

    return texts.select("text").mapInArrow(run, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _added_up(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("c", "sum")]).rename_columns(["word", "c"])


def frequent_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent words, at most ``most``, all those above one count, in order of their counts.

    The bound on the count comes from a histogram on a logarithmic scale,
    so no task sends more than its part of the answer.
    """
    level = F.floor(F.log2("c") * 64)
    found, chosen = 0, None
    for step, words in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        found += words
        if found > most:
            break
        chosen = step
    kept = counts.where(F.lit(False) if chosen is None else level >= chosen).toPandas()
    return kept.sort_values(["c", "word"], ascending=[False, True]).reset_index(drop=True)


def ending(word: bytes) -> int:
    """Shared symbol of a word that has none of its own."""
    return OWN_SYMBOLS + zlib.crc32(word[-3:]) % ENDINGS


def endings(words: pa.Array) -> np.ndarray:
    """``ending`` of every word, computed once for each different ending."""
    last = pc.binary_slice(words.cast(pa.binary()), -3).dictionary_encode()
    return np.array([ending(w) for w in last.dictionary.to_pylist()], np.int64)[last.indices.to_numpy()]


@dataclass
class WordTable:
    """The most frequent words in the order of their places, and count and symbol by place.

    The last place stands for any other word.  ``size`` is what the counts
    of the words that share a symbol are divided by, 1 for other symbols.
    """

    place: pa.Array
    count: np.ndarray
    symbol: np.ndarray
    size: np.ndarray

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Places, symbols and text bounds of all tokens, and the words outside the table in order."""
        split = tokens(texts)
        words = split.flatten()
        places = pc.index_in(words, value_set=self.place.cast(words.type)).fill_null(len(self.place)).to_numpy()
        symbols, rare = self.symbol[places], np.flatnonzero(places == len(self.place))
        others = words.take(pa.array(rare))
        symbols[rare] = endings(others)
        return places, symbols, np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())]), others


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of a symbol (rows) in each state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def _layout(self, symbols: np.ndarray, starts: np.ndarray):
        """Tokens in the order of their place in the text, longest texts first, so each step is one slice."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
        begin = np.concatenate([[0], np.cumsum(active)])
        rank = np.arange(begin[-1]) - np.repeat(begin[:-1], active)
        at = starts[:-1][order][rank] + np.repeat(np.arange(len(active)), active)
        return order, rank, active, begin, symbols[at]

    def forward(self, symbols: np.ndarray, starts: np.ndarray):
        """Natural log probability of each symbol sequence, and what the backward pass needs."""
        order, rank, active, begin, laid = layout = self._layout(symbols, starts)
        kind = self.emit.dtype
        alpha, scale, ones = self.emit.take(laid, 0, mode="clip"), np.empty(len(laid), kind), np.ones(len(self.first), kind)
        before = np.broadcast_to(self.first, (active[0], len(self.first)))
        for t, n in enumerate(active):
            here = alpha[begin[t]:begin[t] + n]
            here *= before[:n] if t == 0 else before[:n] @ self.move
            total = np.dot(here, ones, out=scale[begin[t]:begin[t] + n])
            here /= total[:, None]
            before = here
        out = np.empty(len(order))
        out[order] = np.bincount(rank, np.log(scale), len(order))
        return out, layout, alpha, scale

    def expected(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Expected counts by the rows of ``emit``, then of ``move``, then of ``first``."""
        _, (_, _, active, begin, laid), alpha, scale = self.forward(symbols, starts)
        states = len(self.first)
        # The recursion does only what depends on the next token; all else follows for all tokens at once.
        weight = self.emit.take(laid, 0, mode="clip")
        weight /= scale[:, None]
        beta, back = np.ones_like(alpha), self.move.T.copy()
        for t in range(len(active) - 1, 0, -1):
            here, k = slice(begin[t], begin[t + 1]), active[t]
            following = weight[here]
            following *= beta[here]
            np.dot(following, back, out=beta[begin[t - 1]:begin[t - 1] + k])
        later = np.arange(begin[1], begin[-1])
        moves = alpha.take(later - np.repeat(active[:-1], active[1:]), 0, mode="clip").T @ weight[begin[1]:]
        alpha *= beta
        emitted = np.stack([np.bincount(laid, alpha[:, s], len(self.emit)) for s in range(states)], 1)
        return np.concatenate([emitted, moves * self.move, alpha[:active[0]].sum(0, keepdims=True)])

    def in_single_precision(self) -> Model:
        """The model for training: half the memory to move, and expected counts that agree to about six digits."""
        return Model(*(part.astype(np.float32) for part in (self.first, self.move, self.emit)))

    @staticmethod
    def of(counts: np.ndarray, usual: np.ndarray) -> Model:
        """Model from expected counts, smoothed towards the usual frequency of the symbols."""
        states = counts.shape[1]
        emit, move, first = counts[:-states - 1], counts[-states - 1:-1] + 0.1, counts[-1] + 0.1
        emit = emit + usual[:, None] * np.maximum(20.0, 0.002 * emit.sum(0))
        return Model(first / first.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _batches(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of about ``most`` bytes, long ones together."""
    for batch in batches:
        size = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        order = np.argsort(size, kind="stable")
        starts = np.flatnonzero(np.diff(np.cumsum(size[order]) // most, prepend=-1)).tolist()
        yield from (batch.take(pa.array(order[a:b])) for a, b in zip(starts, [*starts[1:], len(order)]))


def _joined(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and text bounds from stored sequences."""
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(symbols).to_numpy() // 2)])
    return np.frombuffer(b"".join(symbols.to_pylist()), "<u2").astype(np.int64), bounds


def word_table(counts: DataFrame) -> tuple[WordTable, np.ndarray]:
    """The table of the most frequent words, and the usual frequency of every symbol."""
    top = frequent_words(counts, TABLE_WORDS)
    own = top["word"].head(OWN_SYMBOLS).to_list()

    # Frequencies of the shared symbols: all words without a symbol of their own.
    shared_words = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in own], "word string")), "word", "left_anti")

    @F.pandas_udf("int")
    def symbol_of(words: pd.Series) -> pd.Series:
        return pd.Series(endings(pa.array(words, pa.string())))

    by_ending = shared_words.groupBy(symbol_of("word").alias("symbol")) \
        .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    size = np.ones(OWN_SYMBOLS + ENDINGS)
    usual = np.full(OWN_SYMBOLS + ENDINGS, 1e-3)
    usual[:len(own)] = top["c"].head(OWN_SYMBOLS)
    for symbol, n, v in by_ending:
        size[symbol], usual[symbol] = n + v + 1, n + 1
    usual[len(own):OWN_SYMBOLS] = 0

    words = pa.array(top["word"], pa.string())
    symbols = np.concatenate([np.arange(len(own)), endings(words[len(own):]), [0]])
    return WordTable(words, np.append(top["c"].to_numpy(np.int64), 0), symbols, size), usual / usual.sum()


def encode(texts: DataFrame, table: WordTable) -> DataFrame:
    """Every text as symbols of two bytes each, with what its words add to the scores.

    ``n_tokens``, ``n_known``, ``counted`` (sum of log10(c + 1)) and
    ``within`` (log10 share of the words within their symbols) leave out the
    counts of the words outside the table; these are in ``others``.  All
    columns but ``text`` are kept.
    """
    shared_table = texts.sparkSession.sparkContext.broadcast(table)
    other = StructType().add("word", "string").add("times", "long")
    schema = texts.drop("text").schema.add("symbols", "binary").add("n_tokens", "long").add("n_known", "long") \
        .add("counted", "double").add("within", "double").add("others", ArrayType(other))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table.value
        counted = np.log10(table.count + 1.0)
        within, size = np.where(table.symbol < OWN_SYMBOLS, 0.0, counted), np.log10(table.size)
        for batch in _batches(batches):
            places, symbols, starts, words = table.look_up(batch["text"])
            summed = lambda of_token: np.add.reduceat(of_token, starts[:-1])
            data, ends = symbols.astype("<u2").tobytes(), (2 * starts).tolist()
            # A word outside the table is listed once for each text.
            words, owner = words.dictionary_encode(), np.searchsorted(starts, np.flatnonzero(places == len(table.place)), "right") - 1
            pairs, times = np.unique(owner * len(places) + words.indices.to_numpy(), return_counts=True)
            owner, word = np.divmod(pairs, len(places))
            others = pa.StructArray.from_arrays([words.dictionary.take(pa.array(word)), pa.array(times, pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_pydict({
                **{c: batch[c] for c in batch.schema.names if c != "text"},
                "symbols": pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                "n_tokens": np.diff(starts), "n_known": summed((places < len(table.place)).astype(np.int64)),
                "counted": summed(counted[places]), "within": summed(within[places] - size[symbols]),
                "others": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(starts))), pa.int32()), others)})

    return stored(texts.mapInArrow(run, schema), "symbols")


def learn(texts: DataFrame, counts: DataFrame, states: int = STATES, rounds: int = ROUNDS,
          training: Column | None = None) -> tuple[WordTable, Model, DataFrame]:
    """The word table, the model and the encoded ``texts``.

    Learns from the rows where ``training`` holds, or from all;
    ``counts`` are the word counts of these rows.
    """
    spark = texts.sparkSession
    table, usual = word_table(counts)
    rng = np.random.default_rng(9)
    counts_now = np.concatenate([usual[:, None] * rng.uniform(0.2, 1.8, (len(usual), states)) * 1e6,
                                 np.eye(states) * 40 + 1, np.ones((1, states))])
    model = Model.of(counts_now, usual)
    # Words become symbols once, for all rounds and for scoring.
    encoded = encode(texts, table)
    known = (encoded if training is None else encoded.where(training)).select("symbols")
    for _ in range(rounds):
        shared_model = spark.sparkContext.broadcast(model.in_single_precision())

        def expect(batches: Iterator[pa.RecordBatch], shared_model=shared_model) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in _batches(batches, "symbols", 2 * TOKENS_AT_ONCE):
                more = shared_model.value.expected(*_joined(batch["symbols"]))
                found = more if found is None else found + more
            if found is not None:
                at = np.flatnonzero(found.sum(1) > 0)
                yield pa.RecordBatch.from_pydict({"at": at, **{f"s{k}": found[at, k] for k in range(states)}})

        sums = known.mapInArrow(expect, "at long, " + ", ".join(f"s{k} double" for k in range(states))) \
            .groupBy("at").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)]).toPandas()
        if len(sums):
            counts_now = np.zeros_like(counts_now)
            counts_now[sums["at"]] = sums.drop(columns="at")
            model = Model.of(counts_now, usual)
    return table, model, encoded


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Learns from the rows where ``training`` holds.  ``score`` is the log10
    probability of the whole token sequence under the hidden Markov model,
    ``base_score`` under smoothed word frequencies.  NULL counts as the
    empty text, which is one end mark.  Without training rows every token
    is unknown.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), training.alias("train"))
    counts = count_words(texts.where("train")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    # The number of a row is stored with it, so it stays the same.
    _, model, encoded = learn(texts.withColumn("row", F.monotonically_increasing_id()), counts, training=F.col("train"))
    shared_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def likelihood(symbols: pd.Series) -> pd.Series:
        found = np.empty(len(symbols))
        rows = pa.RecordBatch.from_pydict({"symbols": pa.array(symbols, pa.binary()), "at": np.arange(len(symbols))})
        for batch in _batches([rows], "symbols", 2 * TOKENS_AT_ONCE):
            found[batch["at"].to_numpy()] = shared_model.value.forward(*_joined(batch["symbols"]))[0]
        return pd.Series(found / math.log(10))

    others = encoded.select("row", F.inline("others")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("more"))
    each = encoded.select("row", "id", "n_tokens", "n_known", "counted", (F.col("within") + likelihood("symbols")).alias("score"))
    more = F.coalesce("more", F.lit(0.0))
    return each.join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("score") + more).alias("score"))


def held_out_likelihood(docs: DataFrame) -> DataFrame:
    """Likelihood of every document, learned from the six sevenths not held out."""
    held = F.coalesce(fold_of(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = score_texts(docs, ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
