"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its hashed terms.  Besides a weight per term, the
machine gives every term a short vector; the product of two terms' vectors
is the weight of the pair, so that an insult next to the mention of a group
can count for more than both alone.  All pairs are summed in time linear in
the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.learning import bounded_sample, fold_of, sigmoid

BUCKETS = 1 << 18
FACTORS = 4
TRAINING_ROWS = 16_000
LEAST_TEXTS = 5
SMOOTHING, FLOOR = 1.0, 0.05


def terms(text: Column) -> Column:
    """Distinct hashed lower-case terms (runs of letters and digits) of the whole text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""),
                                        lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, index: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability per text; text ``i`` has the terms ``index[starts[i]:starts[i + 1]]``."""
        both = np.column_stack([self.linear[index], self.factors[index], self.factors[index] ** 2])
        sums = np.concatenate([np.zeros((1, both.shape[1])), np.cumsum(both, 0, dtype=np.float64)])
        sums = sums[starts[1:]] - sums[starts[:-1]]
        k = self.factors.shape[1]
        return sigmoid(self.bias + sums[:, 0] + 0.5 * (sums[:, 1:k + 1] ** 2 - sums[:, k + 1:]).sum(1))


def fit(index: np.ndarray, starts: np.ndarray, label: np.ndarray, factors: int = FACTORS,
        epochs: int = 12, batch: int = 256, rate: float = 0.01, decay: float = 4e-3,
        least_texts: int = LEAST_TEXTS, seed: int = 3) -> FactorizationMachine:
    """Mini-batch Adam on the logistic loss; terms in fewer than ``least_texts`` texts get no weight.

    A term enters with a value that grows with the log ratio of its smoothed
    rates in toxic and other texts, so that the many terms equally usual in
    both cannot add up to memorised noise.
    """
    rng = np.random.default_rng(seed)
    common = np.flatnonzero(np.bincount(index, minlength=BUCKETS) >= least_texts)
    owner = np.repeat(label, np.diff(starts))
    toxic, other = (np.bincount(index, weight, BUCKETS)[common] + SMOOTHING for weight in (owner, 1 - owner))
    value = FLOOR + np.abs(np.log(toxic / (label.sum() + SMOOTHING) * ((1 - label).sum() + SMOOTHING) / other))
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    theta = np.concatenate([np.zeros((len(common), 1)), rng.normal(0, 0.01, (len(common), factors))], 1)
    rate_toxic = np.clip(label.mean(), 0.01, 0.99)
    bias, first, second = float(np.log(rate_toxic / (1 - rate_toxic))), np.zeros_like(theta), np.zeros_like(theta)
    step = 0
    for _ in range(epochs if len(common) else 0):
        order = rng.permutation(len(label))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            lengths = starts[chosen + 1] - starts[chosen]
            text = np.repeat(np.arange(len(chosen)), lengths)
            at = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[chosen], lengths)
            term = place[index[at]]
            text, term = text[term >= 0], term[term >= 0]
            values = theta[term] * value[term, None]
            sums = np.stack([np.bincount(text, values[:, k], len(chosen)) for k in range(factors + 1)], 1)
            squares = np.bincount(text, (values[:, 1:] ** 2).sum(1), len(chosen))
            error = sigmoid(bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)) - label[chosen]
            slope = np.column_stack([np.ones(len(text)), sums[text, 1:] - values[:, 1:]]) * (error[text] * value[term] / len(chosen))[:, None]
            total = np.stack([np.bincount(term, slope[:, k], len(common)) for k in range(factors + 1)], 1) + decay * theta
            step += 1
            first, second = 0.9 * first + 0.1 * total, 0.99 * second + 0.01 * total ** 2
            theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
            bias -= rate * error.mean()
    linear, vectors = np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, factors), np.float32)
    linear[common], vectors[common] = theta[:, 0] * value, theta[:, 1:] * value[:, None]
    return FactorizationMachine(bias, linear, vectors)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most about ``training_rows`` labelled documents, half of them toxic where there are enough.

    They are chosen by their ids, so only the texts of the chosen move.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(docs.select("doc_id").distinct().join(known, "doc_id"), "toxic", ["doc_id"], training_rows)
    given = chosen.attrs["counts"] if len(chosen) else {}
    sample = chosen
    if len(chosen):
        ids = docs.sparkSession.createDataFrame([(int(i),) for i in chosen["doc_id"]], "doc_id long")
        texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
        sample = chosen.merge(texts.select("doc_id", terms(F.col("text")).alias("terms")).toPandas(), on="doc_id")
    if sample.empty:
        return FactorizationMachine(0.0, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, FACTORS), np.float32))
    starts = np.concatenate([[0], np.cumsum(sample["terms"].map(len))]).astype(np.int64)
    label = sample["toxic"].to_numpy(float)
    model = fit(np.concatenate(sample["terms"].to_list()).astype(np.int64), starts, label)
    # The sample favours the rarer label; put the odds of the labelled corpus back.
    shift = np.log(given.get(1, 0) + 1) - np.log(given.get(0, 0) + 1) - np.log((label.sum() + 1) / ((1 - label).sum() + 1))
    return replace(model, bias=float(model.bias + shift))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only the terms reach the model.  NULL and empty texts have no terms and
    score the machine's bias.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (text_col, "score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            starts = np.concatenate([[0], np.cumsum(np.diff(column.offsets.to_numpy()))])
            score = shared.value.scores(column.flatten().to_numpy(zero_copy_only=False), starts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=[*batch.schema.names[:-1], "score", "predicted"])

    given = docs.select(*[F.col(f"`{c}`") for c in kept], terms(F.col(text_col)).alias("_terms"))
    schema = given.drop("_terms").schema.add("score", "double").add("predicted", "integer")
    return given.mapInArrow(run, schema)


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learned from the labelled four fifths not held out."""
    held = F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False))
    model = train(docs.where(~held), labels)
    return score_toxicity(docs.select("doc_id", held.alias("held_out"), "text"), model)
