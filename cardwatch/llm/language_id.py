"""Language identification with error-correcting output codes.

Every language gets a binary codeword.  One linear classifier per bit, over
hashed byte n-grams, predicts whether a text's language has that bit set.
Decoding adds up each codeword's logistic loss over the predicted bits, bits
weighted by how reliable their classifier proved on held-back rows, and
takes the codeword with the least loss.  A runner-up that fits nearly as
well flags the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.learning import bounded_sample, fold_of, sigmoid

UNDETERMINED = "und"
BUCKETS = 4096
TRAINING_ROWS = 4000
AMBIGUOUS_BELOW = 0.75


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """One row of +1/-1 bits per language, far apart in every pair.

    Up to five languages use every distinct split of them; more use the
    best of many random codes of 8 bits per doubling, at least 15.
    """
    if n <= 5:
        splits = range(1, 2 ** max(n - 1, 1))
        return np.array([[1 if language == 0 or not (s >> (language - 1)) & 1 else -1 for s in splits]
                         for language in range(n)], np.float32)
    rng, bits = np.random.default_rng(seed), max(15, 8 * int(np.ceil(np.log2(n))))
    codes = (rng.choice([-1.0, 1.0], (n, bits)).astype(np.float32) for _ in range(200))
    return max(codes, key=lambda c: (c @ c.T - 2 * bits * np.eye(n)).max() * -1)


def features(text: str) -> np.ndarray:
    """Unit vector of hashed byte 1- to 4-grams of the lower-cased letters of the whole text."""
    raw = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace"), np.uint8)
    letters = np.where((raw >= 97) & (raw <= 122) | (raw >= 128), raw, 32).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
    counts = np.bincount(letters, minlength=BUCKETS).astype(np.float32)
    counts[32] = 0
    rolled = letters
    for n in (2, 3, 4):
        if len(letters) < n:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ letters[n - 1:]
        counts += np.bincount((rolled * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts / max(np.linalg.norm(counts), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords, and the bit classifiers."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and probability of every language, per text."""
        margins = np.stack([features(t) for t in texts]) @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust
        fit = np.exp(-(loss - loss.min(1, keepdims=True)) * len(self.trust) / 2)
        return loss.argmin(1), fit / fit.sum(1, keepdims=True)


def fit_bits(x: np.ndarray, target: np.ndarray, steps: int = 200, rate: float = 8.0,
             decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all columns of ``target`` (+1/-1), by accelerated gradient descent."""
    w, b = np.zeros((x.shape[1], target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
    vw, vb = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        slope = (-target * sigmoid(-target * (x @ w + b)) / len(x)).astype(np.float32)
        vw = 0.9 * vw - rate * (x.T @ slope + decay * w)
        vb = 0.9 * vb - rate * slope.sum(0)
        w, b = w + vw, b + vb
    return w, b


def train(rows: DataFrame, text_col: str = "text", lang_col: str = "lang",
          training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on a sample of at most about ``training_rows`` labelled texts, spread evenly over languages."""
    lettered = rows.select("doc_id", F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
                   .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = bounded_sample(lettered, "lang", ["text"], training_rows)
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    codes = codewords(len(languages))
    x = np.stack([features(t) for t in sample["text"]])
    y = codes[np.searchsorted(languages, sample["lang"])]
    held = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    w, b = fit_bits(x[~held], y[~held])
    right = ((x[held] @ w + b) * y[held] > 0).mean(0) if held.any() else np.ones(y.shape[1])
    trust = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel(languages, codes, w, b, (trust / trust.sum()).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       ambiguous_below: float = AMBIGUOUS_BELOW) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (probability of that language) and ``ambiguous``.

    Texts that are NULL or hold no letter are ``und`` with score 0, as is
    every text when nothing was learned.  Added columns replace input
    columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}, index=texts.index)
        at = [i for i, t in enumerate(texts) if known is not None and t is not None and any(map(str.isalpha, t))]
        for begin in range(0, len(at), 500):
            part = at[begin:begin + 500]
            best, likely = known.predict([texts.iloc[i] for i in part])
            top = likely[np.arange(len(part)), best].astype(float)
            out.iloc[part, 0] = np.array(known.languages, object)[best]
            out.iloc[part, 1] = top
            out.iloc[part, 2] = top < ambiguous_below
        return out

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    found = docs.withColumn("_found", identify(F.col(text_col)))
    return found.select(*[F.col(f"`{c}`") for c in kept], "_found.lang_pred", "_found.score", "_found.ambiguous")


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the three quarters not held out."""
    held = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train(docs.where(~held))
    return identify_languages(docs.select("doc_id", "text", held.alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
