"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The weights are fitted by follow-the-regularised-leader with elastic-net penalties, one document at
a time, on a bounded sample of each language; most of them end up zero. A temperature fitted on
documents set apart makes the scores match how often the model is right. Document frequencies cover
all labelled documents, and every text is read whole, in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

#: n-grams of 1 to 3 characters are hashed to this many features.
FEATURES = 1 << 15
#: Documents of each language that the weights are fitted on, and the share of them set apart.
SAMPLE_PER_LANGUAGE = 500
APART = 5
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02
UNKNOWN = "und"
PIECE = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """How often each feature occurs. Case doesn't count; ASCII characters that aren't letters are blanks."""
    counts = np.zeros(FEATURES)
    text = text.lower()
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        codes = np.where((codes < 97) | (codes > 122) & (codes < 128), np.uint64(32), codes)
        grams, found = np.zeros(len(codes), np.uint64), []
        for n in range(1, 4):
            grams = grams[:len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n)
            found.append((grams[:PIECE] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49))
        counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    """``weights`` has a row per feature and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(_tf_idf(counts, self.idf) @ self.weights / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 without any letter or any learned language."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = self.probabilities(gram_counts(text))
        best = int(found.argmax())
        return self.languages[best], float(found[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighed = counts * idf
    return weighed / max(np.sqrt((weighed**2).sum()), 1e-12)


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, n_labels: int) -> np.ndarray:
    """FTRL-proximal weights: z gathers gradients, n their squares; weights follow from both."""
    z, n = np.zeros((FEATURES, n_labels)), np.zeros((FEATURES, n_labels))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at = np.flatnonzero(rows[i])
            x, w = rows[i][at], weights(z[at], n[at])
            wrong = _softmax(x @ w)
            wrong[labels[i]] -= 1
            gradient = np.outer(x, wrong)
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(z, n)


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learns from the columns doc_id, text and lang; rows without text or lang are left out."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, documents = np.zeros(FEATURES), 0
        for batch in batches:
            for text in batch["text"]:
                total += gram_counts(text) > 0
                documents += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"feature": np.append(held, -1), "n": np.append(total[held], documents)})

    found = (labelled.select("text").mapInPandas(frequencies, "feature long, n double")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature")["n"])
    documents = found.get(-1, 0.0)
    idf = np.full(FEATURES, np.log(1 + documents))
    known = found.drop(-1, errors="ignore")
    idf[known.index] = np.log((1 + documents) / (1 + known.to_numpy())) + 0.1

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [gram_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "at": [np.flatnonzero(c) for c in counts], "n": [c[c > 0] for c in counts]})

    # The ids are chosen first, so that no more than these texts are ever moved.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(labelled.select("doc_id", "lang").withColumn("nth", nth).where(F.col("nth") <= SAMPLE_PER_LANGUAGE)
                    .select(F.col("doc_id").alias("_id"), "nth").distinct(), "language-sample")
    sample = (labelled.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"), "left_semi").orderBy("lang", F.xxhash64("doc_id"))
              .mapInPandas(sparse, "lang string, at array<long>, n array<double>").toPandas())
    languages = sorted(sample["lang"].unique())
    labels = np.array([languages.index(x) for x in sample["lang"]], int)

    def row(at: np.ndarray, n: np.ndarray) -> np.ndarray:
        counts = np.zeros(FEATURES)
        counts[np.asarray(at, int)] = n
        return _tf_idf(counts, idf)

    rows = [row(at, n).astype(np.float32) for at, n in zip(sample["at"], sample["n"])]
    apart = np.arange(len(rows)) % APART == 0
    weights = fit_weights([r for r, x in zip(rows, apart) if not x], labels[~apart], len(languages))
    temperature = 1.0
    if apart.any():
        scores = np.array([r @ weights for r, x in zip(rows, apart) if x])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(scores)), labels[apart]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 20, 120), key=loss))
    return LanguageModel(languages, idf, weights, temperature)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of lang_pred and score for each text."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score"])

    return predict(text)
