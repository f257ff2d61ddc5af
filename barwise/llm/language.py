"""Language identification by sparse logistic regression on character n-grams.

Texts are TF-IDF vectors over hashed character 1- to 3-grams. A multinomial logistic
regression is trained with follow-the-regularised-leader, whose elastic-net penalty sets
most weights to exactly zero; a temperature fitted on examples left out of training turns
its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character 1- to 3-grams of a text, small letters, and their counts."""
    total = np.zeros(BUCKETS, np.int64)
    text = (text or "").lower()
    for at in range(0, len(text), CHARS_AT_ONCE):  # a piece also gets the two characters before it
        chars = np.frombuffer(text[max(0, at - 2):at + CHARS_AT_ONCE].encode("utf-32-le", "surrogatepass"), "<u4")
        gram = np.zeros(len(chars), np.uint32)
        for n in range(min(3, len(chars))):
            gram = (gram[:len(chars) - n] + chars[n:]) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            total += np.bincount(gram >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    used = np.flatnonzero(total)
    return used, total[used]


@dataclass
class LanguageModel:
    """Weights by bucket and language; ``predict`` gives a language and its probability."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        used, counts = gram_counts(text)
        values = (1 + np.log(counts)) * self.idf[used]
        return used, values / max(1e-12, np.sqrt(values @ values))

    def logits(self, used: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[used] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """``und`` with score 0 for a text without letters, or if no language was learned."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        chances = softmax(self.logits(*self.vector(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], idf: np.ndarray, epochs: int = 3, rate: float = 2.0,
          l1: float = 0.02, l2: float = 0.01, left_out: int = 5) -> LanguageModel:
    """Fit weights on the examples but each ``left_out``-th, and the temperature on those."""
    known = sorted(set(languages))
    model = LanguageModel(known, idf, np.zeros((BUCKETS, len(known)), np.float32), np.zeros(len(known)))
    order = np.random.default_rng(1).permutation(len(texts))
    vectors = (model.vector(texts[i]) for i in order)
    examples = [(used.astype(np.int32), values.astype(np.float32), known.index(languages[i]))
                for i, (used, values) in zip(order, vectors, strict=True)]
    fitted = [x for i, x in enumerate(examples) if i % left_out or len(examples) < 2 * left_out]
    z, n = np.zeros((BUCKETS, len(known))), np.zeros((BUCKETS, len(known)))
    for _ in range(epochs):
        for used, values, language in fitted:
            zu, nu = z[used], n[used]
            root = np.sqrt(nu)
            weights = np.where(np.abs(zu) > l1, (np.sign(zu) * l1 - zu) / ((1 + root) / rate + l2), 0)
            error = softmax(values @ weights)
            error[language] -= 1
            gradient = values[:, None] * error
            nu += gradient * gradient
            z[used] = zu + gradient - (np.sqrt(nu) - root) / rate * weights
            n[used] = nu
    model.weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0).astype(np.float32)
    held = [x for i, x in enumerate(examples) if not i % left_out]
    logits, truth = np.array([model.logits(u, v) for u, v, _ in held]), np.array([y for *_, y in held])
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 20, 120)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def _inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[gram_counts(text)[0]] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "texts"])

    found = (docs.select("text").mapInArrow(run, "bucket long, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    seen = np.zeros(BUCKETS)
    seen[found.bucket] = found.texts
    return np.log((1 + docs.count()) / (1 + seen)) + 1


def fit_language_model(docs: DataFrame, max_examples: int = 6000) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows without text or lang are ignored.

    Document frequencies come from all of them. The regression is fitted on at most about
    ``max_examples`` whole texts, taken by a hash and evenly over the languages.
    """
    docs = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, max_examples / len(sizes) / n)))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    rows = docs.filter(draw < share[F.col("lang")]).orderBy("doc_id", "text").collect()
    if len({r["lang"] for r in rows}) < len(sizes):  # a tiny table may leave a language out
        rows += docs.filter(~F.col("lang").isin([r["lang"] for r in rows])).dropDuplicates(["lang"]).collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows], _inverse_frequencies(docs))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
