"""Score text quality with supervised subword embeddings.

Every word and every character n-gram has a learned vector, found by hashing.
A document is the average of its vectors, and a softmax layer over that average
gives the probability of good quality. Vectors and layer are trained together
by stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.common import documents, held_out, row_sums, text_blocks
from meterwise.llm.features import characters, ngram_buckets, word_buckets

#: Most labelled documents of each class that training reads.
SAMPLE = 2500
THRESHOLD = 0.3
BITS, DIM = 17, 8
#: Lengths of the character n-grams.
NGRAMS = (2, 3, 4)


@dataclass
class QualityModel:
    """Weights of the trained classifier, one group of features per n-gram length and one for words.

    ``weights`` is each feature's vector times the layer: averaging and the layer
    are linear, so a document's logit is the average of these numbers.
    """

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; empty and null texts get the bias alone."""
        out = []
        for _, data, offsets in text_blocks(texts):
            total = np.zeros(len(offsets) - 1)
            chars, at = characters(data, offsets)
            for k, n in enumerate(NGRAMS):
                sums = row_sums(self.weights[k][ngram_buckets(chars, at, n, BITS)], at)
                total += sums / np.maximum(1, np.diff(at) - n + 1)
            buckets, rows = word_buckets(data, offsets, BITS)
            total += row_sums(self.weights[-1][buckets], rows) / np.maximum(1, np.diff(rows))
            out.append(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A document's features and their shares; each group's shares add up to 1."""
    _, data, offsets = next(text_blocks(pa.array([text])))
    groups = [ngram_buckets(*characters(data, offsets), n, BITS) for n in NGRAMS] + [word_buckets(data, offsets, BITS)[0]]
    ids, shares = [], []
    for k, group in enumerate(groups):
        found, counts = np.unique(group[group < 1 << BITS], return_counts=True)
        ids.append(found + k * ((1 << BITS) + 1))
        shares.append(counts / max(1, counts.sum()))
    return np.concatenate(ids), np.concatenate(shares).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, prior: float, epochs: int = 6, seed: int = 0) -> QualityModel:
    """Fit vectors and softmax layer; ``prior`` is the share of label 1 outside the sample.

    A step moves a document's vectors in proportion to their shares, scaled so
    that long and short documents learn at the same rate. Without documents of
    both classes the model returns the prior for every text.
    """
    groups, size = len(NGRAMS) + 1, (1 << BITS) + 1
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    bias = float(np.log(prior / (1 - prior)))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros((groups, size), np.float32), bias)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIM, 1 / DIM, (groups * size, DIM)).astype(np.float32)
    layer, offset = random.normal(0, 1, (DIM, 2)).astype(np.float32), np.zeros(2, np.float32)
    docs = [_features(t) for t in texts]
    step, steps = 0, epochs * len(docs)
    for _ in range(epochs):
        for i in random.permutation(len(docs)):
            ids, shares = docs[i]
            rate = 0.3 * (1 - step / steps)
            step += 1
            hidden = shares @ vectors[ids]
            odds = hidden @ layer + offset
            p = np.exp(odds - odds.max())
            p /= p.sum()
            p[labels[i]] -= 1
            vectors[ids] -= np.outer(shares * (rate / max(float(shares @ shares), 1e-6)), layer @ p)
            layer -= 0.1 * rate * np.outer(hidden, p)
            offset -= 0.1 * rate * p
    # The sample's classes are even or nearly so; the bias takes them back to their shares outside.
    inside = labels.mean()
    weights = (vectors @ (layer[:, 1] - layer[:, 0])).reshape(groups, size)
    weights[:, -1] = 0
    bias += float(offset[1] - offset[0]) - float(np.log(inside / (1 - inside)))
    return QualityModel(weights, bias)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Train on at most ``sample`` documents of each class, outside the held-out fold.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (0 or 1; rows
    with other values or without an id are ignored). Which documents are drawn
    depends on their ids alone, so a rerun trains the same model.
    """
    known = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .where(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    prior = known.agg(F.avg("quality")).first()[0]
    place = F.xxhash64("doc_id", F.lit(7))
    drawn = [known.where(F.col("quality") == q).orderBy(place, "doc_id").limit(sample) for q in (0, 1)]
    ids = drawn[0].union(drawn[1])  # at most twice the sample: small enough to broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    prior = 0.5 if prior is None else prior

    def learn(found: pa.Table) -> pa.Table:
        found = found.sort_by("doc_id")
        model = train([t or "" for t in found["text"].to_pylist()], found["quality"].to_numpy().astype(int), prior)
        return pa.table({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    # The sample is bounded, so one task holds it; the driver gets the weights only.
    learned = rows.groupBy(F.lit(1).alias("all")).applyInArrow(learn, "weights binary, bias double").first()
    if learned is None:
        return train([], np.zeros(0, int), prior)
    return QualityModel(np.frombuffer(learned["weights"], np.float32).reshape(len(NGRAMS) + 1, -1), learned["bias"])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality, 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts), pa.float64())

    return score(text)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and class, learned from the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
