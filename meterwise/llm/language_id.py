"""Identify a text's language with sparse logistic regression on character n-grams.

Features are hashed n-grams of the text's characters, weighted by TF-IDF. A
multinomial logistic regression learns them with the follow-the-regularised-
leader method, whose elastic-net penalty keeps most weights at exactly zero.
A temperature fitted on documents set aside calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.common import documents, held_out, row_sums, text_blocks
from meterwise.llm.features import characters, ngram_buckets

#: Most documents of each language that training reads.
SAMPLE = 800
NGRAMS, BITS = (2, 3), 15
SIZE = (1 << BITS) + 1
UNKNOWN = "und"
#: Learning rate, smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1
#: Features of a text add up to this, whatever its length.
SCALE = 20.0


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """The features that start at each character, one array per n-gram length, and the rows' offsets in them."""
    chars, at = characters(data, offsets, lower=True)
    return (ngram_buckets(chars, at, n, BITS) + k * SIZE for k, n in enumerate(NGRAMS)), at


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each feature occurs, and how many texts there are.

    Tasks count their own texts; the result has one number per feature, however
    many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(len(NGRAMS) * SIZE, np.int64), 0
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                texts += len(offsets) - 1
                groups, at = _buckets(data, offsets)
                groups = list(groups)
                for a, b in zip(at[:-1], at[1:], strict=True):
                    seen = np.zeros(len(found), bool)
                    for group in groups:
                        seen[group[a:b]] = True
                    found += seen
        used = np.flatnonzero(found)
        features, counts = np.append(used, -1), np.append(found[used], texts)
        yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(counts)], ["feature", "n"])

    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    out = np.zeros(len(NGRAMS) * SIZE)
    known = table[table["feature"] >= 0]
    out[known["feature"]] = known["n"]
    return out, int(table.loc[table["feature"] < 0, "n"].sum())


@dataclass
class LanguageModel:
    """Feature weights per language, already multiplied by the features' IDF."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def odds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, norm = 0.0, 0.0
        groups, at = _buckets(data, offsets)
        for buckets in groups:
            total = total + row_sums(self.weights[buckets], at)
            norm = norm + row_sums(self.idf[buckets], at)
        return SCALE * total / np.maximum(norm, 1e-9)[:, None] + self.bias

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's index and its calibrated probability for each text."""
        best, scores = [], []
        for _, data, offsets in text_blocks(texts):
            p = _softmax(self.odds(data, offsets) / self.temperature)
            best.append(p.argmax(1))
            scores.append(p.max(1))
        return np.concatenate(best or [np.zeros(0, int)]), np.concatenate(scores or [np.zeros(0)])


def _softmax(odds: np.ndarray) -> np.ndarray:
    p = np.exp(odds - odds.max(-1, keepdims=True))
    return p / p.sum(-1, keepdims=True)


def train(texts: list[str], labels: list[str], idf: np.ndarray, epochs: int = 4, seed: int = 0) -> LanguageModel:
    """Fit the regression on four fifths of the texts and the temperature on the rest."""
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels], int)
    gradient_sums = np.zeros((len(idf), len(languages)))
    squares = np.zeros_like(gradient_sums)
    bias = np.zeros(len(languages))
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    aside, used = order[: len(texts) // 5], order[len(texts) // 5 :]

    def active(ids):
        z, n = gradient_sums[ids], squares[ids]
        return np.where(np.abs(z) > L1, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    features = {}
    for i in used:
        _, data, offsets = next(text_blocks(pa.array([texts[i]])))
        ids, counts = np.unique(np.concatenate(list(_buckets(data, offsets)[0])), return_counts=True)
        x = counts * idf[ids]
        features[i] = ids, SCALE * x / max(x.sum(), 1e-9)
    for epoch in range(epochs):
        for i in random.permutation(used):
            ids, x = features[i]
            w = active(ids)
            error = _softmax(x @ w + bias)
            error[truth[i]] -= 1
            g = np.outer(x, error)
            n = squares[ids]
            gradient_sums[ids] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA * w
            squares[ids] = n + g * g
            bias -= 0.05 / (1 + epoch) * error
    weights = (active(slice(None)) * idf[:, None]).astype(np.float32)
    model = LanguageModel(languages, idf.astype(np.float32), weights, bias)
    if len(aside):
        odds = np.concatenate([model.odds(d, o) for i in aside for _, d, o in text_blocks(pa.array([texts[i]]))])
        loss = lambda t: -np.log(_softmax(odds / t)[np.arange(len(aside)), truth[aside]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))
    return model


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Train on documents with a language, outside the held-out fold; none at all gives None.

    The IDF counts all of these documents. The regression reads at most
    ``sample`` of each language, drawn by id, so a rerun trains the same model.
    """
    known = docs.where("lang is not null").where(~held_out(F.col("doc_id")))
    frequencies, n = document_frequencies(known)
    idf = np.log((1 + n) / (1 + frequencies))
    idf[SIZE - 1 :: SIZE] = 0
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id"))
    ids = known.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= sample).select("doc_id")
    # One sample per language: small enough to broadcast.
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(ids.distinct()), "doc_id").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["doc_id", "lang"]).drop_duplicates("doc_id")
    return train(rows["text"].fillna("").tolist(), rows["lang"].tolist(), idf)


def language(text: Column, model: LanguageModel | None) -> Column:
    """``lang_pred`` and ``score`` of a text, as a struct.

    A text that is null or has no letter, or a missing model, gives ``und`` and 0.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, scores = model.predict(texts)
            names = pa.array(model.languages).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(scores)], ["lang_pred", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeliest language and its probability."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    found = language(F.col("text"), fit(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
