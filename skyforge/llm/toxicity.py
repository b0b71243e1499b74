"""Toxicity from a factorization machine over hashed terms.

A term is a run of letters and digits, or its first few bytes, so that inflected forms share a term.
Terms are lower-cased and hashed into a fixed number of buckets. The buckets that best separate labelled documents are the features. Besides one weight for each feature
the machine learns a short factor vector, whose products weigh every pair of features in a document: an insult
beside the mention of a group can count for more than both alone.

Null texts count as empty and are scored like any other; an empty table gives an empty result.
Repeated rows get equal scores. Null labels are not learnt from. Without labels of both classes every
score is the share of toxic labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.documents import staged
from skyforge.llm.word_hashes import PUNCTUATION, hash_words, text_chunks

BITS = 20
STEMS = (None, 4, 5, 6, 8)  # bytes of a word that make a term; None: all


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, the terms of a run of texts, where the terms of each text begin)."""
    for first, data, offsets in text_chunks(column):
        hashes = [hash_words(data, offsets, lower=True, separators=PUNCTUATION, longest=n) for n in STEMS]
        firsts = hashes[0][1] * len(STEMS)
        terms = np.stack([h for h, _ in hashes], axis=1).ravel()
        yield first, (terms >> np.uint64(64 - BITS)).astype(np.int64), firsts


@dataclass(frozen=True)
class FactorizationMachine:
    """``weights`` and ``factors`` of the features, ``start`` and the feature of each bucket (or -1)."""

    start: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
        """The log odds of each row; (rows, features) lists the distinct features that each row has."""
        total = self.start + np.bincount(rows, self.weights[features], n_rows)
        for v in self.factors.T:
            total += 0.5 * (np.bincount(rows, v[features], n_rows) ** 2 - np.bincount(rows, v[features] ** 2, n_rows))
        return total


def fit_machine(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, n_features: int, n_factors: int = 4,
                rounds: int = 300, rate: float = 0.1, penalty: float = 1e-4) -> FactorizationMachine:
    """Fit by full-batch Adam on the log loss; the same input always gives the same machine."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    w, v = np.zeros(n_features), np.random.default_rng(7).normal(0, 0.05, (n_features, n_factors))
    if not len(features) or len(set(labels.tolist())) < 2:
        return FactorizationMachine(start, w, np.zeros_like(v))
    values = np.concatenate([[start], w, v.ravel()])
    first, second = np.zeros_like(values), np.zeros_like(values)
    n = len(labels)
    for t in range(1, rounds + 1):
        start, w, v = values[0], values[1:n_features + 1], values[n_features + 1:].reshape(v.shape)
        margin = FactorizationMachine(start, w, v).margins(rows, features, n)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
        each = error[rows]
        grad_v = np.empty_like(v)
        for k in range(n_factors):
            own = v[features, k]
            grad_v[:, k] = np.bincount(features, each * (np.bincount(rows, own, n)[rows] - own), n_features)
        grad = np.concatenate([[error.sum()], np.bincount(features, each, n_features) + penalty * w, (grad_v + penalty * v).ravel()])
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad ** 2
        values = values - rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return FactorizationMachine(float(values[0]), values[1:n_features + 1], values[n_features + 1:].reshape(v.shape))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most_labelled: int = 30_000, n_features: int = 1000) -> DataFrame:
    """(id, score) for every document; higher is more toxic.

    ``labels`` holds ids and 0/1 labels to learn from. At most ``most_labelled`` of them are used, taken
    by hash of the id, so that the fit needs the same memory at every size of the corpus."""
    id_type = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_labelled)

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.unique(t[a:b]) for _, t, f in _terms(batch.column(0)) for a, b in zip(f[:-1], f[1:])]
            yield pa.record_batch([pa.array(lists, pa.list_(pa.int64())), batch.column(1)], names=["terms", "label"])

    sample = staged(source.join(F.broadcast(known), "id").select("text", "label").mapInArrow(list_terms, "terms array<bigint>, label int")
                    .select(F.monotonically_increasing_id().alias("row"), "terms", "label"), "toxicity-sample")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = sample.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    # Squared difference from the expected number of toxic documents, over its variance.
    expected = F.col("n") * (toxic / max(n, 1))
    chosen = counts.filter("n >= 5").select("term", ((F.col("toxic") - expected) ** 2 / (expected + 1)).alias("power")).orderBy(F.desc("power"), "term").limit(n_features)
    chosen = np.array([r["term"] for r in chosen.collect()], dtype=np.int64)
    feature_of = np.full(1 << BITS, -1, dtype=np.int32)
    feature_of[chosen] = np.arange(len(chosen))
    rows = sample.select("row", "label", F.array_intersect("terms", F.lit(chosen.tolist()).cast("array<bigint>")).alias("terms")).orderBy("row").toPandas()
    lists = [feature_of[np.asarray(t, dtype=np.int64)] for t in rows["terms"]]
    machine = fit_machine(np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64),
                          rows["label"].to_numpy(dtype=float), max(len(chosen), 1))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(len(batch))
            for first, terms, firsts in _terms(batch.column(1)):
                found, n_texts = feature_of[terms], len(firsts) - 1
                at = np.flatnonzero(found >= 0)
                pairs = np.unique((np.searchsorted(firsts, at, side="right") - 1) * np.int64(1 << 32) + found[at])
                scores[first:first + n_texts] = machine.margins(pairs >> 32, pairs & 0xFFFFFFFF, n_texts)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(scores, -500, 500))))], names=["id", "score"])

    return source.mapInArrow(rate, f"id {id_type}, score double").withColumnRenamed("id", id_column)
