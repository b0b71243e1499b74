"""Document quality from a regularised quadratic discriminant over text statistics.

Each document becomes a short vector of transformed statistics (log rates of character classes,
lengths, repetition). For each class of labelled documents a Gaussian is fitted whose covariance is
shrunk towards its own diagonal. The score is the difference of the two log densities, from
Mahalanobis distances by cached Cholesky factors, put on a 0 to 1 scale.

Null texts count as empty and are scored like any other; an empty table gives an empty result.
Repeated rows get equal scores. Null labels are not learnt from. Without labels of both classes there
is nothing to tell apart, and every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyforge.llm.documents import unused_name
from skyforge.llm.word_hashes import hash_windows, hash_words, text_chunks

_CLASSES = {  # byte values counted together
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "comma_or_stop": b",.",
    "shout": b"!?", "mark": b"#*$%&|<>", "other_mark": b"\"'()-+/:;=@[\\]^_`{}~", "line": b"\n", "white": b" \t\r\x0b\x0c",
    "beyond_ascii": range(128, 256),
}
N_STATISTICS = len(_CLASSES) + 5


def text_vectors(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text."""
    table = np.zeros((256, len(_CLASSES)))
    for k, values in enumerate(_CLASSES.values()):
        table[list(values), k] = 1
    out = np.zeros((len(column), N_STATISTICS))
    for first, data, offsets in text_chunks(column):
        words, firsts = hash_words(data, offsets, lower=True)
        runs = hash_windows(words, 5)
        for k, (a, b, u, v) in enumerate(zip(offsets[:-1], offsets[1:], firsts[:-1], firsts[1:])):
            counts, size, n = np.bincount(data[a:b], minlength=256) @ table, b - a, v - u
            distinct = len(np.unique(words[u:v]))
            new_runs = len(np.unique(runs[u:v - 4])) if n >= 5 else 1
            rates = np.log((counts + 0.5) / (size + 10))
            out[first + k] = [*rates, np.log(size + 10), np.log((size - counts[-2] - counts[-3] + 1) / (n + 1)),
                              np.log((distinct + 1) / (n + 2)), np.log((new_runs + 1) / (max(n - 4, 1) + 2)), np.log(n + 5)]
    return out


@dataclass(frozen=True)
class Discriminant:
    """Both classes' means and Cholesky factors of their inverse covariances, and the score's scale."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray
    scale: tuple[float, float] = (0.0, 0.0)

    def differences(self, x: np.ndarray) -> np.ndarray:
        """Log density as a good document less that as a bad one."""
        density = [c - 0.5 * (((x - m) @ w) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constants)]
        return density[1] - density[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        slope, start = self.scale
        return 1 / (1 + np.exp(-(start + slope * np.arcsinh(self.differences(x)))))


def fit_discriminant(vectors: np.ndarray, labels: np.ndarray, shrinkage: float = 0.05) -> Discriminant:
    """Fit on labelled vectors; ``shrinkage`` is the diagonal's share in each covariance."""
    width = vectors.shape[1] if vectors.ndim == 2 else N_STATISTICS
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        flat = np.zeros((2, width))
        return Discriminant(flat, np.zeros((2, width, width)), np.zeros(2), (0.0, float(np.log(share / (1 - share)))))
    means, whiten, constants = [], [], []
    for c in (0, 1):
        own = vectors[labels == c]
        cov = np.cov(own, rowvar=False, bias=True).reshape(width, width)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(width)
        factor = np.linalg.cholesky(cov)
        means.append(own.mean(axis=0))
        whiten.append(np.linalg.inv(factor).T)
        constants.append(-np.log(np.diag(factor)).sum() + np.log(len(own) / len(vectors)))
    model = Discriminant(np.array(means), np.array(whiten), np.array(constants))
    # Densities of real texts are too sure of themselves; a logistic fit brings them to probabilities.
    x = np.column_stack([np.ones(len(labels)), np.arcsinh(model.differences(vectors))])
    beta = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (labels - p) - 1e-2 * beta)
    return Discriminant(model.means, model.whiten, model.constants, (float(beta[1]), float(beta[0])))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", most_labelled: int = 50_000) -> Discriminant:
    """Learn from ``labels``, a table of ids and 0/1 labels.

    At most ``most_labelled`` of them are used, taken by hash of the id, so that the fit needs the same
    memory at every size of the corpus."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_vectors(batch.column(0))
            yield pa.record_batch([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)], names=["vector", "label"])

    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_labelled)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(known), "id")
    learnt = texts.select("text", "label").mapInArrow(measure, "vector array<double>, label int").toPandas()  # the bounded sample
    return fit_discriminant(np.array(learnt["vector"].tolist(), dtype=float).reshape(len(learnt), N_STATISTICS), learnt["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: Discriminant, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; higher is better. The column gets underscores if ``docs`` has it."""
    name, place = unused_name(docs, score_column), docs.columns.index(text_column)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text_vectors(batch.column(place).cast(pa.string())))
            yield pa.record_batch([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    return docs.mapInArrow(rate, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
