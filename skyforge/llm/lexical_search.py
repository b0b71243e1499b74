"""Ranked full-text search: the documents with the largest products of term weights and term impacts.

A document is a vector of impacts, one for each of its terms, and a query a vector of weights. Documents are
ordered by the length of their vectors and taken in buckets. By the Cauchy-Schwarz inequality no document scores more than
the product of both lengths, so a query is done with a bucket, and all that follow, when that is below its k-th best
score. Within a bucket, the largest impact of each term bounds what the query's terms can add: only documents that
hold one of the terms needed to reach the k-th best are looked at, and those whose bound reaches it are scored, exactly, in 64-bit integers.
The longest vectors of the whole corpus are searched first, so that every task starts from good k-th scores.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased. Terms
are compared by 64-bit hashes. Null texts and texts without a term are no documents. Rows without an id take no part; repeated rows
are documents of their own. Queries that share an id are one query with the terms of all. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyforge.llm.documents import staged
from skyforge.llm.word_hashes import PUNCTUATION, hash_words, text_chunks

BUCKET = 1024


@dataclass
class Queries:
    """A block of queries. ``terms`` holds each query's places in the sorted ``vocabulary``, the rest follows from the corpus."""

    ids: pa.Array
    terms: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray | None = None
    floors: np.ndarray | None = None


def parse_queries(rows: pa.Table) -> Queries:
    """The terms of the queries in ``rows`` (id, text)."""
    ids = rows["id"].combine_chunks().dictionary_encode()
    found: list = [[np.zeros(0, dtype=np.uint64)] for _ in ids.dictionary]
    for first, data, offsets in text_chunks(rows["text"].combine_chunks()):
        words, firsts = hash_words(data, offsets, lower=True, separators=PUNCTUATION)
        for i, (start, end) in enumerate(zip(firsts, firsts[1:]), first):
            found[ids.indices[i].as_py()].append(words[start:end])
    terms = [np.unique(np.concatenate(parts)) for parts in found]
    vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *terms]))
    return Queries(ids.dictionary, [np.searchsorted(vocabulary, t) for t in terms], vocabulary)


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, times) of every document (id, text): its number of terms, and how often each term of the vocabulary occurs."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n bigint, terms array<int>, times array<bigint>"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                words, firsts = hash_words(data, offsets, lower=True, separators=PUNCTUATION)
                n = np.diff(firsts)
                places = np.searchsorted(vocabulary, words)
                known = np.append(vocabulary, 0)[places] == words
                owners = np.repeat(np.arange(len(n)), n)[known]
                pairs, times = np.unique(owners * len(vocabulary) + places[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
                yield pa.record_batch({"id": batch["id"].slice(first, len(n)), "n": n, "terms": pa.ListArray.from_arrays(ends, pa.array(pairs % len(vocabulary), pa.int32())),
                                       "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))})

    return docs.mapInArrow(count, schema).filter("n > 0")


def impact_vectors(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """(id, terms, impacts, length): a term counts more the oftener it occurs and the shorter the document is against the mean."""
    size = f"(50 + (50 * n * {n_docs}L) div {n_terms}L)"
    impacts = F.expr(f"transform(times, t -> (1000000000L * t) div (1000L * t + 20L * {size}))")
    length = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return counted.filter("size(terms) > 0").select("id", "terms", impacts.alias("impacts")).withColumn("length", length)


def search_vectors(batches: Iterable[pa.RecordBatch], queries: Queries, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the query, ids, scores) of each query's best ``k`` documents."""
    weights, floors = queries.weights, queries.floors.copy()
    reach = np.array([math.sqrt(float((weights[t].astype(float) ** 2).sum())) * (1 + 1e-9) for t in queries.terms])
    best: dict = {}
    for batch in batches:
        ids, lengths = batch["id"].to_numpy(zero_copy_only=False), batch["length"].to_numpy()
        starts = batch["terms"].offsets.to_numpy().astype(np.int64)
        terms, impacts = (batch[c].values.to_numpy() for c in ("terms", "impacts"))
        order = np.argsort(-lengths, kind="stable")
        for rows in (order[i:i + BUCKET] for i in range(0, len(order), BUCKET)):
            live = np.flatnonzero(reach * lengths[rows[0]] >= floors)
            if not len(live):
                break  # no later bucket holds longer vectors
            bucket = Bucket(rows, starts, terms, impacts, len(weights))
            for q in live:
                found, scores = bucket.search(queries.terms[q], weights, floors[q])
                if len(found):
                    names = ids[rows[found]]
                    if q in best:
                        names, scores = np.concatenate([best[q][0], names]), np.concatenate([best[q][1], scores])
                    by_id = np.argsort(names, kind="stable")
                    top = by_id[np.argsort(-scores[by_id], kind="stable")][:k]
                    best[q] = names[top], scores[top]
                    if len(top) == k:
                        floors[q] = max(floors[q], scores[top[-1]])
    return ((int(q), names, scores) for q, (names, scores) in best.items())


class Bucket:
    """Some documents' vectors, both by document and by term."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        counts = starts[rows + 1] - starts[rows]
        self.ends = np.concatenate([[0], np.cumsum(counts)])
        take = np.arange(self.ends[-1]) + np.repeat(starts[rows] - self.ends[:-1], counts)
        self.terms, self.impacts = terms[take], impacts[take]
        by_term = np.argsort(self.terms, kind="stable")
        self.owners = np.repeat(np.arange(len(rows)), counts)[by_term]
        self.listed = self.impacts[by_term]
        self.lists = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))
        self.peaks = np.zeros(n_terms, dtype=np.int64)
        held = np.flatnonzero(np.diff(self.lists))
        self.peaks[held] = np.maximum.reduceat(self.listed, self.lists[held])

    def search(self, query: np.ndarray, weights: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(places in the bucket, scores) of the documents that score at least ``floor``."""
        most = weights[query] * self.peaks[query]
        order = np.argsort(-most)
        query, rest = query[order], most.sum() - np.cumsum(most[order])
        if not len(query) or rest[0] + most[order[0]] < floor:
            return self.owners[:0], self.impacts[:0]
        lead = int(np.argmax(rest < floor)) + 1  # documents without any of these terms stay below the floor
        parts = [slice(self.lists[t], self.lists[t + 1]) for t in query[:lead]]
        owners = np.concatenate([self.owners[p] for p in parts])
        sums = np.bincount(owners, np.concatenate([self.listed[p] * weights[t] for p, t in zip(parts, query)]), len(self.ends) - 1)
        found = np.flatnonzero((sums > 0) & (sums + rest[lead - 1] >= floor))
        if not len(found):
            return found, self.impacts[:0]
        counts = self.ends[found + 1] - self.ends[found]
        ends = np.cumsum(counts)
        take = np.arange(ends[-1]) + np.repeat(self.ends[found] - ends + counts, counts)
        own = np.zeros_like(weights)
        own[query] = weights[query]
        scores = np.add.reduceat(own[self.terms[take]] * self.impacts[take], ends - counts)
        return found[scores >= floor], scores[scores >= floor]


def _best_documents(vectors: DataFrame, queries: Queries, query_type: str, k: int) -> DataFrame:
    """(query_id, id, score) of the best documents of every task for each query."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, names, scores in search_vectors(batches, queries, k):
            yield pa.record_batch({"query_id": queries.ids.take(pa.array([q] * len(scores))), "id": names, "score": scores})

    return vectors.mapInArrow(search, f"query_id {query_type}, id {vectors.schema['id'].dataType.simpleString()}, score bigint")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50, block_rows: int = 1000, seed_rows: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` documents (id, text) that score highest for each query (id, text), ties by id.

    Queries are taken in blocks of about ``block_rows``, each of which goes to all tasks; documents are read once a block.
    The longest vectors, about ``seed_rows``, are searched first, only for the scores to start from."""
    docs, queries = (t.select("id", F.col("text").cast("string").alias("text")).filter("id is not null") for t in (docs, queries))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    found = [_search_block(docs, queries.filter(block == b), k, seed_rows) for b in range(blocks)]
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search_block(docs: DataFrame, rows: DataFrame, k: int, seed_rows: int) -> DataFrame:
    queries, query_type = parse_queries(rows.toArrow()), rows.schema["id"].dataType.simpleString()
    counted = staged(count_terms(docs, queries.vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(queries.vocabulary))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    queries.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders], dtype=np.int64)
    queries.floors = np.ones(len(queries.ids), dtype=np.int64)
    vectors = impact_vectors(counted, n_docs, n_terms)
    long = vectors.agg(F.percentile_approx("length", max(0.0, 1 - seed_rows / n_docs) if n_docs else 0.0)).first()[0]
    longest = _best_documents(vectors.filter(F.col("length") >= long), queries, query_type, k)
    by_score = W.partitionBy("query_id").orderBy(F.desc("score"))
    reached = dict(longest.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") == k).select("query_id", "score").collect())
    queries.floors = np.array([reached.get(q, 1) for q in queries.ids.to_pylist()], dtype=np.int64)
    return _best_documents(vectors, queries, query_type, k)
