"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles (ASCII letters lower-cased; a shorter text is one
shingle). Each permutation of the shingles gives two signature values, the smallest and the largest, so
half the permutations serve for a signature of the same length. Documents that agree on a whole band of
the signature are candidates. Documents with equal sets count as one from the start. Connected groups of
candidates are then compared on their full sets, in blocks of bounded size, and documents with a Jaccard
similarity of at least ``similarity`` per cent are linked.

Null and wordless texts have empty sets and are linked with nothing. Rows with the same id must be
copies; rows without an id are compared too, but never name a component. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.components import connected_components
from skyforge.llm.documents import staged
from skyforge.llm.word_hashes import hash_windows, hash_words, mix, text_chunks

SHINGLE = 5
BANDS, ROWS = 20, 5  # a link at 85 % is missed with a probability of 8 in a million


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_chunks(column):
        words, firsts = hash_words(data, offsets, lower=True)
        runs = hash_windows(words, SHINGLE)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= SHINGLE:
                yield np.unique(runs[a:b - SHINGLE + 1])
            else:  # the number of words keeps "a" apart from "a a"
                weights = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(b - a) * np.uint64(1 << 8) + np.uint64(1)
                yield mix((words[a:b] * weights).sum(keepdims=True, dtype=np.uint64)) if b > a else words[:0]


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the signature of a non-empty set."""
    n = BANDS * ROWS // 2
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    low, high = np.full(n, np.iinfo(np.uint64).max), np.zeros(n, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        hashed = factors[:, None] * shingles[None, start:start + 4096]
        low, high = np.minimum(low, hashed.min(axis=1)), np.maximum(high, hashed.max(axis=1))
    values = np.concatenate([low, high])
    # A band takes both ends of different permutations, as those of one are not independent.
    values = values.reshape(ROWS, BANDS).T
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + values[:, k])
    return keys.view(np.int64)


def link_sets(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a group whose sets are similar enough; documents of two
    different blocks are compared across, those of one block among themselves."""
    order = sorted(range(len(ids)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    across, blocks = len(set(blocks.tolist())) > 1, blocks[order]
    codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    borders = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1, dtype=np.int32)
    group = np.arange(len(ids))
    links = []
    for i in range(len(order) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))  # larger sets are too large
        if last <= i + 1:
            continue
        own = codes[borders[i]:borders[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[borders[i + 1]:borders[last]]], borders[i + 1:last] - borders[i + 1])
        marked[own] = 0
        similar = 100 * common >= percent * (sizes[i] + sizes[i + 1:last] - common)
        if across:
            similar &= blocks[i + 1:last] != blocks[i]
        for j in np.flatnonzero(similar) + i + 1:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((ids[order[i]], ids[order[j]]))
    return links


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text",
                    block: int = 1000) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document; one document of each component is kept,
    that with the smallest id. Ids are integers."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1)))
            prints = np.array([(mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).reshape(-1, 2).view(np.int64)
            bands = pa.array([min_max_bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), bands],
                                  names=["id", "n_shingles", "p", "q", "bands"])

    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = staged(source.mapInArrow(sign, "id bigint, n_shingles bigint, p bigint, q bigint, bands array<bigint>"), "signatures")
    equal = signed.filter("n_shingles > 0").groupBy("p", "q").agg(F.min("id").alias("first"))
    same = staged(signed.join(equal, ["p", "q"], "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first"), F.when(F.col("first") == F.col("id"), F.col("bands")).alias("bands")), "equal-sets")

    keys = same.filter("bands is not null").select("id", F.explode("bands").alias("key")).distinct()
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("n")).filter("n > 1").drop("n")
    candidates = keys.join(heads, "key").select(F.col("id").alias("a"), F.col("head").alias("b"))
    groups = connected_components(candidates)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("n_blocks"))
    groups = groups.join(sizes, "component").select(
        F.col("node").alias("id"), "component", "n_blocks", F.pmod(F.hash("node"), F.col("n_blocks")).alias("block"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(0))], pa.binary())
            yield pa.record_batch([*batch.columns[1:], sets], names=["id", "component", "n_blocks", "block", "shingles"])

    schema = "id bigint, component bigint, n_blocks int, block int"
    # The groups grow with the corpus: never broadcast them, whatever their size looks like in a file.
    sets = source.join(groups.hint("merge"), "id").select("text", "id", "component", "n_blocks", "block").mapInArrow(build, schema + ", shingles binary")
    # Every pair of blocks of a group meets once.
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "id", "component", "n_blocks", "block", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[dict]) -> pa.RecordBatch:
            found = link_sets(np.array([r["id"] for r in rows]), np.array([r["block"] for r in rows]), [np.frombuffer(r["shingles"], np.uint64) for r in rows], percent)
            return pa.record_batch([pa.array([x for x, _ in found], pa.int64()), pa.array([y for _, y in found], pa.int64())], names=["a", "b"])

        open_key, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                key = (row["component"], row["i"], row["j"])
                if key != open_key and rows:
                    yield links(rows)
                    rows = []
                open_key = key
                rows.append(row)
        if rows:
            yield links(rows)

    met = pairs.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    links = met.mapInArrow(compare, "a bigint, b bigint")
    components = connected_components(links).withColumnRenamed("node", "first")
    return same.join(components, "first", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "first").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "first"), F.lit(True)).alias("kept"))
