"""Passages that occur more than once in a corpus, found through the hashes of all word windows.

A passage repeats where a window of ``window`` words is equal to a window that starts anywhere else. Each
task hashes the windows of its texts and settles those that repeat among themselves. One of each kind
goes on, packed with many others, to the task that compares its range of hashes. So a passage that is in
every document costs one entry for each run of texts, not one for each document. The answers return to
the runs of texts and from there, as ranges of words, to the documents.

Null and wordless texts have no windows. Rows with the same id must be copies of each other. An empty
table gives an empty result. Texts are compared as they are, with upper and lower case apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyforge.llm.documents import unused_name
from skyforge.llm.word_hashes import hash_windows, hash_words, text_chunks, word_starts

_TWICE = np.uint32(1 << 31)  # marks a window that its run of texts holds more than once


def _pack(places: np.ndarray) -> bytes:
    """Byte planes: the high bytes of sorted numbers hardly change, which compresses well."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _concatenated(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def repeated_ranges(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text",
                    bytes_in_range: int = 1 << 23) -> DataFrame:
    """(id, starts, ends) for the documents with repeated passages: ranges of word numbers, end excluded."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    n_ranges = max(1, -(-size // bytes_in_range))
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text")).filter("id is not null")
    # kind 0: windows to compare; 1: repeated windows; 2: the documents of a run of texts
    schema = "target int, run bigint, kind int, hashes binary, places binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_chunks(batch.column(1), 1 << 22):
                words, firsts = hash_words(data, offsets)
                hashes = hash_windows(words, window)
                last = np.repeat(firsts[1:], np.diff(firsts)) - window  # where a text's last window starts
                places = np.flatnonzero(np.arange(len(hashes)) <= last[:len(hashes)])
                if not len(places):
                    continue
                run += 1
                hashes = hashes[places]
                order = np.argsort(hashes, kind="stable")
                hashes, places = hashes[order], places[order].astype(np.uint32)
                new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
                again = ~new
                again[:-1] |= ~new[1:]
                known = np.sort(places[again])
                hashes, places = hashes[new], places[new] | np.where(again[new], _TWICE, np.uint32(0))
                target = (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)  # ascending, like the hashes
                borders = np.searchsorted(target, np.arange(n_ranges + 1, dtype=np.uint64))
                rows = [(run % n_ranges, run, 1, b"", _pack(known)), (run % n_ranges, run, 2, ids[first:first + len(firsts) - 1].tobytes(), _pack(firsts))]
                for k, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
                    if b > a:
                        sort = np.argsort(places[a:b] & ~_TWICE)
                        rows.append((k, run, 0, hashes[a:b][sort].tobytes(), _pack(places[a:b][sort])))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                      names=["target", "run", "kind", "hashes", "places"])

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """The windows of one range of hashes that occur in another run, or more than once in a run."""
        places = [_unpack(r[4]) for r in rows]
        hashes = np.concatenate([np.frombuffer(r[3], np.uint64) for r in rows])
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = _concatenated(places, np.uint32) >= _TWICE
        repeated = ((counts > 1) | (np.bincount(which, twice) > 0))[which] & ~twice
        found, at = [], 0
        for row, own in zip(rows, places):
            hit = own[repeated[at:at + len(own)]]
            at += len(own)
            if len(hit):
                found.append((row[1], 1, b"", _pack(hit)))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                               names=["run", "kind", "hashes", "places"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, rows = None, []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[0] != target and rows:
                    yield compare(rows)
                    rows = []
                target = row[0]
                if row[2] == 0:
                    rows.append(row)
            passed = batch.filter(pc.greater(batch.column(2), 0))
            yield pa.record_batch(passed.columns[1:], names=["run", "kind", "hashes", "places"])
        if rows:
            yield compare(rows)

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        """The repeated windows of a run of texts as ranges of words of its documents."""
        ids, firsts = next((np.frombuffer(r[2], np.int64), _unpack(r[3]).astype(np.int64)) for r in rows if r[1] == 2)
        starts = np.sort(_concatenated([_unpack(r[3]) for r in rows if r[1] == 1], np.uint32)).astype(np.int64)
        owner = np.searchsorted(firsts, starts, side="right") - 1
        gap = np.concatenate([[True], (starts[1:] > starts[:-1] + window) | (owner[1:] != owner[:-1])]) if len(starts) else np.zeros(0, bool)
        begin, end = starts[gap], starts[np.append(gap[1:], True)] + window if len(starts) else starts
        owner = owner[gap]
        which, at = np.unique(owner, return_index=True)
        borders = pa.array(np.append(at, len(owner)), pa.int32())
        return pa.record_batch([pa.array(ids[which]), pa.ListArray.from_arrays(borders, pa.array(begin - firsts[owner])), pa.ListArray.from_arrays(borders, pa.array(end - firsts[owner]))],
                               names=["id", "starts", "ends"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, rows = None, []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[0] != run and rows:
                    yield settle(rows)
                    rows = []
                run = row[0]
                rows.append(row)
        if rows:
            yield settle(rows)

    asked = source.mapInArrow(ask, schema).repartition("target").sortWithinPartitions("target")
    answered = asked.mapInArrow(answer, "run bigint, kind int, hashes binary, places binary").repartition("run").sortWithinPartitions("run")
    return answered.mapInArrow(gather, "id bigint, starts array<bigint>, ends array<bigint>").withColumnRenamed("id", id_column)


def cut_ranges(docs: DataFrame, ranges: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with texts that lack the words in their ``ranges``, and with the columns ``n_words`` (before) and
    ``n_removed``, which get underscores if ``docs`` has them. White space after a removed word goes with it; all
    else stays as it was."""
    counts = [unused_name(docs, c) for c in ("n_words", "n_removed")]
    starts, ends, other = (unused_name(docs, c) for c in ("starts", "ends", "range_id"))
    ranges = ranges.select(F.col(id_column).alias(other), F.col("starts").alias(starts), F.col("ends").alias(ends)).dropDuplicates([other])
    joined = docs.join(ranges, docs[id_column] == ranges[other], "left").select(*docs.columns, starts, ends)
    place = docs.columns.index(text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            column = batch.column(place)
            starts, ends = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            for first, data, offsets in text_chunks(column):
                words, firsts = word_starts(data, offsets)
                for k, (a, b, u, v) in enumerate(zip(offsets[:-1], offsets[1:], firsts[:-1], firsts[1:])):
                    parts, at, removed = [], a, 0
                    for start, end in zip(starts[first + k] or (), ends[first + k] or ()):
                        parts.append(data[at:words[u + start]])
                        at = words[u + end] if u + end < v else b
                        removed += end - start
                    parts.append(data[at:b])
                    texts.append(b"".join(p.tobytes() for p in parts).decode())
                    n_words.append(v - u)
                    n_removed.append(removed)
            columns = list(batch.columns[:-2])
            columns[place] = pa.array(texts, column.type, mask=column.is_null().to_numpy(zero_copy_only=False))
            yield pa.record_batch([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=[*batch.schema.names[:-2], *counts])

    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *[T.StructField(c, T.LongType()) for c in counts]]))
