"""Packing of tokenized documents into training sequences of a fixed length.

Every task packs its own items best-fit, longest first. Sequences that come out nearly full are done. The
others are gathered, as items of their own, into fewer tasks for another round, until one task holds
all that is left or a round no longer saves sequences. A round's tasks take a bounded number of items.

Null texts count as empty: such a document is the end token alone. Repeated rows are packed once each.
An empty table gives an empty result. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.documents import staged
from skyforge.llm.word_bpe import WordEncoder


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_token: int = 1,
                  with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every document: its token ids and an end token, cut after each ``capacity`` ids.

    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the CRC-32 of the piece's ids
    as little-endian 32-bit numbers. ``with_ids`` adds the ids themselves."""
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.append(ids, end_token).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((row, k, start, len(part), zlib.crc32(part.tobytes())) + (part.astype(np.int32),) * with_ids)
            columns = [list(c) for c in zip(*rows)] or [[]] * (5 + with_ids)
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.record_batch([batch.column(0).take(pa.array(columns[0], pa.int64())), *[pa.array(c, t) for c, t in zip(columns[1:], types)]],
                                  names=["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), dtype=np.int64)
    free: list[int] = []  # distinct free spaces of the open bins, ascending
    open_bins: dict[int, list[int]] = {}
    n = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        at = bisect_left(free, length)
        if at == len(free):
            left, number = capacity, n
            n += 1
        else:
            left = free[at]
            number = open_bins[left].pop()
            if not open_bins[left]:
                del open_bins[left], free[at]
        bins[item] = number
        left -= length
        if left:
            if left not in open_bins:
                open_bins[left] = []
                insort(free, left)
            open_bins[left].append(number)
    return bins


def pack_items(items: DataFrame, capacity: int = 4096, nearly_full: float = 0.99, most_in_task: int = 50_000) -> DataFrame:
    """The columns of ``items``, each row with ``sequence_id`` and its ``offset`` there.

    ``items`` has a column ``length`` of 1 to ``capacity``."""
    members = items.select("length", F.array(F.struct(*[F.col(f"`{c}`") for c in items.columns])).alias("members"), F.array(F.lit(0).cast("bigint")).alias("offsets"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # lengths and keys only, of a bounded number of rows
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        bins = best_fit(table["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        parts = table["members"].combine_chunks()
        parts = parts.take(pa.array(order)) if isinstance(parts, pa.Array) else parts.chunk(0).take(pa.array(order))
        inner = parts.flatten()
        counts = np.bincount(bins[order].repeat(np.diff(parts.offsets.to_numpy())))
        borders = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(inner.field("length").to_numpy())
        offsets = ends - inner.field("length").to_numpy()
        firsts = offsets[borders[:-1]]
        places = pa.array(borders, pa.int32())
        packed = pa.table({"length": ends[borders[1:] - 1] - firsts, "members": pa.ListArray.from_arrays(places, inner),
                           "offsets": pa.ListArray.from_arrays(places, pa.array(offsets - firsts.repeat(counts)))})
        yield from packed.to_batches(max_chunksize=10_000)

    done = []
    bins = staged(members.mapInArrow(pack, members.schema), "packed")
    while True:
        short = bins.filter(F.col("length") < nearly_full * capacity)
        done.append(bins.filter(F.col("length") >= nearly_full * capacity))
        before = short.count()
        tasks = math.ceil(before / most_in_task)
        bins = staged(short.repartition(max(tasks, 1)).mapInArrow(pack, members.schema), "packed")
        if tasks <= 1 or bins.count() > 0.99 * before:
            break
    done.append(bins)
    table = done[0]
    for more in done[1:]:
        table = table.union(more)
    table = table.withColumn("sequence_id", F.monotonically_increasing_id())
    table = table.select("sequence_id", F.explode(F.arrays_zip("members", "offsets")).alias("m"))
    return table.select(*[F.col("m.members")[c].alias(c) for c in items.columns], "sequence_id", F.col("m.offsets").alias("offset"))
