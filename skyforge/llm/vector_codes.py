"""Short codes for vectors: each part of a vector becomes the number of its nearest entry in a codebook.

Codebooks start from the vectors with the smallest ids and follow the data over some rounds: parts go to their nearest entries,
and entries to the mean of their parts, rounded down. Vectors are sorted along a Hilbert curve first and
stored in flat blocks of neighbours, each with the box around its parts and their sums. The distances from an entry to the nearest and
to the farthest point of a box tell which entries can be nearest to any part in the block; only those are compared. A
block with one such entry adds its sums without a look at its vectors. All numbers are whole, so results
do not depend on how the rows are dealt to tasks.

Vectors are arrays of whole numbers of one length, a multiple of ``parts``, with squared distances below 2**63. Null vectors, and those that are empty or hold a null, take no part.
Ties go to the lower entry. Rows may repeat. With fewer vectors than entries, codebooks are as short; an empty table has empty codebooks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.documents import staged

BLOCK = 256
CURVE_BITS = 2


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The places of ``points`` (rows of whole numbers below 2**bits) on a Hilbert curve, as rows of bytes.

    From the highest bit down, each axis with a set bit inverts the lower bits of the first axis, and each without one swaps
    them with the first axis; the Gray code of what remains is the place."""
    axes = points.T.astype(np.int64)
    for low in ((1 << b) - 1 for b in range(bits - 1, 0, -1)):
        for axis in axes:
            turned = axis & (low + 1) != 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(len(points), dtype=np.int64)
    for b in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> b & 1, (1 << b) - 1, 0)
    axes ^= flips
    return np.packbits(np.concatenate([axes >> b & 1 for b in range(bits - 1, -1, -1)]).T.astype(np.uint8), axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lists(values: np.ndarray) -> pa.Array:
    """One list for each row of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1)))


def neighbour_blocks(vectors: DataFrame, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """Blocks of up to 256 ``vectors`` (id, vector) that are near each other, with their boxes and sums.

    ``low`` and ``high`` span the range in which the curve tells vectors apart; others count as on its border."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (_matrix(batch["vector"]) - low) * (1 << CURVE_BITS) // (high - low + 1)
            keys = hilbert_keys(np.clip(steps, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.record_batch([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], names=[*batch.schema.names, "place"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            points = _matrix(batch["vector"])
            ids = pa.ListArray.from_arrays(pa.array([0, len(points)], pa.int32()), batch["id"])
            boxes = {"low": points.min(axis=0), "high": points.max(axis=0), "sums": points.sum(axis=0), "points": points.reshape(-1)}
            yield pa.record_batch({"ids": ids, **{name: _lists(values[None]) for name, values in boxes.items()}})

    id_type = vectors.schema["id"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"id {id_type}, vector array<bigint>, place binary")
    near = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "vector")
    return staged(near.mapInArrow(pack, f"ids array<{id_type}>, low array<bigint>, high array<bigint>, sums array<bigint>, points array<bigint>"), "vector-blocks")


def nearest_possible(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The numbers of the entries that can be nearest to a point within a box."""
    nearest = np.maximum(np.maximum(low - entries, entries - high), 0)
    farthest = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((nearest ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of each point, exactly."""
    largest = int(max(np.abs(points).max(), np.abs(entries).max()))
    number = float if 4 * largest ** 2 * points.shape[1] < 1 << 53 else np.int64  # whole numbers stay exact in doubles up to there
    points, entries = points.astype(number), entries.astype(number)
    distances = (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(points)), found].astype(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[tuple]:
    """(ids, [the box, the sums and the points of each part]) of every block."""
    for batch in batches:
        for i in range(batch.num_rows):
            low, high, sums, points = (batch[c][i].values.to_numpy() for c in ("low", "high", "sums", "points"))
            split = [np.split(v, parts) for v in (low, high, sums)]
            yield batch["ids"][i].values, list(zip(*split, np.split(points.reshape(-1, len(low)), parts, axis=1)))


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The entries after one round; unused ones stay as they are."""
    parts, n_entries, width = codebooks.shape

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, n_entries), dtype=np.int64)
        for ids, block in _blocks(batches, parts):
            for part, (low, high, total, points) in enumerate(block):
                possible = nearest_possible(low, high, codebooks[part])
                if len(possible) == 1:
                    counts[part, possible] += len(ids)
                    sums[part, possible] += total
                else:
                    found = possible[nearest_entries(points, codebooks[part][possible])[0]]
                    order = np.argsort(found, kind="stable")
                    used, starts = np.unique(found[order], return_index=True)
                    counts[part, used] += np.diff(starts, append=len(found))
                    sums[part, used] += np.add.reduceat(points[order], starts)
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": part, "entry": entry, "n": counts[part, entry], "sums": _lists(sums[part, entry])})

    found = blocks.mapInArrow(gather, "part bigint, entry bigint, n bigint, sums array<bigint>").groupBy("part", "entry")
    after = codebooks.copy()
    for part, entry, n, *sums in found.agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)]).collect():
        after[part, entry] = [total // n for total in sums]
    return after


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """((id, code, error) of every vector (id, vector), the codebooks by part, entry and place).

    ``code`` holds the entries' numbers from 0 on, two hexadecimal digits each for up to 256 entries; ``error`` is the squared distance to them."""
    vectors = vectors.select("id", F.col("vector").cast("array<bigint>").alias("vector")).filter("id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    first = vectors.orderBy("id", "vector").limit(entries).toArrow()
    code_type = f"id {vectors.schema['id'].dataType.simpleString()}, code string, error bigint"
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], code_type), np.zeros((parts, 0, 0), dtype=np.int64)
    start = _matrix(first["vector"].combine_chunks())
    blocks = neighbour_blocks(vectors, start.min(axis=0), start.max(axis=0))
    codebooks = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        codebooks = _next_codebooks(blocks, codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])])
        for ids, block in _blocks(batches, parts):
            code, error = np.full(len(ids), ""), np.zeros(len(ids), dtype=np.int64)
            for part, (low, high, _, points) in enumerate(block):
                possible = nearest_possible(low, high, codebooks[part])
                found, distances = nearest_entries(points, codebooks[part][possible])
                code, error = np.char.add(code, digits[possible[found]]), error + distances
            yield pa.record_batch({"id": ids, "code": code, "error": error})

    return blocks.mapInArrow(encode, code_type), codebooks
