"""Vector codes against plain rounds over all vectors and all entries."""

import hashlib
import itertools

import numpy as np
import pytest

from skyforge.llm import queries as Q
from skyforge.llm.vector_codes import encode_vectors, hilbert_keys, nearest_entries, nearest_possible


def plain_codes(points, parts, entries, rounds):
    def nearest(part, book):
        distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    split = np.split(points, parts, axis=1)
    books = [part[:entries].copy() for part in split]
    for _ in range(rounds):
        for part, book in zip(split, books):
            found, _ = nearest(part, book)
            for e in set(found):
                book[e] = part[found == e].sum(axis=0) // (found == e).sum()
    found, errors = zip(*(nearest(part, book) for part, book in zip(split, books)))
    return ["".join(f"{e:02x}" for e in row) for row in zip(*found)], sum(errors), np.stack(books)


@pytest.mark.parametrize("scale", [20, 1 << 22])
def test_codes_equal_plain_rounds(spark, scale):
    """Clusters, a third of all vectors equal, ties; and numbers whose squares a double does not hold."""
    rnd = np.random.default_rng(1)
    points = rnd.integers(-40, 40, (12, 8))[rnd.integers(0, 12, 900)] * scale + rnd.integers(-9, 9, (900, 8))
    points[300:600] = points[7]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(1000, None, "x"), (1001, [], "x"), (1002, [1, None] * 4, "x"), (None, [1] * 8, "x")]
    codes, books = encode_vectors(spark.createDataFrame(rows, "id bigint, vector array<bigint>, code string").repartition(5), parts=2, entries=30, rounds=3)
    code, error, want = plain_codes(points, 2, 30, 3)
    assert [tuple(r) for r in codes.orderBy("id").collect()] == list(zip(range(900), code, error.tolist())) and (books == want).all()


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [3, 4]), (2, [5, 6])], "id int, vector array<int>")
    codes, books = encode_vectors(few, parts=2)
    assert sorted(map(tuple, codes.collect())) == [(1, "0000", 0), (2, "0101", 0)] and books.shape == (2, 2, 1)
    codes, books = encode_vectors(few.filter("id > 2"), parts=2)
    assert codes.collect() == [] and books.size == 0


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_goes_from_neighbour_to_neighbour(axes, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = [k.tobytes() for k in hilbert_keys(points, bits)]
    steps = np.abs(np.diff(points[sorted(range(len(keys)), key=keys.__getitem__)], axis=0)).sum(axis=1)
    assert len(set(keys)) == len(points) and (steps == 1).all()


def test_boxes_leave_out_no_nearest_entry():
    rnd = np.random.default_rng(2)
    for _ in range(50):
        points, entries = rnd.integers(0, 30, (20, 3)) // rnd.integers(1, 9), rnd.integers(0, 30, (40, 3))
        possible = nearest_possible(points.min(axis=0), points.max(axis=0), entries)
        assert set(nearest_entries(points, entries)[0]) <= set(possible)


def test_query_adds_up_errors_by_label(spark, tmp_path):
    rnd = np.random.default_rng(4)
    vectors = rnd.normal(size=(400, 8)).astype(np.float32)
    labels = [None if i % 3 else i % 5 for i in range(400)]
    rows = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(vectors, labels))] + [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [float("inf")] + [0.0] * 7, 1)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    code, error, books = plain_codes(np.floor(vectors.astype(float) * 1024).astype(np.int64), 4, 256, 4)
    sums = {y: sum(int(e) for e, other in zip(error, labels) if other == y) for y in set(labels)}
    digest = hashlib.sha256(",".join(str(x) for x in books.reshape(-1)).encode()).hexdigest()
    got = Q.compressed_vectors(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(i, code[i], error[i], sums[labels[i]], digest) for i in range(400)]
