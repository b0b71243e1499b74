"""Ranked full-text search against a plain scoring of every document."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from skyforge.llm import queries as Q
from skyforge.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(TERM.findall(t.translate(LOWER)))) for i, t in docs if i is not None and t and TERM.search(t)]
    total, holders = sum(sum(c.values()) for _, c in counts), Counter(term for _, c in counts for term in c)
    found = {}
    for query, text in queries:
        found.setdefault(query, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = []
    for query, terms in found.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scored.append((-score, i))
        rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1) if s < 0]
    return rows


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with common and rare words, many copies, and odd cases."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeéñ7") for _ in range(rnd.randint(1, 5))) for _ in range(400)]
    prose = lambda n: " ".join(words[min(int(rnd.expovariate(0.01)), 399)] for _ in range(n))
    texts = [prose(rnd.choice([3, 30, 300])) for _ in range(1500)]
    texts += [texts[0]] * 700 + [None, "", " .,;\n", "ÀÉ it's A-b_c 中文", "x" * 50_000, prose(40_000)]
    return list(enumerate(texts)) + [(None, "no id"), (5, texts[5])], [(q, prose(12)) for q in range(30)] + [(30, texts[0]), (30, "ab"), (31, None), (32, "?!"), (33, "àé ÀÉ IT 中文"), (None, "ab")]


@pytest.mark.parametrize("k, block_rows, seed_rows", [(50, 1000, 4096), (7, 10, 20)])
def test_ranking_equals_plain_scores(spark, corpus, k, block_rows, seed_rows):
    docs, queries = corpus
    frame = spark.createDataFrame([(i, t, 1, 0.5) for i, t in docs], "id bigint, text string, n int, score double").repartition(6)
    got = ranked_documents(frame, spark.createDataFrame(queries, "id int, text string"), k, block_rows, seed_rows).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(docs, [q for q in queries if q[0] is not None], k))


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a word")], "id bigint, text string"), spark.createDataFrame([], "id bigint, text string")
    for docs, queries in ((some, none), (none, some), (none, none)):
        assert ranked_documents(docs, queries).collect() == []


def test_query_equals_its_statement(spark, small):
    with duckdb.connect() as db:
        for table in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {table} AS FROM '{os.path.join(small, table)}.parquet'")
        want = db.execute(Q.LEXICAL_RANKING_SQL).fetchall()
    got = Q.ranked_texts(spark, small)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and sorted(map(tuple, got.collect())) == sorted(want) != []
