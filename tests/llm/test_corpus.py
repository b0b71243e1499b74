"""The corpus operators on small made-up rows, against plain versions of what they compute. The rows
include nulls, empty and very long texts, copies, and columns whose names clash with the results'."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyforge.llm.components import connected_components
from skyforge.llm.line_dedup import judged_lines, line_blocks, line_parts, repeated_lines, word_hashes
from skyforge.llm.near_dedup import near_duplicates
from skyforge.llm.packing import best_fit, cut_documents, pack_items
from skyforge.llm.quality_discriminant import fit_quality, score_quality
from skyforge.llm.quality_votes import text_statistics, vote_on_quality
from skyforge.llm.sharding import even_shards
from skyforge.llm.substring_dedup import cut_ranges, repeated_ranges
from skyforge.llm.toxicity import score_toxicity
from skyforge.llm.unigram import decode_documents, encode_documents
from skyforge.llm.vector_search import top_products

SCHEMA = "doc_id bigint, text string, lang string, score double, id string, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random prose, edited copies, repeated lines and passages, and odd cases."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abdeiklmnorstu") for _ in range(rnd.randint(1, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rnd.choice(words) + rnd.choice(["", "", ",", ".\n"]) for _ in range(n))
    out = [None, "", " \n\t ", "one", "One", "two words", "two words", "a a a a a a a a a a a a", "x" * 70_000, "Ünï ▁ 中文 it's <|endoftext|> \x01"]
    out += [prose(rnd.randint(5, 300)) for _ in range(60)] + [prose(9000)]
    passage = prose(60)
    for k in range(25):
        base = out[12 + k].split(" ")
        for edits in (0, 1, 3, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            out.append(" ".join(copy))
        out.append(prose(20) + " " + passage + " " + prose(20) + "\n" + out[13].split("\n")[0])
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, None, 1.0, "x", 3) for k, t in enumerate(texts)], SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text):
    return WORD.findall(text or "")


def test_text_statistics(docs, texts):
    got = {r["doc_id"]: r for r in text_statistics(docs).collect()}
    for k, text in enumerate(texts):
        words = tokens(text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
        assert tuple(got[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_votes_condemn_junk_only(spark, empty):
    prose = [f"plain words number {k} and some more of them to make up a text long enough to judge at all by any rule here {k}" for k in range(80)]
    junk = [" ".join(f"w{k}x{j}###" for j in range(40)) for k in range(10)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(prose + junk)], "doc_id int, text string")
    kept = {r["doc_id"]: r["kept"] for r in vote_on_quality(rows).collect()}
    assert all(kept[k] for k in range(80)) and not any(kept[k] for k in range(80, 90))
    assert vote_on_quality(empty).count() == 0


def test_one_false_alarm_is_outvoted(spark):
    """A sound table full of numbers, and one that repeats its lines, stay; texts with several faults go, however few they are."""
    prose = [" ".join(["Plain words make up this text."] + [f"Sentence {chr(97 + k % 26)}{chr(97 + j)} says more, and then it ends." for j in range(6)]) for k in range(300)]
    table = " ".join(f"The year {1000 + j * 7} had 123456789 of them." for j in range(12))
    lines = "\n".join(["Back to the start."] * 3 + [f"A line of its own {chr(97 + j)}." for j in range(6)])
    junk = [" ".join(f"w{k}x{j}###" for j in range(40)) for k in range(3)] + [" ".join(f"cell{chr(97 + j)} | $$" for j in range(25))]
    rows = spark.createDataFrame([*enumerate([*prose, table, lines, *junk])], "doc_id int, text string")
    got = {r["doc_id"]: r for r in vote_on_quality(rows).collect()}
    assert "b" in got[300]["votes"] and "b" in got[301]["votes"]
    assert {k for k, r in got.items() if not r["kept"]} == {302, 303, 304, 305}


def _area(rows, label):
    order = sorted(rows, key=lambda r: r["score"])
    ranks = [i for i, r in enumerate(order, 1) if r[label] == 1]
    return (sum(ranks) - len(ranks) * (len(ranks) + 1) / 2) / len(ranks) / (len(rows) - len(ranks))


def test_classifiers_rank_held_out_documents(spark, small, docs, empty):
    table, labels = (spark.read.parquet(os.path.join(os.path.dirname(small), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    learnt, held_out = labels.filter("doc_id % 4 <> 1"), labels.filter("doc_id % 4 = 1")
    model = fit_quality(table, learnt)
    assert _area(score_quality(table, model).join(held_out, "doc_id").collect(), "quality") > 0.97
    assert _area(score_toxicity(table, learnt).join(held_out, "doc_id").collect(), "toxic") > 0.95
    scored = score_quality(docs, model)
    assert scored.columns[-1] == "score_" and scored.filter("score_ between 0 and 1").count() == docs.count()
    nothing = learnt.limit(0)
    assert {r["score"] for r in score_toxicity(docs, nothing).collect()} == {0.5}
    assert score_toxicity(empty, nothing).count() == 0 == score_quality(empty, fit_quality(empty, nothing)).count()


def test_shards_are_even_and_keep_copies_together(docs, texts, empty):
    rows = even_shards(docs, 7).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in by_shard.values()]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())
    assert even_shards(empty, 7).count() == 0


def test_only_groups_larger_than_a_shard_are_split(spark):
    texts = ["large"] * 200 + ["nearly a shard"] * 57 + [f"pair {k // 2}" for k in range(240)] + [f"single {k}" for k in range(103)]
    rows = even_shards(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), 10).collect()
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert len(homes.pop("large")) == 4 and all(len(h) == 1 for h in homes.values())
    assert set(Counter(r["shard"] for r in rows).values()) == {60}


def test_groups_without_room_are_cut_into_few_parts(spark):
    """Each of 12 shards of 85 rows takes one group of 51 copies; the other 8 groups must share what is left."""
    texts = [f"copy {k // 51}" for k in range(1020)]
    rows = even_shards(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), 12).collect()
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert sum(len(h) == 1 for h in homes.values()) == 12 and max(map(len, homes.values())) == 2
    assert set(Counter(r["shard"] for r in rows).values()) == {85}


def test_packing(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = pack_items(cut_documents(docs, path, capacity=512, with_ids=True), capacity=512).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"])
        ids[r["doc_id"]] += r["ids"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert all(ids[k] == plain.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert ends[-1] <= 512 and [o for o, _ in sorted(own)] == [0, *ends[:-1]]
    together = best_fit(np.array([r["length"] for r in rows]), 512).max() + 1  # all items in one task
    assert len(places) <= 1.02 * together
    assert pack_items(cut_documents(empty, path)).count() == 0


def test_packed_sequences_hold_the_token_ids(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["one two three", "one two three", None, "word " * 9000, "the end<|endoftext|>of <|startoftext|> one"]
    table = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id bigint, text string")
    rows = corpus_pipeline.pack_sequences(spark, table, "").collect()
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["length"] == len(r["ids"]) and r["offset"] + r["length"] <= 4096
        ids[r["doc_id"]] += r["ids"]
    want = {k: plain.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    assert ids == {**want, 0: want[0] * 2} and len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)


def test_unigram_pieces_restore_every_text(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_documents(encode_documents(docs, path), path).collect()
    assert len(rows) == len(texts) and all(r["decoded"] == r["text"] for r in rows)
    assert decode_documents(encode_documents(empty, path), path).count() == 0


def test_redundant_lines(docs, texts, empty):
    seen, want = [], set()
    for k, text in enumerate(texts):
        for n, line in enumerate(text.split("\n") if text is not None else []):
            words = {w for w in re.split(r"[ \t\x0B\f\r]+", line) if w}
            if len(words) >= 5:
                if any(100 * len(words & s) >= 90 * len(words | s) for s in seen):
                    want.add((k, n))
                seen.append(words)
    assert want and {tuple(r)[:2] for r in repeated_lines(docs).collect()} == want
    assert repeated_lines(empty).count() == 0


def test_only_similar_lines_share_a_part(spark):
    """Lines of common words have many words in common, but no part unless they are similar."""
    rnd = random.Random(5)
    common = [f"common{i}" for i in range(300)]
    lines = [" ".join(rnd.sample(common, 60)) for _ in range(400)]
    lines += [" ".join(lines[0].split()[3:] + ["other"]), ""]
    table = spark.createDataFrame(list(enumerate(lines)), "line int, words string").withColumn("words", word_hashes(F.col("words")))
    rows = table.select("line", F.explode(line_parts(F.col("words"), 90, 1)).alias("part")).collect()
    line, holders = [r["line"] for r in rows], defaultdict(set)
    for i, p in rows:
        holders[p].add(i)
    assert {i for found in holders.values() if len(found) > 1 for i in found} == {0, 400}
    assert np.bincount(line).max() < 30


def test_many_lines_with_an_equal_part_form_few_blocks(spark):
    """So comparing blocks gives few rows, though every line meets every other one."""
    met = spark.range(1000).select(F.xxhash64("id").alias("hash"), F.when(F.col("id") < 3, 1).otherwise(2).alias("part"))
    blocks = defaultdict(list)
    for r in line_blocks(met).collect():
        blocks[r["part"]].append(len(r["lines"]))
    assert list(blocks) == [2] and sum(blocks[2]) == 997 and len(blocks[2]) <= 4


def test_judged_lines(spark, texts, empty):
    """Among the lines are 300 variants of one, so that each has many similar ones."""
    words = [f"word{i}" for i in range(30)]
    texts = [*texts, "\n".join(" ".join([*words[:29], f"new{k}"]) for k in range(300))]
    places, sets = defaultdict(list), {}
    for k, text in enumerate(texts):
        for n, line in enumerate(text.split("\n") if text is not None else []):
            if words := {w for w in re.split(r"[ \t\x0B\f\r]+", line) if w}:
                places[line].append((k, n))
                sets[line] = words
    kinds, similar, earlier = list(sets), Counter(), set()  # in the order of their first places
    for i, a in enumerate(kinds):
        for b in kinds[:i]:
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                similar.update((a, b))
                earlier.add(a)
    rows = judged_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    classes = defaultdict(list)
    for r in rows:
        classes[r["class_id"]].append((r["doc_id"], r["line"]))
    assert sorted(map(sorted, classes.values())) == sorted(places.values())
    want = {at: (similar[line], line not in earlier and at == members[0]) for line, members in places.items() for at in members}
    assert max(similar.values()) > 200 and {(r["doc_id"], r["line"]): (r["n_similar"], r["kept"]) for r in rows} == want
    assert judged_lines(empty).count() == 0


def test_texts_made_of_repeated_lines_lose_them(spark):
    rnd = random.Random(8)
    line = lambda: " ".join("".join(rnd.choice("abdeiklmnorstu") for _ in range(6)) for _ in range(12))
    first = [[line() for _ in range(8)] for _ in range(4)]
    own = line()
    texts = first + [[x[0] for x in first] + [own], [x[1] for x in first], first[0][:7] + [first[0][7] + " more"], first[1], first[2][:4]]
    table = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_redundant_lines(spark, table, "").collect()}
    assert got == {**{k: "\n".join(t) for k, t in enumerate(first)}, 4: own, 7: "\n".join(first[1])}  # a whole copy is left for the next stage


def test_repeated_passages(docs, texts, empty):
    counts = Counter(tuple(w[i:i + 35]) for w in map(tokens, texts) for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in cut_ranges(docs, repeated_ranges(docs, bytes_in_range=20_000)).collect()}
    for k, words in enumerate(map(tokens, texts)):
        gone = {j for i in range(len(words) - 34) if counts[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[k]["n_words_"], got[k]["n_removed"]) == (len(words), len(gone))
        assert tokens(got[k]["text"]) == [w for j, w in enumerate(words) if j not in gone]
    assert got[0]["text"] is None and cut_ranges(empty, repeated_ranges(empty)).count() == 0


def test_near_duplicates(docs, texts, empty):
    sets = []
    for text in texts:
        words = tokens(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(docs, block=3).collect()  # small blocks, so that groups span several
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))}
    assert near_duplicates(empty).count() == 0


def test_copies_at_eighty_per_cent_leave_the_corpus(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles; two edits far apart change ten of them
    edited = [w + "x" * (k in (30, 60)) for k, w in enumerate(words)]  # 90 of 110 shingles: 82 %
    table = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(edited))], "doc_id bigint, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()] == [0]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(0, 40)] + [(50, 51), (7, 7)], "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_top_products(spark):
    rnd = np.random.default_rng(3)
    rows = [(k, rnd.integers(-99, 99, 6).tolist()) for k in range(700)] + [(k, [5, 5, 5, 5, 5, 5]) for k in range(700, 900)] + [(900, []), (901, None)]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products(table, table.filter("id % 50 = 0"), 5, shard_rows=200, block_rows=7).collect()}
    for q in range(0, 900, 50):
        best = sorted((-int(np.dot(v, rows[q][1])), k) for k, v in rows[:900] if k != q)[:5]
        assert [got[q, n] for n in range(1, 6)] == [(k, -s) for s, k in best]
    assert top_products(table.limit(0), table.limit(0)).count() == 0
