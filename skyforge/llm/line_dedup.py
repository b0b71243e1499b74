"""Lines that repeat, exactly or nearly, across a corpus: an exact set-similarity join.

A line is removed when an earlier line (by document id, then place) has a Jaccard similarity of at least
``percent`` between their sets of words. Similar lines differ in few words. If the words are dealt by their hashes into more parts than
may differ, one part at least is the same in both lines, so only lines with an equal part are compared. Their lengths and marks rule out
most other pairs before the full sets are compared. Copies of a line are one entry in the join.

``judged_lines`` counts all similar lines. ``repeated_lines`` asks for one earlier match only; lines of fewer than ``least_words``
words always stay.

Null texts have no lines. Rows with the same id must be copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge.llm.documents import staged

#: Lines with an equal part are compared in blocks of about so many.
BLOCK = 256


def _split(line: Column) -> Column:
    """The words of a line, and empty ones between spaces in a row."""
    for space in "\t\x0B\f\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.split(line, " ")


def _words(line: Column) -> Column:
    """The distinct words of a line."""
    return F.array_distinct(F.array_remove(_split(line), ""))


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    lines = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.posexplode(F.split(F.col(text_column).cast("string"), "\n")).alias("line", "words"))
    return lines.withColumn("hash", F.xxhash64("words"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_hashes(line: Column) -> Column:
    """The distinct words of a line as odd numbers below 2**60, in order."""
    number = lambda word: F.xxhash64(word).bitwiseAND(F.lit((1 << 60) - 1)).bitwiseOR(F.lit(1))
    return F.sort_array(F.array_remove(F.array_distinct(F.transform(_split(line), number)), number(F.lit(""))))


def _part_counts(n: Column, percent: int) -> Column:
    """Into how many parts a line of ``n`` words is cut: one more than may differ between it and a similar line that is not longer, for every
    length of that line. The numbers are rounded up to three binary digits, so that lines of similar lengths share them."""
    parts = lambda m: F.floor(m * (100 - percent) / percent).cast("int") + 1
    step = lambda p: F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(p)) - 3, F.lit(0)))
    return F.array_distinct(F.transform(F.sequence(parts(F.ceil(n * percent / 100)), parts(n)), lambda p: F.ceil(p / step(p)).cast("int") * step(p)))


def _cut(words: Column, parts: Column) -> Column:
    """Hashes of the ``parts`` ranges of equal width that the words fall into. Each range begins with an even number, its border."""
    borders = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: k * F.floor(F.lit(1 << 59) / parts) * 2)

    def ranges(mixed: Column) -> Column:
        begins = F.array_compact(F.transform(mixed, lambda x, i: F.when(x.bitwiseAND(F.lit(1)) == 0, i)))
        end = lambda b, k: F.coalesce(F.get(b, k + 1), F.size(mixed))
        return _once(begins, lambda b: F.transform(b, lambda begin, k: F.xxhash64(F.slice(mixed, begin + 1, end(b, k) - begin), parts)))

    return _once(F.sort_array(F.concat(words, borders)), ranges)


def line_parts(words: Column, percent: int, least_words: int) -> Column:
    """Hashes of all parts of a line, from its ``word_hashes``; null for a line of fewer than ``least_words``.

    Two similar lines, the shorter of m words, differ in at most m * (100 - percent) / percent words. So each line is cut
    as the shortest line similar to it would be, as its own length asks for, and in the ways between."""
    cuts = F.flatten(F.transform(_part_counts(F.size(words), percent), lambda parts: _cut(words, parts)))
    return F.when(F.size(words) >= least_words, cuts)


def _meeting_lines(lines: DataFrame, percent: int, least_words: int) -> DataFrame:
    """The distinct lines that have a part in common with another one, once for each such part: hash, first place (``at``), set of words,
    its size ``n`` and ``marks``, and all such parts of the line."""
    hashed = lines.select("hash", word_hashes(F.col("words")).alias("words"))
    parts = hashed.select("hash", F.explode(line_parts(F.col("words"), percent, least_words)).alias("part")).repartition("part")
    shared = parts.groupBy("part").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).filter("low < high").select("part")
    meeting = parts.join(shared.hint("shuffle_hash"), "part").groupBy("hash").agg(F.sort_array(F.collect_set("part")).alias("parts"))
    meeting = staged(meeting, "meeting-lines")
    # Few lines meet others; only these are cut into words again.
    kinds = lines.join(meeting, "hash", "left_semi").groupBy("hash").agg(F.min(F.struct("id", "line")).alias("at"), F.min("words").alias("words"))
    kinds = kinds.withColumn("words", F.array_distinct(F.transform(_words(F.col("words")), lambda word: F.hash(word)))).join(meeting, "hash")
    # Each word flips one of 64 bits, so two sets differ in at least as many words as their marks in bits.
    marks = F.aggregate("words", F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), w)))
    return staged(kinds.select("hash", "at", "words", F.size("words").alias("n"), marks.alias("marks"), "parts"), "line-words").withColumn("part", F.explode("parts"))


Line = Callable[[str], Column]


def _needed(a: Line, b: Line, percent: int) -> Column:
    """How many words two similar lines have in common."""
    return (a("n") + b("n")) * percent / (100 + percent)


def _similar(a: Line, b: Line, percent: int) -> Column:
    """Whether two different lines are similar, by their lengths and marks first, then by their words."""
    needed = _needed(a, b, percent)
    possible = (F.least(a("n"), b("n")) >= needed) & (F.bit_count(a("marks").bitwiseXOR(b("marks"))) <= a("n") + b("n") - 2 * needed)
    return (a("hash") != b("hash")) & possible & (F.size(F.array_intersect(a("words"), b("words"))) >= needed)


def _left(name: str) -> Column:
    return F.col(f"a.{name}")


def _right(name: str) -> Column:
    return F.col(f"b.{name}")


def line_blocks(met: DataFrame) -> DataFrame:
    """(part, block, lines): the lines with an equal part, dealt into lists of about ``BLOCK``, for the parts of more lines than that."""
    blocks = F.pmod("hash", F.col("blocks")).alias("block")
    line = F.struct(*[c for c in met.columns if c != "part"])
    return met.join(_large_parts(met), "part").groupBy("part", blocks).agg(F.collect_list(line).alias("lines"))


def _large_parts(met: DataFrame) -> DataFrame:
    """(part, blocks) of the parts of many lines. They are few, so the lines find them without a shuffle."""
    return F.broadcast(met.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1"))


def _similar_counts(lines: DataFrame, percent: int) -> DataFrame:
    """(hash, n_similar, n_earlier): how many other distinct lines are similar to a line, and how many of them occur first.

    Lines with an equal part are joined; where they are many, their blocks are, so that a large group of similar lines gives few rows.
    A pair counts at the first part that both lines have, and is never stored."""
    met = _meeting_lines(lines, percent, 1)
    first = lambda a, b: F.element_at(F.array_intersect(a("parts"), b("parts")), 1) == _left("part")

    def counts(a: Column) -> Column:
        similar = F.filter(_right("lines"), lambda b: _similar(a.getItem, b.getItem, percent) & first(a.getItem, b.getItem))
        return _once(similar, lambda found: F.struct(a["hash"].alias("hash"), F.size(found).alias("similar"), F.size(F.filter(found, lambda b: b["at"] < a["at"])).alias("earlier")))

    few, many = met.join(_large_parts(met), "part", "left_anti"), line_blocks(met)
    same_part = _left("part") == _right("part")
    pairs = few.alias("a").join(few.alias("b"), same_part & _similar(_left, _right, percent) & first(_left, _right)).select(
        _left("hash").alias("hash"), F.lit(1).alias("similar"), (_right("at") < _left("at")).cast("int").alias("earlier"))
    of_blocks = F.filter(F.transform(_left("lines"), counts), lambda line: line["similar"] > 0)
    found = pairs.union(many.alias("a").join(many.alias("b"), same_part).select(F.inline(of_blocks)))
    return found.groupBy("hash").agg(F.sum("similar").alias("n_similar"), F.sum("earlier").alias("n_earlier"))


def judged_lines(docs: DataFrame, percent: int = 90, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every line with a word: its class of equal lines, how many other classes are similar, and whether it is ``kept``
    because no earlier line is equal or similar. Lines count from 0 in their text."""
    lines = _lines(docs, id_column, text_column)
    similar = _similar_counts(lines, percent)
    lines = lines.filter(F.trim("words", F.lit(" \t\x0B\f\r")) != "").select("id", "line", "hash")
    verdicts = lines.groupBy("hash").agg(F.min(F.struct("id", "line")).alias("at")).join(similar, "hash", "left")
    kept = (F.coalesce("n_earlier", F.lit(0)) == 0) & (F.struct("id", "line") == F.col("at"))
    return lines.join(verdicts, "hash").select(
        F.col("id").alias(id_column), "line", F.col("hash").alias("class_id"), F.coalesce("n_similar", F.lit(0)).alias("n_similar"), kept.alias("kept"))


def repeated_lines(docs: DataFrame, percent: int = 90, least_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, line, first_id, length) of every line that an earlier one makes redundant. ``first_id`` is the document that holds an equal
    line first, null if the earlier one is only similar; lines count from 0 in their text."""
    lines = _lines(docs, id_column, text_column)
    met = _meeting_lines(lines, percent, least_words)
    earlier = (_left("part") == _right("part")) & (_right("at") < _left("at")) & _similar(_left, _right, percent)
    near = met.alias("a").join(met.alias("b"), earlier, "left_semi").select("hash").distinct().withColumn("near", F.lit(True))

    long_enough = F.size(_words(F.col("words"))) >= least_words
    verdicts = lines.filter(long_enough).groupBy("hash").agg(F.min(F.struct("id", "line")).alias("at")).join(near, "hash", "left")
    equal = F.struct("id", "line") != F.col("at")
    return lines.select("id", "line", "hash", F.length("words").alias("length")).join(verdicts, "hash").filter(F.coalesce("near", F.lit(False)) | equal).select(
        F.col("id").alias(id_column), "line", F.when(equal, F.col("at.id")).alias("first_id"), "length")


def redundant_lines(docs: DataFrame, percent: int = 90, least_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lines, most) of the documents with redundant lines: their numbers in order, and the other document that first held
    the largest part of the text in equal lines, as (length, first_id)."""
    found = repeated_lines(docs, percent, least_words, id_column, text_column)
    by_source = found.groupBy(id_column, "first_id").agg(F.collect_set("line").alias("lines"), F.sum("length").alias("length"))
    other = F.when(F.col("first_id") != F.col(id_column), F.struct("length", "first_id"))
    return by_source.groupBy(id_column).agg(F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines"), F.max(other).alias("most"))


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines of the given numbers; null numbers leave it as it is."""
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(lines, i))
    return F.when(lines.isNull(), text).otherwise(F.array_join(kept, "\n"))
