"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, as a table of its own, so that a lost executor or
a stopped run costs one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.llm.documents import read, staged, unused_name
from skyforge.llm.line_dedup import redundant_lines, without_lines
from skyforge.llm.near_dedup import near_duplicates
from skyforge.llm.packing import cut_documents, pack_items
from skyforge.llm.quality_discriminant import fit_quality, score_quality
from skyforge.llm.substring_dedup import cut_ranges, repeated_ranges


def _with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The ``columns`` of ``docs`` with a new text and its number of characters."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad, learnt from the labels."""
    score = unused_name(docs, "score")
    model = fit_quality(docs, read(spark, folder, "labels"))
    return score_quality(docs, model, score_column=score).filter(F.col(score) >= 0.5).drop(score)


def drop_redundant_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that an earlier line makes redundant. Texts of which no word is left go too.

    A text stays whole if 90 % of it, and of one earlier text, are the same lines: it is a copy of that document, which the next
    stage removes as such. Documents without a line to remove stay as they are, null and empty texts among them."""
    number, lines, most, source, source_length = (unused_name(docs, name) for name in ("line_id", "lines", "most", "source", "source_length"))
    found = redundant_lines(docs).select(F.col("doc_id").alias(number), F.col("lines").alias(lines), F.col("most").alias(most))
    sources = docs.select(F.col("doc_id").alias(source), F.length("text").alias(source_length))
    found = found.join(sources, F.col(f"{most}.first_id") == F.col(source), "left")
    joined = docs.join(found, F.col("doc_id") == F.col(number), "left")
    is_copy = F.coalesce(F.col(f"{most}.length") >= 0.9 * F.greatest(F.length("text"), source_length), F.lit(False))
    left = joined.withColumn("text", F.when(is_copy, F.col("text")).otherwise(without_lines(F.col("text"), F.col(lines)))).filter(
        F.col(lines).isNull() | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    return _with_text(left, docs.columns, F.col("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, linked from a similarity of 80 % on."""
    return docs.join(near_duplicates(docs, percent=80).filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 35 words or more that occur elsewhere."""
    return _with_text(cut_ranges(docs, repeated_ranges(docs)), docs.columns, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document and their places in sequences of 4096.

    Only lengths go through the packing; the ids join their places afterwards."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(docs, tokenizer, with_ids=True).withColumn("item", F.monotonically_increasing_id())
    pieces = staged(pieces, "token-ids")  # numbered once, as rows with equal ids are packed once each
    places = pack_items(pieces.select("item", "length")).select("item", "sequence_id", "offset")
    return pieces.join(places.hint("merge"), "item").drop("item")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_redundant_lines),
    ("near dedup", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
