"""The corpus operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.llm.documents import beside_groups, read, staged
from skyforge.llm.lexical_search import ranked_documents
from skyforge.llm.line_dedup import judged_lines
from skyforge.llm.near_dedup import near_duplicates
from skyforge.llm.packing import cut_documents, pack_items
from skyforge.llm.quality_discriminant import fit_quality, score_quality
from skyforge.llm.quality_votes import vote_on_quality
from skyforge.llm.sharding import even_shards
from skyforge.llm.substring_dedup import cut_ranges, repeated_ranges
from skyforge.llm.toxicity import score_toxicity
from skyforge.llm.unigram import decode_documents, encode_documents
from skyforge.llm.vector_codes import encode_vectors
from skyforge.llm.vector_search import top_products
from skyforge.llm.web_archives import read_records, write_archives
from skyforge.session import new_work_root


def _fold(folds: int) -> Column:
    """The fold that a document's id falls into."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _finite(vector: str) -> Column:
    """Whether every component of a vector is a finite number."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out for judging it."""
    held_out = _fold(4) == 2
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scores = score_quality(docs, fit_quality(docs, read(spark, folder, "labels").filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the labels is held out for judging it."""
    held_out = _fold(5) == 0
    scores = score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the voting rules keep it."""
    return vote_on_quality(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_items(cut_documents(read(spark, folder, "documents"), path))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one that stays."""
    return near_duplicates(read(spark, folder, "documents"), percent=85)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of equal row counts, equal texts together."""
    placed = even_shards(read(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest product for every fiftieth embedding, in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read(spark, folder, "embeddings").filter(_finite("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_products(vectors, vectors.filter("id % 50 = 0"), k=5)


def unigram_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document's number of pieces, a hash of their ids, and whether decoding restores the text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read(spark, folder, "documents").select("doc_id", "text"), path)
    return decode_documents(encoded, path).select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them are in passages of 35 words or more that occur elsewhere,
    and a digest of the others."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut_ranges(docs, repeated_ranges(docs, window=35)).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with a word: its class, how many classes are similar, and whether it stays."""
    return judged_lines(read(spark, folder, "documents"), percent=90)


WEB_RECORDS_SQL = """
SELECT page_id, payload_bytes, payload_digest, CASE WHEN first < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN first < page_id THEN first END AS refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
             CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS first
      FROM pages)
"""


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives written from all pages hold, read back: each page's payload and whether it is stored under another page."""
    pages = read(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    records = read_records(write_archives(pages, new_work_root(spark, "web-archives")))
    page_id = lambda uri: F.regexp_extract(uri, r"(-?\d+)>$", 1).try_cast("long")
    return records.select(page_id("record_id").alias("page_id"), "payload_bytes", F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
                          "record_type", page_id("refers_to").alias("refers_to"))


LEXICAL_RANKING_SQL = r"""
WITH occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, docs),
wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), corpus GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def ranked_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, among all, to find where benchmark text has leaked."""
    items = read(spark, folder, "benchmark").select(F.col("item_id").alias("id"), "text")
    found = ranked_documents(read(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), items, k=50)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every embedding, in steps of 1/1024, with its error, that of its label, and a digest of the codebooks."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = read(spark, folder, "embeddings").filter(_finite("embedding")).select(F.struct("vec_id", "label").alias("id"), whole.alias("vector"))
    codes, codebooks = encode_vectors(rows)
    codes = staged(codes.select("id.*", "code", "error"), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    summed = beside_groups(codes, ["label"], "label_error", F.sum("error"), F.sum, F.xxhash64("vec_id"))
    return summed.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
