"""The operators applied to the stored tables.

Every job is a function of ``(spark, tables_dir)`` that reads whole tables
``<name>.parquet`` and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.adaptive_quality import judge_quality
from feedstar.llm.byte_pairs import encode_bytes
from feedstar.llm.line_dedup import drop_shared_lines
from feedstar.llm.page_text import extract_text
from feedstar.llm.passage_index import find_passages
from feedstar.llm.sentence_pieces import encode_pieces
from feedstar.llm.sharding import assign_shards
from feedstar.llm.simhash import near_duplicate_groups
from feedstar.llm.token_counts import count_tokens
from feedstar.llm.toxicity import fit_toxicity, score_toxicity
from feedstar.llm.url_templates import judge_urls
from feedstar.llm.whitening import whiten
from feedstar.sources.tables import read_table

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
TOXIC_FROM = 0.3
SHARDS = 8
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page URLs to crawl: by fixed rules, else by the quality labels of similar paths.

    The last number in a page's path is the id of the document it shows, which
    ties paths to document labels.
    """
    labels = (
        read_table(spark, tables_dir, "labels")
        .where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("label_key"))
        .agg((F.min("quality") == 1).alias("good"))
    )
    number = F.regexp_extract(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1), r"(?s)^.*/([0-9]{1,18})(?![0-9])", 1)
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, labels, F.try_to_number(number, F.lit("9" * 18)).cast("bigint"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep by the measures of their words and lines."""
    too_short_or_repetitive = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_quality(read_table(spark, tables_dir, "documents"), too_short_or_repetitive)


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the lines that ten or more documents share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, least_documents=10).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context length."""
    counted = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded="decoded", packed=True)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of ten words of benchmark items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10, near_span=20)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document among eight shards, and its shard among nine."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document, named by its smallest document id."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(key: Column) -> Column:
    """Whether a document's label is kept for testing and never learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def byte_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # The decoded bytes take the place of the text.
    return encode_bytes(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), data="text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def white_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the 16 principal components, scaled to unit variance.

    ``deviation`` is null where it exceeds a bigint.
    """
    return whiten(read_table(spark, tables_dir, "embeddings"), components=16).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
