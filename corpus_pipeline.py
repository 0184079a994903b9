"""From raw documents to token ids: the cleaning pipeline for a training corpus.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on all
documents its predecessor kept.  ``run`` applies them to the ``documents``
table, writes each stage's result to the shared work folder and reads it back,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.jobs import TOXIC_FROM, held_out, tokenizer_file
from feedstar.llm.line_dedup import drop_shared_lines
from feedstar.llm.passage_index import find_passages
from feedstar.llm.sentence_pieces import encode_pieces
from feedstar.llm.simhash import drop_near_duplicates
from feedstar.llm.tables import spare_name, stored
from feedstar.llm.toxicity import fit_toxicity, score_toxicity
from feedstar.sources.tables import read_table


def keep_ordinary(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are probably not toxic, judged by models of the labelled ones."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    score = spare_name(docs, "_toxicity")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), score=score)
    return scored.where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    n_lines, n_dropped = spare_name(docs, "_n_lines"), spare_name(docs, "_n_dropped")
    cleaned = drop_shared_lines(docs, least_documents=10, n_lines=n_lines, n_dropped=n_dropped)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without any passage of ten words of a benchmark item.

    Whether a document leaks follows from its text alone, so texts are told apart by short digests.
    """
    digest = spare_name(docs, "_digest")
    keyed = docs.withColumn(digest, F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16))
    found = find_passages(keyed, read_table(spark, tables_dir, "benchmark"), window=10, key=digest)
    leaks = stored(found.where("n_hit > 0").select(digest).distinct(), "leaks")
    return keyed.join(leaks, digest, "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their piece ids; ``text`` is what the ids decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded="text")


STAGES = [
    ("toxicity", keep_ordinary),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to encoded documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
