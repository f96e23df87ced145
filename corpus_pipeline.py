"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import bpe, decontamination, language_id, minhash_dedup, secrets
from linkrank.sources.tables import load_table
from linkrank.sources.workspace import Workspace


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach: null, empty or without a letter."""
    found = language_id.identify(docs, language_id.learn(docs))
    return found.where("language <> 'und'").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Of rows with equal ids and texts one stays, null ids included. Only documents that go or
    whose id is repeated are looked up by id, so most texts aren't moved.
    """
    found = minhash_dedup.near_duplicates(docs).groupBy(F.col("doc_id").alias("__id"))
    marks = found.agg(F.min("kept").alias("__kept"), F.count("*").alias("__rows")).where("not __kept or __rows > 1")
    marked = docs.join(marks, docs["doc_id"].eqNullSafe(marks["__id"]), "left")
    once = marked.where("__rows is null").select(*docs.columns)
    repeated = marked.where("__kept and __rows > 1").select(*docs.columns)
    return once.union(repeated.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_passages(docs, decontamination.read_passages(load_table(spark, sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks)
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is a table that the next stage reads."""
    work = Workspace(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.write_plain(stage(spark, docs, sf_dir), name)
    return docs
