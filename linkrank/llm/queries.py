"""One function per job over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    fill_in_middle,
    language_id,
    lm_scoring,
    minhash_dedup,
    secrets,
    source_mix,
    warc,
)
from linkrank.sources.tables import load_table
from linkrank.sources.workspace import Workspace


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode_tokens(bpe.encode_texts(load_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, with a digest of the items concerned."""
    passages = decontamination.read_passages(load_table(spark, data_dir, "benchmark"))
    found = decontamination.find_passages(load_table(spark, data_dir, "documents"), passages)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, one document kept of each."""
    return minhash_dedup.near_duplicates(load_table(spark, data_dir, "documents"), size=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way, one embedding kept of each."""
    return embedding_dedup.near_duplicates(load_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all places as ``kind:start:end``."""
    found = secrets.find_secrets(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(named(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        named(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the remaining quarter, on which the accuracy can be measured.
    """
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn(documents.where(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest, and which record revisits which."""
    path = Workspace(spark, "archives").path("warc")
    warc.write_archives(load_table(spark, data_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document resembles those labelled as good than the whole corpus."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    good = load_table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    marked = documents.join(good.hint("merge"), "doc_id", "left")  # the labels grow with the documents
    models = lm_scoring.learn_models(marked, "good")
    return lm_scoring.score_documents(documents, models)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix half as large again as all documents: what each source gets of it, and each document's part."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return source_mix.mix_sources(documents, weights=(3, 1, 2), share=1.5, most=2)


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into lines and rearranged for filling in its middle, with digests of that text and of the original restored from it."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    text, form = F.col("fim_text"), F.col("fim_form")
    return fill_in_middle.fill_in_middle(documents).select(
        "doc_id",
        F.col("fim_units").alias("n"),
        form.alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"),
        F.col("fim_middle_chars").alias("middle_chars"),
        F.sha2(text, 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text(text, form), 256).alias("restored_sha256"),
    )
