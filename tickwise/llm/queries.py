"""One function per training-data job over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    bpe, filter_audit, language_id, license_scan, line_dedup, near_duplicates, phrase_index, source_audit, token_files, top_k, toxicity,
)
from tickwise.llm.shared import fold, read_table
from tickwise.session import new_run_folder


def huffman_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a Huffman-coded token folder and read it back: place, length and checksum of each."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, bpe.vocabulary_text(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and of the decoded text."""
    vocabulary = bpe.vocabulary_text()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    done = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    digest = F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256)
    return done.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 13-word windows of benchmark items, and which items those are."""
    found = phrase_index.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    network = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones, with the nearest examples as evidence."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    found = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels.where(~held_out)))
    score = F.col("toxicity.score")
    return found.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= toxicity.THRESHOLD).cast("int").alias("predicted"), "toxicity.evidence")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 4-word shingles agree to 80 percent or more."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest products of every twentieth embedding with all others."""
    return top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families and notices in every document."""
    return license_scan.scan(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each language, under every order and at every step."""
    return filter_audit.audit(filter_audit.mask_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: lines before, lines dropped, digest of the rest."""
    done = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their frequent terms, and the terms that mark each source."""
    return source_audit.divergence(read_table(spark, folder, "documents"))
