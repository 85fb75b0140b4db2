"""From raw documents to token ids: five stages, each reading what the one before it wrote.

A stage is a function ``(spark, docs, folder) -> DataFrame``; ``folder`` holds the
tables with labels and benchmark items. All stages but the last return the columns
of ``docs``. Rows are told apart by key and text together, so rows without a key
and repeated keys are judged by their own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, language_id, phrase_index, toxicity
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.shared import fold, read_table, written
from tickwise.session import new_run_folder


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key made of ``doc_id`` and ``text``, and the key's name."""
    key = _free(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    labels = read_table(spark, folder, "labels")
    index = toxicity.train(docs, labels.where(F.coalesce(fold(F.col("doc_id"), 3) != 1, F.lit(False))))
    found = _free(docs, "found")
    return toxicity.score(docs, index, into=found).where(F.col(f"{found}.score") < toxicity.THRESHOLD).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without a letter, and those that no learned language fits better than all others together."""
    network = language_id.train(docs.where(F.coalesce(fold(F.col("doc_id"), 4) != 2, F.lit(False))))
    found = _free(docs, "found")
    return language_id.identify(docs, network, into=found).where(F.col(f"{found}.score") >= 0.5).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    keyed, key = _keyed(docs)
    found = near_duplicates(keyed, words=5, percent=80, doc_id=key)
    rest = keyed.join(found.where(~F.col("kept")).select(F.col("doc_id").alias(key)).distinct(), key, "left_anti")
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(key))
    if not repeated.isEmpty():  # the same row twice: one key, so neither was left out above
        rest = rest.join(repeated, key, "left_anti").unionByName(rest.join(repeated, key, "left_semi").dropDuplicates([key]))
    return rest.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages in a twentieth of their words or more."""
    keyed, key = _keyed(docs)
    found = phrase_index.contamination(keyed, read_table(spark, folder, "benchmark"), doc_id=key)
    bad = found.where("contaminated").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(bad, key, "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids, and a digest of the text that they decode to.

    The ids are written before they are decoded: one task would otherwise keep two workers with the vocabulary's tables.
    """
    vocabulary = bpe.vocabulary_text()
    decoded = _free(docs, "decoded")
    encoded = written(bpe.encode(docs, vocabulary), "encoded-texts")
    done = bpe.decode(encoded, vocabulary, into=decoded)
    return done.withColumn("decoded_sha256", F.sha2(decoded, 256)).drop(decoded)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark contamination", drop_contaminated),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written to the shared folder before the next reads it."""
    docs = read_table(spark, folder, "documents")
    out = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
