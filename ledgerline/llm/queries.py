"""Ready-made jobs over a folder of corpus tables (``documents`` as Parquet).

Tokenizer and vocabulary files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, filter_audit, fingerprints, language_id, line_dedup, mixing, near_dedup, packing, repeated_passages, secret_scan, token_files
from ledgerline.settings import scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Weights of the sources in order of name, again and again; words of the mix against those there are; most passes over a source.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MOST_PASSES = 2.0
#: Letters of the audited filters: short, repetitive, shouting, symbols, copies.
AUDITED_FILTERS = "ABCDE"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(WORD_TOKENIZER))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all texts and of edited copies, and how alike they are."""
    return fingerprints.fingerprint_edits(documents(spark, folder))


def passages_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of 50 or more words that stand in the corpus more than once."""
    return repeated_passages.repeated_passages(documents(spark, folder))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and random strings in all texts."""
    return secret_scan.scan_secrets(documents(spark, folder), tokenizer_file(VOCABULARY))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stands for each document's text, white space aside."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all texts by a model that never saw a quarter of the documents."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mixing.mix_sizes(documents(spark, folder), SOURCE_WEIGHTS, MIX_SHARE, MOST_PASSES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_dedup.near_duplicates(documents(spark, folder), shingle_words=3, likeness=85)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return line_dedup.remove_shared_lines(documents(spark, folder)).select("doc_id", "source", "text", "removed_lines")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from the files they were written to."""
    docs = documents(spark, folder)
    path = scratch_dir(spark, "token-ids")
    token_files.write_token_files(docs, path, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, path, docs.schema["doc_id"].dataType)
    return stored.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, per language."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return filter_audit.audit_orders(filter_audit.failure_cells(documents(spark, folder), labels), AUDITED_FILTERS)
