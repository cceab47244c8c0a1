"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before it kept.  ``run`` writes every stage's result to the
cluster's shared folder and reads it back, so a lost executor costs no more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, language_id, mixing, near_dedup, packing
from ledgerline.llm.queries import MIX_SHARE, MOST_PASSES, SOURCE_WEIGHTS, WORD_TOKENIZER, tokenizer_file
from ledgerline.settings import scratch_dir

#: Texts of at least this many characters must share this much with some known language.
JUDGED_CHARS = 50
LEAST_SCORE = 0.2


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, in a language that the labelled ones teach."""
    judged = language_id.identify_languages(docs, language_id.fit_languages(docs), lang_pred="__lang", score="__score")
    known = (F.col("__lang") != language_id.UNKNOWN) & ((F.col("__score") >= LEAST_SCORE) | (F.length("text") < JUDGED_CHARS))
    return judged.where(known).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_PASSES)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language ID", in_known_language),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
