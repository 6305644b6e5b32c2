"""Ready-made runs of the training-data operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import languages
from lotwise.llm.bpe import read_vocabulary, token_digests
from lotwise.llm.filter_audit import audit_files
from lotwise.llm.language_model import score_texts
from lotwise.llm.mixing import mixing_amounts
from lotwise.llm.near_duplicates import near_duplicate_groups
from lotwise.llm.neighbours import nearest_vectors
from lotwise.llm.sequences import packed_documents
from lotwise.sources.tables import spread


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(folds: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id as text, modulo the number of folds. Fold 0 is held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir), width=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    rows = documents(spark, data_dir).select("doc_id", "text", "lang")
    model = languages.train(rows.where(fold(5) != 0))
    found = languages.identify(rows.select("doc_id", "text", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "cross_entropy", "accepted")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a bigram model learned from nine tenths of them."""
    return score_texts(documents(spark, data_dir).withColumn("held_out", F.coalesce(fold(10) == 0, F.lit(False))))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizer`` is a ``tokenizer.json`` file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = spread(documents(spark, data_dir).select("doc_id", "text"), "doc_id", "text")
    return token_digests(texts, read_vocabulary(path))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors to each vector whose id 100 divides."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources, half as large again as the documents, takes of each document."""
    return mixing_amounts(documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes in every order of applying them, for each source."""
    return audit_files(spark, f"{data_dir}/documents.parquet", spark.read.parquet(f"{data_dir}/labels.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of 4,096 tokens, as few as possible."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packed_documents(documents(spark, data_dir), file.read())
