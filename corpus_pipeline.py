"""A training corpus from raw documents: known languages, one of each group of near duplicates, mixed, and tokenized."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import languages
from lotwise.llm.bpe import read_vocabulary, with_text, with_tokens
from lotwise.llm.mixing import mixed_documents
from lotwise.llm.near_duplicates import near_duplicate_groups
from lotwise.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text fits one of the languages of the labelled documents; the rest, and empty texts, go."""
    return languages.identify(docs, languages.train(docs)).where("accepted").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document taken twice has two rows."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its text again."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.select("doc_id", "source", "lang", F.sha2("text", 256).alias("digest"), "text")
    tokens = stored(with_tokens(rows, vocabulary))  # so that encoders and decoders don't share a worker's memory
    decoded = with_text(tokens.withColumn("ids", F.col("tokens")), vocabulary, tokens="ids")
    return decoded.select("doc_id", "source", "lang", "tokens", F.size("tokens").alias("n_tokens"),
                          (F.sha2("decoded", 256) == F.col("digest")).alias("decodes"))


STAGES = [
    ("language_id", known_language),
    ("ngram_jaccard_join", one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each works on the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
