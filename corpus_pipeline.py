"""Turn raw documents into a shuffled, tokenized training corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)`` and returns the
documents that go on, with their columns unchanged; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, language, mixing, secrets, shingle_join
from salescope.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from salescope.plans.outputs import output_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as empty ones."""
    rejected = language.document_languages(docs).where(~F.col("accepted") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    classes = shingle_join.similar_documents(docs, words=5, similarity=0.8)
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the text; every document stays."""
    return secrets.mask_secrets(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that each source has its target share, and shuffle them."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, in the order of the mixture."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file()).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", mask_credentials),
    ("mixture", mix_to_target_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
