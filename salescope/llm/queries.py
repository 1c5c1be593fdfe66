"""Jobs over a folder of tables, one for each operator, with the settings used in production.

Each takes ``(spark, source_dir)`` and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salescope.llm import bpe, exact_search, hidden_markov, kneser_ney, language, mixing, near_vectors, passages, ranked_search, secrets, shingle_join, visible_text

#: Shares of all characters that named sources get in the training mixture.
SOURCE_WEIGHTS = {"src0": 0.15, "src1": 0.1}


def tokenizer_file() -> str:
    """The tokenizer that training uses, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, source_dir, "documents"), tokenizer_file())


def similar_document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.similar_documents(_table(spark, source_dir, "documents"), words=4, similarity=0.85)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and classes of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors.near_duplicates(_table(spark, source_dir, "embeddings"), threshold=0.93)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of all web pages, with its layout."""
    return visible_text.extract_text(_table(spark, source_dir, "pages"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a hidden Markov model and under word frequencies."""
    return hidden_markov.score_documents(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is good enough to keep."""
    return kneser_ney.judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches, by exact inner product, for each embedding whose id is divisible by 50."""
    rows = _table(spark, source_dir, "embeddings")
    return exact_search.top_matches(rows.where("vec_id % 50 = 0"), rows, k=5, levels=256)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    return language.document_languages(_table(spark, source_dir, "documents"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page, from its text, its markup and its address."""
    return language.page_languages(_table(spark, source_dir, "pages"))


def training_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents, repeated so that each source has its target share, in random order."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"), SOURCE_WEIGHTS)


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strings in the documents that could be credentials, and which of them are."""
    return secrets.find_secrets(_table(spark, source_dir, "documents"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted terms."""
    return ranked_search.best_documents(_table(spark, source_dir, "benchmark"), _table(spark, source_dir, "documents"), k=10)


def unrepeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere."""
    return passages.removal_digests(_table(spark, source_dir, "documents"))
