"""Standard corpus reports: each reads its table from a folder and covers every row of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.llm import articles, clusters, codes, decontamination, languages, licenses, packing, products, quality, secrets, sharding, simhash, urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the line-first cleaning verdict of every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents that each have the mixture of sources of the whole."""
    return sharding.shard_report(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or language model."""
    return urls.filter_urls(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return articles.article_report(_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys found in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.license_report(_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.group_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return languages.language_report(_table(spark, folder, "documents"))


def nearest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products with every hundredth vector."""
    return products.top_products(_table(spark, folder, "embeddings"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector and its distance to the centroid."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code of every vector, with its error."""
    return codes.encode_vectors(_table(spark, folder, "embeddings"))
