"""Ready-made runs of the training-data operators over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotline.llm import (decontamination, divergence, infill, language, links, negatives, packing, quality, repeats,
                           secrets, setjoin, vectors)
from depotline.session import ship_package


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones."""
    return quality.quality_report(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, with each distinct text scanned once."""
    return secrets.secrets_report(table(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark."""
    return decontamination.contamination_report(
        table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the links between hosts."""
    return links.url_report(table(spark, source_dir, "pages"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenised documents packed into sequences of 1024 tokens."""
    return packing.packing_report(table(spark, source_dir, "documents"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return setjoin.similar_groups(table(spark, source_dir, "documents"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of at least 0.98."""
    return vectors.near_vectors(table(spark, source_dir, "embeddings"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that also occur earlier."""
    return repeats.repeats_report(table(spark, source_dir, "documents"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a language model trained on most of them."""
    return language.language_report(table(spark, source_dir, "documents"))


def language_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose characters and words look like those of a language."""
    return divergence.judge_texts(table(spark, source_dir, "documents"))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents rearranged so that a model learns to fill in their middle."""
    return infill.infill_report(table(spark, source_dir, "documents"))


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors of other labels that are nearly as similar to an anchor as its positives."""
    return negatives.negatives_report(table(spark, source_dir, "embeddings"))
