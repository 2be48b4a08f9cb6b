"""From raw documents to packed training sequences, stage by stage.

Each stage works on what its predecessor kept; all but the last return documents
with all their columns, whatever their names. Every row is judged by its own text,
also where rows repeat, share an id or lack one. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import decontamination, packing, quality, secrets, setjoin
from depotline.llm.columns import free_name
from depotline.session import run_folder, ship_package


def _prepare(spark: SparkSession) -> None:
    ship_package(spark)
    # Spark and Python each hold whole batches of texts; fewer rows in them need less memory.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model, fitted on the labelled ones, doesn't reject."""
    _prepare(spark)
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model) >= 0.7)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are linked by similar word shingles, keep the one with the smallest id.

    Every row counts as a document of its own, also one without an id or with
    the id of another row.
    """
    _prepare(spark)
    folder, key = run_folder(spark, "numbered-documents"), free_name(docs, "row_key")
    # Rows order by id, those without one last; the number is written so that it stays the same.
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.withColumn(key, row).write.parquet(folder)
    docs = spark.read.parquet(folder)
    groups = setjoin.similar_groups(docs.select(key, "text"), doc=key, size=5, percent=80)
    number = free_name(docs, "number")
    first = groups.where(F.col(key) == F.col("component_id")).select(F.col(f"{key}.number").alias(number))
    return docs.join(first, F.col(f"{key}.number") == F.col(number), "left_semi").drop(key)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    _prepare(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    into = free_name(docs, "found")
    found = decontamination.find_benchmark_words(docs, benchmark, into)
    return found.where(F.size(f"{into}.hits") == 0).drop(into)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a secret."""
    _prepare(spark)
    into = free_name(docs, "secrets")
    found = secrets.scan_versions(docs, run_folder(spark, "secrets-ledger"), path="doc_id", into=into)
    return found.where(F.size(into) == 0).drop(into)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that remain into sequences of 1024 tokens."""
    _prepare(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("similar documents", one_of_similar),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written and read again."""
    folder, docs = run_folder(spark, "corpus-pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
