"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.session import run_folder


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) of every linked id.

    In each round an id takes the smallest component among its own and its
    neighbours', and then that component's own component, so long chains shrink
    fast. Rounds are written tables: nothing is gathered on the driver, and a
    lost executor costs one round at most.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    both = links.select(F.col(a).alias("id"), F.col(b).alias("other"))
    both.union(both.select("other", "id")).where("id != other").distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("component")).write.parquet(f"{folder}/0")
    now, k = spark.read.parquet(f"{folder}/0"), 0
    while True:
        k += 1
        near = (both.join(now.withColumnRenamed("id", "other"), "other").groupBy("id")
                .agg(F.min("component").alias("near")))
        least = now.join(near, "id").select("id", "component", F.least("component", "near").alias("least"))
        jump = now.select(F.col("id").alias("least"), F.col("component").alias("next"))
        (least.join(jump, "least").select("id", F.col("next").alias("component"), (F.col("next") < F.col("component")).alias("moved"))
         .write.parquet(f"{folder}/{k}"))
        now = spark.read.parquet(f"{folder}/{k}")
        if now.where("moved").isEmpty():
            return now.select("id", "component")
        now = now.select("id", "component")
