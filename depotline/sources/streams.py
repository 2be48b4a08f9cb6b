"""Source tables read as streams of newly arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotline.sources.tables import read_table


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of ``<folder>/<name>.parquet`` as they arrive.

    The table may be one file or a folder of files; the glob covers both. The
    schema is fixed from the files present when the stream starts.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")
