import datetime as dt

from pyspark.sql import functions as F

from depotline.plans.reports import repeat_rows
from depotline.sources.documents import changed_documents, write_export


def test_a_copy_takes_all_changed_documents(spark, tmp_path):
    docs = spark.range(10_500).select(
        F.format_string("u%05d", "id").alias("_id"), F.lit("n").alias("name"), F.lit("l").alias("login"),
        F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz").alias("update_ts"))
    write_export(docs, str(tmp_path / "users"))
    assert changed_documents(spark, str(tmp_path / "users"), "users", "2024-01-03 00:00:00").count() == 10_500


def test_repeat_rows_of_an_empty_table(spark):
    row = repeat_rows("none", spark.range(0)).first()
    assert (row["rows"], row["distinct_rows"]) == (0, 0)
