"""Document collections of the order system, read from collection exports.

An export holds one JSON document per line, as a document store's export
tool writes it. A scheduled copy reads all documents changed within a
look-back window before its run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotline.plans.staging import changed_within

# Fields of each collection as the order system stores them.
COLLECTION_SCHEMAS = {
    "users": "_id string, name string, login string, update_ts timestamp_ntz",
    "restaurants": ("_id string, name string, menu array<struct<_id: string, name: string, price: decimal(19,5), "
                    "category: string>>, update_ts timestamp_ntz"),
    "orders": ("_id string, date timestamp_ntz, final_status string, restaurant struct<id: string>, "
               "user struct<id: string>, order_items array<struct<id: string, name: string, price: decimal(19,5), "
               "quantity: int>>, cost decimal(19,5), payment decimal(19,5), bonus_payment decimal(19,5), "
               "statuses array<struct<status: string, dttm: timestamp_ntz>>, update_ts timestamp_ntz"),
}

JSON_READ_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "mode": "FAILFAST"}


def read_export(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """A collection export with the collection's fixed schema; nothing inferred."""
    return spark.read.options(**JSON_READ_OPTIONS).schema(COLLECTION_SCHEMAS[collection]).json(path)


def changed_documents(spark: SparkSession, path: str, collection: str, as_of, days: int = 8) -> DataFrame:
    """All documents of an export that changed within the look-back before ``as_of``."""
    return changed_within(read_export(spark, path, collection), as_of, days)


def write_export(df: DataFrame, path: str) -> None:
    """Write documents as JSON lines in the export format read above, to a
    folder that must not exist yet."""
    df.write.options(timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)

