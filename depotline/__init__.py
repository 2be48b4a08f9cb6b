"""depotline: incremental warehouse loading and settlement marts on Spark.

The package lands three source systems of a food-delivery business (a bonus
database with an event outbox, an order document store and a courier service
feed) in a staging layer, builds a snowflake schema from them with reusable
DataFrame operators, and computes courier-payout and restaurant-settlement
marts in exact decimal arithmetic.

Layout:

* ``sources``    readers for the raw inputs (Parquet exports, JDBC, paged API)
* ``functions``  Column expressions: JSON payloads, times, money rules
* ``operators``  DataFrame-in, DataFrame-out building blocks: merges,
                 type-2 history, key resolution, constraint checks, cursors
* ``plans``      the staging, dimension, fact and mart transformations
* ``streaming``  Structured Streaming versions of the incremental loads
* ``jobs``       entry points taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
