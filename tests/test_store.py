"""What the table store asks of Spark: no needless jobs, no plan run twice."""

from pyspark.sql import functions as F

from depotline.plans.writes import TableStore
from depotline.session import run_folder


def _store(spark):
    return TableStore(spark, run_folder(spark, "test-store"), fresh=True)


def test_reading_a_written_table_starts_no_job(spark):
    store, rows = _store(spark), spark.range(5).withColumn("month", F.lit("a"))
    store.write("whole", rows)
    store.append("log", rows)
    store.merge_parts("parts", rows, ["id"], F.col("month"), ["month"])
    spark.sparkContext.setJobGroup("only-reads", "")
    try:
        tables = [store.read(t) for t in ("whole", "log", "parts")]
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("only-reads")
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert [t.count() for t in tables] == [5, 5, 5]


def test_a_merged_batch_is_computed_once(spark):
    store, seen = _store(spark), spark.sparkContext.accumulator(0)

    def month(i):
        seen.add(1)
        return str(i % 3)

    rows = spark.range(12).withColumn("month", F.udf(month)("id"))
    for loads in (1, 2):
        store.merge_parts("parts", rows, ["id"], F.col("month"), ["month"])
        assert seen.value == 12 * loads
    assert sorted(tuple(r) for r in store.read("parts").collect()) == [(i, str(i % 3)) for i in range(12)]


def test_a_store_as_it_is_ignores_later_commits(spark):
    store = _store(spark)
    store.write("t", spark.range(3))
    then = store.as_it_is()
    store.write("t", spark.range(7))
    assert (then.read("t").count(), store.read("t").count()) == (3, 7)


def test_stored_and_new_rows_of_a_key_are_combined(spark):
    store = _store(spark)
    for first in (0, 5):
        rows = spark.range(first, first + 10).select("id", (F.col("id") % 3).alias("part"), F.lit(1).cast("bigint").alias("n"))
        store.merge_parts("sums", rows, ["id"], F.col("part"), None, combine=lambda r: r.groupBy("id", "part").agg(F.sum("n").alias("n")))
    assert {r.id: r.n for r in store.read("sums").collect()} == {i: 2 if 5 <= i < 10 else 1 for i in range(15)}


def test_a_unique_batch_is_not_grouped(spark):
    store = _store(spark)
    old, new = (spark.range(first, first + 4).select("id", F.lit("a").alias("month"), F.lit(n).alias("n")) for first, n in ((0, 2), (2, 1)))
    for rows in (old, new):
        store.merge_parts("parts", rows, ["id"], F.col("month"), ["n"], unique=True)
    assert {r.id: r.n for r in store.read("parts").collect()} == {0: 2, 1: 2, 2: 2, 3: 2, 4: 1, 5: 1}
