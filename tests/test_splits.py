"""Repeated tables: dense ids in order, and partitions that files can store without writing every copy out."""

from pyspark.sql import functions as F

from tessera.operators import splits as S


def test_copies_are_dense_and_partitions_hold_little_text(spark):
    # Made-up texts of 2,048 bytes, 12 MB in all; every seventh row has none.
    text = F.when(F.col("id") % 7 > 0, F.repeat(F.sha2(F.col("id").cast("string"), 256), 32))
    df = spark.range(7000).select((F.col("id") * 3).alias("doc_id"), text.alias("text"))
    got = S.replicate_rows(df, "doc_id", 3).withColumn("part", F.spark_partition_id())
    largest = got.where("copy = 0").groupBy("part").agg(F.sum(F.octet_length("text")).alias("size")).agg(F.max("size")).first()[0]
    assert largest < 1 << 20
    assert got.where("new_id = copy * 7000 + doc_id / 3").select("new_id").distinct().count() == 21000 == got.count()
    joined = got.join(df.withColumnRenamed("text", "given"), "doc_id")
    assert joined.where(F.col("text").eqNullSafe(F.col("given"))).count() == 21000


def test_an_empty_table_stays_empty(spark):
    assert S.replicate_rows(spark.range(0).select("id", F.lit("a").alias("text")), "id", 3).count() == 0
