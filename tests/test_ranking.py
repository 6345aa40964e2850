"""Places in the order of a whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwatch.operators.ranking import with_place


def test_places_in_the_order_of_a_table(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 100).alias("x"), "id").repartition(5)
    placed = with_place(rows, F.col("x").desc(), F.col("id").asc()).orderBy("place").collect()
    assert [row.place for row in placed] == [*range(1, 1001)]
    assert [(row.x, row.id) for row in placed] == sorted(((row.x, row.id) for row in placed), key=lambda x: (-x[0], x[1]))
