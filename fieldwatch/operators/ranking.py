"""Places in the order of a whole table, without gathering it in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.session import new_work_dir

#: ``monotonically_increasing_id`` counts the rows of a partition in its lower bits.
ROW_BITS = 33


def with_place(rows: DataFrame, *order: Column, into: str = "place") -> DataFrame:
    """``rows`` with their place, from 1, in the ``order`` of the whole table.

    The rows are sorted in ranges and written to the shared checkpoint folder. A row's place is
    that within its range plus the sizes of the ranges before, so no task sees more than one
    range. Rows that tie get places of their own; give a total order for repeatable places.
    """
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "ranges")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(into, F.monotonically_increasing_id())
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    part, place = F.shiftright(into, ROW_BITS), F.col(into).bitwiseAND((1 << ROW_BITS) - 1)
    sizes = dict(ranged.groupBy(part.alias("part")).agg(F.count("*")).collect())  # a row for each range
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0) + 1))]).tolist()
    return ranged.withColumn(into, F.element_at(F.lit(before), part.cast("int") + 1) + place + 1)
