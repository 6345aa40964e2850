"""Seeded, distributed generator of observations in the devices' domains.

Field devices draw each observation at random: a fresh id, the current epoch second,
a position uniform over the globe, a score uniform in [0, 100) and an animal type
with fixed weights. ``synthesize`` produces such rows as a Spark table: every value is
a function of (seed, row number, field), hashed with xxhash64 on the executors, so the
result does not depend on how the rows are partitioned, and any number of rows can be
made without a driver-side loop. It is meant for load trials of the jobs, not as a
source of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Animal types and their weights out of 22, as devices draw them.
TYPE_WEIGHTS = (
    ("Dog", 8),
    ("Cat", 6),
    ("Bird", 2),
    ("Rabbit", 2),
    ("Squirrel", 1),
    ("Hedgehog", 1),
    ("Capybara", 1),
    ("Llama", 1),
)

_TWO_53 = float(2**53)


def _uniform(seed: int, field: int) -> Column:
    """Uniform in [0, 1) from the row number, the seed and a field number."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(field))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def synthesize(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    start: int = 1704067200,
    seconds_per_row: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` observations; timestamps advance ``seconds_per_row`` from ``start``."""
    slots = [name for name, weight in TYPE_WEIGHTS for _ in range(weight)]
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    uuid_hex = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    uuid = F.concat_ws(
        "-",
        uuid_hex.substr(1, 8),
        uuid_hex.substr(9, 4),
        uuid_hex.substr(13, 4),
        uuid_hex.substr(17, 4),
        uuid_hex.substr(21, 12),
    )
    slot = (_uniform(seed, 4) * F.lit(len(slots))).cast("int") + F.lit(1)
    return base.select(
        uuid.alias("id"),
        (F.lit(start) + (F.col("id") * F.lit(float(seconds_per_row))).cast("long")).alias("timestamp"),
        (_uniform(seed, 1) * F.lit(180.0) - F.lit(90.0)).alias("latitude"),
        (_uniform(seed, 2) * F.lit(360.0) - F.lit(180.0)).alias("longitude"),
        (_uniform(seed, 3) * F.lit(100.0)).alias("injuryIndex"),
        F.element_at(F.array(*[F.lit(s) for s in slots]), slot).alias("animalType"),
    )
