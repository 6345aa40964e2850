"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, computed once, written to the shared checkpoint folder and read back.

    This cuts the lineage: losing an executor later does not repeat the work.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
