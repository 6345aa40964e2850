"""Readers for the tables of a data folder.

Each table is read with its declared schema rather than one inferred from footers, so
column types are fixed and Catalyst can prune columns and push filters into the Parquet
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.schema import (
    GATEWAY_TABLE,
    LAKE_TABLE,
    MESSAGES_TABLE,
    OFFSETS_TABLE,
    OUTBOX_TABLE,
    TABLE_SCHEMAS,
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the data folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The captured topic: one row per topic record, in the connector's schema."""
    return read_table(spark, root, MESSAGES_TABLE)


def read_gateway_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records that field gateways forwarded, in partitions of their own."""
    return read_table(spark, root, GATEWAY_TABLE)


def read_lake_table(spark: SparkSession, root: str) -> DataFrame:
    """The archived observations, with the batch directory each was written to."""
    return read_table(spark, root, LAKE_TABLE)


def read_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Commits of the consumer groups."""
    return read_table(spark, root, OFFSETS_TABLE)


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Delivery attempts of alerts."""
    return read_table(spark, root, OUTBOX_TABLE)
