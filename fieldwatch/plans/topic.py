"""Jobs over the captured topic, the consumer commits and the alert outbox.

Each function takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.operators import messages, offsets, outbox, quality
from fieldwatch.schema import ALERTER_GROUP
from fieldwatch.sources.tables import read_gateway_messages, read_lake_table, read_messages, read_offsets, read_outbox


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected topic records per partition and reason class."""
    return messages.reject_reason_summary(read_messages(spark, root))


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Valid records and estimated distinct observation ids per partition."""
    return messages.approx_distinct_ids(read_messages(spark, root))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries: equal key and value at several offsets of a partition."""
    return messages.duplicate_messages(read_messages(spark, root))


def partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Offset range, gaps, tombstones, keyless records and time range per partition."""
    return messages.partition_summary(read_messages(spark, root))


def arrival_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: valid records, late ones and ones with a clock in the future."""
    return messages.arrival_lag_summary(read_messages(spark, root))


def group_positions(spark: SparkSession, root: str) -> DataFrame:
    """Current committed position of each consumer group on each partition."""
    return offsets.positions(read_offsets(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records each consumer group still has to read on each partition."""
    return offsets.consumer_lag(read_offsets(spark, root), read_messages(spark, root))


def undelivered_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts the alerter passed that never reached the chat service."""
    ranges = offsets.passed_ranges(read_offsets(spark, root), ALERTER_GROUP)
    passed = messages.valid_observations(offsets.in_ranges(read_messages(spark, root), ranges))
    return offsets.undelivered_alerts(passed, read_outbox(spark, root))


def decode_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Key and value of every record of devices and gateways as text."""
    return messages.decode_envelope(read_messages(spark, root).unionByName(read_gateway_messages(spark, root)))


def alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how long alerts took from the topic to the chat service."""
    return outbox.alert_latency(messages.valid_observations(read_messages(spark, root)), read_outbox(spark, root))


def alert_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Delivery state of every alert in the outbox."""
    return outbox.delivery_status(read_outbox(spark, root))


def alert_outbox_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Delivery attempts, outcomes and repeated sends per alerting micro-batch."""
    return outbox.outcomes_by_batch(read_outbox(spark, root))


def delivery_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery attempts by outcome and error text."""
    return outbox.failure_summary(read_outbox(spark, root))


def duplicate_lake_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by several lake rows, with copies, directories and versions."""
    return quality.duplicate_ids(read_lake_table(spark, root))


def lake_batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Archive directories with their name parts, timestamp bounds and row counts."""
    return quality.batch_manifest(read_lake_table(spark, root))
