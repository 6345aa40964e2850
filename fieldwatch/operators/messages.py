"""Operators over captured topic records (the connector's envelope schema).

A record is identified by (partition, offset). The capture is at-least-once, so the
same record can appear more than once in full; every operator here counts a record
once. De-duplication happens after parsing and projecting, so the shuffle that brings
copies together carries a few small columns instead of the raw message bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.classify import is_alert
from fieldwatch.functions.text import audit_line
from fieldwatch.functions.timeparts import timestamp_epoch_seconds, timestamp_utc_date
from fieldwatch.functions.wire import observation_json, with_parsed
from fieldwatch.operators.stats import approx_distinct
from fieldwatch.schema import OBSERVATION_FIELDS

RECORD_KEY = ["partition", "offset"]


def encode_observations(obs: DataFrame) -> DataFrame:
    """Observations as topic messages: key = id, value = the six fields as JSON (UTF-8)."""
    return obs.select(
        F.encode(F.col("id"), "UTF-8").alias("key"),
        F.encode(observation_json(), "UTF-8").alias("value"),
    )


def parse_observations(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """Observations parsed from message values, with a rule for invalid messages.

    ``on_error="drop"`` keeps only valid messages; ``"fail"`` raises if any message is
    invalid (one small aggregate checks first); ``"quarantine"`` keeps every record
    with ``accepted`` and ``reason``, as ``quarantine`` does.
    """
    parsed = parse_records(records)
    if on_error == "quarantine":
        return parsed
    if on_error == "fail":
        bad = parsed.where(~F.col("accepted")).select("partition", "offset", "reason").limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(f"invalid message at partition {row[0]} offset {row[1]}: {row[2]}")
    elif on_error != "drop":
        raise ValueError(f"unknown on_error: {on_error}")
    return parsed.where(F.col("accepted")).select("partition", "offset", "record_time", *OBSERVATION_FIELDS)


def decode_envelope(records: DataFrame) -> DataFrame:
    """Key and value as text, unchanged; broker metadata dropped.

    Bytes that aren't UTF-8 become replacement characters.
    """
    return records.select(*(F.make_valid_utf8(F.col(c).cast("string")).alias(c) for c in ("key", "value")))


def parse_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every record: partition, offset, record_time, accepted, reason, six fields.

    ``keep`` names extra envelope columns to carry along (for example ``key``).
    Works on batch and streaming DataFrames alike.
    """
    envelope = records.select(
        "partition", "offset", F.col("timestamp").alias("record_time"), *keep,
        *([] if "value" in keep else ["value"]),
    )
    return with_parsed(envelope, "value", keep_value="value" in keep)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies of a record are identical."""
    return df.dropDuplicates(RECORD_KEY)


def quarantine(records: DataFrame) -> DataFrame:
    """Split records into accepted observations and rejects with a reason.

    One row per record: ``accepted`` tells which side it is on; accepted rows carry
    the six fields as sent, rejects carry a non-empty reason.
    """
    return distinct_records(parse_records(records)).select(
        "partition", "offset", "accepted", "reason", *OBSERVATION_FIELDS
    )


def rejects(records: DataFrame) -> DataFrame:
    """Rejected records with their raw key and value, for a reject sink."""
    parsed = with_parsed(records.select("partition", "offset", "key", "value"), keep_value=True)
    rejected = parsed.where(~F.col("accepted")).select("partition", "offset", "key", "value", "reason")
    return distinct_records(rejected)


def valid_observations(records: DataFrame) -> DataFrame:
    """Accepted records, one per (partition, offset), with record_time and six fields."""
    parsed = parse_records(records).where(F.col("accepted"))
    return distinct_records(parsed.select("partition", "offset", "record_time", *OBSERVATION_FIELDS))


def reject_reason_summary(records: DataFrame) -> DataFrame:
    """Rejected records per partition and reason class."""
    parsed = parse_records(records).where(~F.col("accepted")).select("partition", "offset", "reason")
    return distinct_records(parsed).groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def audit_lines(records: DataFrame, batch_id: int = 0) -> DataFrame:
    """One log line per valid record, as the alerting stream prints them."""
    valid = valid_observations(records)
    return valid.select(
        "partition", "offset", F.lit(batch_id).cast("long").alias("batch_id"),
        audit_line(F.lit(batch_id).cast("long")).alias("line"),
    )


def alert_candidates(valid: DataFrame) -> DataFrame:
    """Valid records whose score raises an alert."""
    return valid.where(is_alert())


def approx_distinct_ids(records: DataFrame) -> DataFrame:
    """Valid records and estimated distinct ids per partition (exact for small counts)."""
    valid = valid_observations(records)
    est = approx_distinct(valid, ["partition"], [F.col("id")], "ids")
    return est.select("partition", F.col("rows").alias("records"), "ids")


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Records sent more than once: equal key and value at several offsets of a partition.

    Values are compared through their SHA-256 digest, so the shuffles carry 32 bytes
    per record instead of the message body (up to several KB); null keys group together.
    """
    small = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", "key", F.sha2(F.col("value"), 256).alias("_digest")
    )
    groups = distinct_records(small).groupBy("partition", "key", "_digest").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
    )
    return groups.where(F.col("copies") >= 2).select("partition", "first_offset", "last_offset", "copies")


def partition_summary(records: DataFrame) -> DataFrame:
    """Offset range, gaps, tombstones, keyless records and time range per partition."""
    small = records.select(
        "partition",
        "offset",
        (F.col("value").isNull() | (F.length("value") == 0)).alias("_tomb"),
        F.col("key").isNull().alias("_keyless"),
        "timestamp",
    )
    agg = distinct_records(small).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if("_tomb").alias("tombstones"),
        F.count_if("_keyless").alias("keyless"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return agg.select(
        "partition", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "tombstones", "keyless", "first_time", "last_time",
    )


def arrival_lag_summary(records: DataFrame, late_after: int = 3600, future_before: int = -60) -> DataFrame:
    """Per UTC arrival date: valid records, late arrivals, future clocks and the largest lag.

    lag = topic record time in whole epoch seconds (rounded down) minus the
    observation's own timestamp; the date is the UTC date of the topic record time.
    """
    valid = valid_observations(records)
    lag = timestamp_epoch_seconds("record_time") - F.col("timestamp")
    return (
        valid.select(timestamp_utc_date("record_time").alias("date"), lag.alias("lag"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag") > late_after).alias("late"),
            F.count_if(F.col("lag") < future_before).alias("future"),
            F.max("lag").alias("max_lag"),
        )
    )
