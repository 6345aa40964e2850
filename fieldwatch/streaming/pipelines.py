"""Structured Streaming jobs over the topic: alerting, archiving, live counts, dedup.

All of them parse messages with the same column expressions as the batch jobs. Each
query has a checkpoint, so a restart resumes from the last committed micro-batch.
Sinks written from ``foreachBatch`` are keyed by batch id and appear only when complete,
so a replayed micro-batch adds nothing.

Captured topics can hold the same record (partition, offset) twice, possibly in
different micro-batches. The queries drop copies within a batch, and records that an
earlier batch handled before parsing them (``fieldwatch.streaming.handled``).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.functions.classify import is_alert
from fieldwatch.functions.text import alert_message, audit_line
from fieldwatch.functions.timeparts import timestamp_epoch_seconds, utc_date
from fieldwatch.operators import delivery
from fieldwatch.operators.messages import RECORD_KEY, parse_records
from fieldwatch.schema import OBSERVATION_FIELDS
from fieldwatch.sources import lake as lake_io
from fieldwatch.sources.files import Snapshots, write_once
from fieldwatch.streaming.handled import HandledRecords

Trigger = dict[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

#: Columns of the alerts that ``start_alerts`` writes.
ALERT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("animalType", T.StringType()),
        T.StructField("injuryIndex", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)


def _parsed(records: DataFrame, batch_id: int, handled: HandledRecords | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """A micro-batch's records that are new, each once, parsed and kept for several uses.

    The envelope columns ``keep`` are for the reject sink, so only rejected records carry them.
    """
    fresh = handled.new(records, batch_id) if handled else records
    parsed = parse_records(fresh, keep)
    if keep:
        parsed = parsed.withColumns({c: F.when(~F.col("accepted"), F.col(c)) for c in keep})
    return parsed.dropDuplicates(RECORD_KEY).persist()


def _rejects(batch: DataFrame) -> DataFrame:
    return batch.where(~F.col("accepted")).select("partition", "offset", "key", "value", "reason")


def _start(df: DataFrame, checkpoint: str, trigger: Trigger, handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


# ------------------------------------------------------------------------- alerts


def start_alerts(
    stream: DataFrame,
    sender: delivery.Sender,
    out: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    skip_seen: bool = True,
) -> StreamingQuery:
    """Alerting query: parse, quarantine, audit every record, alert above the threshold.

    Each micro-batch writes, under ``out``, one ``batch_id=<n>`` folder in each of
    ``rejects`` (key, value, reason), ``audit`` (one line per valid record),
    ``alerts`` (one row per alerting record with its message) and ``outbox`` (one
    delivery outcome per alert). The sender runs only if the batch's outbox folder is
    not there yet, so a replayed batch sends nothing twice. ``skip_seen`` skips
    records an earlier batch handled (copies in a replayed capture); a live Kafka
    source, which hands out each offset once per checkpointed query, can turn it off.
    """
    handled = HandledRecords(stream.sparkSession, os.path.join(out, "handled")) if skip_seen else None

    def handle(records: DataFrame, batch_id: int) -> None:
        batch = _parsed(records, batch_id, handled, keep=("key", "value"))
        folder = lambda kind: os.path.join(out, kind, f"batch_id={batch_id}")
        write_once(_rejects(batch), folder("rejects"))
        valid = batch.where(F.col("accepted"))
        lines = audit_line(F.lit(batch_id).cast("long")).alias("line")
        write_once(valid.select("partition", "offset", F.lit(batch_id).cast("long").alias("batch_id"), lines), folder("audit"))
        alerts = valid.where(is_alert()).select("partition", "offset", "id", "animalType", "injuryIndex", alert_message().alias("message"))
        write_once(alerts, folder("alerts"))
        sent = delivery.deliver(records.sparkSession.read.schema(ALERT).parquet(folder("alerts")), sender)
        write_once(delivery.outbox_rows(sent, batch_id).drop("batch_id"), folder("outbox"))
        if handled:
            handled.add(batch, batch_id)
        batch.unpersist()

    return _start(stream, checkpoint, trigger or {"processingTime": "1 second"}, handle)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts written by ``start_alerts`` (one row per alerting record)."""
    return spark.read.schema(ALERT).parquet(os.path.join(out, "alerts")).select(*ALERT.fieldNames())


# ------------------------------------------------------------------------- archive


def writer_id(checkpoint: str) -> str:
    """A writer name tied to the query checkpoint, without underscores."""
    return "w" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def start_archive(
    stream: DataFrame,
    lake_root: str,
    checkpoint: str,
    rejects_root: str | None = None,
    trigger: Trigger | None = None,
    skip_seen: bool = True,
) -> StreamingQuery:
    """Archiving query: each non-empty micro-batch becomes one lake directory.

    The directory is ``batch_<writer>-<batchId>_<min>_<max>.parquet``, the bounds being
    the least and greatest event timestamp of its rows, computed in one aggregate over
    the cached batch. An empty batch writes nothing. A replayed batch has the same id
    and rows, hence the same name, and is not written again. ``skip_seen`` is as
    for ``start_alerts``.
    """
    writer = writer_id(checkpoint)
    handled = HandledRecords(stream.sparkSession, os.path.join(checkpoint, "handled")) if skip_seen else None

    def handle(records: DataFrame, batch_id: int) -> None:
        batch = _parsed(records, batch_id, handled, keep=("key", "value"))
        if rejects_root:
            write_once(_rejects(batch), os.path.join(rejects_root, f"batch_id={batch_id}"))
        valid = batch.where(F.col("accepted")).select(*OBSERVATION_FIELDS)
        first, last, count = valid.agg(F.min("timestamp"), F.max("timestamp"), F.count(F.lit(1))).first()
        if count > 0:
            write_once(valid, lake_io.batch_directory(lake_root, f"{writer}-{batch_id}", first, last))
        if handled:
            handled.add(batch, batch_id)
        batch.unpersist()

    return _start(stream, checkpoint, trigger or {"processingTime": "5 seconds"}, handle)


def start_archive_by_date(
    stream: DataFrame,
    lake_root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    skip_seen: bool = True,
) -> StreamingQuery:
    """Archiving query into a lake partitioned by UTC event date.

    Each micro-batch's valid records are written under ``date=<d>/batch_id=<n>``
    partitions with dynamic partition overwrite, so a replayed batch replaces exactly
    its own files and nothing else. Readers see every batch of a date through the
    date partition and can prune on it; ``read_lake(..., layout="date")`` reads it.
    """
    handled = HandledRecords(stream.sparkSession, os.path.join(checkpoint, "handled")) if skip_seen else None

    def handle(records: DataFrame, batch_id: int) -> None:
        batch = _parsed(records, batch_id, handled)
        valid = batch.where(F.col("accepted")).select(*OBSERVATION_FIELDS)
        dated = valid.withColumn("date", utc_date("timestamp")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            dated.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "batch_id")
            .parquet(lake_root)
        )
        if handled:
            handled.add(records, batch_id)
        batch.unpersist()

    return _start(stream, checkpoint, trigger or {"processingTime": "5 seconds"}, handle)


# ------------------------------------------------------------------------- live counts


def start_live_type_counts(
    stream: DataFrame, table: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Running count of valid sightings per animal type, refreshed every micro-batch.

    Each batch counts its new valid records per type (copies of a record counted once,
    across batches too) and adds them to the totals after the batch before, which are a
    small table. A replayed batch starts from the same totals, so a restart neither double
    counts nor loses rows, and missing totals are an error. ``read_live_counts`` returns
    the newest ones.
    """
    handled = HandledRecords(stream.sparkSession, os.path.join(checkpoint, "handled"))
    totals = Snapshots(stream.sparkSession, os.path.join(table, "totals"))

    def handle(records: DataFrame, batch_id: int) -> None:
        batch = _parsed(records, batch_id, handled)
        counts = batch.where(F.col("accepted")).groupBy("animalType").agg(F.count(F.lit(1)).alias("count"))
        known = totals.before(batch_id)
        counts = counts if known is None else counts.unionByName(known)
        totals.write(counts.groupBy("animalType").agg(F.sum("count").alias("count")).coalesce(1), batch_id)
        handled.add(records, batch_id)
        batch.unpersist()

    return _start(stream, checkpoint, trigger or {"processingTime": "5 seconds"}, handle)


def read_live_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest running totals written by ``start_live_type_counts``."""
    return Snapshots(spark, os.path.join(table, "totals")).latest()


# ------------------------------------------------------------------------- dedup by id


def start_dedup_by_id(
    stream: DataFrame,
    lake_root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    within: str | None = None,
) -> StreamingQuery:
    """Archive each observation id once, however late or often it arrives.

    By default the state store keeps every id seen (on a cluster, use the RocksDB
    state store provider for it); the Parquet file sink with its checkpoint makes the
    output exactly-once, so a restart emits no id twice. With ``within`` (for example
    "7 days") ids are only remembered for that long in topic time, which bounds the
    state: a repeat arriving later than that is archived again, and records later than
    the watermark are left out.
    """
    valid = parse_records(stream).where(F.col("accepted"))
    if within:
        first = (
            valid.withWatermark("record_time", within)
            .dropDuplicatesWithinWatermark(["id"])
            .select(*OBSERVATION_FIELDS)
        )
    else:
        first = valid.select(*OBSERVATION_FIELDS).dropDuplicates(["id"])
    return (
        first.writeStream.format("parquet")
        .option("path", lake_root)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


# ------------------------------------------------------------------------- windowed alerts


def start_windowed_alert_counts(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    window_seconds: int = 3600,
    lateness_seconds: int = 3 * 86400,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Alerting records per window of event time; windows close after a lateness limit.

    Event time is the observation's own clock, which may be wrong, so it never decides what is
    closed. That follows the topic's clock: a window is closed once the newest record is
    ``lateness_seconds`` past its end. An alert that comes in later, or whose clock is ahead of its
    record's by more than that limit, goes to the table ``late`` with its reason, so every
    alert is counted in a window or kept there. Windows are one small table under ``windows``.
    """
    spark = stream.sparkSession
    handled = HandledRecords(spark, os.path.join(checkpoint, "handled"))
    windows = Snapshots(spark, os.path.join(table, "windows"))

    def handle(records: DataFrame, batch_id: int) -> None:
        batch = _parsed(records, batch_id, handled)
        known = windows.before(batch_id)
        closed_until = known.agg(F.max("closed_until")).first()[0] if known is not None else None
        now = timestamp_epoch_seconds("record_time")
        start = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(window_seconds))
        reason = F.when(F.try_subtract(F.col("timestamp"), now) > lateness_seconds, "clock ahead").when(
            start + window_seconds <= F.lit(closed_until), "window closed"
        )
        alerts = batch.where(F.col("accepted") & is_alert()).withColumn("reason", reason).withColumn("window_start", start)
        late = alerts.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "record_time", *OBSERVATION_FIELDS, "reason")
        write_once(late, os.path.join(table, "late", f"batch_id={batch_id}"))
        newest = batch.agg(F.max(now)).first()[0]
        ends = [x for x in (closed_until, None if newest is None else newest - lateness_seconds) if x is not None]
        counts = alerts.where(F.col("reason").isNull()).groupBy("window_start").agg(F.count(F.lit(1)).alias("alerts"))
        # A row without a window carries the clock while there are no alerts.
        counts = counts.unionByName(spark.createDataFrame([(None, 0)], "window_start long, alerts long"))
        counts = counts if known is None else counts.unionByName(known.drop("closed_until"))
        counts = counts.groupBy("window_start").agg(F.sum("alerts").alias("alerts"))
        windows.write(counts.withColumn("closed_until", F.lit(max(ends, default=None)).cast("long")).coalesce(1), batch_id)
        handled.add(records, batch_id)
        batch.unpersist()

    return _start(stream, checkpoint, trigger or {"processingTime": "1 minute"}, handle)


def read_alert_windows(spark: SparkSession, table: str, window_seconds: int = 3600) -> DataFrame:
    """The windows counted so far: window_start, window_end, alerts and whether each is closed."""
    end = F.col("window_start") + window_seconds
    return Snapshots(spark, os.path.join(table, "windows")).latest().where("window_start is not null").select(
        F.timestamp_seconds("window_start").alias("window_start"), F.timestamp_seconds(end).alias("window_end"),
        "alerts", F.coalesce(end <= F.col("closed_until"), F.lit(False)).alias("closed"),
    )


def read_late_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Alerts that no window counts, each with its reason."""
    return spark.read.parquet(os.path.join(table, "late")).drop("batch_id")
