"""Publishing a stream of observations to the topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.operators.messages import encode_observations
from fieldwatch.operators.ranking import with_place
from fieldwatch.sources.files import Snapshots, exists, write_once
from fieldwatch.sources.topic import FileTransport, KafkaTransport, Transport, read_topic_table, topic_partition


def numbered(messages: DataFrame, ends: DataFrame | None, topic: str, partitions: int) -> DataFrame:
    """Messages (key, value) as topic records that follow the offsets in ``ends``.

    Offsets are consecutive in each partition, in the order of key and value, so the same messages
    always get the same numbers. ``ends`` holds the next offset of each partition that has any.
    A partition's messages may be numbered in many tasks.
    """
    dealt = messages.select("key", "value", topic_partition(partitions).alias("partition"))
    placed = with_place(dealt, F.col("partition"), F.col("key"), F.col("value"))
    shift = placed.groupBy("partition").agg(F.min("place").alias("first"))
    shift = shift.withColumn("next", F.lit(0)) if ends is None else shift.join(ends, "partition", "left")
    shift = shift.select("partition", (F.coalesce("next", F.lit(0)) - F.col("first")).alias("shift"))
    # one row for each partition of the topic, whose number the caller sets
    return placed.join(F.broadcast(shift), "partition").select(
        "key", "value", F.lit(topic).alias("topic"), "partition", (F.col("place") + F.col("shift")).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def start_publishing(
    observations: DataFrame, transport: Transport, checkpoint: str, trigger: dict[str, object] | None = None
) -> StreamingQuery:
    """Publish each row of a stream of observations as one keyed JSON message.

    In a folder transport, each micro-batch becomes a folder that appears when it is complete,
    so a stop and restart neither loses nor doubles a message. One publisher writes to a folder
    at a time. The Kafka connector may repeat the messages of a micro-batch that was
    interrupted; consumers tell them by their key.
    """
    trigger = trigger or {"processingTime": "1 second"}
    if isinstance(transport, KafkaTransport):
        writer = encode_observations(observations).writeStream.format("kafka").options(**transport.options)
        writer = writer.option("kafka.bootstrap.servers", transport.bootstrap_servers).option("topic", transport.topic)
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    spark = observations.sparkSession
    positions = Snapshots(spark, os.path.join(checkpoint, "positions"))

    def ends_of(records: DataFrame) -> DataFrame:
        return records.groupBy("partition").agg((F.max("offset") + 1).alias("next"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(transport.folder, f"stream-{batch_id:09d}")
        ends = positions.before(batch_id)
        if ends is None and exists(spark, transport.folder):
            ends = ends_of(read_topic_table(spark, transport))
        if not exists(spark, folder):
            write_once(numbered(encode_observations(batch), ends, transport.topic, transport.partitions), folder)
        new = ends_of(read_topic_table(spark, FileTransport(folder)))
        new = new if ends is None else new.unionByName(ends).groupBy("partition").agg(F.max("next").alias("next"))
        positions.write(new.coalesce(1), batch_id)

    return observations.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger).start()
