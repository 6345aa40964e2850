"""Schemas and fixed vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of one observation, in message and lake order.
OBSERVATION_FIELDS = ("id", "timestamp", "latitude", "longitude", "injuryIndex", "animalType")

OBSERVATION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("injuryIndex", T.DoubleType()),
        T.StructField("animalType", T.StringType()),
    ]
)

# The archived lake: an observation plus the directory (batch) it was written to.
LAKE = T.StructType(OBSERVATION.fields + [T.StructField("batch", T.StringType())])

# A topic record as the streaming connector delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Table names inside a data folder.
MESSAGES_TABLE = "sensor_messages"
GATEWAY_TABLE = "gateway_messages"
LAKE_TABLE = "sighting_lake"
OFFSETS_TABLE = "stream_offsets"
OUTBOX_TABLE = "alert_outbox"

TABLE_SCHEMAS = {
    MESSAGES_TABLE: ENVELOPE,
    GATEWAY_TABLE: ENVELOPE,
    LAKE_TABLE: LAKE,
    OFFSETS_TABLE: OFFSETS,
    OUTBOX_TABLE: OUTBOX,
}

# Consumer groups of the two streaming jobs.
ARCHIVER_GROUP = "sighting-archiver"
ALERTER_GROUP = "sighting-alerter"

# The animal types devices are meant to send, in falling frequency.
ANIMAL_TYPES = ("Dog", "Cat", "Bird", "Rabbit", "Squirrel", "Hedgehog", "Capybara", "Llama")

# Alerting threshold: a score strictly above it raises an alert.
ALERT_THRESHOLD = 80.0

# Delivery outcome written to the outbox.
STATUS_SENT = "sent"
STATUS_FAILED = "failed"

# Report schemas (directory name -> schema), as the report job writes them.
REPORT_SCHEMAS = {
    "animaltype": T.StructType(
        [T.StructField("animalType", T.StringType()), T.StructField("count", T.LongType())]
    ),
    "avgInjury": T.StructType(
        [T.StructField("animalType", T.StringType()), T.StructField("avgInjuryIndex", T.DoubleType())]
    ),
    "geoAnalysis": T.StructType(
        [T.StructField("quadrant", T.StringType()), T.StructField("count", T.LongType())]
    ),
    "topAnimals": T.StructType(
        [T.StructField("animalType", T.StringType()), T.StructField("totalInjuryIndex", T.DoubleType())]
    ),
    "animalDensity": T.StructType(
        [
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("animalType", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    ),
    "injurySeverity": T.StructType(
        [T.StructField("severityCategory", T.StringType()), T.StructField("count", T.LongType())]
    ),
}
