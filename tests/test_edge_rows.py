"""Hand-made edge rows: band edges, ties, a season boundary, late data, a 4-file stream."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldwatch.operators import messages, reports, temporal

# made-up observations chosen to sit on every rule's edges
EDGE = [
    ("e01", 1704067200, 0.0, 0.0, 0.0, "Cat"),
    ("e02", 1704067201, 0.0, 0.0, 19.75, "Cat"),
    ("e03", 1704067204, 0.0, -1.0, 20.0, "Dog"),
    ("e04", 1704067205, -1.0, 0.0, 50.0, "Dog"),
    ("e05", 1709251199, -1.0, -1.0, 50.5, "Bird"),
    ("e06", 1709251200, 48.75, 2.25, 51.0, "Rabbit"),
    ("e07", 1719792000, 48.75, 2.25, 80.0, "Dog"),
    ("e08", 1727740800, -90.0, -180.0, 80.25, "Cat"),
    ("e09", 1735689599, 89.5, 179.5, 99.5, "Bird"),
    ("e10", 1704067202, -33.5, 151.25, 49.0, "Rabbit"),
]
SCHEMA = "id string, timestamp long, latitude double, longitude double, injuryIndex double, animalType string"


def test_reports_on_edge_rows(spark):
    df = spark.createDataFrame(EDGE, SCHEMA)
    top = [tuple(r) for r in reports.top_types(df, 3).collect()]
    assert top == [("Bird", 150.0), ("Dog", 150.0), ("Cat", 100.0)]
    density = reports.density(df).collect()
    assert len(density) == 9 and (density[0].latitude, density[0].longitude, density[0].animalType, density[0]["count"]) == (0.0, 0.0, "Cat", 2)
    bands = dict(reports.count_by_severity(df).collect())
    assert bands == {"Low": 2, "Medium": 3, "High": 2, "Critical": 3}
    assert dict(reports.count_by_severity(df, contiguous=True).collect())["High"] == 3
    seasons = {r.id: r.season for r in temporal.with_season(df).collect()}
    assert (seasons["e05"], seasons["e06"]) == ("Winter", "Spring")
    assert tuple(temporal.time_bounds(df).first()) == (1704067200, 1735689599, 10)
    msg = reports.with_alert_message(reports.filter_alerts(df)).where(F.col("id") == "e08").first().message
    assert msg == "High Injury Index Alert! \nAnimal Type: Cat, Injury Index: 80.25"


class RefuseE08:
    """Made-up sender that fails on the alert e08 and accepts the others."""

    def __call__(self, alert_id, message):
        if alert_id == "e08":
            raise RuntimeError("made-up outage")


ENVELOPE_ARROW = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def _stage(spark, folder):
    obs = spark.createDataFrame(EDGE, SCHEMA)
    env = messages.encode_observations(obs).join(obs.select(F.encode("id", "UTF-8").alias("key"), "id"), "key")
    files = [["e01", "e02", "e03", "e04"], [], ["e05", "e06", "e07", "e08"], ["e09", "e10"]]
    offset = 0
    os.makedirs(folder)
    for i, ids in enumerate(files):
        rows = [(r.key, r.value) for r in env.where(F.col("id").isin(ids)).orderBy("id").collect()] if ids else []
        if i == 2:
            rows.append((b"bad", b'{"id":"bad","timestamp":1'))  # a made-up truncated message
        when = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)
        records = [(k, v, "field-sightings", 0, offset + j, when, 0) for j, (k, v) in enumerate(rows)]
        offset += len(records)
        path = os.path.join(folder, f"part-{i}.parquet")
        columns = list(zip(*records)) if records else [[] for _ in ENVELOPE_ARROW.names]
        pq.write_table(pa.table([pa.array(list(c), t.type) for c, t in zip(columns, ENVELOPE_ARROW)], schema=ENVELOPE_ARROW), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
