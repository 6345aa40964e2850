"""Writing jobs and streaming queries: round trips, reruns, restarts and failures."""

from __future__ import annotations

import json
import os
import sys
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldwatch.operators import reports
from fieldwatch.plans import jobs
from fieldwatch.schema import ENVELOPE, REPORT_SCHEMAS
from fieldwatch.sources import lake as lake_io
from fieldwatch.sources.reports_io import read_report, write_report
from tests.conftest import assert_rows_equal
from tests.test_bookkeeping import valid_records


def lake_rows(root):
    return [tuple(r[k] for k in ("id", "timestamp", "latitude", "longitude", "injuryIndex", "animalType"))
            for r in pq.read_table(os.path.join(root, "sighting_lake.parquet")).to_pylist()]


def test_date_lake_round_trip(spark, data_root):
    root = os.path.join(data_root, "odd")
    back = jobs.lake_write_read(spark, root)
    got = [tuple(r) for r in back.select(*back.columns[:6], F.unix_date("date")).collect()]
    want = [r + (r[1] // 86400,) for r in lake_rows(root)]
    assert_rows_equal(got, want, rel=0, abs_tol=0)


def test_csv_report_keeps_text_exactly(spark, scratch):
    # made-up type names with blanks, tabs, zero-width and non-ASCII characters
    names = ["Dog", " Dog", "Dog\t", "Cat​", "Ｃａｔ", "Écureuil", "", 'say "hi", ok', "two\nlines"]
    df = spark.createDataFrame([(n,) for n in names for _ in range(len(n) + 1)], "animalType string")
    report = reports.count_by_type(df)
    path = os.path.join(scratch, "animaltype.csv")
    write_report(report, path)
    write_report(report, path, mode="overwrite")  # a rerun replaces, never appends
    back = read_report(spark, path, REPORT_SCHEMAS["animaltype"])
    assert sorted(tuple(r) for r in back.collect()) == sorted((n, len(n) + 1) for n in names)
    assert dict(back.dtypes)["count"] == "bigint"


def test_lake_reports_rerun_and_match_direct(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    obs = spark.read.parquet(os.path.join(root, "sighting_lake.parquet"))
    counts = jobs.run_reports(obs, scratch)
    jobs.run_reports(obs, scratch, mode="overwrite")
    direct = {
        "animaltype": reports.count_by_type(obs),
        "avgInjury": reports.avg_injury_by_type(obs),
        "geoAnalysis": reports.count_by_quadrant(obs),
        "topAnimals": reports.top_types(obs, 3),
        "animalDensity": reports.density(obs),
        "injurySeverity": reports.count_by_severity(obs),
    }
    for name, count in counts.items():
        back = [tuple(r) for r in read_report(spark, os.path.join(scratch, name), REPORT_SCHEMAS[name]).collect()]
        assert len(back) == count
        assert_rows_equal(back, [tuple(r) for r in direct[name].collect()], rel=1e-12, abs_tol=1e-9)


def test_compaction_counts_copies(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = jobs.lake_compaction(spark, root).collect()
    rows = lake_rows(root)
    assert sum(r.copies for r in got) == len(rows)
    norm = lambda r: tuple(v + 0.0 if isinstance(v, float) else v for v in r)  # -0.0 == 0.0
    assert len(got) == len({norm(r) for r in rows})


def test_publish_round_trips_exactly(spark, data_root):
    root = os.path.join(data_root, "odd")
    out = jobs.publish_observations(spark, root).collect()
    parsed = [json.loads(r.value.decode("utf-8")) for r in out]
    assert all(r.key.decode("utf-8") == p["id"] for r, p in zip(out, parsed))
    got = [tuple(p[k] for k in ("id", "timestamp", "latitude", "longitude", "injuryIndex", "animalType")) for p in parsed]
    assert sorted(got, key=repr) == sorted(lake_rows(root), key=repr)
    assert all(isinstance(p["timestamp"], int) for p in parsed)


def test_archive_resume_twice_appends_nothing(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    records = spark.read.schema(ENVELOPE).parquet(os.path.join(root, "sensor_messages.parquet"))
    commits = spark.read.parquet(os.path.join(root, "stream_offsets.parquet"))
    lake_root, commits_root = os.path.join(scratch, "lake"), os.path.join(scratch, "commits")
    first = jobs.run_archive_resume(records, commits, lake_root, commits_root).count()
    assert first > 0
    all_commits = commits.unionByName(spark.read.parquet(commits_root))
    second = jobs.run_archive_resume(records, all_commits, lake_root, commits_root).count()
    assert second == 0
    assert lake_io.read_date_lake(spark, lake_root).count() == first


def _stage_topic(spark, root, folder, pieces):
    """Copy the captured topic into ``pieces`` files, plus one file of only bad rows."""
    df = spark.read.schema(ENVELOPE).parquet(os.path.join(root, "sensor_messages.parquet"))
    parts = df.randomSplit([1.0] * pieces, seed=7)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"stage{i}"))
    # made-up junk messages: a batch with nothing valid in it
    bad = spark.createDataFrame(
        [(b"k", b"{'id': 1}", "t", 99, 1, None, 0), (None, None, "t", 99, 2, None, 0)], ENVELOPE
    )
    bad.coalesce(1).write.parquet(os.path.join(folder, "stage_bad"))
    files = []
    for d in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, d)):
            if f.endswith(".parquet"):
                files.append(os.path.join(folder, d, f))
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(flat, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(flat, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return flat


class FailOn:
    """Made-up sender that refuses one alert id and accepts the others."""

    def __init__(self, bad_id):
        self.bad_id = bad_id

    def __call__(self, alert_id, message):
        if alert_id == self.bad_id:
            raise RuntimeError("made-up outage")


def test_redelivery_resends_every_listed_alert_with_a_record(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    from fieldwatch.operators.delivery import DryRunSender
    from fieldwatch.operators.outbox import redelivery

    records = spark.read.schema(ENVELOPE).parquet(os.path.join(root, "sensor_messages.parquet"))
    outbox = spark.read.parquet(os.path.join(root, "alert_outbox.parquet"))
    sent = jobs.run_redelivery(records, outbox, DryRunSender(), scratch).collect()
    listed = {r.id for r in redelivery(outbox).collect()}
    with_record = {f[0] for f in valid_records(root).values()} & listed
    assert {r.id for r in sent} == with_record
    highest = {r.id: r.n for r in outbox.groupBy("id").agg({"attempt": "max"}).toDF("id", "n").collect()}
    assert all(r.attempt == highest[r.id] + 1 for r in sent)
