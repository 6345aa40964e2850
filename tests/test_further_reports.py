"""The eleven further reports, shares and latencies against the reports computed directly."""

from __future__ import annotations

import collections
import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from fieldwatch.operators import geo, reports, stats, temporal
from fieldwatch.operators.outbox import alert_latency
from fieldwatch.plans import jobs, topic
from fieldwatch.schema import LAKE, OBSERVATION
from fieldwatch.sources.reports_io import read_report
from tests.conftest import assert_rows_equal
from tests.test_bookkeeping import rows_of, valid_records


def test_eleven_reports_from_three_scans(spark, data_root, scratch):
    obs = spark.read.schema(LAKE).parquet(os.path.join(data_root, "odd", "sighting_lake.parquet"))
    direct = {
        "timeAnalysis": temporal.count_by_hour(obs), "incidentsByDayOfWeek": temporal.count_by_weekday(obs),
        "hourlyDailyData": temporal.count_by_day_hour(obs), "seasonalData": temporal.count_by_season(obs),
        "seasonalAnalysis": temporal.injury_by_season(obs), "animalSeasonData": temporal.count_by_type_season(obs),
        "medianInjury": stats.exact_median(obs, ["animalType"], "injuryIndex", "medianInjuryIndex"),
        "correlations": stats.correlations(obs, ["latitude", "longitude", "injuryIndex"]),
        "highSeverity": reports.high_severity_by_type(obs), "incidentsByGeoArea": geo.count_by_grid(obs), "locationData": geo.location_summary(obs),
    }
    counts = jobs.run_further_reports(obs, scratch)
    assert jobs.run_further_reports(obs, scratch, mode="overwrite") == counts and counts.keys() == direct.keys()
    for name, report in direct.items():
        # dates far in the future don't fit Python's; compare them as text
        plain = lambda df: [tuple(r) for r in df.select(*(F.col(c).cast("string") if t == "date" else F.col(c) for c, t in df.dtypes)).collect()]
        expected = plain(report)
        assert counts[name] == len(expected)
        assert_rows_equal(plain(read_report(spark, os.path.join(scratch, name), report.schema)), expected, rel=1e-7, abs_tol=1e-7)


def test_reports_of_an_empty_lake(spark, scratch):
    none = spark.createDataFrame([], OBSERVATION)
    counts = jobs.run_further_reports(none, os.path.join(scratch, "a"))
    assert {name: n for name, n in counts.items() if n} == {"correlations": 3}
    assert set(jobs.run_reports(none, os.path.join(scratch, "b")).values()) == {0}


def test_a_failing_report_fails_the_run(spark, data_root, scratch):
    obs = spark.read.schema(LAKE).parquet(os.path.join(data_root, "sf0.001", "sighting_lake.parquet"))
    jobs.run_further_reports(obs, scratch)
    with pytest.raises(Exception, match="EXISTS"):
        jobs.run_further_reports(obs, scratch)


def test_shares_of_a_million_types(spark):
    many = spark.range(1_000_000).select(F.concat(F.lit("type "), "id").alias("animalType"), F.lit(2).alias("count"))
    shared = reports.with_share(many)
    assert "SinglePartition" not in shared._jdf.queryExecution().executedPlan().toString().split("Subquery")[0]
    total, least, most = shared.agg(F.sum("percent"), F.min("percent"), F.max("percent")).first()
    assert abs(total - 100) < 1e-6 and least == most


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_latency(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    times = {(r["partition"], r["offset"]): r["timestamp"] for r in rows_of(root, "sensor_messages")}
    raised, sent = {}, {}
    for record, fields in valid_records(root).items():
        if fields[4] > 80:
            raised[fields[0]] = min(raised.get(fields[0], times[record]), times[record])
    for r in rows_of(root, "alert_outbox"):
        if r["status"] == "sent":
            sent[r["id"]] = min(sent.get(r["id"], r["sent_at"]), r["sent_at"])
    days = collections.defaultdict(list)
    for key, at in raised.items():
        day = at.astimezone(dt.timezone.utc).date() if at.tzinfo else at.date()
        days[day].append((sent[key] - at) / dt.timedelta(seconds=1) if key in sent else None)
    want = []
    for day, delays in days.items():
        known = [x for x in delays if x is not None]
        want.append((day, len(delays), len(known), statistics.median(known) if known else None, max(known, default=None)))
    assert_rows_equal([tuple(r) for r in topic.alert_latency(spark, root).collect()], want)
    assert alert_latency(spark.createDataFrame([], "id string, injuryIndex double, record_time timestamp"), spark.createDataFrame([], "id string, status string, sent_at timestamp")).count() == 0
