"""Messages, clocks and scores at the edge of what devices send; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldwatch.functions.wire import with_parsed
from fieldwatch.operators import stats, temporal
from fieldwatch.operators.delivery import DryRunSender
from fieldwatch.plans import jobs

VALID = '{"id":"a","timestamp":1,"latitude":1.5,"longitude":2.5,"injuryIndex":90.5,"animalType":"D{o}g"}'


def _parse(spark, texts):
    return with_parsed(spark.createDataFrame([(t.encode(),) for t in texts], "value binary")).collect()


def test_text_after_the_object_is_malformed(spark):
    rows = _parse(spark, [VALID + tail for tail in ("}", ",}", "xyz}", " ] }", ":{}", ",{}", " {}", ' "x"}')])
    assert {(r.accepted, r.reason) for r in rows} == {(False, "malformed")}


def test_white_space_after_the_object_is_accepted(spark):
    rows = _parse(spark, [VALID + " \n\t", VALID.replace('"a"', "12"), VALID.replace('"a"', "1.5")])
    assert [r.id for r in rows] == ["a", "12", None]


@pytest.mark.parametrize("scale", [1, 1_000, 1_000_000])
def test_season_follows_the_calendar_for_clocks_of_any_unit(spark, scale):
    clocks = [scale * (1_700_000_000 + 86_400 * 30 * k) for k in range(12)]
    names = ["Winter", "Spring", "Summer", "Autumn"]
    day = lambda s: dt.date.fromordinal(dt.date(1970, 1, 1).toordinal() + s // 86_400 % 146_097)
    got = temporal.with_season(spark.createDataFrame([(c,) for c in clocks], "timestamp long")).collect()
    assert [r.season for r in got] == [names[day(c).month % 12 // 3] for c in clocks]


def test_median_counts_infinite_scores(spark):
    rows = spark.range(200_000).select(F.lit("x").alias("k"), F.when(F.col("id") == 7, float("inf")).otherwise(F.col("id").cast("double")).alias("v"))
    assert stats.exact_median(rows, ["k"], "v").collect()[0]["median"] == 100_000.5
    inf = float("inf")
    ends = [("a", -inf), ("a", 1.0), ("b", inf), ("b", 1.0), ("c", inf), ("c", -inf), ("d", -1.7e308), ("d", 0.0), ("d", 1.7e308)]
    got = dict(stats.exact_quantile(spark.createDataFrame(ends, "k string, v double"), ["k"], "v", finish_rows=0).collect())
    assert (got["a"], got["b"], got["d"]) == (-inf, inf, 0.0) and got["c"] != got["c"]


def _records(spark, rows):
    frame = spark.createDataFrame(rows, "partition int, offset long, value string")
    return frame.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit("t").alias("topic"),
                        "partition", "offset", F.timestamp_seconds(F.lit(1)).alias("timestamp"), F.lit(0).alias("timestampType"))


def test_runs_keep_each_others_outcomes_and_pass_rejects(spark, scratch):
    records = _records(spark, [(0, 5, VALID), (0, 6, "no json"), (1, 3, "no json")])
    commits = spark.createDataFrame([], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    outbox = spark.createDataFrame([], "id string, batch_id long, attempt int, sent_at timestamp, status string, error string")
    for _ in range(2):
        jobs.run_alert_resume(records, commits, outbox, DryRunSender(), f"{scratch}/out", f"{scratch}/commits")
    assert spark.read.parquet(f"{scratch}/out").count() == 2
    assert {(r.partition, r.committed_offset) for r in spark.read.parquet(f"{scratch}/commits").collect()} == {(0, 7), (1, 4)}
    failed = spark.createDataFrame([("a", 1, 1, None, "failed", "x"), ("a", 2, 2, None, "failed", "x")], outbox.schema)
    for _ in range(2):
        sent = jobs.run_redelivery(records, failed, DryRunSender(), f"{scratch}/out")
        assert [r.attempt for r in sent.collect()] == [3]
    assert spark.read.parquet(f"{scratch}/out").count() == 4
