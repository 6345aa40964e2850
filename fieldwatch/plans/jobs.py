"""Jobs that write: lake layouts, CSV reports, merge, compaction, publishing, resume.

Each ``run_*`` function does the work over DataFrames and explicit output paths. The
functions taking ``(spark, root)`` run the job over the tables of a data folder,
write under a fresh folder of the session's shared checkpoint directory, and return
what was written, read back.
"""

from __future__ import annotations

import datetime as _dt
import os
import time as _time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldwatch.operators import cleaning, delivery, geo, messages, offsets, quality, reports, stats, temporal
from fieldwatch.operators.outbox import redelivery
from fieldwatch.schema import (
    ALERTER_GROUP,
    ARCHIVER_GROUP,
    OBSERVATION,
    OBSERVATION_FIELDS,
    REPORT_SCHEMAS,
)
from fieldwatch.session import checkpoint_root, new_work_dir
from fieldwatch.sources import lake as lake_io
from fieldwatch.sources.reports_io import read_report, write_report
from fieldwatch.sources.tables import read_gateway_messages, read_lake_table, read_messages, read_offsets, read_outbox
from fieldwatch.sources.topic import FileTransport, write_topic

TOPIC = "field-sightings"


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return read_lake_table(spark, root).select(*OBSERVATION_FIELDS)


# ---------------------------------------------------------------- lake layouts


def lake_write_read(spark: SparkSession, root: str) -> DataFrame:
    """Write the lake partitioned by UTC event date and read every partition back."""
    out = new_work_dir(spark, "date-lake")
    lake_io.write_date_lake(_observations(spark, root), out, mode="errorifexists")
    return lake_io.read_date_lake(spark, out)


# ---------------------------------------------------------------- CSV reports


def report_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-type count report as CSV (overwriting) and read it back typed."""
    out = os.path.join(new_work_dir(spark, "reports"), "animaltype.csv")
    report = reports.count_by_type(_observations(spark, root)).coalesce(1)
    write_report(report, out, mode="overwrite")
    return read_report(spark, out, REPORT_SCHEMAS["animaltype"])


def compute_reports(obs: DataFrame) -> dict[str, DataFrame]:
    """The six lake reports, five of them rolled up from one small shared summary.

    The (type, quadrant, severity) summary holds at most types x 4 x 4 rows, so it is
    cached and every roll-up reads it instead of the lake. Density needs exact
    positions and takes the only other scan.
    """
    summary = reports.type_quadrant_severity_summary(obs).cache()
    by_type = summary.groupBy("animalType").agg(
        F.sum("count").alias("count"), F.sum("totalInjuryIndex").alias("totalInjuryIndex")
    )
    animaltype = by_type.select("animalType", "count")
    avg = by_type.select("animalType", (F.col("totalInjuryIndex") / F.col("count")).alias("avgInjuryIndex"))
    geo = summary.groupBy("quadrant").agg(F.sum("count").alias("count"))
    top = by_type.select("animalType", "totalInjuryIndex").orderBy(
        F.col("totalInjuryIndex").desc(), F.col("animalType").asc()
    ).limit(3)
    severity = summary.groupBy("severityCategory").agg(F.sum("count").alias("count"))
    return {
        "animaltype": animaltype,
        "avgInjury": reports.sort_report(avg, "avgInjuryIndex", ["animalType"]),
        "geoAnalysis": reports.sort_report(geo, "count", ["quadrant"]),
        "topAnimals": top,
        "animalDensity": reports.density(obs),
        "injurySeverity": severity,
    }


def write_reports(found: dict[str, DataFrame], out: str, mode: str, large: tuple[str, ...] = ()) -> dict[str, int]:
    """Write each report as the CSV directory ``<out>/<name>`` and return the row counts.

    Rows are counted while they are written. Reports are one file, except those named in
    ``large``. Any failure stops the run.
    """
    counts = {}
    for name, report in found.items():
        seen = Observation(name)
        counted = (report if name in large else report.coalesce(1)).observe(seen, F.count(F.lit(1)).alias("rows"))
        write_report(counted, os.path.join(out, name), mode=mode)
        counts[name] = seen.get.get("rows", 0)
    return counts


def run_reports(obs: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write the six reports as CSV directories ``<out>/<name>``; return their row counts.

    Small reports are written as one ordered file; density keeps its distributed,
    range-partitioned sort, whose part files are in order. ``mode="overwrite"`` replaces
    earlier reports in a folder the caller owns; the default refuses to touch existing output.
    """
    return write_reports(compute_reports(obs), out, mode, large=("animalDensity",))


def _report_rows(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "report string, rows bigint")


def lake_reports(spark: SparkSession, root: str) -> DataFrame:
    """Compute and write the six lake reports; one row per report with its row count."""
    out = new_work_dir(spark, "lake-reports")
    return _report_rows(spark, run_reports(_observations(spark, root), out, mode="overwrite"))


def run_further_reports(obs: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write eleven reports on time, place and scores as CSV directories; return their row counts.

    The lake is scanned three times: for a summary by type and hour, for one by position, and for
    the scores by type, which the exact median reads more than once. Every report is made from these.
    """
    spark, work = obs.sparkSession, new_work_dir(obs.sparkSession, "report-bases")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work, name))

    hours = kept(temporal.hourly_summary(obs), "hours")
    places = kept(geo.position_summary(obs), "places")
    scores = kept(obs.select("animalType", "injuryIndex"), "scores")
    return write_reports({**temporal.reports_by_time(hours), **geo.reports_by_place(places),
                          "medianInjury": stats.exact_median(scores, ["animalType"], "injuryIndex", "medianInjuryIndex")},
                         out, mode, large=("locationData",))


def further_lake_reports(spark: SparkSession, root: str) -> DataFrame:
    """Compute and write the eleven further lake reports; one row per report with its row count."""
    out = new_work_dir(spark, "further-reports")
    return _report_rows(spark, run_further_reports(_observations(spark, root), out, mode="overwrite"))


# ---------------------------------------------------------------- merge, compaction


def lake_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert valid topic records into the lake, one row per id, and write it."""
    valid = messages.valid_observations(read_messages(spark, root))
    merged = quality.merge_by_id(read_lake_table(spark, root), valid)
    out = new_work_dir(spark, "merged-lake")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.schema(lake_io.OBSERVATION).parquet(out)


def lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the lake without replayed copies, partitioned by UTC event date.

    The compacted lake is written as a new version of a versioned lake and becomes
    the current version only once it is complete (``commit_version``); readers follow
    the current version, and nothing is deleted.
    """
    compacted = quality.compact(read_lake_table(spark, root))
    versions = new_work_dir(spark, "compacted-lake")
    return compact_into(spark, compacted, versions).select(*OBSERVATION_FIELDS, "copies")


def compact_into(spark: SparkSession, compacted: DataFrame, versions: str) -> DataFrame:
    """Write ``compacted`` as a new version under ``versions``, publish it, read it back."""
    version = lake_io.new_version_path(versions, _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f"))
    lake_io.write_date_lake(compacted, version, mode="errorifexists", extra=("copies",))
    lake_io.commit_version(spark, versions, version)
    return spark.read.parquet(lake_io.current_version(spark, versions))


# ---------------------------------------------------------------- publish


def publish_observations(spark: SparkSession, root: str) -> DataFrame:
    """Publish every lake row as a keyed JSON message (to a folder transport)."""
    envelopes = messages.encode_observations(_observations(spark, root))
    out = new_work_dir(spark, "published")
    write_topic(envelopes, FileTransport(out))
    return spark.read.parquet(out).select("key", "value")


# ---------------------------------------------------------------- resume after a stop


def _new_batch_id() -> int:
    """An id of its own for a run that writes to an outbox: the time in microseconds."""
    return _time.time_ns() // 1000


def run_archive_resume(
    records: DataFrame, commits: DataFrame, lake_root: str, commits_root: str, now: _dt.datetime | None = None
) -> DataFrame:
    """Append the records the archiver has not passed to a date lake, then commit.

    ``commits`` is the commit log. What is to be done is fixed first, as a range of offsets per
    partition: records that reach a live topic meanwhile are left for the next run. The ranges'
    ends are appended to ``commits_root`` only after the lake write succeeded, so a crash in
    between re-archives (never loses) records. Returns the appended rows.
    """
    checkpoint_root(records.sparkSession)
    ranges = offsets.pending_ranges(commits, ARCHIVER_GROUP, records).checkpoint()
    pending = messages.valid_observations(offsets.in_ranges(records, ranges))
    todo = pending.select("partition", "offset", *OBSERVATION_FIELDS).cache()
    if not todo.isEmpty():
        lake_io.write_date_lake(todo, lake_root, mode="append")
    stamp = now or _dt.datetime.now(_dt.timezone.utc)
    offsets.commits_of(ranges, ARCHIVER_GROUP, TOPIC, stamp).write.mode("append").parquet(commits_root)
    return todo


def archive_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resume archiving from the archiver's committed positions; return appended rows."""
    work = new_work_dir(spark, "archive-resume")
    result = run_archive_resume(
        read_messages(spark, root), read_offsets(spark, root),
        os.path.join(work, "lake"), os.path.join(work, "commits"),
    )
    return result


def run_alert_resume(
    records: DataFrame,
    commits: DataFrame,
    outbox: DataFrame,
    sender: delivery.Sender,
    outbox_root: str,
    commits_root: str,
    batch_id: int | None = None,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Deliver the alerts the alerter has not passed, record outcomes, then commit.

    Every record in the fixed ranges of offsets counts as passed, alerting or not (see
    ``run_archive_resume``). Alerts whose id the outbox already shows as sent are skipped. A
    run has a batch id of its own, unless given one, and never replaces the outcomes of
    another. Outcomes are written to ``outbox_root/batch_id=<n>`` before the commits.
    """
    batch_id = _new_batch_id() if batch_id is None else batch_id
    checkpoint_root(records.sparkSession)
    ranges = offsets.pending_ranges(commits, ALERTER_GROUP, records).checkpoint()
    pending = messages.valid_observations(offsets.in_ranges(records, ranges))
    todo = offsets.alerts_to_resume(pending, outbox).cache()
    outcomes = delivery.outbox_rows(delivery.deliver(todo, sender), batch_id).drop("batch_id")
    outcomes.write.mode("errorifexists").parquet(os.path.join(outbox_root, f"batch_id={batch_id}"))
    stamp = now or _dt.datetime.now(_dt.timezone.utc)
    offsets.commits_of(ranges, ALERTER_GROUP, TOPIC, stamp).write.mode("append").parquet(commits_root)
    return todo


def alert_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resume alerting from the alerter's committed positions; return the alerts sent."""
    work = new_work_dir(spark, "alert-resume")
    return run_alert_resume(
        read_messages(spark, root), read_offsets(spark, root), read_outbox(spark, root),
        delivery.DryRunSender(), os.path.join(work, "outbox"), os.path.join(work, "commits"),
    )


def deliver_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Send every valid alerting record through the dry-run sender; one outcome each."""
    valid = messages.valid_observations(read_messages(spark, root))
    alerts = messages.alert_candidates(valid)
    out = new_work_dir(spark, "delivered")
    delivery.outbox_rows(delivery.deliver(alerts, delivery.DryRunSender()), 0).write.parquet(out)
    return spark.read.parquet(out)


def audit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write one audit line per valid topic record to an audit table; return the lines."""
    lines = messages.audit_lines(read_messages(spark, root))
    out = new_work_dir(spark, "audit")
    lines.write.parquet(out)
    return spark.read.parquet(out)


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Count lake rows failing each domain rule, after writing them to a quarantine table."""
    out = new_work_dir(spark, "domain-quarantine")
    quality.failed_rules(read_lake_table(spark, root)).write.parquet(out)
    return quality.violation_counts(spark.read.parquet(out))


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Split topic records into observations and rejects; rejects go to a reject sink.

    The records are parsed once: the split is written with the raw key and value kept
    for rejects only, the reject sink is cut from that table, and the split is returned
    read back without the payload.
    """
    parsed = messages.parse_records(read_messages(spark, root), keep=("key", "value"))
    split = messages.distinct_records(parsed).select(
        "partition", "offset", "accepted", "reason", *OBSERVATION_FIELDS,
        F.when(~F.col("accepted"), F.col("key")).alias("key"),
        F.when(~F.col("accepted"), F.col("value")).alias("value"),
    )
    work = new_work_dir(spark, "quarantine")
    split.write.parquet(os.path.join(work, "split"))
    written = spark.read.parquet(os.path.join(work, "split"))
    written.where(~F.col("accepted")).select("partition", "offset", "key", "value", "reason").write.parquet(
        os.path.join(work, "rejects")
    )
    return written.select("partition", "offset", "accepted", "reason", *OBSERVATION_FIELDS)


def reconcile_topic_lake(spark: SparkSession, root: str) -> DataFrame:
    """Records the archiver passed but the lake lacks, written as a backfill set."""
    ranges = offsets.passed_ranges(read_offsets(spark, root), ARCHIVER_GROUP)
    passed = messages.valid_observations(offsets.in_ranges(read_messages(spark, root), ranges))
    missing = offsets.missing_from_lake(passed, read_lake_table(spark, root))
    out = new_work_dir(spark, "backfill")
    missing.write.parquet(out)
    return spark.read.parquet(out)


def run_redelivery(
    records: DataFrame, outbox: DataFrame, sender: delivery.Sender, outbox_root: str, batch_id: int | None = None
) -> DataFrame:
    """Send again every alert whose recorded attempts all failed; record the outcomes.

    The message is rebuilt from the alert's topic record (the first valid record of
    the id, by partition and offset). Records are narrowed before parsing to those
    whose message key is a listed id, plus keyless ones, with a semi-join on the key,
    so only a sliver of the topic is parsed. Outcomes are written to
    ``outbox_root/batch_id=<n>`` and returned, read back.
    """
    batch_id = _new_batch_id() if batch_id is None else batch_id
    listed = redelivery(outbox)
    keys = listed.select(F.encode(F.col("id"), "UTF-8").alias("key"))
    candidates = records.join(keys, "key", "left_semi").unionByName(records.where(F.col("key").isNull()))
    valid = messages.valid_observations(candidates)
    first = valid.groupBy("id").agg(
        F.min(F.struct("partition", "offset", "animalType", "injuryIndex")).alias("_r")
    ).select("id", "_r.partition", "_r.offset", "_r.animalType", "_r.injuryIndex")
    alerts = first.join(listed.select("id"), "id", "left_semi")
    attempts = outbox.groupBy("id").agg((F.max("attempt") + 1).cast("int").alias("attempt"))
    # Nothing is shuffled after the sending, so a lost executor repeats no finished task.
    outcomes = delivery.outbox_rows(delivery.deliver(alerts.join(attempts, "id"), sender), batch_id).drop("batch_id")
    target = os.path.join(outbox_root, f"batch_id={batch_id}")
    outcomes.write.mode("errorifexists").parquet(target)
    return records.sparkSession.read.parquet(target)


def alert_redelivery(spark: SparkSession, root: str) -> DataFrame:
    """List alerts whose every attempt failed, send them again, and record outcomes."""
    outbox = read_outbox(spark, root)
    listed = redelivery(outbox)
    run_redelivery(read_messages(spark, root), outbox, delivery.DryRunSender(), new_work_dir(spark, "redelivery"))
    return listed


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per observation id from archive, topic and gateways; the rest is set aside.

    Rows outside the domains are written to a quarantine table with the rules they fail.
    """
    work = new_work_dir(spark, "clean-observations")
    parsed = messages.parse_records(read_messages(spark, root).unionByName(read_gateway_messages(spark, root)))
    received = _observations(spark, root).unionByName(parsed.where("accepted").select(*OBSERVATION_FIELDS))
    checked = cleaning.checked_observations(received).withColumn("quarantine", F.size("failed_rules") > 0)
    checked.write.partitionBy("quarantine").parquet(os.path.join(work, "checked"))
    good = spark.read.parquet(os.path.join(work, "checked")).where("not quarantine")
    cleaning.one_per_id(good).write.parquet(os.path.join(work, "clean"))
    return spark.read.schema(OBSERVATION).parquet(os.path.join(work, "clean"))
