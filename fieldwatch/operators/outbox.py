"""Alert outbox: delivery state per alert, redelivery lists and failure summaries.

The outbox holds one row per delivery attempt. Exact repeats of a row (an attempt
recorded twice) count once, so every report starts from the distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.classify import is_alert
from fieldwatch.functions.timeparts import timestamp_utc_date
from fieldwatch.operators.stats import exact_median
from fieldwatch.schema import STATUS_SENT
from fieldwatch.session import new_work_dir


def _sent() -> Column:
    return F.col("status") == F.lit(STATUS_SENT)


def delivery_status(outbox: DataFrame) -> DataFrame:
    """Per alert id: delivered or not, attempts, sends, first send and last attempt."""
    rows = outbox.distinct()
    return rows.groupBy("id").agg(
        F.coalesce(F.max(_sent()), F.lit(False)).alias("delivered"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_sent()).alias("sends"),
        F.min(F.when(_sent(), F.col("sent_at"))).alias("first_sent_at"),
        F.max("sent_at").alias("last_attempt_at"),
    )


def redelivery(outbox: DataFrame) -> DataFrame:
    """Alerts whose every recorded attempt failed, with the last failure.

    ``last_error`` is the error of the attempt at ``last_failed_at``; if several
    attempts share that time, the smallest error text, and null only when all of them
    have none. It is the ``min`` of (negated time, error is null, error) per id, a plain
    aggregate that Spark combines inside each task before the shuffle, so an alert
    retried very often costs no more than any other.
    """
    rows = outbox.distinct()
    last = F.struct(
        (-F.unix_micros("sent_at")).alias("t"),
        F.col("error").isNull().alias("no_error"),
        F.col("error").alias("error"),
    )
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.max(_sent()).alias("_any_sent"),
        F.max("sent_at").alias("last_failed_at"),
        F.min(last).alias("_last"),
    )
    return agg.where(~F.col("_any_sent")).select(
        "id", "failures", "last_failed_at", F.col("_last.error").alias("last_error")
    )


def failure_summary(outbox: DataFrame) -> DataFrame:
    """Attempts and distinct alerts per UTC date, status and error text."""
    rows = outbox.distinct()
    return rows.groupBy(
        timestamp_utc_date("sent_at").alias("date"), "status", "error"
    ).agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("id").alias("alerts"))


def outcomes_by_batch(outbox: DataFrame) -> DataFrame:
    """Delivery attempts per micro-batch of the alerting query.

    One row per batch_id: attempts (distinct rows), alerts (distinct ids), sent and
    failed attempts, alerts that batch sent although an earlier batch had already
    sent them (a replay or restart sending twice), and the time span of the attempts.
    """
    rows = outbox.distinct()
    first_sent = rows.where(_sent()).groupBy("id").agg(F.min("batch_id").alias("_first_batch"))
    tagged = rows.join(first_sent, "id", "left")
    resent = _sent() & (F.col("batch_id") > F.col("_first_batch"))
    return tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("id").alias("alerts"),
        F.count_if(_sent()).alias("sent"),
        F.count_if(F.col("status") != F.lit(STATUS_SENT)).alias("failed"),
        F.count_distinct(F.when(resent, F.col("id"))).alias("resent"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )


def alert_latency(valid: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per UTC date: alerts raised, those delivered, and their median and greatest delay in seconds.

    ``valid`` are observations with their topic time ``record_time``. An alert is an id: raised at its
    earliest topic time and delivered when it was first sent. The median is exact, also where a day has
    more alerts than one task could hold.
    """
    raised = valid.where(is_alert()).groupBy("id").agg(F.min("record_time").alias("raised"))
    sent = outbox.where(_sent()).groupBy("id").agg(F.min("sent_at").alias("sent"))
    delay = (F.unix_micros("sent") - F.unix_micros("raised")) / F.lit(1e6)
    path = new_work_dir(valid.sparkSession, "delays")
    raised.join(sent, "id", "left").select(timestamp_utc_date("raised").alias("date"), delay.alias("delay")).write.parquet(path)
    delays = valid.sparkSession.read.parquet(path)
    days = delays.groupBy("date").agg(F.count("*").alias("alerts"), F.count("delay").alias("delivered"), F.max("delay").alias("maxSeconds"))
    middle = exact_median(delays, ["date"], "delay", "medianSeconds")
    return days.join(middle, "date", "left").select("date", "alerts", "delivered", "medianSeconds", "maxSeconds")
