"""Alert delivery from the executors through a caller-supplied sender.

A sender is any picklable callable ``sender(alert_id, message)`` that returns on
success and raises on failure (an HTTP client for a chat service, a mail gateway, a
test double). ``deliver`` runs it with ``mapInPandas``: each task sends the alerts of
its partition and yields one outcome row per alert, so delivery is spread over the
cluster and a failing alert is recorded without stopping the others.

Because ``mapInPandas`` runs again on every action over its result, callers write the
outcomes once (to the outbox) and read them back; the alert id is handed to the sender
as an idempotency key for the rare resend after a crash between send and record.
"""

from __future__ import annotations

import datetime as _dt
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwatch.functions.text import alert_message
from fieldwatch.schema import STATUS_FAILED, STATUS_SENT

Sender = Callable[[str, str], None]

OUTCOME = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class DryRunSender:
    """A sender that accepts every message.

    With ``max_length``, longer messages are refused the way a chat service refuses
    them, so oversized alerts show up as failures in the outbox.
    """

    def __init__(self, max_length: int | None = None):
        self.max_length = max_length

    def __call__(self, alert_id: str, message: str) -> None:
        if self.max_length is not None and len(message) > self.max_length:
            raise ValueError("HTTP 400 Bad Request: message is too long")


class Pace:
    """Lets threads pass one by one, at least ``interval`` seconds apart."""

    def __init__(self, interval: float):
        self.interval, self.next, self.lock = interval, 0.0, threading.Lock()

    def wait(self) -> None:
        if self.interval:
            with self.lock:
                at = max(time.monotonic(), self.next)
                self.next = at + self.interval
            time.sleep(max(0.0, at - time.monotonic()))


def _send_partition(
    sender: Sender, threads: int, interval: float, retries: int, pause: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(interval)

        def send(alert_id: str, message: str, attempt: int) -> tuple:
            for again in range(retries + 1):
                pace.wait()
                try:
                    sender(alert_id, message)
                    outcome = STATUS_SENT, None
                except Exception as exc:
                    outcome = STATUS_FAILED, str(exc) or type(exc).__name__
                ended = _dt.datetime.now(_dt.timezone.utc)
                if outcome[0] == STATUS_SENT or again == retries:
                    return attempt + again, ended, *outcome
                time.sleep(pause * 2**again)

        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                found = pool.map(send, batch["id"], batch["message"], batch["attempt"])
                out = pd.DataFrame(found, columns=["attempt", "sent_at", "status", "error"], index=batch.index)
                out["sent_at"] = pd.to_datetime(out["sent_at"], utc=True)
                yield pd.concat([batch[["partition", "offset", "id"]], out], axis=1)

    return run


def with_messages(alerts: DataFrame) -> DataFrame:
    """Add the chat text of each alert."""
    return alerts.withColumn("message", alert_message())


def _ship_package() -> None:
    """Pickle this package's functions and classes by value into Python tasks.

    Executors then need no installed copy of the package to run the sender loop or
    a sender class defined here.
    """
    import fieldwatch

    cloudpickle.register_pickle_by_value(fieldwatch)


def deliver(
    alerts: DataFrame, sender: Sender, senders: int | None = None, per_second: float | None = None, retries: int = 0, pause: float = 1.0
) -> DataFrame:
    """Send each alert (partition, offset, id, animalType, injuryIndex) once per action.

    Returns one outcome row per alert: partition, offset, id, attempt, sent_at,
    status ('sent' or 'failed') and error. ``attempt`` is 1, or counts on from a column of that name.

    By default each task sends its alerts one after another. With ``senders``, so many alerts are
    under way at a time, in threads that share the tasks' copies of ``sender``. ``per_second`` limits
    the messages of all tasks together: each gets an equal share. A failed alert is sent up to
    ``retries`` times more, after ``pause`` seconds and then twice as long each time; only its
    last attempt is returned.
    """
    _ship_package()
    attempt = F.col("attempt") if "attempt" in alerts.columns else F.lit(1)
    prepared = with_messages(alerts).select("partition", "offset", "id", "message", attempt.cast("int").alias("attempt"))
    threads, interval = 1, 0.0
    if senders or per_second:
        tasks = alerts.sparkSession.sparkContext.defaultParallelism
        tasks = min(tasks, senders or tasks)
        threads = -(-(senders or tasks) // tasks)
        interval = tasks / per_second if per_second else 0.0
        prepared = prepared.repartition(tasks)
    return prepared.mapInPandas(_send_partition(sender, threads, interval, retries, pause), OUTCOME)


def outbox_rows(outcomes: DataFrame, batch_id: int | Column) -> DataFrame:
    """Outcome rows in the outbox schema, tagged with the batch that sent them."""
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return outcomes.select(
        "id", bid.cast("long").alias("batch_id"), "attempt", "sent_at", "status", "error", "partition", "offset"
    )
