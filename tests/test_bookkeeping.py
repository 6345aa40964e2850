"""Offsets, outbox and topic summaries against a brute-force Python reading."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from fieldwatch.plans import jobs, topic
from tests.conftest import assert_rows_equal
from tests.test_messages import brute_force, classify

FOLDERS = ["sf0.01", "odd"]


def rows_of(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def latest_positions(root, group):
    best = {}
    for r in {tuple(sorted(r.items())) for r in map(dict, rows_of(root, "stream_offsets"))}:
        r = dict(r)
        if r["group_id"] != group:
            continue
        key = (r["committed_at"], r["committed_offset"])
        if r["partition"] not in best or key > best[r["partition"]]:
            best[r["partition"]] = key
    return {p: k[1] for p, k in best.items()}


def valid_records(root):
    out = {}
    for (p, o), r in brute_force(os.path.join(root, "sensor_messages.parquet")).items():
        reason, fields = classify(r["value"])
        if reason is None:
            out[(p, o)] = fields
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_group_positions(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    commits = {tuple(r.values()) for r in rows_of(root, "stream_offsets")}
    by = collections.defaultdict(list)
    for g, _t, p, off, at in commits:
        by[(g, p)].append((at, off))
    want = []
    for (g, p), cs in by.items():
        cs.sort()
        rewinds = sum(1 for a, b in zip(cs, cs[1:]) if b[1] < a[1])
        want.append((g, p, cs[-1][1], cs[-1][0].replace(tzinfo=None), len(cs), rewinds))
    got = [tuple(r) for r in topic.group_positions(spark, root).collect()]
    got = [g[:3] + (g[3].astimezone(dt.timezone.utc).replace(tzinfo=None) if g[3].tzinfo else g[3],) + g[4:] for g in got]
    want_naive = [w[:3] + (w[3],) + w[4:] for w in want]
    assert sorted(x[:3] + x[4:] for x in got) == sorted(x[:3] + x[4:] for x in want_naive)


@pytest.mark.parametrize("folder", FOLDERS)
def test_consumer_lag(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    msgs = rows_of(root, "sensor_messages")
    ranges = {}
    for r in msgs:
        lo, hi = ranges.get(r["partition"], (r["offset"], r["offset"]))
        ranges[r["partition"]] = (min(lo, r["offset"]), max(hi, r["offset"]))
    groups = {r["group_id"] for r in rows_of(root, "stream_offsets")}
    want = []
    for g in groups:
        pos = latest_positions(root, g)
        for p, (lo, hi) in ranges.items():
            position = pos.get(p, lo)
            want.append((g, p, position, hi + 1, hi + 1 - position, p in pos))
    got = [tuple(r) for r in topic.consumer_lag(spark, root).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outbox_reports(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = {tuple(r.values()) for r in rows_of(root, "alert_outbox")}
    per = collections.defaultdict(list)
    for r in rows:
        per[r[0]].append(r)
    status = []
    redo = []
    for i, rs in per.items():
        sent = [r for r in rs if r[4] == "sent"]
        status.append((i, bool(sent), len(rs), len(sent)))
        if not sent:
            last = max(r[3] for r in rs)
            errs = [r[5] for r in rs if r[3] == last and r[5] is not None]
            redo.append((i, len(rs), min(errs) if errs else None))
    got = [(r.id, r.delivered, r.attempts, r.sends) for r in topic.alert_delivery_status(spark, root).collect()]
    assert sorted(got) == sorted(status)
    got = [(r.id, r.failures, r.last_error) for r in jobs.alert_redelivery(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(redo, key=repr)
    daily = collections.defaultdict(set)
    for r in rows:
        day = r[3].astimezone(dt.timezone.utc).date() if r[3].tzinfo else r[3].date()
        daily[(day, r[4], r[5])].add(r)
    want = [(d, s, e, len(v), len({x[0] for x in v})) for (d, s, e), v in daily.items()]
    got = [tuple(r) for r in topic.delivery_failure_summary(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_summary_and_duplicates(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    recs = brute_force(os.path.join(root, "sensor_messages.parquet"))
    per = collections.defaultdict(list)
    for (p, o), r in recs.items():
        per[p].append(r)
    want = []
    for p, rs in per.items():
        offs = [r["offset"] for r in rs]
        want.append((p, len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(rs),
                     sum(1 for r in rs if not r["value"]), sum(1 for r in rs if r["key"] is None)))
    got = [tuple(r)[:7] for r in topic.partition_summary(spark, root).collect()]
    assert sorted(got) == sorted(want)
    groups = collections.defaultdict(list)
    for (p, o), r in recs.items():
        if r["value"] is not None:
            groups[(p, r["key"], r["value"])].append(o)
    want = [(p, min(v), max(v), len(v)) for (p, _, _), v in groups.items() if len(v) >= 2]
    got = [tuple(r) for r in topic.duplicate_messages(spark, root).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_and_undelivered(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    valid = valid_records(root)
    lake_ids = {r["id"] for r in rows_of(root, "sighting_lake")}
    pos = latest_positions(root, "sighting-archiver")
    want = [(p, o, f[0], f[1]) for (p, o), f in valid.items() if p in pos and o < pos[p] and f[0] not in lake_ids]
    got = [tuple(r) for r in jobs.reconcile_topic_lake(spark, root).collect()]
    assert sorted(got) == sorted(want)
    outbox = {tuple(r.values()) for r in rows_of(root, "alert_outbox")}
    sent = {r[0] for r in outbox if r[4] == "sent"}
    attempts = collections.Counter(r[0] for r in outbox)
    pos = latest_positions(root, "sighting-alerter")
    want = [
        (p, o, f[0], f[4], attempts.get(f[0], 0))
        for (p, o), f in valid.items()
        if p in pos and o < pos[p] and f[4] > 80 and f[0] not in sent
    ]
    got = [tuple(r) for r in topic.undelivered_alerts(spark, root).collect()]
    assert_rows_equal(got, want, rel=0, abs_tol=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_resume_sets(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    valid = valid_records(root)
    starts = {}
    for (p, o) in brute_force(os.path.join(root, "sensor_messages.parquet")):
        starts[p] = min(starts.get(p, o), o)
    apos = latest_positions(root, "sighting-archiver")
    want = [(p, o) + f for (p, o), f in valid.items() if o >= apos.get(p, starts[p])]
    got = [tuple(r) for r in jobs.archive_resume(spark, root).collect()]
    assert_rows_equal(got, want, rel=0, abs_tol=0)
    sent = {r["id"] for r in rows_of(root, "alert_outbox") if r["status"] == "sent"}
    lpos = latest_positions(root, "sighting-alerter")
    want = [(p, o, f[0], f[5], f[4]) for (p, o), f in valid.items()
            if o >= lpos.get(p, starts[p]) and f[4] > 80 and f[0] not in sent]
    got = [tuple(r) for r in jobs.alert_resume(spark, root).collect()]
    assert_rows_equal(got, want, rel=0, abs_tol=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outbox_by_batch(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = {tuple(r.values()) for r in rows_of(root, "alert_outbox")}
    first_sent = {}
    for r in rows:
        if r[4] == "sent":
            first_sent[r[0]] = min(first_sent.get(r[0], r[1]), r[1])
    per = collections.defaultdict(list)
    for r in rows:
        per[r[1]].append(r)
    want = []
    for b, rs in per.items():
        sent = [r for r in rs if r[4] == "sent"]
        resent = {r[0] for r in sent if r[1] > first_sent[r[0]]}
        want.append((b, len(rs), len({r[0] for r in rs}), len(sent), len(rs) - len(sent), len(resent)))
    got = [tuple(r)[:6] for r in topic.alert_outbox_by_batch(spark, root).collect()]
    assert sorted(got) == sorted(want)
