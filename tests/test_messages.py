"""Message validation and topic reports against a brute-force Python reading."""

from __future__ import annotations

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from fieldwatch.functions.wire import with_parsed
from fieldwatch.operators import messages
from fieldwatch.plans import jobs, topic
from tests.conftest import assert_rows_equal

FIELDS = ("id", "timestamp", "latitude", "longitude", "injuryIndex", "animalType")


def _reject_nan(token):
    raise ValueError(token)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def classify(value: bytes | None):
    """(reason, fields) of one message value, read with Python's json module."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_nan)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(obj.get(f) is None for f in FIELDS):
        return "missing_field", None
    ok = (
        (isinstance(obj["id"], str) or _is_int(obj["id"]))
        and _is_int(obj["timestamp"])
        and all(_is_int(obj[f]) or isinstance(obj[f], float) for f in ("latitude", "longitude", "injuryIndex"))
        and isinstance(obj["animalType"], str)
    )
    if not ok:
        return "wrong_type", None
    return None, (
        str(obj["id"]),
        obj["timestamp"],
        float(obj["latitude"]),
        float(obj["longitude"]),
        float(obj["injuryIndex"]),
        obj["animalType"],
    )


def brute_force(path):
    table = pq.read_table(path).to_pylist()
    seen = {}
    for r in table:
        seen.setdefault((r["partition"], r["offset"]), r)
    return seen


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_python_json(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    records = brute_force(os.path.join(root, "sensor_messages.parquet"))
    want = []
    for (p, o), r in records.items():
        reason, fields = classify(r["value"])
        want.append((p, o, reason is None) + (fields or (None,) * 6))
    got = [
        (r.partition, r.offset, r.accepted, r.id, r.timestamp, r.latitude, r.longitude, r.injuryIndex, r.animalType)
        for r in jobs.quarantine_messages(spark, root).collect()
    ]
    assert_rows_equal(got, want, rel=0, abs_tol=0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_reasons_match_python_json(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    records = brute_force(os.path.join(root, "sensor_messages.parquet"))
    counts = collections.Counter()
    for (p, _), r in records.items():
        reason, _ = classify(r["value"])
        if reason:
            counts[(p, reason)] += 1
    want = [(p, reason, n) for (p, reason), n in counts.items()]
    got = [tuple(r) for r in topic.reject_reason_summary(spark, root).collect()]
    assert_rows_equal(got, want)


def test_edge_messages(spark):
    # made-up messages covering each validation rule
    cases = [
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2.0,"injuryIndex":90.5,"animalType":"Cat"}', None),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2.0,"injuryIndex":90.5,"animalType":"Cat","x":[1]}', None),
        (b'{"id":7,"timestamp":1,"latitude":1,"longitude":2.0,"injuryIndex":90.5,"animalType":"Cat"}', None),
        (b' {"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}\n\t ', None),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"} x', "malformed"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9}', "missing_field"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":null,"animalType":"C"}', "missing_field"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryindex":9,"animalType":"C"}', "missing_field"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":"9","animalType":"C"}', "wrong_type"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":NaN,"animalType":"C"}', "malformed"),
        (b'{"id":"a","timestamp":1.5,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}', "wrong_type"),
        (b'{"id":7.5,"timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}', "wrong_type"),
        (b'{"id":1.0,"timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}', "wrong_type"),
        (b'{"id":true,"timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}', "wrong_type"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":3}', "wrong_type"),
        (b'{"id":"a","timestamp":1,"latitude":true,"longitude":2,"injuryIndex":9,"animalType":"C"}', "wrong_type"),
        (b"{'id':'a'}", "malformed"),
        (b'{"id":"a","timest', "malformed"),
        (b'[{"id":"a"}]', "not_object"),
        (b"null", "not_object"),
        (b"7", "not_object"),
        (b"{}", "missing_field"),
        (b"plain text", "malformed"),
        (b"\xff\xfe\x00junk", "malformed"),
        (b"", "empty"),
        (None, "empty"),
        (b'{"id":"a","id":"b","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}', None),
        (b'{"id":"a","id":"b","timestamp":1}', "missing_field"),
        (b'{"id":"a","id":null,"timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}', "missing_field"),
        (b'{"id":"a","id":"b","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":3}', "wrong_type"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"} {"x":1}', "malformed"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}{"x":1}', "malformed"),
        (b'{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C","note":"} {"}', None),
    ]
    rows = [(b"k", v, "t", 0, i, None, 0) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = {r.offset: r for r in messages.quarantine(df).collect()}
    for i, (value, reason) in enumerate(cases):
        assert got[i].reason == reason, (value, got[i].reason, reason)
        assert got[i].accepted == (reason is None)
        assert classify(value)[0] == reason, value
    assert got[2].id == "7"
    assert got[26].id == "b"  # a repeated key keeps its last value


def test_ids_keep_all_their_digits(spark):
    # made-up ids: longer than any number type, repeated keys of which the last counts
    long = "1234567890123456789012345678901234567890123456"
    cases = {long: long, "-5": "-5", "1e3": None, "1,\"id\":22": "22", f"1.5,\"id\":{long}": long, "\"x\",\"id\":5.0": None, '"1.0"': "1.0"}
    text = '{"id":%s,"timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}'
    df = spark.createDataFrame([(k, (text % given).encode()) for k, given in enumerate(cases)], "k int, value binary")
    assert [r.id for r in with_parsed(df).orderBy("k").collect()] == [*cases.values()]


def test_nothing_may_follow_the_object(spark):
    text = '{"id":"a","timestamp":1,"latitude":1,"longitude":2,"injuryIndex":9,"animalType":"C"}'
    tails = [" \n", "{}", ',"fieldwatch:end-of-message",{}', ',1],[{}', ",{}"]
    df = spark.createDataFrame([(k, (text + tail).encode()) for k, tail in enumerate(tails)], "k int, value binary")
    assert [r.accepted for r in with_parsed(df).orderBy("k").collect()] == [True] + [False] * 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gateway_messages_match_python_json(spark, data_root, folder):
    path = os.path.join(data_root, folder, "gateway_messages.parquet")
    want = [(p, o, fields) for (p, o), r in brute_force(path).items() for reason, fields in [classify(r["value"])] if reason is None]
    got = [(r.partition, r.offset, tuple(r)[3:]) for r in messages.valid_observations(spark.read.parquet(path)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_decoded_envelopes_are_unchanged(spark):
    rows = [(b"a", " é\t\n".encode()), (None, b""), (b"", None), (b"a", b"\xff{")]
    got = messages.decode_envelope(spark.createDataFrame(rows, "key binary, value binary")).collect()
    assert [tuple(r) for r in got[:3]] == [("a", " é\t\n"), (None, ""), ("", None)] and got[3].key == "a"
