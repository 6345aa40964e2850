"""Physical plans: pruned scans, pushed filters, partial aggregation, no Python."""

from __future__ import annotations

import os

import pytest

from fieldwatch.plans import lake, topic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name,columns",
    [
        ("count_by_type", {"animalType"}),
        ("count_by_quadrant", {"latitude", "longitude"}),
        ("avg_injury_by_type", {"animalType", "injuryIndex"}),
        ("count_by_hour", {"timestamp"}),
        ("alerts_per_day_by_type", {"timestamp", "animalType", "injuryIndex"}),
    ],
)
def test_lake_scans_read_only_needed_columns(spark, data_root, name, columns):
    df = getattr(lake, name)(spark, os.path.join(data_root, "sf0.01"))
    text = plan_text(df)
    schema = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    read = {part.split(":", 1)[0] for part in schema.split(",")}
    assert read == columns, text
    assert "HashAggregate" in text and "partial_" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_alert_filter_reaches_the_scan(spark, data_root):
    df = lake.alerts_per_day_by_type(spark, os.path.join(data_root, "sf0.01"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(injuryIndex), GreaterThan(injuryIndex,80.0)" in text, text


def test_top_k_is_not_a_global_sort(spark, data_root):
    df = lake.top_three_types_by_total_injury(spark, os.path.join(data_root, "sf0.01"))
    assert "TakeOrderedAndProject" in plan_text(df)


def test_message_parsing_stays_in_the_jvm(spark, data_root):
    df = topic.reject_reason_summary(spark, os.path.join(data_root, "sf0.01"))
    text = plan_text(df)
    assert "Python" not in text and "ArrowEval" not in text
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in text, text
