"""Lake reports against their checking SQL, on the shipped tables and the odd copy."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwatch.plans import lake, lake_sql
from tests.conftest import assert_rows_equal

CASES = [
    ("count_by_type", lake_sql.COUNT_BY_TYPE_SQL, False),
    ("avg_injury_by_type", lake_sql.AVG_INJURY_BY_TYPE_SQL, True),
    ("avg_injury_labels", lake_sql.AVG_INJURY_LABELS_SQL, True),
    ("count_by_quadrant", lake_sql.COUNT_BY_QUADRANT_SQL, True),
    ("total_injury_by_type", lake_sql.TOTAL_INJURY_BY_TYPE_SQL, False),
    ("top_three_types_by_total_injury", lake_sql.TOP_THREE_TYPES_BY_TOTAL_INJURY_SQL, True),
    ("top_three_types_ascending", lake_sql.TOP_THREE_TYPES_ASCENDING_SQL, True),
    ("density_by_position", lake_sql.DENSITY_BY_POSITION_SQL, True),
    ("count_by_severity", lake_sql.COUNT_BY_SEVERITY_SQL, False),
    ("count_by_severity_contiguous", lake_sql.COUNT_BY_SEVERITY_CONTIGUOUS_SQL, False),
    ("type_share", lake_sql.TYPE_SHARE_SQL, False),
    ("severity_share", lake_sql.SEVERITY_SHARE_SQL, False),
    ("quadrant_share", lake_sql.QUADRANT_SHARE_SQL, False),
    ("sightings_classified", lake_sql.SIGHTINGS_CLASSIFIED_SQL, False),
    ("type_quadrant_severity_summary", lake_sql.TYPE_QUADRANT_SEVERITY_SUMMARY_SQL, False),
    ("high_severity_by_type", lake_sql.HIGH_SEVERITY_BY_TYPE_SQL, False),
    ("alert_rate_by_quadrant", lake_sql.ALERT_RATE_BY_QUADRANT_SQL, False),
    ("count_by_hour", lake_sql.COUNT_BY_HOUR_SQL, False),
    ("count_by_weekday", lake_sql.COUNT_BY_WEEKDAY_SQL, False),
    ("count_by_day_hour", lake_sql.COUNT_BY_DAY_HOUR_SQL, False),
    ("count_by_season", lake_sql.COUNT_BY_SEASON_SQL, False),
    ("injury_by_season", lake_sql.INJURY_BY_SEASON_SQL, False),
    ("count_by_type_season", lake_sql.COUNT_BY_TYPE_SEASON_SQL, False),
    ("daily_counts_by_type", lake_sql.DAILY_COUNTS_BY_TYPE_SQL, False),
    ("alerts_per_day_by_type", lake_sql.ALERTS_PER_DAY_BY_TYPE_SQL, False),
    ("time_bounds", lake_sql.TIME_BOUNDS_SQL, False),
    ("count_by_grid", lake_sql.COUNT_BY_GRID_SQL, False),
    ("location_summary", lake_sql.LOCATION_SUMMARY_SQL, False),
    ("grid_hotspots_top10", lake_sql.GRID_HOTSPOTS_TOP10_SQL, True),
    ("median_injury_by_type", lake_sql.MEDIAN_INJURY_BY_TYPE_SQL, False),
    ("correlations", lake_sql.CORRELATIONS_SQL, False),
]


def days_for_dates(df):
    """Replace date columns by their day number since 1970-01-01."""
    cols = [
        F.unix_date(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("sighting_lake", "sensor_messages", "stream_offsets", "alert_outbox"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, sql, ordered):
    root = os.path.join(data_root, folder)
    got = [tuple(r) for r in days_for_dates(getattr(lake, name)(spark, root)).collect()]
    if "date" in getattr(lake, name)(spark, root).columns:
        # far-future dates (millisecond clocks) have no Python date; compare day numbers
        sql = f"SELECT * REPLACE (CAST(date - DATE '1970-01-01' AS INTEGER) AS date) FROM ({sql})"
    want = duck(root).execute(sql).fetchall()
    # sums of many doubles depend on the order of addition
    assert_rows_equal(got, want, ordered=ordered, rel=1e-9, abs_tol=1e-6)
