"""Checking SQL for the lake reports, in DuckDB's dialect.

Each constant states, over a view named ``sighting_lake``, what the report of the same
name in ``fieldwatch.plans.lake`` returns. Tests run both and compare them; the Spark
jobs never use this SQL.
"""

# Quadrant of a position (null coordinates fall through to SW).
_QUADRANT = """CASE WHEN latitude >= 0 AND longitude >= 0 THEN 'NE'
            WHEN latitude >= 0 AND longitude < 0 THEN 'NW'
            WHEN latitude < 0 AND longitude >= 0 THEN 'SE'
            ELSE 'SW' END"""

# Severity band with the original rule (50 < x < 51 is Critical).
_SEVERITY = """CASE WHEN injuryIndex < 20 THEN 'Low'
            WHEN injuryIndex >= 20 AND injuryIndex <= 50 THEN 'Medium'
            WHEN injuryIndex >= 51 AND injuryIndex <= 80 THEN 'High'
            ELSE 'Critical' END"""

_SEVERITY_CONTIGUOUS = """CASE WHEN injuryIndex < 20 THEN 'Low'
            WHEN injuryIndex >= 20 AND injuryIndex <= 50 THEN 'Medium'
            WHEN injuryIndex > 50 AND injuryIndex <= 80 THEN 'High'
            ELSE 'Critical' END"""

_ALERT = "(injuryIndex > 80 AND NOT isnan(injuryIndex))"

# UTC calendar parts of epoch seconds, by integer arithmetic.
_DAY = "CAST(floor(timestamp / 86400) AS BIGINT)"
_DATE = f"(DATE '1970-01-01' + CAST({_DAY} AS INTEGER))"
_HOUR = "CAST(((timestamp % 86400 + 86400) % 86400) // 3600 AS INTEGER)"
_SEASON = f"""CASE WHEN month({_DATE}) IN (12, 1, 2) THEN 'Winter'
            WHEN month({_DATE}) IN (3, 4, 5) THEN 'Spring'
            WHEN month({_DATE}) IN (6, 7, 8) THEN 'Summer'
            ELSE 'Autumn' END"""

COUNT_BY_TYPE_SQL = "SELECT animalType, count(*) AS count FROM sighting_lake GROUP BY animalType"

AVG_INJURY_BY_TYPE_SQL = """SELECT animalType, avg(injuryIndex) AS avgInjuryIndex
FROM sighting_lake GROUP BY animalType ORDER BY avgInjuryIndex DESC, animalType"""

AVG_INJURY_LABELS_SQL = """SELECT animalType, avg(injuryIndex) AS avgInjuryIndex,
       printf('%.2f', avg(injuryIndex)) AS label
FROM sighting_lake GROUP BY animalType ORDER BY avgInjuryIndex DESC, animalType"""

COUNT_BY_QUADRANT_SQL = f"""SELECT {_QUADRANT} AS quadrant, count(*) AS count
FROM sighting_lake GROUP BY 1 ORDER BY count DESC, quadrant"""

TOTAL_INJURY_BY_TYPE_SQL = """SELECT animalType, sum(injuryIndex) AS totalInjuryIndex
FROM sighting_lake GROUP BY animalType"""

TOP_THREE_TYPES_BY_TOTAL_INJURY_SQL = """SELECT animalType, sum(injuryIndex) AS totalInjuryIndex
FROM sighting_lake GROUP BY animalType ORDER BY totalInjuryIndex DESC, animalType LIMIT 3"""

TOP_THREE_TYPES_ASCENDING_SQL = """SELECT CAST(row_number() OVER (ORDER BY totalInjuryIndex, animalType) AS INTEGER) AS rank,
       animalType, totalInjuryIndex
FROM (SELECT animalType, sum(injuryIndex) AS totalInjuryIndex
      FROM sighting_lake GROUP BY animalType ORDER BY totalInjuryIndex DESC, animalType LIMIT 3)
ORDER BY rank"""

DENSITY_BY_POSITION_SQL = """SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, animalType, count(*) AS count
FROM sighting_lake GROUP BY 1, 2, 3 ORDER BY count DESC, latitude, longitude, animalType"""

COUNT_BY_SEVERITY_SQL = f"""SELECT {_SEVERITY} AS severityCategory, count(*) AS count
FROM sighting_lake GROUP BY 1"""

COUNT_BY_SEVERITY_CONTIGUOUS_SQL = f"""SELECT {_SEVERITY_CONTIGUOUS} AS severityCategory, count(*) AS count
FROM sighting_lake GROUP BY 1"""

TYPE_SHARE_SQL = """SELECT animalType, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM sighting_lake GROUP BY animalType"""

SEVERITY_SHARE_SQL = f"""SELECT {_SEVERITY} AS severityCategory, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM sighting_lake GROUP BY 1"""

QUADRANT_SHARE_SQL = f"""SELECT {_QUADRANT} AS quadrant, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM sighting_lake GROUP BY 1"""

SIGHTINGS_CLASSIFIED_SQL = f"""SELECT id, latitude, longitude, injuryIndex,
       {_QUADRANT} AS quadrant, {_SEVERITY} AS severityCategory,
       {_SEVERITY_CONTIGUOUS} AS severityContiguous
FROM sighting_lake"""

TYPE_QUADRANT_SEVERITY_SUMMARY_SQL = f"""SELECT animalType, {_QUADRANT} AS quadrant, {_SEVERITY} AS severityCategory,
       count(*) AS count, sum(injuryIndex) AS totalInjuryIndex
FROM sighting_lake GROUP BY 1, 2, 3"""

HIGH_SEVERITY_BY_TYPE_SQL = f"""SELECT animalType, count(*) AS rows,
       count(*) FILTER (WHERE {_ALERT}) AS alerts,
       count(*) FILTER (WHERE {_ALERT}) / count(*) AS alert_rate
FROM sighting_lake GROUP BY animalType"""

ALERT_RATE_BY_QUADRANT_SQL = f"""SELECT {_QUADRANT} AS quadrant, count(*) AS rows,
       count(*) FILTER (WHERE {_ALERT}) AS alerts,
       count(*) FILTER (WHERE {_ALERT}) / count(*) AS alert_rate
FROM sighting_lake GROUP BY 1"""

COUNT_BY_HOUR_SQL = f"SELECT {_HOUR} AS hour, count(*) AS count FROM sighting_lake GROUP BY 1"

COUNT_BY_WEEKDAY_SQL = f"""SELECT CAST((({_DAY} + 3) % 7 + 7) % 7 + 1 AS INTEGER) AS weekday, count(*) AS count
FROM sighting_lake GROUP BY 1"""

COUNT_BY_DAY_HOUR_SQL = f"""SELECT {_DATE} AS date, {_HOUR} AS hour, count(*) AS count
FROM sighting_lake GROUP BY 1, 2"""

COUNT_BY_SEASON_SQL = f"SELECT {_SEASON} AS season, count(*) AS count FROM sighting_lake GROUP BY 1"

INJURY_BY_SEASON_SQL = f"""SELECT {_SEASON} AS season, avg(injuryIndex) AS avgInjuryIndex,
       min(injuryIndex) AS minInjuryIndex, max(injuryIndex) AS maxInjuryIndex
FROM sighting_lake GROUP BY 1"""

COUNT_BY_TYPE_SEASON_SQL = f"""SELECT animalType, {_SEASON} AS season, count(*) AS count
FROM sighting_lake GROUP BY 1, 2"""

DAILY_COUNTS_BY_TYPE_SQL = f"""SELECT {_DATE} AS date, animalType, count(*) AS count
FROM sighting_lake GROUP BY 1, 2"""

ALERTS_PER_DAY_BY_TYPE_SQL = f"""SELECT {_DATE} AS date, animalType, count(*) AS alerts, max(injuryIndex) AS maxInjuryIndex
FROM sighting_lake WHERE {_ALERT} GROUP BY 1, 2"""

TIME_BOUNDS_SQL = """SELECT min(timestamp) AS firstTimestamp, max(timestamp) AS lastTimestamp, count(*) AS count
FROM sighting_lake"""

COUNT_BY_GRID_SQL = """SELECT CAST(floor(latitude / 10) AS INTEGER) AS lat_cell,
       CAST(floor(longitude / 10) AS INTEGER) AS lon_cell, count(*) AS count
FROM sighting_lake GROUP BY 1, 2"""

LOCATION_SUMMARY_SQL = """SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, count(*) AS count,
       avg(injuryIndex) AS avgInjuryIndex
FROM sighting_lake GROUP BY 1, 2"""

GRID_HOTSPOTS_TOP10_SQL = """SELECT CAST(row_number() OVER (ORDER BY count DESC, lat_cell, lon_cell) AS INTEGER) AS rank,
       lat_cell, lon_cell, count, 100.0 * count / sum(count) OVER () AS percent
FROM (SELECT CAST(floor(latitude / 10) AS INTEGER) AS lat_cell,
             CAST(floor(longitude / 10) AS INTEGER) AS lon_cell, count(*) AS count
      FROM sighting_lake GROUP BY 1, 2)
QUALIFY rank <= 10 ORDER BY rank"""

MEDIAN_INJURY_BY_TYPE_SQL = """SELECT animalType, median(injuryIndex) AS medianInjuryIndex
FROM sighting_lake GROUP BY animalType"""

CORRELATIONS_SQL = """WITH m AS (
  SELECT count(*) AS n,
         covar_pop(latitude, longitude) AS c1, stddev_pop(latitude) AS s_lat, stddev_pop(longitude) AS s_lon,
         covar_pop(latitude, injuryIndex) AS c2, stddev_pop(injuryIndex) AS s_inj,
         covar_pop(longitude, injuryIndex) AS c3
  FROM sighting_lake)
SELECT 'latitude' AS column_a, 'longitude' AS column_b,
       CASE WHEN n >= 2 AND s_lat * s_lon > 0 THEN c1 / (s_lat * s_lon) END AS r FROM m
UNION ALL
SELECT 'latitude', 'injuryIndex', CASE WHEN n >= 2 AND s_lat * s_inj > 0 THEN c2 / (s_lat * s_inj) END FROM m
UNION ALL
SELECT 'longitude', 'injuryIndex', CASE WHEN n >= 2 AND s_lon * s_inj > 0 THEN c3 / (s_lon * s_inj) END FROM m"""

REPORT_CSV_ROUNDTRIP_SQL = COUNT_BY_TYPE_SQL

LAKE_REPORTS_SQL = f"""SELECT 'animaltype' AS report, count(DISTINCT animalType) AS rows FROM sighting_lake
UNION ALL SELECT 'avgInjury', count(DISTINCT animalType) FROM sighting_lake
UNION ALL SELECT 'geoAnalysis', count(DISTINCT {_QUADRANT}) FROM sighting_lake
UNION ALL SELECT 'topAnimals', least(3, count(DISTINCT animalType)) FROM sighting_lake
UNION ALL SELECT 'animalDensity', count(*) FROM (
    SELECT DISTINCT latitude + 0.0, longitude + 0.0, animalType FROM sighting_lake)
UNION ALL SELECT 'injurySeverity', count(DISTINCT {_SEVERITY}) FROM sighting_lake"""

LAKE_COMPACTION_SQL = """SELECT id, timestamp, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
       injuryIndex + 0.0 AS injuryIndex, animalType, count(*) AS copies
FROM sighting_lake GROUP BY 1, 2, 3, 4, 5, 6"""
