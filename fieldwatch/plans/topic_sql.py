"""Checking SQL for topic, outbox and lake-quality reports, in DuckDB's dialect.

Each constant states, over views named after the tables, what the report of the same
name returns. Tests run both and compare them; the Spark jobs never use this SQL.
"""

DUPLICATE_MESSAGES_SQL = """WITH records AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value
  FROM sensor_messages WHERE value IS NOT NULL)
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM records GROUP BY partition, key, value HAVING count(*) >= 2"""

DOMAIN_VIOLATIONS_SQL = """SELECT rule, rows FROM (
  SELECT 1 AS k, 'latitude' AS rule,
         count(*) FILTER (WHERE NOT coalesce(latitude BETWEEN -90 AND 90, false)) AS rows FROM sighting_lake
  UNION ALL
  SELECT 2, 'longitude', count(*) FILTER (WHERE NOT coalesce(longitude BETWEEN -180 AND 180, false)) FROM sighting_lake
  UNION ALL
  SELECT 3, 'injuryIndex', count(*) FILTER (WHERE NOT coalesce(injuryIndex BETWEEN 0 AND 100, false)) FROM sighting_lake
  UNION ALL
  SELECT 4, 'animalType', count(*) FILTER (WHERE NOT coalesce(animalType IN
         ('Dog', 'Cat', 'Bird', 'Rabbit', 'Squirrel', 'Hedgehog', 'Capybara', 'Llama'), false)) FROM sighting_lake
  UNION ALL
  SELECT 5, 'timestamp', count(*) FILTER (WHERE NOT coalesce(timestamp >= 946684800 AND timestamp < 4102444800, false))
  FROM sighting_lake)
ORDER BY k"""

DUPLICATE_LAKE_IDS_SQL = """SELECT id, count(*) AS rows, count(DISTINCT batch) AS batches,
       count(DISTINCT (timestamp, latitude + 0.0, longitude + 0.0, injuryIndex + 0.0, animalType)) AS versions
FROM sighting_lake GROUP BY id HAVING count(*) >= 2"""

LAKE_BATCH_MANIFEST_SQL = """WITH b AS (
  SELECT batch, min(timestamp) AS firstTimestamp, max(timestamp) AS lastTimestamp, count(*) AS rows
  FROM sighting_lake GROUP BY batch),
p AS (
  SELECT *, regexp_matches(batch, '^batch_(.*)_(-?[0-9]+)_(-?[0-9]+)\\.parquet$') AS named FROM b)
SELECT batch,
       CASE WHEN named THEN regexp_extract(batch, '^batch_(.*)_(-?[0-9]+)_(-?[0-9]+)\\.parquet$', 1) END AS writer,
       CASE WHEN named THEN TRY_CAST(regexp_extract(batch, '^batch_(.*)_(-?[0-9]+)_(-?[0-9]+)\\.parquet$', 2) AS BIGINT) END AS name_min,
       CASE WHEN named THEN TRY_CAST(regexp_extract(batch, '^batch_(.*)_(-?[0-9]+)_(-?[0-9]+)\\.parquet$', 3) AS BIGINT) END AS name_max,
       firstTimestamp, lastTimestamp, rows,
       coalesce(name_min = firstTimestamp AND name_max = lastTimestamp, false) AS matches
FROM p"""

CONSUMER_LAG_SQL = """WITH ranges AS (
  SELECT partition, min("offset") AS start_offset, max("offset") + 1 AS end_offset
  FROM sensor_messages GROUP BY partition),
groups AS (SELECT DISTINCT group_id FROM stream_offsets),
latest AS (
  SELECT group_id, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM stream_offsets GROUP BY group_id, partition)
SELECT g.group_id, r.partition, coalesce(l.position, r.start_offset) AS position, r.end_offset,
       r.end_offset - coalesce(l.position, r.start_offset) AS lag, l.position IS NOT NULL AS has_commit
FROM groups g JOIN ranges r ON true
LEFT JOIN latest l ON l.group_id = g.group_id AND l.partition = r.partition"""

DELIVERY_FAILURE_SUMMARY_SQL = """SELECT CAST(timezone('UTC', sent_at) AS DATE) AS date, status, error,
       count(*) AS attempts, count(DISTINCT id) AS alerts
FROM (SELECT DISTINCT * FROM alert_outbox) GROUP BY 1, 2, 3"""
