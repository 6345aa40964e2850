"""fieldwatch: Spark jobs for geotagged animal-sighting telemetry.

Field devices publish observations (an id, an epoch-second timestamp, a position, an
injury score and an animal type) as JSON messages on a topic. This package turns that
feed into Spark DataFrames and jobs:

* ``functions``  column expressions: message validation, quadrant and severity bands,
  UTC calendar parts, number formatting.
* ``sources``    readers and writers: the captured topic, the Parquet lake, CSV reports,
  consumer offsets and the alert outbox.
* ``operators``  DataFrame -> DataFrame building blocks (reports, statistics, quality
  checks, offset and outbox bookkeeping).
* ``plans``      whole jobs over a folder of tables, one function per job.
* ``streaming``  Structured Streaming versions of the alerting and archiving jobs.

Every operator is a pure DataFrame transformation, so the same code serves batch jobs
and streams, and Catalyst plans the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
