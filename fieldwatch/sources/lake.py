"""The Parquet lake of observations, in two layouts.

``date``  : one ``date=YYYY-MM-DD`` partition per UTC event date. Readers prune
            partitions on date filters, and file counts stay bounded per day.
``batch`` : one ``batch_<writer>_<min>_<max>.parquet`` directory per archived
            micro-batch, named by the writer and the batch's timestamp bounds. The
            directory name is exposed as the ``batch`` column when read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwatch.functions.timeparts import utc_date
from fieldwatch.schema import OBSERVATION, OBSERVATION_FIELDS

DATE_LAKE = T.StructType(OBSERVATION.fields + [T.StructField("date", T.DateType())])


def write_date_lake(obs: DataFrame, root: str, mode: str = "append", extra: tuple[str, ...] = ()) -> None:
    """Write observations (and any ``extra`` columns) partitioned by UTC event date.

    The ``rebalance`` hint on the date lets adaptive execution cluster each date's rows
    into few well-sized files, split a hot date over several tasks and merge small
    ones, instead of every task writing a small file for every date it holds.
    """
    dated = obs.select(*OBSERVATION_FIELDS, *extra).withColumn("date", utc_date("timestamp"))
    dated.hint("rebalance", "date").write.mode(mode).partitionBy("date").parquet(root)


def read_date_lake(spark: SparkSession, root: str) -> DataFrame:
    """Read every partition of a date lake with the declared schema."""
    return spark.read.schema(DATE_LAKE).parquet(root)


def batch_directory(root: str, writer: str, first: int, last: int) -> str:
    """Directory of one archived batch."""
    return os.path.join(root, f"batch_{writer}_{first}_{last}.parquet")


def write_batch(obs: DataFrame, root: str, writer: str, first: int, last: int) -> str:
    """Write one batch directory, replacing it if a replay wrote it before."""
    path = batch_directory(root, writer, first, last)
    obs.select(*OBSERVATION_FIELDS).write.mode("overwrite").parquet(path)
    return path


def read_batch_lake(spark: SparkSession, root: str) -> DataFrame:
    """Read every batch directory of a lake, with the directory name as ``batch``."""
    files = spark.read.schema(OBSERVATION).parquet(os.path.join(root, "batch_*.parquet"))
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/(batch_[^/]*\.parquet)/[^/]*$", 1)
    return files.select(*OBSERVATION_FIELDS, name.alias("batch"))


def write_lake(obs: DataFrame, root: str, layout: str = "date", writer: str | None = None) -> None:
    """Append observations to a lake in the ``date`` or ``batch`` layout.

    The batch layout writes the rows as one directory named by ``writer`` and the
    rows' timestamp bounds (one small aggregate); an empty input writes nothing.
    """
    if layout == "date":
        write_date_lake(obs, root, mode="append")
        return
    if layout != "batch" or not writer:
        raise ValueError("layout must be 'date', or 'batch' with a writer name")
    bounds = obs.agg(F.min("timestamp"), F.max("timestamp"), F.count(F.lit(1))).first()
    if bounds[2]:
        write_batch(obs, root, writer, bounds[0], bounds[1])


def read_lake(spark: SparkSession, root: str, layout: str = "date") -> DataFrame:
    """Read every directory of a lake in the ``date`` or ``batch`` layout."""
    if layout == "date":
        return read_date_lake(spark, root)
    if layout == "batch":
        return read_batch_lake(spark, root)
    raise ValueError("layout must be 'date' or 'batch'")


# A lake root holding versions: <root>/v=<id>/ folders and a _current marker naming one.
CURRENT_MARKER = "_current"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(root: str, version: str) -> str:
    """Folder for a new version of a versioned lake."""
    return os.path.join(root, f"v={version}")


def commit_version(spark: SparkSession, root: str, version_path: str) -> None:
    """Make ``version_path`` the current version of the lake at ``root``.

    Call it only after the version is completely written. The marker (a one-line text
    folder) is written under a temporary name and renamed into place, so readers see
    either the old version or the new one, never a partial lake. The previous marker
    is renamed aside and older versions stay in place; nothing is deleted.
    """
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    tmp = os.path.join(root, f"{CURRENT_MARKER}.{uuid.uuid4().hex}")
    spark.createDataFrame([(version_path,)], "value string").coalesce(1).write.text(tmp)
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(root, CURRENT_MARKER))
    if fs.exists(marker):
        aside = os.path.join(root, f"{CURRENT_MARKER}.previous.{uuid.uuid4().hex}")
        fs.rename(marker, jvm.org.apache.hadoop.fs.Path(aside))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), marker):
        raise RuntimeError(f"could not publish {version_path} as the current lake version")


def current_version(spark: SparkSession, root: str) -> str:
    """Path of the current version of the lake at ``root``."""
    return spark.read.text(os.path.join(root, CURRENT_MARKER)).first()[0]
