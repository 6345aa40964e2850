"""CSV report directories: written with a header, read back with a known schema.

Text must survive the round trip exactly: leading and trailing blanks, tabs,
zero-width and non-ASCII characters, line breaks, and the empty string (written
quoted, so it does not come back as null). Nulls are written as an unquoted empty
field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_SAFE = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "emptyValue": '""',
    "nullValue": "",
}


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as a CSV directory with a header.

    By default an existing directory is an error; ``mode="overwrite"`` replaces the
    report (never appends to it) and is meant for folders the calling job owns.
    """
    report.write.mode(mode).options(**_TEXT_SAFE).csv(path)


# Stand-in for a quoted empty field while reading. The CSV reader turns both a quoted
# empty field and an unquoted one into the null text, so quoted empties are read as
# this private-use marker first and turned back into the empty string afterwards.
_EMPTY_MARK = "\ue000\ue001empty\ue001\ue000"


def read_report(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV report directory; pass the schema when it is known."""
    reader = spark.read.options(**_TEXT_SAFE).option("multiLine", "true").option("emptyValue", _EMPTY_MARK)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
