"""Small tables that are replaced as a whole, one version after the other.

Each version is a folder ``version=N`` with one file, which appears when its write is complete.
Readers take the highest version, so they find a whole table at any time, also while the next one is
being written.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, target: str, version: int, mode: str = "overwrite") -> None:
    """Writes ``df`` as a version; with ``mode="error"`` it fails if another writer was first."""
    df.coalesce(1).write.mode(mode).parquet(f"{target.rstrip('/')}/version={version}")


def latest_version(spark: SparkSession, target: str, before: int | None = None) -> int | None:
    """The highest version under ``target`` (below ``before``), also if it has no rows; None if there is none."""
    try:
        files = spark.read.schema("version int").parquet(target).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    found = {int(n) for f in files for n in re.findall(r"/version=(\d+)/", f)}
    return max((n for n in found if before is None or n < before), default=None)


def read_version(spark: SparkSession, target: str, schema: str, version: int | None) -> DataFrame:
    """One version of a table, or an empty table for None."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/version={version}")
