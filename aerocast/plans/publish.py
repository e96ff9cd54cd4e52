"""Publishing job outputs as Parquet datasets.

Publishing writes the table and returns a DataFrame that reads it back, so
later steps start from stored data rather than recomputing the plan (a lost
executor then costs a re-read, not a re-run of the whole lineage).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.session import materialize


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table under ``path`` with ``df`` and return it read back with the same schema.

    A partition that ``df`` has no rows for is gone afterwards.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_slices(df: DataFrame, path: str, column: str, slices: Sequence[str]) -> DataFrame:
    """Replace some slices of the table under ``path`` and return the whole table read back.

    A slice holds the rows with one text value of ``column``; ``df`` must have rows of ``slices``
    only.  One that ``df`` has no rows for is left without rows, so that a rerun never keeps what an
    earlier run found.  Other slices stay as they are.
    """
    spark = df.sparkSession
    named = F.col(column).isin(list(slices))
    stored = read_table(spark, path, df.schema).where(named).select(column).distinct()
    emptied = [r[0] for r in stored.collect()]
    if emptied:
        df = materialize(df)
        left = {r[0] for r in df.select(column).distinct().collect()}
        emptied = sorted(set(emptied) - left)
    # A slice's rows are brought together, or every task would write a small file for each slice.
    df.hint("rebalance", F.col(column)).write.mode("overwrite").partitionBy(column) \
        .option("partitionOverwriteMode", "dynamic").parquet(path)
    rest = T.StructType([f for f in df.schema if f.name != column])
    for name in emptied:
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={name}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A stored table, or an empty one if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
