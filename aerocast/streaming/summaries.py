"""Per-station alert summary maintained while the prediction log grows.

The alert threshold (twice the station's mean error over everything seen so far) moves as rows
arrive, so alert counts cannot be added up batch by batch.  Two tables under ``output`` solve that:

* ``state``: rows, error sum and latest hour of each station and *range* of errors.  There are eight
  ranges to a doubling of the error, so this table stays small however many rows or distinct errors
  the log has.  Each batch adds its own sums and writes a new version.
* ``errors``: every single error, stored by range.

Ranges above that of the threshold hold alerts only, those below none.  Only the one range that holds
a station's threshold needs single errors, so that a batch reads a thin slice of the second table.

Both tables carry the number of the batch.  A batch that is repeated after a stop replaces its own
part, so no row is lost or counted twice; late rows count like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.sources.tables import FORECAST_LOG
from aerocast.sources.versions import latest_version, read_version, write_version

RANGES_PER_DOUBLING = 8
STATE_SCHEMA = "estacion bigint, error_range bigint, rows bigint, total double, last_timestamp timestamp_ntz"
ERROR_SCHEMA = "estacion bigint, error_range bigint, error double, timestamp timestamp_ntz, batch bigint"
SUMMARY_SCHEMA = "estacion bigint, predictions bigint, alerts bigint, last_timestamp timestamp_ntz"


def error_range(error: Column) -> Column:
    """The number of the range that an error falls in; greater errors never have a smaller number."""
    return F.when(error > 0, F.floor(F.log2(error) * RANGES_PER_DOUBLING)).when(error == 0, F.lit(-(1 << 20)))


def add_to_state(state: DataFrame, errors: DataFrame) -> DataFrame:
    """The state after some more errors."""
    new = errors.groupBy("estacion", "error_range").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("error").alias("total"), F.max("timestamp").alias("last_timestamp"))
    return state.unionByName(new).groupBy("estacion", "error_range").agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.max("last_timestamp").alias("last_timestamp"))


def summarize(state: DataFrame, errors: DataFrame, factor: float = 2.0) -> DataFrame:
    """``estacion, predictions, alerts, last_timestamp`` from the state and the single errors behind it."""
    known = F.col("error_range").isNotNull()
    limits = state.groupBy("estacion").agg(
        (factor * F.sum("total") / F.sum(F.when(known, F.col("rows")))).alias("limit"),
        F.sum("rows").alias("predictions"), F.max("last_timestamp").alias("last_timestamp"))
    limits = limits.withColumn("limit_range", error_range(F.col("limit")))
    above = state.join(limits, "estacion").where(F.col("error_range") > F.col("limit_range"))
    # The few ranges to look into are named outright, so that the scan skips all others.
    ranges = [r[0] for r in limits.select("limit_range").distinct().collect() if r[0] is not None]
    near = errors.where(F.col("error_range").isin(ranges)).join(limits, "estacion").where(
        (F.col("error_range") == F.col("limit_range")) & (F.col("error") > F.col("limit")))
    alerts = above.select("estacion", "rows").unionByName(near.select("estacion", F.lit(1).cast("bigint").alias("rows")))
    alerts = alerts.groupBy("estacion").agg(F.sum("rows").alias("alerts"))
    return limits.join(alerts, "estacion", "left").select(
        "estacion", "predictions", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"), "last_timestamp")


def run_station_alerts(spark: SparkSession, source: str, checkpoint: str, output: str,
                       files_per_batch: int | None = None) -> None:
    """Process every log file present under ``source`` and publish the summary after each batch.

    Runs to completion (``availableNow``); call again when more files have
    arrived and it resumes from ``checkpoint``, which belongs to ``output``.
    Read the summary with :func:`read_station_alerts`.
    """
    reader = spark.readStream.schema(FORECAST_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log = reader.parquet(source).withColumn("error", F.abs(F.col("y_real") - F.col("y_pred")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("estacion", error_range(F.col("error")).alias("error_range"), "error", "timestamp")
        rows.sortWithinPartitions("error_range", "estacion").write.mode("overwrite").parquet(f"{output}/errors/batch={batch_id}")
        errors = spark.read.schema(ERROR_SCHEMA).parquet(f"{output}/errors").where(F.col("batch") <= batch_id)
        before = read_version(spark, f"{output}/state", STATE_SCHEMA, latest_version(spark, f"{output}/state", batch_id))
        write_version(add_to_state(before, errors.where(F.col("batch") == batch_id)), f"{output}/state", batch_id)
        state = read_version(spark, f"{output}/state", STATE_SCHEMA, batch_id)
        write_version(summarize(state, errors), f"{output}/summary", batch_id)

    query = (log.writeStream.foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_station_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The summary published last."""
    return read_version(spark, f"{output}/summary", SUMMARY_SCHEMA, latest_version(spark, f"{output}/summary"))
